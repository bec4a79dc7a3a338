"""Cleaning adjacency text into the friendship graph.

A line is meant to be ``user<TAB>friend,friend,...``.  The rules:

* one trailing CR is dropped, the line is split at TAB ignoring trailing
  empty fields, and exactly two fields are required;
* the first field must be a valid id (1-18 ASCII digits after trimming
  spaces), else the line is rejected;
* the second field is split at commas ignoring trailing empty pieces; each
  invalid piece is dropped alone;
* a user's friends are the union of its valid ids over all kept lines,
  without itself and without repeats.

The graph is carried as the directed edge table ``(user_id, friend_id)``.
That table is the unit every other operator works on: it partitions on the
pair of ids, so no single account's listings land in one task.  The array
form (``clean_adjacency``) is built only where a result asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions import text_rules as R

REASON_FIELDS = "fields"
REASON_USER_ID = "user_id"
REASON_FRIEND_ID = "friend_id"


def split_friend_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its fields and friend pieces.

    Returns the line table with ``n_fields``, ``user_id`` (null when the line
    is rejected) and ``pieces``, the comma pieces of the second field as text
    (null for a rejected line).  Each step is its own projection so the long
    lines of hot accounts are split once.
    """
    step1 = lines.select(
        "src_file", "file_time", "line_no", "line",
        R.drop_one_cr(F.col("line")).alias("_body"),
    )
    step2 = step1.select(
        "src_file", "file_time", "line_no", "line",
        R.field_count(F.col("_body"), "\t").alias("n_fields"),
        R.split_fields(F.col("_body"), "\t").alias("_fields"),
    )
    step3 = step2.select(
        "src_file", "file_time", "line_no", "line", "n_fields",
        F.get("_fields", 0).alias("_user"),
        F.get("_fields", 1).alias("_second"),
    )
    user_ok = (F.col("n_fields") == 2) & R.is_id_token(F.col("_user"))
    return step3.select(
        "src_file", "file_time", "line_no", "line", "n_fields",
        F.when(user_ok, R.id_value(F.col("_user"))).alias("user_id"),
        F.when(user_ok, R.split_fields(F.col("_second"), ",")).alias("pieces"),
        F.when(user_ok, R.has_pieces(F.col("_second"), ",")).alias("has_pieces"),
    )


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Apply the line rules to a friend line table.

    Returns one row per input row with ``n_fields``, ``user_id`` (null when
    the line is rejected), ``friend_ids`` (valid ids, in line order) and
    ``bad_tokens`` (the dropped pieces, verbatim).
    """
    split = split_friend_lines(lines)
    pieces = F.when(F.col("has_pieces"), F.col("pieces")).otherwise(
        F.array().cast("array<string>")
    )
    return split.select(
        "src_file", "file_time", "line_no", "line", "n_fields", "user_id",
        F.when(F.col("user_id").isNotNull(), R.valid_id_pieces(pieces)).alias("friend_ids"),
        F.when(F.col("user_id").isNotNull(), R.invalid_pieces(pieces)).alias("bad_tokens"),
    )


def listed_ids(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per valid friend piece of a kept line: ``user_id, friend_id``
    plus the ``keep`` columns.

    Pieces are exploded first (``explode_outer`` of a rejected line's null
    gives one null piece), so validation is a plain filter inside generated
    code and the optimizer adds no copy of the parse below the explode.
    """
    split = split_friend_lines(lines)
    pieces = split.select(*keep, "user_id", F.explode_outer("pieces").alias("_piece"))
    # What is left is valid, so it is not checked again.
    return pieces.where(R.is_id_token(F.col("_piece"))).select(
        *keep, "user_id", F.trim("_piece").try_cast("bigint").alias("friend_id")
    )


def friend_edges_from_lines(lines: DataFrame) -> DataFrame:
    """Distinct directed edges ``(user_id, friend_id)`` of kept lines.

    Self-listings and repeats are removed.  The distinct runs as a partial
    aggregate per map task and then shuffles on both ids, so a hot account's
    listings spread over all reducers.
    """
    # Null-safe: a plain inequality would let the optimizer infer a
    # not-null filter on the user id and push a second copy of the whole
    # line parse below the parse itself.
    return (
        listed_ids(lines)
        .where(~F.col("friend_id").eqNullSafe(F.col("user_id")))
        .distinct()
    )


def adjacency_from_edges(edges: DataFrame) -> DataFrame:
    """One row per user with its friends ascending (the cleaned graph table).

    This is the only place a whole friend list is gathered into one row.
    """
    return edges.groupBy("user_id").agg(
        F.array_sort(F.collect_list("friend_id")).alias("friends")
    )


def clean_adjacency(lines: DataFrame) -> DataFrame:
    """Cleaned adjacency: ``user_id bigint, friends array<bigint>``."""
    return adjacency_from_edges(friend_edges_from_lines(lines))


def friend_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines rejected or losing tokens under the cleaning rules.

    One row per distinct ``(src_file, line_no)``; ``reason`` is ``fields``,
    ``user_id`` or ``friend_id`` (kept, but some pieces dropped).
    """
    parsed = parse_friend_lines(lines)
    reason = (
        F.when(F.col("n_fields") != 2, F.lit(REASON_FIELDS))
        .when(F.col("user_id").isNull(), F.lit(REASON_USER_ID))
        .when(F.size("bad_tokens") > 0, F.lit(REASON_FRIEND_ID))
    )
    return (
        parsed.select(
            "src_file",
            "line_no",
            reason.alias("reason"),
            F.when(reason == F.lit(REASON_FRIEND_ID), F.col("bad_tokens"))
            .otherwise(F.array().cast("array<string>"))
            .alias("bad_tokens"),
            "line",
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["src_file", "line_no"])
    )


def edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """Directed edges of a stored adjacency table."""
    return adjacency.select("user_id", F.explode("friends").alias("friend_id"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree``: number of ids each user lists (map-side combined)."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def with_lister_degree(edges: DataFrame) -> DataFrame:
    """Edges with ``degree``, the out-degree of the listing user.

    A join on the user id; its edge side is skewed toward hot accounts, which
    adaptive execution splits (the degree side has one row per user).
    """
    return edges.join(out_degrees(edges), "user_id")


def adjacency_text(adjacency: DataFrame) -> DataFrame:
    """The cleaned graph as adjacency text: ``user<TAB>f1,f2,...``."""
    return adjacency.select(
        "user_id",
        F.concat(
            F.col("user_id").cast("string"),
            F.lit("\t"),
            F.array_join(F.transform("friends", lambda f: f.cast("string")), ","),
        ).alias("line"),
    )
