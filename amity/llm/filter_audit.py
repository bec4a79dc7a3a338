"""Show how document filters interact: what each removes, in every order in which they can be applied.

Whether a filter removes a document at some step depends only on which filters the
document fails, so documents are first counted by that set, one cell of counts for each
set and part of the corpus. A recursive query then extends each order of filters by
every filter that it doesn't hold yet, carries the bits of those applied, and reads from
the cells what the new step does. Its work follows from the number of parts and filters,
not from the number of documents.

Null texts are empty texts. A null source is the part with the empty name. A document is a
repeat if its text also stands at a smaller doc_id, null ids being the largest; of rows
that share both, one counts as the first. Several labels of one doc_id count once, with
the largest values. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.saved import save

#: The filters' letters; bit i of a cell's ``failed`` stands for the i-th letter.
FILTERS = "ABCDE"

#: Fewest words, largest share of repeated words and of capital letters, and signs that no text may hold.
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
BANNED_SIGNS = "[#$%&*|]"

_ORDERS = """
WITH RECURSIVE orders(part, cells, filter_order, applied, kept, steps) AS (
  SELECT part, cells, '', 0, total, CAST(array() AS array<{step}>) FROM {{parts}}
  UNION ALL
  SELECT part, cells, concat(filter_order, letter), applied | bit, kept - removed.n,
    array_append(steps, named_struct(
      'letter', letter, 'kept', kept - removed.n, 'removed', removed.n, 'redundant', failing.n - removed.n,
      'unique_fails', alone.n, 'good_lost', removed.good, 'toxic_lost', removed.toxic))
  FROM (
    SELECT *, {removed} AS removed, {failing} AS failing, {alone} AS alone
    FROM (
      SELECT *, substring('{letters}', at + 1, 1) AS letter, shiftleft(1, at) AS bit
      FROM orders LATERAL VIEW explode(filter(sequence(0, {last}), i -> (applied & shiftleft(1, i)) = 0)) AS at
    )
  )
)
SELECT part, filter_order, inline(steps) FROM orders WHERE length(filter_order) = {last} + 1
"""
_STEP = (
    "struct<letter:string,kept:bigint,removed:bigint,redundant:bigint,unique_fails:bigint,good_lost:bigint,toxic_lost:bigint>"
)


def _sum_cells(condition: str) -> str:
    """SQL for the counts of all of a part's cells ``c`` that meet a condition."""
    add = ", ".join(f"'{name}', sum.{name} + c.{name}" for name in ("n", "good", "toxic"))
    return f"aggregate(filter(cells, c -> {condition}), named_struct('n', 0L, 'good', 0L, 'toxic', 0L), (sum, c) -> named_struct({add}))"


def filter_orders(cells: DataFrame, letters: str = FILTERS) -> DataFrame:
    """What each filter does at each place in each order of all filters.

    ``cells`` counts documents by ``part`` and ``failed`` (the bits of the filters that they fail), one row each:
    ``n``, ``good`` and ``toxic`` ones. Returns part, filter_order, step (from 1), and for that step's
    filter: documents kept after it, removed by it, redundant (removed earlier), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed here), and shapley, its ``removed`` summed over all orders.
    """
    spark = cells.sparkSession
    parts = cells.groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"), F.sum("n").alias("total")
    )
    # The recursion ends by itself once all letters are used, so its rows need no limit.
    spark.conf.set("spark.sql.cteRecursionRowLimit", -1)
    orders = _ORDERS.format(
        step=_STEP,
        letters=letters,
        last=len(letters) - 1,
        removed=_sum_cells("(c.failed & applied) = 0 AND (c.failed & bit) != 0"),
        failing=_sum_cells("(c.failed & bit) != 0"),
        alone=_sum_cells("c.failed = bit"),
    )
    steps = spark.sql(orders, parts=save(parts, "filter_cells"))
    return steps.select(
        "part",
        "filter_order",
        F.instr("filter_order", F.col("letter")).alias("step"),
        *["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"],
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )


def failed_by_text(text: Column) -> Column:
    """The bits of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    n_words = F.size(words)
    failures = [
        n_words < FEWEST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike(BANNED_SIGNS),
    ]
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (doc_id, text, source) counted by source and failed filters, for :func:`filter_orders`.

    ``labels`` (doc_id, quality, toxic) says which ones are good or toxic. The last filter is failed by every
    document whose text occurs at a smaller doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    # Two hashes with different seeds and the length stand for a text.
    same_text = F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text), F.length(text))
    facts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_by_text(text).alias("failed"), same_text.alias("same_text")
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = [F.coalesce(name, F.lit(False)).cast("long").alias(name) for name in ("good", "toxic")]
    facts = save(facts.join(marks, "doc_id", "left").select("doc_id", "part", "failed", "same_text", *marked), "filter_failures")

    # The first of each text passes the last filter. Both counts are combined before they are shuffled, so a
    # text with very many copies is one row a task.
    counts = [F.sum(name).alias(name) for name in ("n", "good", "toxic")]
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")
    firsts = facts.groupBy("same_text").agg(F.min(order).alias("first")).select("first.*")
    repeat = 1 << FILTERS.index("E")
    every = facts.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    every = every.withColumn("failed", F.col("failed") + repeat)
    firsts = firsts.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    moved = firsts.union(firsts.select("part", F.col("failed") + repeat, "good", "toxic", -F.col("n")))
    cells = every.select("part", "failed", "good", "toxic", "n").union(moved)
    cells = cells.withColumns({"good": F.col("good") * F.col("n"), "toxic": F.col("toxic") * F.col("n")})
    return cells.groupBy("part", "failed").agg(*counts).filter(F.col("n") > 0)
