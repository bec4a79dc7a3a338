"""Readers for the three raw inputs of the friendship network.

The inputs arrive as line tables: one row per line read from a text export,
with the file it came from, the file's write time and the 1-based line
number.  They can be stored as Parquet (the usual landing format) or read
straight from the text files with :func:`read_text_lines`.

Every reader declares its schema, so nothing is inferred and column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PAIR_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_a", T.LongType()),
        T.StructField("user_b", T.LongType()),
    ]
)

FRIEND_LINES = "friend_lines"
PROFILE_LINES = "profile_lines"
PAIR_REQUESTS = "pair_requests"

SCHEMAS = {
    FRIEND_LINES: LINE_TABLE_SCHEMA,
    PROFILE_LINES: LINE_TABLE_SCHEMA,
    PAIR_REQUESTS: PAIR_REQUEST_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def friend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FRIEND_LINES)


def profile_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PROFILE_LINES)


def pair_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAIR_REQUESTS)


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read text files as a line table (src_file, file_time, line_no, line).

    Lines end at ``\\n`` only, so a CR of a CRLF file stays on the line for the
    parsing rules to drop.

    Large files are read in splits by several tasks.  A line's number is its place
    in its split after all lines of the splits before, which takes a second
    read of the text to count them.  Where only the lines matter, switch ``numbered``
    off: ``line_no`` then tells lines apart, but says nothing about their order, and a
    byte-order mark at the start of a file is lost.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    if not numbered:
        return lines.select("src_file", "file_time", F.col("_row").alias("line_no"), "line")
    splits = lines.groupBy("src_file", "_size", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    )
    file = Window.partitionBy("src_file")
    before = file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # The reader swallows a byte-order mark: the lines are then three bytes short of the file, or
    # two if the last one has no end.
    missing = F.col("_size") - F.sum("_bytes").over(file)
    splits = splits.select(
        "src_file", "_split", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"), missing.isin(2, 3).alias("_mark")
    )
    number = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return lines.join(splits, ["src_file", "_split"]).select(
        "src_file",
        "file_time",
        number.alias("line_no"),
        F.when(F.col("_mark") & (number == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )


def read_lines(spark: SparkSession, path: str, text_input: bool = False) -> DataFrame:
    """The line table at ``path``: Parquet, or a folder of text files if ``text_input`` is set."""
    return read_text_lines(spark, path) if text_input else spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)
