"""Erase accounts from the stored text: their own lines, and every mention of them.

A text names an account if a run of digits in it has the id's value, leading zeros
aside.  That also finds ids in lines and tokens that the cleaning rules reject.  All
text that stays is kept byte for byte, so the cleaned tables built from it change only
by the erased accounts, and erasing them again changes nothing.

Lines are searched piece by piece: long lists are spread over tasks, and only lines that
do name an erased account are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators import adjacency as A
from amity.session import save_table

LINE = ["src_file", "line_no"]


def _naming(texts: DataFrame, text: str, accounts: DataFrame) -> DataFrame:
    """The rows of ``texts``, without column ``text``, in which it names one of ``accounts`` (may repeat)."""
    runs = texts.withColumn(text, F.explode(F.regexp_extract_all(text, F.lit("([0-9]+)"), 1)))
    runs = runs.withColumn(text, F.regexp_replace(text, "^0+(?=[0-9])", ""))
    ids = accounts.select(F.col("user_id").cast("string").alias(text)).distinct()
    return runs.join(ids, text, "left_semi").drop(text)


def without_accounts(profile_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profile lines (one per file and number) whose id field names none of ``accounts`` (``user_id``)."""
    lines = profile_lines.dropDuplicates(LINE)
    heads = lines.select(*LINE, F.substring_index("line", ",", 1).alias("head"))
    return lines.join(_naming(heads, "head", accounts), LINE, "left_anti")


def without_mentions(friend_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Friend lines (one per file and number) without lines of, and mentions of, ``accounts`` (``user_id``)."""
    lines = save_table(friend_lines.dropDuplicates(LINE), "lines_to_erase_from")
    listed = A.split_friend_lines(lines).select(*LINE, "line", F.col("user_id").isNotNull().alias("kept"))
    tab = F.instr("line", F.lit("\t"))
    owner = F.when(F.col("kept"), F.substring_index("line", "\t", 1)).otherwise(F.col("line"))
    gone = _naming(listed.select(*LINE, owner.alias("owner")), "owner", accounts).distinct()

    def rest(line: Column) -> Column:
        return F.regexp_replace(F.substring(line, tab + 1, F.length(line)), "\r\\z", "")

    pieces = listed.where("kept").select(*LINE, F.posexplode(F.split(rest(F.col("line")), ",", -1)).alias("at", "piece"))
    named = save_table(_naming(pieces, "piece", accounts).distinct(), "erased_mentions")
    changed = named.select(*LINE).distinct()
    left = pieces.join(changed, LINE, "left_semi").join(named, [*LINE, "at"], "left_anti")
    left = left.groupBy(*LINE).agg(F.array_sort(F.collect_list(F.struct("at", "piece")))["piece"].alias("pieces"))
    rewritten = changed.join(left, LINE, "left").select(*LINE, F.coalesce(F.array_join("pieces", ","), F.lit("")).alias("rest"))
    line = F.concat(F.substring("line", F.lit(1), tab), "rest", F.when(F.col("line").endswith("\r"), "\r").otherwise(""))
    kept = lines.join(gone, LINE, "left_anti").join(rewritten, LINE, "left")
    return kept.withColumn("line", F.when(F.col("rest").isNull(), F.col("line")).otherwise(line)).drop("rest")


def without_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Lookups that name none of ``accounts``."""
    for side in ("user_a", "user_b"):
        requests = requests.join(accounts.select(F.col("user_id").alias(side)).distinct(), side, "left_anti")
    return requests
