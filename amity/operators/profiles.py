"""Cleaning profile lines into the current profile table, and what is derived
from a profile: age, label and postal address.

A line is meant to be ten comma-separated fields with no quoting:
``user_id,first_name,last_name,address,city,state,zipcode,country,username,dob``.
One trailing CR is dropped, trailing empty fields are ignored and exactly ten
fields are required; the id (spaces trimmed) must be 1-18 ASCII digits.  The
other nine fields are kept verbatim.  Among the valid lines of one id the
latest wins: greatest file name (code point order), then greatest line
number.  The winner is chosen with a ``max_by`` aggregate, which combines
map-side, so a user's many versions never travel together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions import text_rules as R

PROFILE_FIELDS = [
    "first_name",
    "last_name",
    "address",
    "city",
    "state",
    "zipcode",
    "country",
    "username",
    "dob",
]

REASON_FIELDS = "fields"
REASON_USER_ID = "user_id"

# Reference date of every age in the reports.
DEFAULT_AS_OF = "2026-04-01"


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``n_fields``, ``valid``, ``user_id`` and the nine fields."""
    step1 = lines.select(
        "src_file", "file_time", "line_no", "line",
        R.drop_one_cr(F.col("line")).alias("_body"),
    )
    step2 = step1.select(
        "src_file", "file_time", "line_no", "line",
        R.field_count(F.col("_body"), ",").alias("n_fields"),
        R.split_fields(F.col("_body"), ",").alias("_f"),
    )
    ten = F.col("n_fields") == 10
    valid = ten & R.is_id_token(F.get("_f", 0))
    return step2.select(
        "src_file", "file_time", "line_no", "line", "n_fields",
        valid.alias("valid"),
        F.when(valid, R.id_value(F.get("_f", 0))).alias("user_id"),
        *[F.when(valid, F.get("_f", i + 1)).alias(name) for i, name in enumerate(PROFILE_FIELDS)],
    )


def valid_profile_lines(lines: DataFrame) -> DataFrame:
    return parse_profile_lines(lines).where(F.col("valid")).drop("valid")


def current_profiles(lines: DataFrame) -> DataFrame:
    """One row per user id: the latest valid line's fields."""
    valid = valid_profile_lines(lines)
    order = F.struct("src_file", "line_no")
    winner = F.max_by(F.struct(*PROFILE_FIELDS), order)
    return (
        valid.groupBy("user_id")
        .agg(winner.alias("p"))
        .select("user_id", *[F.col(f"p.{name}").alias(name) for name in PROFILE_FIELDS])
    )


def profile_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines, one per distinct ``(src_file, line_no)``."""
    parsed = parse_profile_lines(lines)
    reason = F.when(F.col("n_fields") != 10, F.lit(REASON_FIELDS)).otherwise(F.lit(REASON_USER_ID))
    return parsed.where(~F.col("valid")).select(
        "src_file", "line_no", reason.alias("reason"), F.col("n_fields").cast("int"), "line"
    ).dropDuplicates(["src_file", "line_no"])


def profile_history(lines: DataFrame) -> DataFrame:
    """Which profile each user had from which day to which.

    A user's profile on a day is its latest valid line among the files dated that day or
    earlier; files without a date in their name are left out.  One row per
    unbroken period with the same nine fields: ``valid_from`` is its first day and
    ``valid_to`` the first day of the next one (null for the last).
    """
    version = F.struct("src_file", "line_no", F.struct(*PROFILE_FIELDS).alias("p"))
    dated = valid_profile_lines(lines).withColumn("day", R.file_date(F.col("src_file"))).where(F.col("day").isNotNull())
    days = dated.groupBy("user_id", "day").agg(F.max(version).alias("v"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day", F.max("v").over(by_day)["p"].alias("p"))
    days = days.withColumn("before", F.lag("p").over(by_day))
    starts = days.where(F.col("before").isNull() | (F.col("p") != F.col("before")))
    return starts.select(
        "user_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        *[F.col(f"p.{name}").alias(name) for name in PROFILE_FIELDS],
    )


def profile_version_counts(lines: DataFrame) -> DataFrame:
    """Per user id with a valid line: distinct contents, distinct lines and
    the location of the winning line."""
    valid = valid_profile_lines(lines)
    where = F.struct("src_file", "line_no")
    agg = valid.groupBy("user_id").agg(
        F.count_distinct(F.struct(*PROFILE_FIELDS)).alias("versions"),
        F.count_distinct("src_file", "line_no").alias("lines"),
        F.max(where).alias("w"),
    )
    return agg.select(
        "user_id",
        F.col("versions").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("w.src_file").alias("current_file"),
        F.col("w.line_no").alias("current_line_no"),
    )


def profile_ages(profiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``user_id, born, age``: whole 365-day years to ``as_of``; a date that
    does not parse gives a null ``born`` and age 0."""
    born = R.lenient_birth_date(F.col("dob"))
    with_born = profiles.select("user_id", born.alias("born"))
    return with_born.select("user_id", "born", R.age_in_years(F.col("born"), as_of).alias("age"))


def profile_labels(profiles: DataFrame) -> DataFrame:
    """``user_id, label`` with label ``first_name:state``, verbatim."""
    return profiles.select(
        "user_id",
        F.concat(
            F.coalesce("first_name", F.lit("")), F.lit(":"), F.coalesce("state", F.lit(""))
        ).alias("label"),
    )


def profile_addresses(profiles: DataFrame) -> DataFrame:
    """``user_id, address, city, state`` of each current profile."""
    return profiles.select("user_id", "address", "city", "state")


def birth_date_problems(profiles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Profiles whose birth date is unparseable, rolled over or in the future.

    ``reason`` is the first that applies: ``unparsed`` (no match, or year 0),
    ``rollover`` (month 0 or above 12, day 0, or a day past the month's end)
    or ``future`` (born after ``as_of``).
    """
    matched, m, d, y = R.dob_parts(F.col("dob"))
    born = R.lenient_birth_date(F.col("dob"))
    month_ok = (m >= 1) & (m <= 12)
    month_len = F.dayofmonth(F.last_day(F.make_date(F.when(y > 0, y), F.when(month_ok, m).otherwise(1), F.lit(1))))
    parsed = matched & (y > 0)
    rolled = ~month_ok | (d == 0) | (d > month_len)
    reason = (
        F.when(~parsed, F.lit("unparsed"))
        .when(rolled, F.lit("rollover"))
        .when(born > F.lit(as_of).cast("date"), F.lit("future"))
    )
    out = profiles.select(
        "user_id",
        reason.alias("reason"),
        "dob",
        R.age_in_years(born, as_of).alias("age"),
    )
    return out.where(F.col("reason").isNotNull())
