"""Checks on bronze folders: suspect values, stored copies, late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import folder_date, micros_between, utc_date, whole_seconds
from eventide.functions.time import utc_date_sql
from eventide.schemas import BRONZE

_ROW_COLUMNS = BRONZE.fieldNames()


def _distinct_rows(bronze: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity ``_n``; NULL equals NULL.

    ``props`` can hold several KB, so its SHA-256 stands for it in the shuffle.
    """
    narrow = bronze.select(*_ROW_COLUMNS).withColumn("props", F.unhex(F.sha2("props", 256)))
    return narrow.groupBy(*_ROW_COLUMNS).agg(F.count("*").alias("_n"))


def bronze_quality_daily(bronze: DataFrame) -> DataFrame:
    """Per folder: row count and counts of each kind of suspect value.

    Rows are first folded to distinct rows with a multiplicity ``n`` (NULL equal
    to NULL), which both counts repeated rows and shrinks the data before the
    second, per-day aggregate; every other count is weighted by ``n``.
    """
    distinct_rows = _distinct_rows(bronze)
    n = F.col("_n")
    amount = F.col("amount")
    day = folder_date("day_folder")
    event_day = utc_date("event_ts")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return distinct_rows.groupBy(day.alias("event_date")).agg(
        F.sum(n).cast("bigint").alias("rows"),
        weighted(F.col("user_id").isNull()).alias("null_user_id"),
        weighted(amount.isNull()).alias("null_amount"),
        weighted(F.isnan(amount)).alias("nan_amount"),
        weighted(~F.isnan(amount) & (amount < 0)).alias("negative_amount"),
        weighted(F.col("event_ts").isNull()).alias("null_event_ts"),
        weighted(event_day < day).alias("late_rows"),
        weighted(event_day > day).alias("early_rows"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
    )


def bronze_duplicates(bronze: DataFrame) -> DataFrame:
    """Events stored more than once: copies, folders, folder span, identical or not.

    Three hash aggregations, each combined map-side before its shuffle, so
    neither a hot event nor wide text columns force a sort: rows are first
    folded to distinct rows with a multiplicity (grouping compares every
    column, NULL equal to NULL and NaN equal to NaN), then to (event, folder),
    then to events.  Copies are identical when an event has one distinct row.
    """
    distinct_rows = _distinct_rows(bronze)
    per_folder = distinct_rows.groupBy("event_id", folder_date("day_folder").alias("_day")).agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_versions")
    )
    return (
        per_folder.groupBy("event_id")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.count("*").alias("folders"),
            F.min("_day").alias("first_folder"),
            F.max("_day").alias("last_folder"),
            (F.sum("_versions") == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Rows whose event happened on a UTC day before the folder they landed in."""
    folder_day = folder_date("day_folder")
    event_day = utc_date("event_ts")
    late = bronze.where(F.col("event_ts").isNotNull() & (event_day < folder_day))
    return late.groupBy(folder_day.alias("folder_date"), event_day.alias("event_date")).agg(
        F.count("*").alias("rows"),
        F.count_distinct("user_id").alias("users"),
        whole_seconds(F.max(micros_between("event_ts", "ingested_at"))).alias("max_delay_seconds"),
    )


# Reference SQL (DuckDB) for the checks above, over tables registered as views.
BRONZE_QUALITY_DAILY_SQL = f"""
SELECT CAST(day_folder AS DATE) AS event_date,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) AS null_user_id,
  CAST(coalesce(sum(n) FILTER (WHERE amount IS NULL), 0) AS BIGINT) AS null_amount,
  CAST(coalesce(sum(n) FILTER (WHERE isnan(amount)), 0) AS BIGINT) AS nan_amount,
  CAST(coalesce(sum(n) FILTER (WHERE NOT isnan(amount) AND amount < 0), 0) AS BIGINT) AS negative_amount,
  CAST(coalesce(sum(n) FILTER (WHERE event_ts IS NULL), 0) AS BIGINT) AS null_event_ts,
  CAST(coalesce(sum(n) FILTER (WHERE {utc_date_sql("event_ts")} < CAST(day_folder AS DATE)), 0) AS BIGINT) AS late_rows,
  CAST(coalesce(sum(n) FILTER (WHERE {utc_date_sql("event_ts")} > CAST(day_folder AS DATE)), 0) AS BIGINT) AS early_rows,
  CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM (
  SELECT event_id, user_id, event_type, amount, event_ts, day_folder, ingested_at, props, count(*) AS n
  FROM bronze_events GROUP BY ALL
) GROUP BY day_folder
"""

BRONZE_DUPLICATES_SQL = """
SELECT event_id, CAST(sum(n) AS BIGINT) AS copies, count(DISTINCT day_folder) AS folders,
       CAST(min(day_folder) AS DATE) AS first_folder, CAST(max(day_folder) AS DATE) AS last_folder,
       count(*) = 1 AS identical
FROM (
  SELECT event_id, user_id, event_type, amount, event_ts, day_folder, ingested_at, props, count(*) AS n
  FROM bronze_events GROUP BY ALL
) GROUP BY event_id HAVING sum(n) > 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(day_folder AS DATE) AS folder_date, {utc_date_sql("event_ts")} AS event_date,
       count(*) AS rows, count(DISTINCT user_id) AS users,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM bronze_events
WHERE event_ts IS NOT NULL AND {utc_date_sql("event_ts")} < CAST(day_folder AS DATE)
GROUP BY 1, 2
"""
