"""Activity reports over bronze events: who was active, spent, and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.codec import DECODED_TOPIC_SQL
from eventide.functions.money import money_sum
from eventide.functions.money import money_sum_sql
from eventide.functions.time import folder_date, utc_date
from eventide.functions.time import utc_date_sql
from eventide.operators.common import valid_events

_PURCHASE = "purchase"


def daily_active_users(bronze: DataFrame) -> DataFrame:
    """Distinct users, and distinct purchasing users, per bronze folder.

    Folded to one row per (day, user) first (a partial aggregate absorbs heavy
    users), then counted per day, instead of two distinct aggregates that would
    make Spark duplicate every row.
    """
    is_purchase = F.coalesce(F.col("event_type") == F.lit(_PURCHASE), F.lit(False))
    per_user = bronze.groupBy("day_folder", "user_id").agg(F.max(is_purchase).alias("_bought"))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy(folder_date("day_folder").alias("event_date")).agg(
        F.count("user_id").alias("users"),
        F.count_if(known & F.col("_bought")).alias("purchasers"),
    )


def distinct_estimate(col: str, lg_k: int = 14):
    """Aggregate: estimated distinct non-NULL values, from a DataSketches HLL sketch.

    The sketch counts small cardinalities almost exactly (it keeps hashed values
    until it fills) and has about 0.8% relative error at ``lg_k=14`` beyond that;
    a dense sketch takes about 8 KiB.  It is a partial aggregate, so the
    shuffle carries one sketch per group and task.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_daily_users(bronze: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per folder; one small sketch per day."""
    return bronze.groupBy(folder_date("day_folder").alias("event_date")).agg(
        distinct_estimate("user_id", lg_k).alias("users")
    )


def amount_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of purchase amounts per folder.

    ``percentile_approx`` keeps a bounded quantile sketch per day, with rank
    error at most ``n / accuracy``.
    """
    amount = F.col("amount")
    rows = bronze.where(
        (F.col("event_type") == F.lit(_PURCHASE)) & amount.isNotNull() & ~F.isnan(amount)
    )
    q = F.percentile_approx(amount, [0.5, 0.95], accuracy)
    return (
        rows.groupBy(folder_date("day_folder").alias("event_date"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("event_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def top_spenders_daily(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest total amount per folder.

    The rank filter lets Spark insert a partial window-group limit before the
    shuffle on the day, so each task forwards at most ``k`` users per day.
    """
    totals = (
        bronze.where(F.col("user_id").isNotNull())
        .groupBy(folder_date("day_folder").alias("event_date"), "user_id")
        .agg(money_sum("amount").alias("total_amount"))
        .where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount"))
    )
    order = Window.partitionBy("event_date").orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", "user_id", "total_amount")
    )


def user_first_last_seen(bronze: DataFrame) -> DataFrame:
    """Per user: event count, first and last event time, and active folders."""
    return bronze.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
        F.count_distinct("day_folder").alias("active_days"),
    )


def event_type_mix(bronze: DataFrame) -> DataFrame:
    """Rows and distinct users per folder and raw, byte-exact event type."""
    return bronze.groupBy(folder_date("day_folder").alias("event_date"), "event_type").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users")
    )


def user_day_activity(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Bronze amount totals beside topic event counts, per user and day.

    Both sides are aggregated to one row per (day, user) on the same keys
    before a full outer join, so the join's inputs are small and unskewed.
    """
    spend = (
        bronze.where(F.col("user_id").isNotNull())
        .groupBy(folder_date("day_folder").alias("event_date"), "user_id")
        .agg(money_sum("amount").alias("total_amount"))
    )
    seen = (
        valid_events(records)
        .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"), "user_id")
        .agg(F.count("*").alias("stream_events"))
    )
    return spend.join(seen, ["event_date", "user_id"], "full").select(
        "event_date",
        "user_id",
        "total_amount",
        F.coalesce(F.col("stream_events"), F.lit(0)).cast("bigint").alias("stream_events"),
    )


def stream_bronze_reconcile(bronze: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC event day: bronze rows and users beside valid topic events and users.

    Both flows are keyed by when the event happened (``event_ts`` in bronze,
    the payload time on the topic), so a day missing from one flow, or far
    smaller there, shows up directly.  Rows without an event time are left out.
    """
    lake = (
        bronze.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count("*").alias("bronze_rows"), F.count_distinct("user_id").alias("bronze_users"))
    )
    stream = (
        valid_events(records)
        .where(F.col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("topic_events"), F.count_distinct("user_id").alias("topic_users"))
    )
    return lake.join(stream, "event_date", "full").select(
        "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("bronze_rows", "bronze_users", "topic_events", "topic_users")],
    )


# Reference SQL (DuckDB) for the reports above, over tables registered as views.
DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(day_folder AS DATE) AS event_date,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS purchasers
FROM bronze_events GROUP BY day_folder
"""

TOP_SPENDERS_DAILY_SQL = f"""
SELECT event_date, CAST(rank AS INTEGER) AS rank, user_id, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY total_amount DESC, user_id ASC) AS rank
  FROM (
    SELECT CAST(day_folder AS DATE) AS event_date, user_id, {money_sum_sql("amount")} AS total_amount
    FROM bronze_events WHERE user_id IS NOT NULL GROUP BY day_folder, user_id
  ) WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)
) WHERE rank <= 10
"""

USER_FIRST_LAST_SEEN_SQL = """
SELECT user_id, count(*) AS events, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(DISTINCT day_folder) AS active_days
FROM bronze_events WHERE user_id IS NOT NULL GROUP BY user_id
"""

EVENT_TYPE_MIX_SQL = """
SELECT CAST(day_folder AS DATE) AS event_date, event_type, count(*) AS rows,
       count(DISTINCT user_id) AS users
FROM bronze_events GROUP BY day_folder, event_type
"""

USER_DAY_ACTIVITY_SQL = f"""
WITH spend AS (
  SELECT CAST(day_folder AS DATE) AS event_date, user_id, {money_sum_sql("amount")} AS total_amount
  FROM bronze_events WHERE user_id IS NOT NULL GROUP BY day_folder, user_id
), seen AS (
  SELECT {utc_date_sql("event_time")} AS event_date, user_id, count(*) AS stream_events
  FROM ({DECODED_TOPIC_SQL})
  WHERE NOT is_corrupt AND user_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(s.event_date, e.event_date) AS event_date, coalesce(s.user_id, e.user_id) AS user_id,
       s.total_amount, coalesce(e.stream_events, 0) AS stream_events
FROM spend s FULL OUTER JOIN seen e ON s.event_date = e.event_date AND s.user_id = e.user_id
"""

STREAM_BRONZE_RECONCILE_SQL = f"""
WITH lake AS (
  SELECT {utc_date_sql("event_ts")} AS event_date, count(*) AS bronze_rows, count(DISTINCT user_id) AS bronze_users
  FROM bronze_events WHERE event_ts IS NOT NULL GROUP BY 1
), stream AS (
  SELECT {utc_date_sql("event_time")} AS event_date, count(*) AS topic_events, count(DISTINCT user_id) AS topic_users
  FROM ({DECODED_TOPIC_SQL}) WHERE NOT is_corrupt AND event_time IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.event_date, s.event_date) AS event_date,
       coalesce(l.bronze_rows, 0) AS bronze_rows, coalesce(l.bronze_users, 0) AS bronze_users,
       coalesce(s.topic_events, 0) AS topic_events, coalesce(s.topic_users, 0) AS topic_users
FROM lake l FULL OUTER JOIN stream s ON l.event_date = s.event_date
"""
