"""Purchases credited to the traffic source that brought their user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.money import money_sum, money_sum_sql
from eventide.functions.properties import text_property
from eventide.functions.time import folder_date, utc_hour


def with_last_click(bronze: DataFrame) -> DataFrame:
    """Every purchase with ``click``, its user's latest click at or before it (NULL if there is none).

    ``click`` holds event_ts, event_id and source; clicks at the same time are decided by the greatest
    event_id, then the greatest source.  Rows are sorted per user and hour.  The click that an hour starts
    with comes from a summary of one row per user and hour, so a very active user is spread over tasks.
    """
    click = F.struct("event_ts", "event_id", text_property("props", "ref").alias("source"))
    rows = (
        bronze.where(F.col("event_type").isin("click", "purchase") & F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .withColumn("hour", utc_hour("event_ts"))
        .withColumn("is_purchase", F.col("event_type") == "purchase")
        .select(
            "user_id", "hour", "event_ts", "is_purchase", "day_folder", "amount", F.when(~F.col("is_purchase"), click).alias("click")
        )
    )
    so_far = Window.partitionBy("user_id", "hour").orderBy("event_ts", "is_purchase").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("click").alias("click"))
    before = hours.select("user_id", "hour", F.max("click").over(earlier).alias("before"))
    purchases = rows.withColumn("click", F.max("click").over(so_far)).where("is_purchase").join(before, ["user_id", "hour"])
    return purchases.select("user_id", "day_folder", "amount", F.coalesce("click", "before").alias("click"))


def purchase_attribution(bronze: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per folder day and source of the last click before each purchase.

    Purchases without such a click, user or time have no source but count too.
    """
    purchase = F.col("event_type") == "purchase"
    lost = bronze.where(purchase & (F.col("user_id").isNull() | F.col("event_ts").isNull()))
    credited = with_last_click(bronze).select("user_id", "day_folder", "amount", F.col("click.source").alias("source"))
    every = credited.union(lost.select("user_id", "day_folder", "amount", F.lit(None).cast("string")))
    # Each user's purchases of a day are folded first, so buyers are then plain rows to count.
    by_user = every.groupBy("day_folder", "source", "user_id").agg(
        F.count("*").alias("purchases"), money_sum(F.when(~F.isnan("amount"), F.col("amount"))).alias("revenue")
    )
    return by_user.groupBy(folder_date("day_folder").alias("event_date"), "source").agg(
        F.sum("purchases").alias("purchases"),
        F.count("user_id").alias("buyers"),
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


# Reference SQL (DuckDB).
PURCHASE_ATTRIBUTION_SQL = f"""
WITH clicks AS (
  SELECT user_id, event_ts, event_id,
         CASE WHEN json_type(props, '$.ref') = 'VARCHAR' THEN json_extract_string(props, '$.ref') END AS source
  FROM bronze_events WHERE event_type = 'click'
), purchases AS (
  SELECT *, row_number() OVER () AS n FROM bronze_events WHERE event_type = 'purchase'
), credited AS (
  SELECT p.n, any_value(p.day_folder) AS day_folder, any_value(p.user_id) AS user_id, any_value(p.amount) AS amount,
         arg_max_null(c.source, (c.event_ts, c.event_id, coalesce('1' || c.source, '0'))) AS source
  FROM purchases p LEFT JOIN clicks c ON c.user_id = p.user_id AND c.event_ts <= p.event_ts GROUP BY p.n
)
SELECT CAST(day_folder AS DATE) AS event_date, source, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce({money_sum_sql("revenue")}, 0) AS revenue
FROM (SELECT *, CASE WHEN NOT isnan(amount) THEN amount END AS revenue FROM credited) GROUP BY 1, 2
"""
