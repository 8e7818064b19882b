"""Silver days that no longer match their bronze folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.money import money_sum, money_sum_sql
from eventide.functions.time import folder_date, utc_date, utc_date_sql
from eventide.schemas import ROLLUP_DAG_ID

TOLERANCE = 0.005


def last_rollups(dag_runs: DataFrame, dag_id: str = ROLLUP_DAG_ID) -> DataFrame:
    """Per covered day, when its last successful run started (``rolled_up``)."""
    done = dag_runs.where((F.col("dag_id") == dag_id) & (F.col("state") == "success"))
    return done.groupBy(utc_date("logical_date").alias("event_date")).agg(F.max("start_ts").alias("rolled_up"))


def _amounts(total: Column) -> Column:
    """The sum of the totals that are numbers; 0 if there are none."""
    return F.coalesce(money_sum(F.when(~F.isnan(total), total)), F.lit(0.0))


def silver_drift(bronze: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Per day, the totals that its last rollup saw beside those of all rows its folder holds now.

    What silver holds follows from the run log: rows landed after the run's start are missing there.  Both
    totals of a user come from one pass over the rows.  Totals differ beyond ``TOLERANCE``; NULL equals
    only NULL, and NaN only NaN.
    """
    runs = last_rollups(dag_runs)  # one row for each calendar day at most
    rows = bronze.select(folder_date("day_folder").alias("event_date"), "user_id", "amount", "ingested_at")
    seen = F.coalesce(F.col("ingested_at") <= F.col("rolled_up"), F.lit(False))
    users = (
        rows.join(F.broadcast(runs), "event_date", "left")
        .groupBy("event_date", "user_id")
        .agg(
            money_sum("amount").alias("fresh"),
            money_sum(F.when(seen, F.col("amount"))).alias("silver"),
            F.max(seen).alias("in_silver"),
        )
    )
    close = F.coalesce(F.abs(F.col("fresh") - F.col("silver")) <= TOLERANCE, F.lit(False))
    same = F.col("in_silver") & (F.col("fresh").eqNullSafe(F.col("silver")) | close)
    return (
        users.groupBy("event_date")
        .agg(
            F.count_if("in_silver").alias("silver_users"),
            F.count("*").alias("fresh_users"),
            _amounts(F.col("silver")).alias("silver_amount"),
            _amounts(F.col("fresh")).alias("fresh_amount"),
            F.count_if(~same).alias("changed_users"),
        )
        .withColumn("stale", F.col("changed_users") > 0)
    )


# Reference SQL (DuckDB), over bronze rows and those added later.
SILVER_DRIFT_SQL = f"""
WITH runs AS (
  SELECT {utc_date_sql("logical_date")} AS event_date, max(start_ts) AS rolled_up
  FROM dag_runs WHERE dag_id = '{ROLLUP_DAG_ID}' AND state = 'success' GROUP BY 1
), users AS (
  SELECT event_date, user_id, coalesce(bool_or(seen), false) AS in_silver, {money_sum_sql("amount")} AS fresh,
         {money_sum_sql("old")} AS silver
  FROM (
    SELECT CAST(day_folder AS DATE) AS event_date, user_id, amount, ingested_at <= rolled_up AS seen,
           CASE WHEN ingested_at <= rolled_up THEN amount END AS old
    FROM (SELECT * FROM bronze_events UNION ALL SELECT * FROM bronze_appends)
    LEFT JOIN runs ON runs.event_date = CAST(day_folder AS DATE)
  ) GROUP BY 1, 2
), compared AS (
  SELECT *, CASE WHEN isnan(fresh) THEN NULL ELSE fresh END AS f, CASE WHEN isnan(silver) THEN NULL ELSE silver END AS s,
         in_silver AND (fresh IS NOT DISTINCT FROM silver
                        OR coalesce(NOT isnan(fresh) AND NOT isnan(silver) AND abs(fresh - silver) <= {TOLERANCE}, false)) AS same
  FROM users
)
SELECT event_date, count(*) FILTER (WHERE in_silver) AS silver_users, count(*) AS fresh_users,
       coalesce({money_sum_sql("s")}, 0) AS silver_amount, coalesce({money_sum_sql("f")}, 0) AS fresh_amount,
       count(*) FILTER (WHERE NOT same) AS changed_users, count(*) FILTER (WHERE NOT same) > 0 AS stale
FROM compared GROUP BY event_date
"""
