"""Weekly retention of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import folder_date


def cohort_retention(bronze: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many come back in each later week.

    Weeks start on Monday and go by the folder of a row.  Each user's weeks are gathered into one small
    set, map-side first, so the rows of a busy user are folded before the only shuffle of events.
    """
    day = folder_date("day_folder")
    week = F.date_sub(day, F.weekday(day))
    users = bronze.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count("*").alias("active_users"))
    cohorts = counts.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("active_users").alias("cohort_users"))
    return counts.join(cohorts, "cohort_week").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


# Reference SQL (DuckDB).
COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(day_folder AS DATE)) AS DATE) AS week
  FROM bronze_events WHERE user_id IS NOT NULL
), placed AS (
  SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active
), sized AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM placed GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM placed JOIN sized USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""
