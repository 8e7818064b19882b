"""One clean event table out of raw bronze, and a quarantine for events that can't be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import utc_date, utc_date_sql
from eventide.operators.common import cluster_for_write
from eventide.schemas import BRONZE

EVENT_TYPES = ("click", "purchase", "logout")
_BLANK = r"[\s\u0085\u00A0\u1680\u2000-\u200B\u2028\u2029\u202F\u205F\u3000]+"  # Unicode white space and U+200B
_VALUES = ("user_id", "event_type", "amount", "event_ts")

CURATED = T.StructType(
    [
        *(BRONZE[c] for c in ("event_id", *_VALUES)),
        T.StructField("event_date", T.DateType()),
        T.StructField("first_ingested", T.TimestampType()),
    ]
)


def clean_type(event_type: str | Column) -> Column:
    """An event type without white space, no-break or zero-width spaces at its ends, and with A-Z as a-z."""
    text = F.col(event_type) if isinstance(event_type, str) else event_type
    trimmed = F.regexp_replace(text, f"^{_BLANK}|{_BLANK}$", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def judged_events(bronze: DataFrame) -> DataFrame:
    """One row per event_id with its values, and the ``reason`` to quarantine it (NULL if there is none).

    Rows of an event agree when the least and the greatest of their values are the same.  Both are folded
    map-side, so repeated rows aren't shuffled.
    """
    values = F.struct("user_id", clean_type("event_type").alias("event_type"), "amount", "event_ts")
    events = bronze.groupBy("event_id").agg(
        F.min(values).alias("v"), F.max(values).alias("other"), F.min("ingested_at").alias("first_ingested")
    )
    reason = (
        F.when(~F.col("v").eqNullSafe(F.col("other")), "conflicting rows")
        .when(F.col("v.user_id").isNull(), "no user")
        .when(F.col("v.event_ts").isNull(), "no time")
        .when(~F.coalesce(F.col("v.event_type").isin(*EVENT_TYPES), F.lit(False)), "unknown type")
        .when(F.isnan("v.amount"), "amount is not a number")
    )
    return events.select("event_id", "v.*", utc_date("v.event_ts").alias("event_date"), "first_ingested", reason.alias("reason"))


def curate_events(bronze: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write each trusted event once, by the UTC day it happened, and all rows of every other one with a reason."""
    judged = judged_events(bronze).checkpoint(eager=True)  # read for both tables
    clean = judged.where("reason is null").drop("reason")
    cluster_for_write(clean, "event_date", ["event_id"]).write.partitionBy("event_date").parquet(clean_path)
    refused = judged.where("reason is not null").select("event_id", "reason")
    bronze.join(refused, "event_id").select(*BRONZE.fieldNames(), "reason").write.parquet(quarantine_path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The clean event table."""
    return spark.read.schema(CURATED).parquet(path).select(*CURATED.fieldNames())


def read_refused(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined bronze rows, each with its event's ``reason``."""
    return spark.read.schema(T.StructType([*BRONZE, T.StructField("reason", T.StringType())])).parquet(path)


# Reference SQL (DuckDB) for the clean table.
CURATE_EVENTS_SQL = f"""
SELECT event_id, any_value(user_id) AS user_id, any_value(type) AS event_type, any_value(amount) AS amount,
       any_value(event_ts) AS event_ts, {utc_date_sql("any_value(event_ts)")} AS event_date, min(ingested_at) AS first_ingested
FROM (
  SELECT *, lower(regexp_replace(event_type, '^[\\s\\x{{A0}}\\x{{200B}}]+|[\\s\\x{{A0}}\\x{{200B}}]+$', '', 'g')) AS type FROM bronze_events
)
GROUP BY event_id
HAVING count(DISTINCT (user_id, type, amount, event_ts)) = 1 AND count(user_id) > 0 AND count(event_ts) > 0
   AND any_value(type) IN ('click', 'purchase', 'logout') AND NOT coalesce(isnan(any_value(amount)), false)
"""
