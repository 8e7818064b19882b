"""DataFrame-to-DataFrame operators; each returns a lazy plan for Catalyst to optimise."""

from eventide.operators.activity import (
    amount_quantiles,
    stream_bronze_reconcile,
    approx_daily_users,
    daily_active_users,
    event_type_mix,
    top_spenders_daily,
    user_day_activity,
    user_first_last_seen,
)
from eventide.operators.consumers import (
    commit_rewinds,
    consumer_lag,
    consumer_throughput,
    latest_commits,
    restart_positions,
    resume_backlog,
)
from eventide.operators.common import decoded, valid_events
from eventide.operators.envelope import encode_events, to_envelope
from eventide.operators.quality import bronze_duplicates, bronze_quality_daily, late_arrivals
from eventide.operators.sessions import sessionize
from eventide.operators.topic_stats import (
    corrupt_rate_daily,
    corrupt_records,
    daily_event_counts,
    decoded_records,
    late_messages,
    partition_offsets,
    redelivered_payloads,
    topic_hourly_volume,
)
from eventide.operators.attribution import purchase_attribution
from eventide.operators.delays import consume_delay
from eventide.operators.drift import silver_drift
from eventide.operators.related import related_pages
from eventide.operators.retention import cohort_retention

__all__ = [
    "amount_quantiles",
    "approx_daily_users",
    "bronze_duplicates",
    "bronze_quality_daily",
    "cohort_retention",
    "commit_rewinds",
    "consume_delay",
    "consumer_lag",
    "consumer_throughput",
    "corrupt_rate_daily",
    "corrupt_records",
    "daily_active_users",
    "daily_event_counts",
    "decoded",
    "decoded_records",
    "encode_events",
    "event_type_mix",
    "late_arrivals",
    "late_messages",
    "latest_commits",
    "partition_offsets",
    "purchase_attribution",
    "redelivered_payloads",
    "restart_positions",
    "related_pages",
    "resume_backlog",
    "sessionize",
    "silver_drift",
    "stream_bronze_reconcile",
    "to_envelope",
    "top_spenders_daily",
    "topic_hourly_volume",
    "user_day_activity",
    "user_first_last_seen",
    "valid_events",
]
