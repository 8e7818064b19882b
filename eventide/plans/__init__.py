"""Jobs that tie operators to storage: daily, scheduled, ranged and backfill rollups, silver merges."""
from eventide.plans.topic_jobs import publish_events, quarantine_corrupt, read_quarantined
from eventide.plans.compaction import compact_folders
from eventide.plans.curation import curate_events, read_curated, read_refused
from eventide.plans.erasure import erase_users, read_bronze_days, write_bronze_days
from eventide.plans.folders import read_silver_folders, rollup_folders, write_day_folders
from eventide.plans.masking import mask_events, read_masked

__all__ = [
    "compact_folders",
    "curate_events",
    "mask_events",
    "publish_events",
    "quarantine_corrupt",
    "read_bronze_days",
    "read_curated",
    "read_masked",
    "read_quarantined",
    "read_refused",
    "read_silver_folders",
    "rollup_folders",
    "write_bronze_days",
    "write_day_folders",
]
