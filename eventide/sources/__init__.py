"""Readers and writers at the edges of the jobs: bronze folders, topics, run logs."""

from eventide.sources.bronze import day_slice, read_bronze, read_day, write_day
from eventide.sources.logs import read_commits, read_dag_runs, read_table
from eventide.sources.topic import (
    TopicSpec,
    publish,
    read_topic,
    subscribe,
)

__all__ = [
    "TopicSpec",
    "day_slice",
    "publish",
    "read_bronze",
    "read_commits",
    "read_dag_runs",
    "read_day",
    "read_table",
    "read_topic",
    "subscribe",
    "write_day",
]
