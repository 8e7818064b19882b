"""eventide: a PySpark library for a daily user-event lake and its JSON event topic.

Two flows share one package:

* the batch flow reads raw ("bronze") event folders, checks them, and rolls them
  up into per-user daily totals ("silver"), for one scheduled day, a range of
  days, or exactly the days the scheduler missed;
* the stream flow encodes events as JSON, publishes them to a topic, consumes
  and decodes them again, quarantines undecodable payloads and lands the rest in
  a date-partitioned table, resuming from checkpoints after a restart.

Everything is expressed with DataFrame and Structured Streaming operators so
that Catalyst plans it and the cluster scales it; the functions take a session
and paths as arguments and keep no global state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
