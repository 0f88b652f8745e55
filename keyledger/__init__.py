"""keyledger: keyed event-stream and changelog-table analytics on Spark DataFrames.

Records are rows of a landed message log: an envelope (``msg_partition``,
``msg_offset``, ``record_ts``, ``msg_key``) plus a typed payload.  The library
offers stream and table views over such logs (latest-value tables, changelogs),
ordered and running aggregates, as-of, lookup, table and interval joins,
tumbling, hopping and sliding event-time windows with late-data rules, JSON
ingestion with dead-lettering, and read queries over maintained results,
together with a retail order pipeline.  Every job is a ``DataFrame ->
DataFrame`` plan that Catalyst optimises; nothing is collected to the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
