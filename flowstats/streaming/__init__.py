"""Structured Streaming over log files arriving in a folder.

* :mod:`flowstats.streaming.ingest` - curated ingest, restartable, de-duplicating re-deliveries
* :mod:`flowstats.streaming.rollups` - running per-step and per-user aggregates
* :mod:`flowstats.streaming.sweeps` - user ANOVA and trend results kept current as rows arrive

Every query keeps its progress in a checkpoint folder and writes whole
partitions, so a restart or a retried micro-batch leaves the same tables.
"""
