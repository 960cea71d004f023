"""Reading the state log and its companion tables, and writing results.

* :mod:`flowstats.sources.state_log` - the thirteen analysis columns, names resolved without regard to case
* :mod:`flowstats.sources.sinks` - CSV exports, appended and merged results tables
* :mod:`flowstats.sources.ingest` - batch load of raw files into a curated log with a quarantine
* :mod:`flowstats.sources.storage` - default locations below the shared checkpoint folder
"""
