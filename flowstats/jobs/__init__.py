"""Ready-made jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

The folder holds ``state_log``, ``worklist``, ``periods``,
``category_samples`` and ``trend_points``; the jobs apply the standard run
settings of :mod:`flowstats.jobs.settings`.

* :mod:`flowstats.jobs.log_views` - filters, fences and gates over the log
* :mod:`flowstats.jobs.samples` - ANOVA and least squares over generic test tables
* :mod:`flowstats.jobs.analyses` - the user ANOVA and trend analyses
* :mod:`flowstats.jobs.workflows` - paths, bottlenecks and backlog of the workflows
* :mod:`flowstats.jobs.outputs` - jobs that write results, exports and the curated log
* :mod:`flowstats.jobs.streams` - the streaming jobs
* :mod:`flowstats.jobs.reference_sql` - independent DuckDB queries stating what the jobs return
"""
