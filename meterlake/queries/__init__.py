"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

They apply the operators and jobs to the directory's tables (see ``sources.tables``) and to the
date ranges in ``periods``. A query that runs a job writes to a new directory under
``spark.checkpoint.dir`` and reads its result back from there, so it never modifies an existing
lake.
"""
