"""Runnable jobs: ``job(spark, tables_dir)`` reads the named Parquet tables from
``tables_dir``, runs one operator end to end and returns its result DataFrame.
Jobs that write tables or keep state put them under a fresh run folder in the
shared checkpoint folder (see ``quarry.session.work_dir``); pass ``run_dir`` to
choose the folder, for instance to resume a stopped run.
"""
