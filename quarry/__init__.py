"""quarry: batch and streaming analytics jobs on Spark DataFrames.

The package turns raw log lines, fixed-width sensor records, prose notes, link
graphs, friend lists, staff tables and film ratings into reports.  Every job is a
plain function from DataFrames to DataFrames, so Catalyst plans the whole chain.

Layout:
  functions/  column expressions shared by the jobs (field splitting, dates, vectors)
  sources/    table readers, stream readers, text loaders and text sinks
  operators/  the reusable transformations, one module per domain
  plans/      multi-step runs that combine several operators (whole reports)
  streaming/  Structured Streaming versions of the incremental jobs
  jobs/       entry points of the form job(spark, tables_dir) that read the named
              tables from a folder and run one operator end to end
"""

__version__ = "0.1.0"
