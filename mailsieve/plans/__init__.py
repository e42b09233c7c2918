"""Job entry points: functions that take a SparkSession and an input directory and return a result.

Jobs that also write tables accept ``out_dir``. Rerunning with the same ``out_dir`` resumes or
supersedes the previous run. If omitted, output goes to a new directory under ``spark.checkpoint.dir``.

Streaming jobs process all available input and then stop. With ``follow``, they poll for new files
every second until stopped. ``files_per_trigger`` limits the files per micro-batch. Instead of the
envelopes table, they can read a ``source``: any directory of line-delimited envelopes, such as an
outbox, or ``socket://host:port``.

Most modules have a companion ``*_sql`` module with equivalent DuckDB reference queries for the tests.
"""
