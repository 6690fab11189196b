"""Runs over a tables folder: one function per job, each taking
``(spark, tables_dir)`` and keyword parameters.

``reports`` (statistics and file reports), ``browse`` (list, search, lookup),
``maintenance`` (triage and retention), ``exports``, ``extraction`` (error-file
steps and the import's parts), ``importer`` (whole import runs and backfill),
``loglines``, ``redaction`` and ``streams``; ``store`` says where runs read and
write tables, and ``sql`` holds reference SQL for the jobs SQL can state.
"""
