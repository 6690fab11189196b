"""errlens: error-log analytics as Spark DataFrame and Structured Streaming jobs.

The library imports error files and log lines, groups identical stack traces
into error types by SHA-256 fingerprint, answers list, search and paging
questions, reports activity over time and per source file, applies retention,
redacts hosts, paths and personal data, and exports rows.

Every job is a plain function from DataFrames (or a tables folder) to a
DataFrame, so jobs chain with ``DataFrame.transform`` and Catalyst sees one
plan per query.
"""

__version__ = "0.1.0"
