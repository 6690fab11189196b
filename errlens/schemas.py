"""Schemas of the stored tables and the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("mtime", T.TimestampNTZType(), True),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
    T.StructField("file_id", T.StringType(), True),
])

LEDGER = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("file_id", T.StringType(), False),
    T.StructField("last_offset", T.LongType(), False),
    T.StructField("last_check", T.TimestampNTZType(), False),
])

OCCURRENCES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("ts", T.TimestampNTZType(), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("message", T.StringType(), True),
    T.StructField("file", T.StringType(), True),
    T.StructField("line", T.IntegerType(), True),
    T.StructField("code", T.StringType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("ip_address", T.StringType(), True),
    T.StructField("user_agent_hash", T.StringType(), True),
    T.StructField("context", T.StringType(), True),
    T.StructField("analyzed", T.BooleanType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("fingerprint", T.StringType(), True),
])

ERROR_TYPES = T.StructType([
    T.StructField("fingerprint", T.StringType(), False),
    T.StructField("stack", T.StringType(), True),
    T.StructField("file", T.StringType(), True),
    T.StructField("line", T.IntegerType(), True),
    T.StructField("severity", T.StringType(), True),
    T.StructField("first_seen", T.TimestampNTZType(), True),
    T.StructField("last_seen", T.TimestampNTZType(), True),
    T.StructField("occurrence_count", T.LongType(), False),
    T.StructField("ignored", T.BooleanType(), False),
    T.StructField("ignored_at", T.TimestampNTZType(), True),
    T.StructField("ignored_by", T.LongType(), True),
    T.StructField("note", T.StringType(), True),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("value", T.StringType(), False),
])

REQUESTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("request_data", T.StringType(), True),
    T.StructField("stack", T.StringType(), True),
    T.StructField("ip_address", T.StringType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("user_agent", T.StringType(), True),
])

APP_USERS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])

OCCURRENCE_COLUMNS = [f.name for f in OCCURRENCES.fields]
ERROR_TYPE_COLUMNS = [f.name for f in ERROR_TYPES.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

TABLES = {
    "raw_files": RAW_FILES,
    "ledger": LEDGER,
    "occurrences": OCCURRENCES,
    "error_types": ERROR_TYPES,
    "log_lines": LOG_LINES,
    "requests": REQUESTS,
    "app_users": APP_USERS,
}
