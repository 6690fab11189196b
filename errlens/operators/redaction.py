"""Redaction jobs over DataFrames: text, request data, addresses, sessions,
user agents, paths and call arguments.

All but one are column expressions. Request data is JSON of any shape, and a
walk that keeps the structure while masking values by their nearest key has no
built-in form, so it runs as an Arrow-batched pandas UDF; the values it
reaches get the same rule table as the Spark-side text redaction.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from errlens.functions import redact as rd
from errlens.functions.text import col_of


def redact_text(df: DataFrame, cols: list[str], site: rd.Site, mask: bool = True,
                sharing: bool = False) -> DataFrame:
    """Redact the given text columns; with masking off only sharing mode applies it."""
    if not (mask or sharing):
        return df
    return df.withColumns({c: rd.redact_text(c, site) for c in cols})


def json_masker(site: rd.Site):
    """A function masking one JSON document, built only from plain values and
    the standard library so that it pickles by value to any executor.

    Strings whose nearest key is sensitive get the prefix mask, other strings
    the text redaction; keys, numbers, booleans and nulls stay. Nested objects
    do not inherit sensitivity; list elements take the list's key. Numbers keep
    their text. Null stays null; anything but an object or a list becomes '[]',
    and so do invalid JSON, NaN and Infinity, and more than 512 nested levels.
    Half of a surrogate pair stays escaped.
    """
    literal = rd.literal_rules(site)
    patterns = [(rd.EMAIL_RUN if r == "[EMAIL]" else p, r) for p, r in rd.pattern_rules(site)]
    words = tuple(rd.SENSITIVE_KEY_WORDS)
    cache = {}  # compiled patterns, filled once per Python worker

    def mask_json(text):
        import json
        import re

        compiled = cache.get("rules")
        if compiled is None:
            compiled = cache.setdefault("rules", [(re.compile(p, re.ASCII), r) for p, r in patterns])

        def redact(s):
            for search, repl in literal:
                s = s.replace(search, repl)
            for rx, repl in compiled:
                # A run of addresses has one at sign for each.
                s = rx.sub(lambda m, r=repl: r * m[0].count("@") if r == "[EMAIL]" else r, s)
            return s

        def mask(s):
            n = len(s)
            keep = 0 if n <= 3 else min(3, (3 * n) // 10)
            return s[:keep] + "*" * (n - keep)

        def sensitive(key):
            return key is not None and any(w in key.lower() for w in words)

        class Number(str):
            """A number as it was written."""

        def refuse(name):
            raise ValueError(name)

        def quoted(s):
            surrogate = any("\ud800" <= c <= "\udfff" for c in s)
            return json.dumps(s, ensure_ascii=surrogate)

        def walk(value, key, depth):
            """The masked value as JSON text."""
            if depth > 512:
                raise ValueError("nested too deeply")
            if isinstance(value, dict):
                return "{" + ",".join(quoted(k) + ":" + walk(v, k, depth + 1) for k, v in value.items()) + "}"
            if isinstance(value, list):
                return "[" + ",".join(walk(v, key, depth + 1) for v in value) + "]"
            if isinstance(value, Number):
                return str(value)
            if isinstance(value, str):
                return quoted(mask(value) if sensitive(key) else redact(value))
            return json.dumps(value)

        if text is None:
            return None
        try:
            obj = json.loads(text, parse_float=Number, parse_int=Number, parse_constant=refuse)
            return walk(obj, None, 0) if isinstance(obj, (dict, list)) else "[]"
        except (ValueError, RecursionError):
            return "[]"

    return mask_json


def mask_request_data_col(c, site: rd.Site):
    mask_json = json_masker(site)

    @pandas_udf("string")
    def _mask(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_json(t) if isinstance(t, str) else None for t in texts], dtype=object)

    return _mask(col_of(c))


def mask_request_data(df: DataFrame, col: str, site: rd.Site, mask: bool = True) -> DataFrame:
    if not mask:
        return df
    return df.withColumn(col, mask_request_data_col(col, site))


def mask_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: rd.mask_prefix(c) for c in cols})


def mask_ips(df: DataFrame, col: str = "ip_address", mask: bool = True) -> DataFrame:
    return df.withColumn(col, rd.mask_ip(col)) if mask else df


def mask_sessions(df: DataFrame, col: str = "session_id", mask: bool = True) -> DataFrame:
    return df.withColumn(col, rd.mask_session(col)) if mask else df


def hash_user_agents(df: DataFrame, col: str = "user_agent", out: str = "user_agent_hash") -> DataFrame:
    """Replace the raw user agent by its SHA-256; the raw column is dropped."""
    return df.withColumn(out, rd.hash_user_agent(col)).drop(col)


def shorten_paths(df: DataFrame, col: str = "file") -> DataFrame:
    return df.withColumn(col, rd.shorten_path(col))


def scrub_call_args(df: DataFrame, col: str = "stack") -> DataFrame:
    return df.withColumn(col, rd.scrub_call_args(col))


def sanitize_records(df: DataFrame, site: rd.Site, mask: bool = True) -> DataFrame:
    """Before storage: mask request data, redact the stack, mask IP and session,
    hash the user agent; each applies to the columns present."""
    out = df
    if "request_data" in df.columns:
        out = mask_request_data(out, "request_data", site, mask)
    if "stack" in df.columns:
        out = redact_text(out, ["stack"], site, mask)
    if "ip_address" in df.columns:
        out = mask_ips(out, "ip_address", mask)
    if "session_id" in df.columns:
        out = mask_sessions(out, "session_id", mask)
    if "user_agent" in df.columns:
        out = hash_user_agents(out)
    return out


def shareable_occurrences(occ: DataFrame, types: DataFrame, requests: DataFrame, site: rd.Site) -> DataFrame:
    """The occurrences that have a request record, with stack and request, fit for people outside the team.

    Redaction applies whatever the masking setting is. Stacks are redacted once per
    error type, before they meet the occurrences.
    """
    stacks = scrub_call_args(types.select("fingerprint", "stack", F.col("ignored").alias("error_ignored")))
    stacks = redact_text(stacks, ["stack"], site, sharing=True)
    request = sanitize_records(requests.drop("stack").dropDuplicates(["id"]), site)
    chosen = occ.select("id", "ts", "severity", "message", "file", "line", "code", "fingerprint").join(request, "id")
    shared = shorten_paths(redact_text(chosen, ["message"], site, sharing=True)).join(stacks, "fingerprint", "left")
    return shared.select("id", "ts", "severity", "message", "file", "line", "code", "stack", "request_data", "ip_address",
                         "session_id", "user_agent_hash", F.coalesce("error_ignored", F.lit(False)).alias("error_ignored"))


def readable_addresses(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows in which one of the text columns still holds an e-mail address."""
    return df.filter(reduce(Column.__or__, [F.coalesce(F.col(c).rlike(rd.EMAIL), F.lit(False)) for c in cols]))
