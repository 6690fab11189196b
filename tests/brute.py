"""Plain-Python versions of the jobs, written as direct loops over rows.

They follow the documented rules one row at a time, so they are slow but easy
to check by eye; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re

TRIM = " \t\n\r\x00\x0b"
MARKERS = ["-- GET Data --", "-- POST Data --", "-- Files --", "-- Cookies --"]
CAP = 102400
INT_MAX = 2**31 - 1


def qualifies(base: str) -> bool:
    return re.fullmatch(r"[0-9]+|error_[0-9].*|.*\.error|.*\.log", base, re.S) is not None


def code_of(base: str) -> str:
    return base[:-4] if base.lower().endswith(".log") else base


def stack_of(text: str) -> str:
    for m in MARKERS:
        if m in text:
            return text.split(m, 1)[0].strip(TRIM)
    return text.strip(TRIM)


def location(text: str):
    m = re.search(r"(?:#\d+\s+.*?in\s+|Error in\s+)(\S+\.php):(\d+)", text, re.I | re.A)
    if not m:
        m = re.search(r"(\S+\.php):(\d+)", text, re.A)
    if not m:
        return None, None
    n = int(m.group(2))
    return m.group(1), (n if n <= INT_MAX else None)


def parse_file(path, mtime, content):
    base = path.rsplit("/", 1)[-1]
    if not qualifies(base) or mtime is None or content is None or content in (b"", b"0"):
        return None
    text = bytes(content[:CAP]).decode("utf-8", "replace")
    code = code_of(base)
    message = next((ln.strip(TRIM) for ln in text.split("\n") if ln.strip(TRIM) not in ("", "0")), "Error " + code)
    stack = stack_of(text)
    file, line = location(text)
    return {"path": path, "code": code, "ts": mtime.replace(microsecond=0), "severity": "error",
            "message": message, "stack": stack, "file": file, "line": line,
            "fingerprint": hashlib.sha256(stack.encode("utf-8")).hexdigest()}


def identity(file_id, mtime):
    return file_id if file_id is not None else mtime.strftime("%Y-%m-%d %H:%M:%S")


def import_walk(raw_rows, ledger_rows, stored_codes, as_of, days=30, limit=1000):
    """The import loop: files newest first, each taking the first outcome that holds."""
    ledger = {r["path"]: r for r in ledger_rows}
    out = {}
    walk = []
    for r in raw_rows:
        base = r["path"].rsplit("/", 1)[-1]
        if not qualifies(base):
            continue
        if r["mtime"] is None or r["content"] is None:
            out[r["path"]] = (code_of(base), None, "error")
        else:
            walk.append(r)
    walk.sort(key=lambda r: (-r["mtime"].timestamp(), r["path"].rsplit("/", 1)[-1], r["path"]))
    imported = 0
    seen_codes = set()
    cutoff = as_of - dt.timedelta(days=days)
    for rank, r in enumerate(walk, start=1):
        base = r["path"].rsplit("/", 1)[-1]
        code = code_of(base)
        led = ledger.get(r["path"])
        if limit is not None and imported >= limit:
            outcome = "deferred"
        elif led is not None and led["file_id"] == identity(r["file_id"], r["mtime"]) \
                and led["last_offset"] >= r["length"]:
            outcome = "tracked"
        elif code in stored_codes or code in seen_codes:
            outcome = "known_code"
        elif bytes(r["content"]) in (b"", b"0"):
            outcome = "empty"
        elif days and r["mtime"] < cutoff:
            outcome = "expired"
        else:
            outcome = "imported"
            imported += 1
            seen_codes.add(code)
        out[r["path"]] = (code, rank, outcome)
    return out


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _stamp(y, mo, d, hh, mi, ss):
    try:
        month = int(mo) if str(mo).isdigit() else MONTHS.index(str(mo).lower()) + 1
        return dt.datetime(int(y), month, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None


def log_time(t: str, as_of: dt.datetime):
    hms = r"(\d{2}):(\d{2}):(\d{2})"
    forms = [
        (r"(\d{4})-(\d{2})-(\d{2}) " + hms, lambda g: (g[0], g[1], g[2], g[3], g[4], g[5])),
        (r"(\d{2})-([A-Za-z]{3})-(\d{4}) " + hms + r" \S+", lambda g: (g[2], g[1], g[0], g[3], g[4], g[5])),
        (r"(\d)-([A-Za-z]{3})-(\d{4}) " + hms + r" \S+", lambda g: (g[2], g[1], g[0], g[3], g[4], g[5])),
        (r"([A-Za-z]{3}) (\d{2}) " + hms, lambda g: (as_of.year, g[0], g[1], g[2], g[3], g[4])),
        (r"(\d{4})/(\d{2})/(\d{2}) " + hms, lambda g: (g[0], g[1], g[2], g[3], g[4], g[5])),
    ]
    for pat, order in forms:
        m = re.fullmatch(pat, t, re.A)
        if m:
            s = _stamp(*order(m.groups()))
            if s is not None:
                return s
    m = re.search(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+[A-Z]+", t, re.A)
    if m:
        g = m.groups()
        s = _stamp(g[2], g[1], g[0], g[3], g[4], g[5])
        if s is not None:
            return s
    return None


SEVERITY_WORDS = [("fatal_error", ["fatal", "critical"]), ("error", ["error", "exception", "fail"]),
                  ("warning", ["warn", "deprecated"]), ("notice", ["notice", "info"])]


def classify(message: str) -> str:
    low = message.lower()
    for label, words in SEVERITY_WORDS:
        if any(w in low for w in words):
            return label
    return "error"


def parse_line(value: str, as_of: dt.datetime):
    php = re.match(r"^\[([^\]]+)\]\s+PHP\s+(\w+)\s+(error|warning|notice):\s*(.+?)"
                   r"(?:\s+in\s+(.+?)\s+on\s+line\s+(\d+))?$", value, re.I | re.A)
    if value == "":
        return None
    if php:
        g = php.groups()
        line = int(g[5]) if g[5] is not None and int(g[5]) <= INT_MAX else None
        rec = (g[1].lower() + "_" + g[2].lower(), g[3], g[4], line, "php_error")
        t = g[0]
    else:
        app = re.match(r"^\[([^\]]+)\]\s+(.+)$", value, re.A)
        if app:
            t, msg = app.groups()
            rec = (classify(msg), msg, None, None, "app")
        else:
            lvl = re.match(r"^\[([^\]]+)\]\s*(\w+):\s*(.+)$", value, re.A)
            if not lvl:
                return None
            t = lvl.group(1)
            rec = (lvl.group(2).lower(), lvl.group(3), None, None, "generic")
    ts = log_time(t, as_of)
    return (ts or as_of, ts is not None) + rec


def mask_prefix(s: str) -> str:
    n = len(s)
    p = 0 if n <= 3 else min(3, int(0.3 * n))
    return s[:p] + "*" * (n - p)


def mask_ip(ip):
    if ip is None:
        return None
    if re.fullmatch(r"[0-9.]+", ip):
        try:
            ipaddress.IPv4Address(ip)
            return ip.rsplit(".", 1)[0] + ".***"
        except ValueError:
            return mask_prefix(ip)
    if ":" in ip and re.fullmatch(r"[0-9A-Fa-f:]+", ip):
        try:
            ipaddress.IPv6Address(ip)
        except ValueError:
            return mask_prefix(ip)
        if "::" in ip:
            left, right = ip.split("::")
            lg = left.split(":") if left else []
            rg = right.split(":") if right else []
            groups = lg + ["0"] * (8 - len(lg) - len(rg)) + rg
        else:
            groups = ip.split(":")
        return ":".join(groups[:4]) + ":***:***:***:***"
    return mask_prefix(ip)


def scrub_args(stack):
    if stack is None:
        return None
    out = []
    i = 0
    while i < len(stack):
        j = stack.find("(", i)
        if j < 0:
            out.append(stack[i:])
            break
        k = stack.find(")", j + 1)
        if k < 0:
            out.append(stack[i:])
            break
        inner = stack[j + 1:k]
        out.append(stack[i:j])
        low = inner.lower()
        if any(w in low for w in ("password", "token", "secret", "key")):
            out.append("(***)")
        elif len(inner) > 100:
            out.append("(" + inner[:50] + "...[truncated]...)")
        else:
            out.append("(" + inner + ")")
        i = k + 1
    return "".join(out)


def merge_types(types_rows, records):
    """Fold records (dicts of parse_file plus mtime) into error-type rows."""
    out = {t["fingerprint"]: dict(t) for t in types_rows}
    by_fp = {}
    for r in records:
        by_fp.setdefault(r["fingerprint"], []).append(r)
    for fp, recs in by_fp.items():
        lo = min(r["ts"] for r in recs)
        hi = max(r["ts"] for r in recs)
        if fp in out:
            t = out[fp]
            t["occurrence_count"] += len(recs)
            t["first_seen"] = lo if t["first_seen"] is None else min(t["first_seen"], lo)
            t["last_seen"] = hi if t["last_seen"] is None else max(t["last_seen"], hi)
        else:
            first = min(recs, key=lambda r: (-r["mtime"].timestamp(), r["path"].rsplit("/", 1)[-1], r["path"]))
            f = first["file"]
            if f is not None and len(f) > 500:
                f = "..." + f[-497:]
            out[fp] = {"fingerprint": fp, "stack": first["stack"], "file": f, "line": first["line"],
                       "severity": "error", "first_seen": lo, "last_seen": hi, "occurrence_count": len(recs),
                       "ignored": False, "ignored_at": None, "ignored_by": None, "note": None}
    return out




# The redaction rules of the site that the runners use, as plain patterns.
LITERAL_RULES = [
    ("learn.example.org", "[IP_ADDRESS]"), ("/srv/www/app", "[APP_ROOT]"), ("/srv/www", "[SERVER_ROOT]"),
    ("/var/www/html", "[DOC_ROOT]"), ("/var/www", "[WEB_ROOT]"), ("campus1", "[CLIENT_ID]"),
]
PATTERN_RULES = [
    (r"\b(?:10|127|172|192)\.\d{1,3}\.\d{1,3}\.\d{1,3}\b", "[IP_ADDRESS]"),
    (r"https?://[^\s'\"<>]+", "[URL]"),
    (r"/[a-zA-Z0-9/._-]*/app[a-zA-Z0-9/._-]*", "[APP_PATH]"),
    (r"[A-Z]:\\[a-zA-Z0-9\\._-]*", "[WIN_PATH]"),
    (r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", "[EMAIL]"),
    (r"mysql:host=[^;]+;", "mysql:host=[DB_HOST];"),
    (r"host=[^;]+;", "host=[DB_HOST];"),
    (r"Server at \S+ Port \d+", "Server at [HOSTNAME] Port [PORT]"),
]


def redact(text, literal, patterns):
    if text is None:
        return None
    for search, repl in literal:
        text = text.replace(search, repl)
    for pat, repl in patterns:
        text = re.sub(pat, lambda _m, r=repl: r, text, flags=re.A)
    return text
