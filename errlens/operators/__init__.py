"""DataFrame-to-DataFrame jobs: extraction, import, log lines, browsing,
statistics, triage, retention, redaction and ranking helpers."""
