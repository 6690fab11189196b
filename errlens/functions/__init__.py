"""Column expressions built from Spark SQL functions: text, times, log times
and redaction rules."""
