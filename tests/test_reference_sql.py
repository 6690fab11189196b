"""Each query with reference SQL returns the same rows as DuckDB running it."""

import importlib

import pytest

from errlens.plans import sql as refsql

from .compare import diff, duck_rows, spark_rows
from .conftest import tables

VIEWS = ["occurrences", "error_types", "raw_files", "ledger", "log_lines", "requests", "app_users"]

# Where each query's runner lives.
MODULES = ["errlens.plans.reports", "errlens.plans.browse", "errlens.plans.maintenance",
           "errlens.plans.extraction", "errlens.plans.importer", "errlens.plans.loglines", "errlens.plans.redaction",
           "errlens.plans.streams", "errlens.plans.health"]


def runner(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", refsql.names())
def test_matches_reference_sql(spark, name, folder):
    d = tables(folder)
    df = runner(name)(spark, d)
    cols, got = spark_rows(df)
    want = duck_rows(d, refsql.reference_sql(name), cols, VIEWS)
    assert got == want, diff(got, want)
