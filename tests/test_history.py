"""Month-end history against SQL that looks at every invoice at every month end, and its laws."""

from __future__ import annotations

import os

import pytest

from tallyworks.plans import history, ledger
from tallyworks.plans.history_sql import HISTORY_SQL

from .compare import assert_same_rows, duckdb_rows
from .conftest import ledger as ledger_dir


@pytest.mark.parametrize("ledger_name", [d for d in ("sf0.001", "odd") if os.path.isdir(ledger_dir(d))])
@pytest.mark.parametrize("name", sorted(HISTORY_SQL))
def test_history_matches_every_month_end(spark, name, ledger_name):
    found = getattr(history, name)(spark, ledger_dir(ledger_name))
    columns, expected = duckdb_rows(ledger_dir(ledger_name), HISTORY_SQL[name])
    assert found.columns == columns and expected
    assert_same_rows([tuple(row) for row in found.collect()], expected, columns)


def test_last_month_end_equals_the_aging_summary(spark):
    rows = history.month_end_ar_history(spark, ledger_dir("sf0.001")).collect()
    last = max(r.month_end for r in rows)
    summary = ledger.ar_aging_summary(spark, ledger_dir("sf0.001"), last).collect()
    assert sorted((r.aging_bucket, r.invoice_count, r.outstanding_ar) for r in rows if r.month_end == last) == sorted(
        (r.aging_bucket, r.invoice_count, r.outstanding_amount) for r in summary)
