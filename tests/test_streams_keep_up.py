"""Streams that meet replaced files, invoices later than their cash, and small batches."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from tallyworks.plans import ledger
from tallyworks.sources.ledger import read_table
from tallyworks.streaming import jobs
from tallyworks.streaming.tables import KeyedTable

from .conftest import ledger as ledger_path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _put(df, path: str) -> None:
    """Write ``df`` as the single file ``path``, in place of any older one."""
    folder = tempfile.mkdtemp(prefix="tallyworks-part-")
    df.coalesce(1).write.parquet(f"{folder}/t")
    os.replace(glob.glob(f"{folder}/t/part-*.parquet")[0], path)


def test_replaced_payments_and_late_invoices_equal_the_batch_result(spark, out_dir):
    source, folder = ledger_path("sf0.001"), tempfile.mkdtemp(prefix="tallyworks-ledger-")
    for name in ("customers", "adjustments"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    payments, invoices = read_table(spark, source, "payments"), read_table(spark, source, "invoices")
    _put(payments.where("crc32(payment_id) % 3 > 0"), f"{folder}/payments.parquet")
    _put(invoices.where("crc32(invoice_id) % 5 > 0"), f"{folder}/invoices.parquet")
    same_as_batch = lambda got: _rows(got) == _rows(ledger.curated_reconciliation(spark, folder).select(*got.columns))
    assert same_as_batch(jobs.payment_stream_reconciliation(spark, folder, out=out_dir))

    state = jobs._paths(spark, folder, "stream_payments", out_dir)
    batches = os.listdir(f"{state}/_checkpoint_applied/commits")
    _put(invoices, f"{folder}/invoices.parquet")
    assert same_as_batch(jobs.payment_stream_reconciliation(spark, folder, out=out_dir))
    assert jobs._paths(spark, folder, "stream_payments", out_dir) == state
    assert os.listdir(f"{state}/_checkpoint_applied/commits") == batches  # no payment was read again
    assert _rows(jobs.stream_unapplied_payments(spark, folder, out=out_dir)) == _rows(ledger.unapplied_payments(spark, folder))

    _put(payments, f"{folder}/payments.parquet")
    assert same_as_batch(jobs.payment_stream_reconciliation(spark, folder, out=out_dir))


def test_a_small_batch_leaves_other_parts_alone(spark, out_dir):
    table = KeyedTable(spark, f"{out_dir}/t", ["id"], parts=8)
    assert table.read() is None
    table.replace("a", spark.range(100).selectExpr("id", "'old' as x"))
    before = table.current_parts()
    one = spark.createDataFrame([(7, "new")], "id long, x string")
    table.replace("b", one)
    table.replace("b", spark.createDataFrame([(8, "replayed")], "id long, x string"))
    after = table.current_parts()
    assert len(before) == len(after) == 8 and sum(before[part] != after[part] for part in before) == 1
    assert sorted(map(tuple, table.read().collect())) == [(i, "new" if i == 7 else "old") for i in range(100)]
    table.replace("c", one.limit(0), gone=spark.range(50))
    assert table.read().count() == 50
