"""Fixed schemas for the six ledger tables, and readers and writers for ledger layers.

Every table is read with a declared schema, never inferred, so a column that changes type at
the source fails loudly instead of flowing through as text. Parquet is the default format;
headed CSV is accepted for raw extracts.

Layer outputs (curated, analytics, model outputs, report tables) are written by
:class:`LayerWriter`. Each run writes into its own attempt folder and marks it committed only
after every table is complete, so a reader never sees a mix of two runs and a restarted run
replaces the outputs whole without deleting anything an earlier run wrote.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MONEY = T.DecimalType(18, 2)

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("customer_size", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("credit_rating", T.StringType()),
    T.StructField("payment_terms_days", T.IntegerType()),
])

INVOICES_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("subtotal_amount", MONEY),
    T.StructField("tax_amount", MONEY),
    T.StructField("invoice_amount", MONEY),
    T.StructField("source_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("payment_amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ADJUSTMENTS_SCHEMA = T.StructType([
    T.StructField("adjustment_id", T.StringType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("adjustment_date", T.DateType()),
    T.StructField("adjustment_type", T.StringType()),
    T.StructField("adjustment_amount", MONEY),
    T.StructField("reason", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

EXPENSES_SCHEMA = T.StructType([
    T.StructField("expense_id", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("expense_category", T.StringType()),
    T.StructField("expense_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

BUDGETS_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("budget_amount", MONEY),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "invoices": INVOICES_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "adjustments": ADJUSTMENTS_SCHEMA,
    "expenses": EXPENSES_SCHEMA,
    "budgets": BUDGETS_SCHEMA,
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def _fields(**types: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, kind) for name, kind in types.items()]


_TEXT, _DATE, _INT, _LONG, _FLAG, _DOUBLE = (T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DoubleType())
_RECONCILIATION = _fields(
    invoice_id=_TEXT, customer_id=_TEXT, invoice_date=_DATE, due_date=_DATE, subtotal_amount=MONEY, tax_amount=MONEY,
    invoice_amount=MONEY, source_seq=_LONG, payment_terms_days=_INT, due_date_repaired=_FLAG, paid_amount=MONEY, payment_count=_LONG,
    first_payment_date=_DATE, last_payment_date=_DATE, adjustment_amount=MONEY, adjustment_count=_LONG, net_amount_due=MONEY,
    outstanding_amount=MONEY, reconciliation_status=_TEXT, days_to_last_payment=_INT, paid_late=_FLAG)

#: Schemas of the tables that one stage writes and a later one reads.
STAGE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "expenses": EXPENSES_SCHEMA,
    "budgets": BUDGETS_SCHEMA,
    "invoice_duplicates": T.StructType([*INVOICES_SCHEMA, *_fields(duplicate_rank=_INT)]),
    "invoices_quarantine": T.StructType([*INVOICES_SCHEMA, *_fields(quarantine_reason=_TEXT)]),
    "invoices_trusted": T.StructType([*INVOICES_SCHEMA, *_fields(payment_terms_days=_INT, due_date_repaired=_FLAG)]),
    "payments_applied": PAYMENTS_SCHEMA,
    "payments_unapplied": PAYMENTS_SCHEMA,
    "adjustments_clean": ADJUSTMENTS_SCHEMA,
    "adjustments_orphan": ADJUSTMENTS_SCHEMA,
    "invoice_reconciliation": T.StructType(_RECONCILIATION),
    "invoice_analytics": T.StructType([*_RECONCILIATION, *_fields(
        as_of_date=_DATE, positive_outstanding_amount=MONEY, credit_balance_amount=MONEY, days_past_due=_INT, aging_bucket=_TEXT,
        is_overdue=_FLAG)]),
    "holdout_predictions": T.StructType(_fields(
        invoice_id=_TEXT, customer_id=_TEXT, invoice_date=_DATE, late_30_days=_INT, invoice_amount=MONEY,
        logistic_regression_risk_probability=_DOUBLE, random_forest_risk_probability=_DOUBLE, selected_model=_TEXT,
        selected_risk_probability=_DOUBLE)),
}


class MissingTableError(FileNotFoundError):
    """A table a job needs is not present at the given location."""


class SchemaError(TypeError):
    """A stage's table does not have the columns and types that later stages rely on."""


def _table_path(base: str, name: str, fmt: str) -> str:
    return f"{base.rstrip('/')}/{name}.{'csv' if fmt == 'csv' else 'parquet'}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one ledger table with its fixed schema; a missing table raises naming it."""
    schema = schema or RAW_SCHEMAS[name]
    path = _table_path(base, name, fmt)
    reader = spark.read.schema(schema)
    try:
        if fmt == "csv":
            # Only an empty field is missing; text such as "NA" stays text.
            df = reader.option("header", True).option("mode", "FAILFAST").csv(path)
        else:
            df = reader.parquet(path)
        # Resolve the file listing now, so a missing table fails here and names itself.
        _ = df.schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingTableError(f"ledger table '{name}' not found at {path}") from exc
        raise
    return df.select([f.name for f in schema.fields])


def read_raw_tables(spark: SparkSession, base: str, names: tuple[str, ...] = RAW_TABLES,
                    fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the raw ledger tables named in ``names`` from ``base``."""
    return {name: read_table(spark, base, name, fmt) for name in names}


# ---------------------------------------------------------------------------------------------
# Layer outputs
# ---------------------------------------------------------------------------------------------

_COMMIT_MARKER = "_COMMITTED"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, _ = _hadoop_fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class LayerWriter:
    """Writes the tables of one run into a fresh attempt folder and commits them together.

    ``root/<layer>/attempt=<id>/<table>`` holds each table; ``_COMMITTED`` is written last and
    records the commit time. :func:`read_layer` reads the newest committed attempt.
    """

    def __init__(self, spark: SparkSession, root: str, layer: str):
        self.spark = spark
        self.layer_dir = f"{root.rstrip('/')}/{layer}"
        self.attempt = f"attempt={time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
        self.path = f"{self.layer_dir}/{self.attempt}"
        self.tables: list[str] = []

    def table(self, name: str, df: DataFrame, fmt: str = "parquet") -> str:
        target = f"{self.path}/{name}"
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).csv(target)
        else:
            writer.parquet(target)
        self.tables.append(name)
        return target

    def summary(self, name: str, row: DataFrame) -> str:
        """Write a one-row summary as a JSON object with every field, nulls kept."""
        target = f"{self.path}/{name}"
        row.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(target)
        self.tables.append(name)
        return target

    def commit(self) -> str:
        marker = json.dumps({"committed_at": time.time(), "tables": self.tables})
        _write_text(self.spark, f"{self.path}/{_COMMIT_MARKER}", marker)
        return self.path


def latest_attempt(spark: SparkSession, root: str, layer: str) -> str:
    """Path of the newest committed attempt of ``layer`` under ``root``."""
    layer_dir = f"{root.rstrip('/')}/{layer}"
    fs, hpath, jvm = _hadoop_fs(spark, layer_dir)
    if not fs.exists(hpath):
        raise MissingTableError(f"layer '{layer}' not found under {root}")
    best = None
    for status in fs.listStatus(hpath):
        attempt = status.getPath().toString()
        marker = jvm.org.apache.hadoop.fs.Path(f"{attempt}/{_COMMIT_MARKER}")
        if fs.exists(marker):
            meta = json.loads(_read_text(spark, f"{attempt}/{_COMMIT_MARKER}"))
            if best is None or meta["committed_at"] > best[0]:
                best = (meta["committed_at"], attempt)
    if best is None:
        raise MissingTableError(f"layer '{layer}' under {root} has no committed run")
    return best[1]


def read_layer(spark: SparkSession, root: str, layer: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Reload tables written by :class:`LayerWriter`.

    Tables in :data:`STAGE_SCHEMAS` must hold exactly its columns and types and are returned in its
    order; others keep the types they were written with.
    """
    attempt = latest_attempt(spark, root, layer)
    out = {}
    for name in names:
        try:
            table = spark.read.parquet(f"{attempt}/{name}")
        except AnalysisException as exc:
            raise MissingTableError(f"table '{name}' missing from layer '{layer}'") from exc
        if name in STAGE_SCHEMAS:
            declared = {field.name: field.dataType for field in STAGE_SCHEMAS[name]}
            found = {field.name: field.dataType for field in table.schema}
            if found != declared:
                wrong = sorted(c for c in declared.keys() | found.keys() if declared.get(c) != found.get(c))
                raise SchemaError(f"table '{name}' of layer '{layer}' has unexpected columns or types: {', '.join(wrong)}")
            table = table.select(*declared)
        out[name] = table
    return out


def read_summary(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    attempt = latest_attempt(spark, root, layer)
    return spark.read.json(f"{attempt}/{name}")
