"""Link tool calls with their results, order and check them, and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import materialize

#: JSON Schema type: what Spark calls the type of such a JSON value.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE", "boolean": "BOOLEAN",
              "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID"}
KEY = ["conversation", "call_id"]


def call_depths(calls: DataFrame) -> DataFrame:
    """Length of the chain of calls that each call waits for: ``conversation, call_id, depth``.

    ``calls`` has one row for each call and names in ``after`` the call whose result it uses.
    Chains are followed in doubling steps. A call after an unknown one starts a chain; calls that
    wait for themselves through others have no order, and a null depth.
    """
    known = calls.select("conversation", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    steps = materialize(calls.select(*KEY, "after").join(known, ["conversation", "after"], "left").select(
        *KEY, F.when(F.col("known"), F.col("after")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth")))
    waiting, before = steps.where("up is not null").count(), None
    while waiting and waiting != before:
        above = steps.select("conversation", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = materialize(steps.join(above, ["conversation", "up"], "left").select(
            *KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")))
        before, waiting = waiting, steps.where("up is not null").count()
    return steps.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _fits(arguments: Column, fields: Column) -> Column:
    """Whether an object has all required fields, none besides the known ones, and the right types."""
    kinds = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def right(field: Column) -> Column:
        value = F.get(F.filter(F.map_entries(arguments), lambda entry: entry.key == field["name"]), F.lit(0))["value"]
        return F.when(value.isNull(), ~field.required).otherwise(
            F.rlike(F.schema_of_variant(value), F.concat(F.lit("^("), F.try_element_at(kinds, field.type), F.lit(")$"))))

    names = F.transform(fields, lambda field: field["name"])
    return F.forall(fields, right) & (F.size(F.array_except(F.map_keys(arguments), names)) == 0)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each tool call, with its result, its place in the order, and its canonical JSON.

    ``calls``: ``conversation, call_id, turn, name, arguments`` (JSON text) and ``after``, the call
    whose result it uses. ``results``: ``conversation, call_id, turn, content``. ``schemas``:
    ``name`` and ``fields``, an array of ``name, type, required``. Of repeated calls or results
    with one identifier, the earliest counts; rows without an identifier or conversation are
    ignored. ``depth`` orders the calls of a conversation topologically. ``valid`` is false for
    arguments that are no JSON object, break the schema or name an unknown tool. ``json`` has its
    keys sorted and no white space; unreadable arguments stay in it as text.
    """
    def earliest(rows: DataFrame, *columns: str) -> DataFrame:
        row = F.min(F.struct("turn", *columns)).alias("row")
        return rows.where("conversation is not null and call_id is not null").groupBy(*KEY).agg(row).select(*KEY, "row.*")

    calls = materialize(earliest(calls, "name", "arguments", "after"))
    results = earliest(results, "content").drop("turn").withColumn("answered", F.lit(True))
    linked = (calls.join(call_depths(calls), KEY).join(results, KEY, "left")
              .join(schemas.select("name", "fields").dropDuplicates(["name"]), "name", "left")
              .withColumn("parsed", F.try_parse_json("arguments"))
              .withColumn("object", F.expr("try_variant_get(parsed, '$', 'map<string, variant>')")))
    valid = F.coalesce(_fits(F.col("object"), F.col("fields")), F.lit(False))
    text = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), _quoted("arguments")), F.lit(',"id":'), _quoted("call_id"),
                    F.lit(',"name":'), _quoted("name"), F.lit(',"result":'), _quoted("content"), F.lit("}"))
    return linked.select(*KEY, "turn", "depth", "name", F.coalesce("answered", F.lit(False)).alias("answered"),
                         valid.alias("valid"), text.alias("json"))


def _quoted(column: str) -> Column:
    """A string as JSON text; null as ``null``."""
    inner = F.to_json(F.array(F.col(column).cast("string")))
    return F.substring(inner, F.lit(2), F.length(inner) - 2)
