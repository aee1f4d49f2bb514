"""JSON answers of any shape as a table with a typed column for each field they ever held.

A JSON array holds a record per element that is an object. A JSON object holds a record
per index of its longest array: arrays give their element there, other values repeat.
Without arrays it is one record. Other and invalid bodies hold none.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

OBJECT, LIST = "map<string,variant>", "array<variant>"
#: The column type for the kinds of value that a field holds; any other mix is text.
TYPES = {("boolean",): "boolean", ("bigint",): "bigint", ("double",): "double", ("bigint", "double"): "double"}
#: Setting under which the last value of a repeated name counts; otherwise such a body is invalid.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def _as(kind: str, value: Column) -> Column:
    return F.try_variant_get(value, "$", kind)


def _bodies(answers: DataFrame, body: str, *keep: str) -> DataFrame:
    """Each body as ``listed``, the objects of an array, or as ``single``, one object."""
    spark = answers.sparkSession
    before = spark.conf.get(REPEATED_NAMES)
    spark.conf.set(REPEATED_NAMES, "true")  # read when the expression is resolved
    try:
        parsed = answers.select(*keep, F.try_parse_json(F.col(body)).alias("parsed"))
    finally:
        spark.conf.set(REPEATED_NAMES, before)
    return parsed.select(*keep, F.transform(_as(LIST, F.col("parsed")), lambda e: _as(OBJECT, e)).alias("listed"), _as(OBJECT, F.col("parsed")).alias("single"))


def _kind(value: Column) -> Column:
    """boolean, bigint (no point or exponent, within 64 bits), double or string; null for JSON's null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "VOID", None).when(schema == "BOOLEAN", "boolean").when(schema == "BIGINT", "bigint")
        .when(schema.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "double").when(schema.isNotNull(), "string")
    )


def field_types(answers: DataFrame, body: str = "body") -> dict[str, str]:
    """The type of every field in all bodies, by name; a field without values is text.

    The driver holds one entry per name, as it does for the columns of any table.
    """
    objects = _bodies(answers, body).select(
        F.col("single").isNotNull().alias("is_single"), F.explode(F.coalesce("listed", F.array("single"))).alias("fields")
    )
    values = objects.select("is_single", F.explode("fields").alias("field", "value"))
    single = F.when(F.col("is_single"), _as(LIST, F.col("value")))
    values = values.select("field", F.explode_outer(F.coalesce(single, F.array("value"))).alias("value"))
    kinds = values.groupBy("field").agg(F.sort_array(F.collect_set(_kind(F.col("value")))).alias("kinds"))
    return {row.field: TYPES.get(tuple(row.kinds), "string") for row in kinds.collect()}


def column_names(fields: Iterable[str], taken: Iterable[str]) -> dict[str, str]:
    """A column for each field: its own name, with a number where that differs from another only in case, or is empty."""
    used, names = {name.lower() for name in taken}, {}
    for field in fields:
        name, number = field or "field", 1
        while name.lower() in used:
            number += 1
            name = f"{field or 'field'}_{number}"
        used.add(name.lower())
        names[field] = name
    return names


def open_records(answers: DataFrame, types: dict[str, str], keep: list[str], body: str = "body") -> DataFrame:
    """A row per record: the columns ``keep`` of its answer, ``pos`` from 0, and a column for each field of ``types``.

    Values that aren't strings stand in a text column as JSON. A value that doesn't fit its
    column is null, which only happens if ``types`` doesn't come from these answers. The
    exact field name is in the column's metadata under ``field``.
    """
    types = dict(sorted(types.items()))
    value = lambda fields, name: F.get(F.map_values(F.map_filter(fields, lambda k, _: k == F.lit(name))), F.lit(0))
    cells = {f"c{i}": name for i, name in enumerate(types)}
    length = F.coalesce(F.array_max(F.transform(F.map_values("single"), lambda v: F.array_size(_as(LIST, v)))), F.lit(1))
    columns = [
        F.coalesce(_as(LIST, value(F.col("single"), name)), F.array_repeat(value(F.col("single"), name), F.col("length").cast("int"))).alias(cell)
        for cell, name in cells.items()
    ]
    rows = F.arrays_zip(F.sequence(F.lit(0), F.col("length") - 1).alias("pos"), *columns)
    from_single = F.when(F.col("single").isNotNull() & (F.col("length") > 0), rows)
    from_list = F.filter(
        F.transform("listed", lambda fields, i: F.when(fields.isNotNull(), F.struct(i.cast("int").alias("pos"), *(value(fields, name).alias(cell) for cell, name in cells.items())))),
        lambda row: row.isNotNull(),
    )
    records = _bodies(answers, body, *keep).withColumn("length", length).select(*keep, F.explode(F.coalesce(from_list, from_single)).alias("record"))
    names = column_names(types, [*keep, "pos"])
    return records.select(
        *keep, F.col("record.pos").alias("pos"),
        *(_as(types[name], F.col(f"record.{cell}")).alias(names[name], metadata={"field": name}) for cell, name in cells.items()),
    )


def write_open_records(answers: DataFrame, path: str, keep: list[str], body: str = "body", types: dict[str, str] | None = None) -> None:
    """Write :func:`open_records` as Parquet; ``types`` are found in all answers unless given."""
    found = field_types(answers, body) if types is None else types
    open_records(answers, found, keep, body).write.parquet(path)


def field_values(spark: SparkSession, path: str, keep: list[str]) -> DataFrame:
    """The stored records with a row per value: its ``field``, the column's ``type``, and the value in the column of that type."""
    table = spark.read.parquet(path)
    kinds = ["boolean", "bigint", "double", "string"]
    values = [
        F.struct(
            F.lit(column.metadata["field"]).alias("field"), F.lit(column.dataType.simpleString()).alias("type"),
            *((F.col("`" + column.name.replace("`", "``") + "`") if column.dataType.simpleString() == kind else F.lit(None).cast(kind)).alias(f"as_{kind}") for kind in kinds),
        )
        for column in table.schema if "field" in column.metadata
    ]
    shape = "array<struct<field:string,type:string,as_boolean:boolean,as_bigint:bigint,as_double:double,as_string:string>>"
    rows = table.select(*keep, "pos", F.explode(F.array(*values).cast(shape)).alias("v")).select(*keep, "pos", "v.*")
    return rows.where(F.coalesce(*(F.col(f"as_{kind}").cast("string") for kind in kinds)).isNotNull())
