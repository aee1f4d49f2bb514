"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxspark import schemas
from wxspark.session import prepare


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``) with its declared schema.

    The schema is declared rather than inferred, so a file that drifts from it
    fails at read time instead of silently changing types downstream.
    """
    prepare(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
