"""Ingest telemetry polls continuously, keeping one copy of each record (Structured Streaming).

Polls arrive as files of poll rows (``tel_polls`` schema) in a landing folder.
Each micro-batch decodes its polls, routes error polls to an error table and appends
the earliest poll's copy of each record in the batch, without reading the store.
Copies in different batches are settled when the store is read, so polls may arrive in
any order, and :func:`compact_store` drops them from time to time. Writes go to
``batch=<id>`` folders with overwrite, so a replayed batch is idempotent. There is no
watermark: late records, older than their poll's window or than earlier polls, are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from wxspark import schemas
from wxspark.operators.telemetry import RECORD_KEY, hourly_figures, json_records, telemetry_errors


def _paths(store_dir: str) -> tuple[str, str]:
    root = store_dir.rstrip("/")
    return f"{root}/records", f"{root}/errors"


def _ingest_batch(spark: SparkSession, store_dir: str):
    records_path, errors_path = _paths(store_dir)

    def ingest(polls: DataFrame, batch_id: int) -> None:
        polls = polls.persist()  # read once for both tables
        telemetry_errors(polls).write.mode("overwrite").parquet(f"{errors_path}/batch={batch_id}")
        first = F.min_by(F.struct("value", "poll_id", "polled_at"), F.struct("polled_at", "poll_id"))
        recs = (
            json_records(polls).filter(F.col("time").isNotNull())
            .groupBy(*RECORD_KEY).agg(first.alias("f"))
            .select(*RECORD_KEY, F.col("f.value").alias("value"), F.col("f.poll_id").alias("first_poll_id"),
                    F.col("f.polled_at").alias("first_polled_at"))
        )
        recs.write.mode("overwrite").parquet(f"{records_path}/batch={batch_id}")
        polls.unpersist()

    return ingest


_RECORD_SCHEMA = (
    "station_id string, time timestamp_ntz, sensor string, value double, "
    "first_poll_id bigint, first_polled_at timestamp_ntz"
)


def _read_store(spark: SparkSession, records_path: str) -> DataFrame:
    """The record store with its declared schema (``batch`` is a folder key)."""
    return spark.read.schema(_RECORD_SCHEMA + ", batch int").parquet(records_path)


def initialise_store(spark: SparkSession, store_dir: str) -> None:
    """Create an empty record store (idempotent), so every batch can read what came before."""
    records_path, _ = _paths(store_dir)
    spark.createDataFrame([], _RECORD_SCHEMA).write.mode("overwrite").parquet(f"{records_path}/batch=-1")


def compact_store(spark: SparkSession, store_dir: str, compacted_dir: str) -> None:
    """Copy the store to a new one that holds each record once; run it while the stream is stopped."""
    first = F.min_by(F.struct("value", "first_poll_id", "first_polled_at"), F.struct("first_polled_at", "first_poll_id"))
    records = _read_store(spark, _paths(store_dir)[0]).groupBy(*RECORD_KEY).agg(first.alias("f")).select(*RECORD_KEY, "f.*")
    records.write.parquet(f"{_paths(compacted_dir)[0]}/batch=-1")
    stored_errors(spark, store_dir).write.parquet(f"{_paths(compacted_dir)[1]}/batch=-1")


def start_telemetry_stream(
    spark: SparkSession,
    landing: str,
    store_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting poll files from ``landing`` into ``store_dir`` (records and errors).

    ``checkpoint_dir`` records which files each batch consumed, so a restart
    continues without loss or duplicates. Call :func:`initialise_store` first.
    """
    polls = (
        spark.readStream.schema(schemas.TEL_POLLS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = polls.writeStream.foreachBatch(_ingest_batch(spark, store_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per record over everything ingested; the earliest poll (polled_at, poll_id) wins."""
    records_path, _ = _paths(store_dir)
    first = F.min_by(F.struct("value", "first_poll_id"), F.struct("first_polled_at", "first_poll_id"))
    return (
        _read_store(spark, records_path)
        .groupBy(*RECORD_KEY).agg(first.alias("f"))
        .select(*RECORD_KEY, F.col("f.value").alias("value"), F.col("f.first_poll_id").alias("first_poll_id"))
    )


def stored_hours(spark: SparkSession, store_dir: str) -> DataFrame:
    """Hourly figures of every sensor over everything ingested; a late record changes its own hour, however old."""
    return hourly_figures(stored_records(spark, store_dir))


def stored_errors(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every error poll routed by the stream."""
    _, errors_path = _paths(store_dir)
    return spark.read.parquet(errors_path).drop("batch")
