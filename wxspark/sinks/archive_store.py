"""The observation archive in versions that share their files.

The first arrival of a key wins, so a row once archived stays. Each version is thus the one
before it plus a segment of new rows, and a small list names the segments of every version.
Rows lie in buckets by key: a delivery finds what is new without moving or rewriting history.

A delivery takes effect when its version's list is written. Segments left by a failed attempt
are in no list and never read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from wxspark.operators.ordering import sort_partitions, with_position
from wxspark.schemas import OBS_ARCHIVE, OBS_KEY, OBS_NAMES
from wxspark.session import prepare

#: ``shown``: read as part of the version. ``carried``: part of the versions after it. They differ only in version 0.
LISTS = "version int, segment string, lines long, buckets int, shown boolean, carried boolean"
ARRIVAL = ["drop_file", "line_no"]


def _with_key(rows: DataFrame) -> DataFrame:
    """Add the exact key as one text, in which null and empty differ."""
    return rows.withColumn("row_key", F.to_json(F.struct(*OBS_KEY)))


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LISTS).parquet(f"{root}/versions")


def _declared(spark: SparkSession, root: str, buckets: int) -> str:
    """The name under which this session knows the bucketed rows of all segments."""
    name = "observation_archive_" + hashlib.sha256(root.encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in OBS_ARCHIVE)
        place = f"{root}/rows".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}, row_key string, segment string) USING parquet "
            f"PARTITIONED BY (segment) CLUSTERED BY (row_key) SORTED BY (row_key) INTO {buckets} BUCKETS LOCATION '{place}'"
        )
    return name


def _rows(spark: SparkSession, root: str, buckets: int) -> DataFrame:
    """The rows of all segments, those that other sessions added included."""
    name = _declared(spark, root, buckets)
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _add_segment(spark: SparkSession, root: str, rows: DataFrame, buckets: int) -> str:
    segment = uuid.uuid4().hex
    placed = _with_key(rows).repartition(buckets, "row_key").withColumn("segment", F.lit(segment))
    placed.select("arch_line", *OBS_NAMES, "row_key", "segment").write.insertInto(_declared(spark, root, buckets))
    return segment


def _commit(spark: SparkSession, root: str, version: int, entries: list[Row]) -> None:
    """Write the version's list; fails if another run has written that version."""
    lists = spark.createDataFrame([(version, *entry) for entry in entries], LISTS)
    lists.drop("version").coalesce(1).write.mode("errorifexists").parquet(f"{root}/versions/version={version}")


def create_archive(spark: SparkSession, archive: DataFrame, root: str, buckets: int | None = None) -> None:
    """Store ``archive`` as version 0, as it is.

    If it repeats keys, or ``arch_line`` doesn't count from 1, later versions build on a
    second copy with the first row of each key. ``buckets`` follows from its size by default.
    """
    prepare(spark)
    root = root.rstrip("/")
    buckets = buckets or sort_partitions(archive)
    given = _add_segment(spark, root, archive, buckets)
    rows = spark.table(_declared(spark, root, buckets)).where(F.col("segment") == given)
    keys = rows.groupBy("row_key").agg(F.count("*").alias("n"), F.min("arch_line").alias("low"), F.max("arch_line").alias("high"))
    found = keys.agg(F.count("*").alias("keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.min("low").alias("low"), F.max("high").alias("high")).first()
    if found.lines == found.keys and (found.lines == 0 or (found.low, found.high) == (1, found.lines)):
        return _commit(spark, root, 0, [(given, found.lines, buckets, True, True)])
    first = rows.groupBy("row_key").agg(F.min_by(F.struct("arch_line", *OBS_NAMES), "arch_line").alias("r")).select("r.*")
    numbered = with_position(first.withColumnRenamed("arch_line", "given_line"), ["given_line"], "arch_line")
    settled = _add_segment(spark, root, numbered, buckets)
    _commit(spark, root, 0, [(given, found.lines, buckets, True, False), (settled, found.keys, buckets, False, True)])


def add_delivery(spark: SparkSession, drops: DataFrame, root: str) -> int:
    """Add the rows of ``drops`` whose key is new as the next version; return its number.

    Of a key's copies the first by ``drop_file`` and ``line_no`` counts. New rows continue
    the numbers of ``arch_line`` in that order. Only the delivery is shuffled.
    """
    prepare(spark)
    root = root.rstrip("/")
    lists = _lists(spark, root)
    last = lists.agg(F.max("version")).first()[0]
    carried = lists.where((F.col("version") == last) & F.col("carried")).collect()
    buckets = carried[0].buckets
    rows = _rows(spark, root, buckets)
    fresh = new_rows(drops, rows.where(F.col("segment").isin([x.segment for x in carried])), buckets)
    numbered = with_position(fresh, ARRIVAL, "position", sort_partitions(drops))
    before = sum(x.lines for x in carried)
    segment = _add_segment(spark, root, numbered.withColumn("arch_line", F.col("position") + before), buckets)
    lines = spark.table(_declared(spark, root, buckets)).where(F.col("segment") == segment).count()
    _commit(spark, root, last + 1, [(x.segment, x.lines, buckets, True, True) for x in carried] + [(segment, lines, buckets, True, True)])
    return last + 1


def new_rows(drops: DataFrame, history: DataFrame, buckets: int) -> DataFrame:
    """The first copy of each key of ``drops`` that the bucketed ``history`` lacks; the history stays where it is."""
    first = F.min_by(F.struct(*ARRIVAL, *OBS_NAMES), F.struct(*ARRIVAL))
    copies = _with_key(drops.select(*ARRIVAL, *OBS_NAMES)).repartition(buckets, "row_key")
    return copies.groupBy("row_key").agg(first.alias("r")).join(history.select("row_key"), "row_key", "left_anti").select("r.*")


def read_archive_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """One version of the archive, by default the latest."""
    root = root.rstrip("/")
    lists = _lists(spark, root)
    if version is None:
        version = lists.agg(F.max("version")).first()[0]
    shown = lists.where((F.col("version") == version) & F.col("shown")).collect()
    if not shown:
        raise ValueError(f"the archive has no version {version}")
    return _rows(spark, root, shown[0].buckets).where(F.col("segment").isin([x.segment for x in shown])).select("arch_line", *OBS_NAMES)
