"""CSV files named by a key, one for each, written by Spark tasks and put in place together.

The table to write has one row per line: ``name``, ``header`` (array of strings) and
``cells`` (array of strings, null for an empty cell). Rows of one name must be adjacent
in one partition; ``write_named_csv`` takes care of that.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

FORMAT = "named_csv"
#: Characters that file systems refuse, and first characters that mark hidden files.
UNSAFE = re.compile(r'[%/\\:*?"<>|\x00-\x1f]|^[._]')
LINES_AT_ONCE = 10_000


def file_name(name: str) -> str:
    """``name`` as a file name; only characters that can't stand there are percent-encoded."""
    return UNSAFE.sub(lambda m: quote(m[0], safe="") if m[0] not in "._" else f"%{ord(m[0]):02X}", name or "\0") + ".csv"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


@dataclass
class Written(WriterCommitMessage):
    """The files that one task wrote."""

    names: list[str]


class NamedCsvWriter(DataSourceWriter):
    """Tasks write to a folder of this run; the commit moves the files over earlier ones of the same name."""

    def __init__(self, folder: str):
        self.folder, self.pending = folder, f"_pending-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[Row]) -> Written:
        system, root = open_folder(self.folder)
        system.create_dir(f"{root}/{self.pending}", recursive=True)
        names = []
        for name, rows in groupby(iterator, key=lambda row: row.name):
            names.append(file_name(name))
            # a repeated task writes the same file again
            with system.open_output_stream(f"{root}/{self.pending}/{names[-1]}") as file, io.TextIOWrapper(file, "utf-8", newline="") as text:
                lines = csv.writer(text, lineterminator="\n")
                for i, row in enumerate(rows):
                    if i == 0:
                        lines.writerow(row.header)
                    lines.writerow(row.cells)
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = open_folder(self.folder)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{root}/{self.pending}/{name}", f"{root}/{name}")
        self._clear()

    def abort(self, messages: list[Written | None]) -> None:
        self._clear()

    def _clear(self) -> None:
        system, root = open_folder(self.folder)
        if system.get_file_info(f"{root}/{self.pending}").type == fs.FileType.Directory:
            system.delete_dir(f"{root}/{self.pending}")


class NamedCsv(DataSource):
    """``df.write.format("named_csv").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool) -> NamedCsvWriter:
        return NamedCsvWriter(self.options["path"])


def write_named_csv(lines: DataFrame, folder: str, order: list[str]) -> None:
    """Write one file per ``name`` into ``folder``, its lines sorted by ``order``.

    Files of the same name are replaced, once all new files are written; others stay.
    The folder must be one that all executors share and pyarrow can open.
    """
    spark = lines.sparkSession
    spark.dataSource.register(NamedCsv)
    system, root = open_folder(folder)
    system.create_dir(root, recursive=True)
    rows = lines.withColumn("name", F.coalesce("name", F.lit(""))).repartition("name").sortWithinPartitions("name", *order)
    rows.select("name", "header", "cells").write.format(FORMAT).mode("append").save(folder)


def read_named_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the folder's files: ``name``, ``header`` and ``cells``; empty cells are null.

    A task reads one file after another and holds some lines at a time.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        system, root = open_folder(folder)
        for path in (path for batch in batches for path in batch["path"]):
            file = path.rsplit("/", 1)[-1]
            name = unquote(file.removesuffix(".csv")).strip("\0")
            with system.open_input_stream(f"{root}/{file}") as raw, io.TextIOWrapper(raw, "utf-8", newline="") as text:
                lines = csv.reader(text)
                header = next(lines, [])
                while some := [[cell or None for cell in line] for _, line in zip(range(LINES_AT_ONCE), lines)]:
                    yield pd.DataFrame({"name": name, "header": [header] * len(some), "cells": some})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    return files.mapInPandas(read, "name string, header array<string>, cells array<string>")
