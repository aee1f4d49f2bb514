"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept; ``tables_dir`` holds the side inputs ``labels`` and ``benchmark``. All stages
but the last return the columns of ``docs``.

Rows are judged one by one, also where ``doc_id`` is null or several rows share it. Of
rows with equal id and text the near-duplicate stage keeps one, like of all copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wxspark.llm import decontaminate, near_dedup, packing, quality_rules, suffix_dedup
from wxspark.llm.queries import read
from wxspark.llm.tokens import tokenizer_json
from wxspark.session import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base test and the rules learned from the labelled ones."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    counted = stage(quality_rules.add_statistics(rows).drop("text"), "statistics")
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(counted.drop("row").join(labels, "doc_id"), bad=F.col("quality") == 0)
    return counted.where(~quality_rules.fails_base() & rules.accepts()).select("row.*")


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with its ``text`` and a ``doc_id`` that only rows of equal id and text share.

    A null id, or one that several rows have (``shared``), is replaced by a larger one made from id and text.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    ids = stage(ids.select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("shared")), "shared-ids")
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = rows.join(ids, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
    return marked.select("row", F.when(F.col("shared"), made).otherwise(F.col("doc_id")).alias("doc_id"), "text", "shared")


def keep_one_of_each_kind(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near-duplicates: that with the smallest id of its own, if any has one."""
    rows = with_own_ids(docs)
    others = near_dedup.near_duplicates(rows).where("doc_id != class_id").select("doc_id")
    kept = rows.join(others, "doc_id", "left_anti")
    repeated = kept.where("shared").dropDuplicates(["doc_id"])
    return kept.where("shared is null").unionByName(repeated).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that a document with a smaller id holds; those without an id of their own come last."""
    rows = with_own_ids(docs)
    cut = suffix_dedup.cut_passages(rows, suffix_dedup.repeated_passages(rows))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return cut.select(row.alias("row")).select("row.*").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_own_ids(docs)
    found = decontaminate.contaminated_documents(rows, read(spark, tables_dir, "benchmark"))
    return rows.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents' tokens as pieces of training sequences."""
    return packing.pack(docs, tokenizer_json("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_kind),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages."""
    docs = read(spark, tables_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
