"""The operators applied to the stored tables, with production parameters. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wxspark.llm import decontaminate, filter_audit, fit_packing, license_scan, near_dedup, packing, quality_rules, sharding, suffix_dedup, token_store, url_filter, window_dedup
from wxspark.llm.tokens import tokenizer_json
from wxspark.session import prepare, scratch_path, stage

URL_RULES = [
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` as stored."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics, the fixed base test, and the verdict of rules learned from ``labels``."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = stage(quality_rules.add_statistics(documents).drop("text"), "statistics")
    labelled = counted.join(read(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id")
    rules = quality_rules.learn_rules(labelled, bad=F.col("quality") == 0)
    failed = quality_rules.fails_base()
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.accepts()).alias("kept"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence; its source and language are the directories above it."""
    documents = read(spark, tables_dir, "documents")
    files = documents.select("doc_id", F.concat_ws("/", "source", "lang", "doc_id").alias("path"), "text")
    return license_scan.scan_licenses(files)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under ``URL_RULES``."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, "url", URL_RULES).drop("url")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, and its ids' checksum."""
    documents = read(spark, tables_dir, "documents")
    pieces = packing.pack(documents, tokenizer_json("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's record in a new token store, found by its key: place, size and checksum of its ids."""
    documents = read(spark, tables_dir, "documents")
    folder = scratch_path(spark, "token-store")
    token_store.write_token_store(documents, folder, tokenizer_json("word_bpe_49k.json"), end_id=2)
    found = token_store.read_token_store(documents, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot in a shuffle into eight shards that differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    documents = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    placed = sharding.shuffle_into_shards(documents, ["doc_id"], shards=8)
    return placed.withColumn("grown_shard", F.lit(None).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after the removal of 13-word windows that a smaller document holds."""
    kept = window_dedup.remove_repeats(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of 50 words or more that each document shares with a smaller one."""
    return suffix_dedup.repeated_passages(read(spark, tables_dir, "documents"))


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of ``benchmark`` that each document holds, with place and similarity."""
    return decontaminate.contaminated_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near-duplicates, named by its smallest id."""
    return near_dedup.near_duplicates(read(spark, tables_dir, "documents"))


def fitted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as possible: where each piece lies, and its ids' checksum."""
    pieces = fit_packing.pack_whole(read(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), end_id=2)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, with the good and toxic documents lost.

    A: under 50 words. B: under 65 % different words. C: over 5 % capitals. D: holds a
    symbol of ``#$%&*|``. E: a copy of a document with a smaller id.
    """
    measured = filter_audit.measure(read(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    labels = read(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    filters = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_different") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("is_copy"),
    }
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_audit.audit(measured.join(labels, "id", "left"), F.col("row.source"), filters, losses)
