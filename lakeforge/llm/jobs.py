"""The operators applied to a folder of tables, as jobs of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import decontamination, mixing, near_duplicates, repeated_passages, token_files
from lakeforge.llm.license_scan import scan_licenses
from lakeforge.llm.personal_data import find_personal_data
from lakeforge.llm.quality_classifier import classify_quality
from lakeforge.llm.quality_rules import judge_quality
from lakeforge.llm.secret_scan import find_secrets
from lakeforge.llm.url_filter import filter_urls
from lakeforge.session import work_dir
from lakeforge.sources.tables import table

#: Weights of the sources in order of name; they repeat.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
#: Host and start of path: verdict.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of the fixed kinds, a hash of their spans, and all spans as text."""
    fixed = F.filter("spans", lambda x: x["kind"].isin(kinds))
    names = F.transform("spans", lambda x: x["kind"])
    counts = [F.size(F.filter(names, F.lit(k).__eq__)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return _digest(find_personal_data(table(spark, tables_dir, "documents")), ["email", "ip", "card", "phone"])


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality verdict on every document."""
    return judge_quality(table(spark, tables_dir, "documents"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents"))


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document mentions."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return _digest(find_secrets(table(spark, tables_dir, "documents")), ["assign", "access", "hex"])


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files; per document, its place in them and a checksum of its ids."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents hold."""
    return decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return classify_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(table(spark, tables_dir, "pages"), URL_RULES)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and a hash of the others."""
    return repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
