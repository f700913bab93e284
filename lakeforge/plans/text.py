"""Word counts over a text column (batch or stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import TOKENIZERS
from lakeforge.sources.tables import table


def word_count(df: DataFrame, col: str = "text", mode: str = "word") -> DataFrame:
    """Count tokens of every row's whole text; NULL text adds nothing.

    ``mode``: whitespace (case and punctuation kept), word (lower-cased
    Unicode word runs), prefix (leading a-z run of space-split tokens) or
    sentence (full stops, then spaces; trimmed, lower-cased, must hold a-z).
    Counting is a partially aggregated ``groupBy``, so frequent words are
    combined on the map side before the shuffle.
    """
    tokens = TOKENIZERS[mode](F.col(col))
    words = df.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents").select("text")


def word_count_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words split on whitespace runs, case and punctuation kept."""
    return word_count(_docs(spark, tables_dir), "text", "whitespace")


def word_count_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased Unicode words, most frequent first."""
    return word_count(_docs(spark, tables_dir), "text", "word").orderBy(F.col("count").desc())


def word_count_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading a-z runs of lower-cased space-separated tokens."""
    return word_count(_docs(spark, tables_dir), "text", "prefix")


def word_count_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of full-stop sentences split on spaces, trimmed and lower-cased."""
    return word_count(_docs(spark, tables_dir), "text", "sentence")
