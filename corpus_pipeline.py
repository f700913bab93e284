"""From raw documents to token files, in five stages.

``run`` applies the stages in turn.  Each writes its result as Parquet in the
shared checkpoint folder, and the next reads it from there, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import decontamination, jobs, mixing, token_files
from lakeforge.llm.common import materialize
from lakeforge.llm.near_duplicates import without_near_duplicates
from lakeforge.llm.quality_rules import judge_quality
from lakeforge.session import work_dir
from lakeforge.sources.tables import table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = materialize(judge_quality(docs).where("NOT kept").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = materialize(decontamination.find_passages(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS)).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns where each document lies in them."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(docs, path, jobs.tokenizer_file())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.lit(path).alias("path"))


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("benchmark decontamination", decontaminate),
          ("source mix", mix), ("token files", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
