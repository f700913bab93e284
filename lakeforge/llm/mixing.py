"""Mix sources to target weights by repeating documents.

Targets come from capped water-filling: every source gets its weight's share
of the budget, none more than a maximum number of repetitions of itself, and
what a capped source can't take is shared among the rest by weight.  A source
is then taken whole as often as its target allows, and once more in part:
documents in a seeded order until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import materialize

MAX_EPOCHS = 2.0
#: Each source's documents are dealt to so many bins, so that no task orders a whole source.
_BINS = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to sources (source, source_size, weight): shares of ``budget_share`` of all sizes.

    In order of how soon a source meets its cap, a source is capped if the
    share per weight that the later ones would get exceeds its own cap per
    weight.  This is where clamping and resharing end.  Sources of size 0 get 0.
    """
    cap = F.col("source_size") * max_epochs
    order = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(F.desc(cap / F.col("weight")), F.desc("source")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(order), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= cap)
    common = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return (levels.withColumn("common", common)
            .withColumn("target", F.when(F.col("capped"), cap).otherwise(F.col("common") * F.col("weight")))
            .drop("level", "capped", "common"))


def mix_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How to take each source: ``whole`` times all, and once more up to the cut (``cut_draw``, ``cut_id``).

    The document at the cut gives only ``cut_taken`` words.
    """
    draws = sizes.where("size > 0").withColumn("draw", _draw(seed)).withColumn("bin", F.col("draw") % _BINS)
    rest = F.round("target").cast("long") - F.col("whole") * F.col("source_size")
    plan = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)).withColumn("rest", rest)
    bins = draws.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    before = F.coalesce(F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut_bins = (bins.withColumn("before", before).alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
                .where("rest > before AND rest <= before + bin_size").select("b.source", "bin", (F.col("rest") - F.col("before")).alias("left")))
    inside = (draws.alias("d").join(cut_bins.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.bin") == F.col("c.bin")))
              .select("d.source", "d.bin", "draw", "doc_id", "size", "left"))
    done = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    cuts = (inside.withColumn("done", done).where("done >= left AND done - size < left")
            .select("source", F.struct("bin", "draw", "doc_id").alias("cut"), (F.col("left") - F.col("done") + F.col("size")).alias("cut_taken")))
    return (plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
            .select("p.source", "source_size", "target", "whole", "cut", "cut_taken"))


def mix_sources(docs: DataFrame, weights: list[float], budget_share: float = 1.5, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, in words.

    ``weights`` go to the sources in order of code points, null last, and
    repeat.  A source's ``taken`` add up to its rounded target, and no document
    gives more than ``max_epochs`` times its size, rounded up to whole epochs.
    Reruns agree.  Documents without words take part with size 0.  Rows that are
    equal in source and doc_id are taken alike; if a source's cut falls on one,
    its total is off by what the others give.  Columns of
    ``docs`` other than doc_id, text and source are kept unless they bear one
    of the new names.
    """
    own = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*own)
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    plan = materialize(mix_plan(sizes, water_fill(totals, budget_share, max_epochs), seed), "mix")
    return _taken(docs.withColumn("size", word_count("text")), plan, seed).select(*docs.columns, *own)


def _taken(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    draw = _draw(seed)
    place = F.struct((draw % _BINS).alias("bin"), draw.alias("draw"), F.col("doc_id"))
    part = F.when(place < F.col("cut"), F.col("size")).when(place == F.col("cut"), F.col("cut_taken")).otherwise(0)
    joined = docs.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")), "left")
    return joined.withColumn("taken", F.when(F.col("size") > 0, F.col("whole") * F.col("size") + F.coalesce(part, F.lit(0))).otherwise(0).cast("long"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document as many times as the mix takes it, to the nearest whole copy."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).drop("copy")
