"""Keyed tables kept in parts, so that a batch writes only the keys it holds.

Each batch adds a part.  When there are too many, the small ones are merged,
so a key is rewritten a few times in all, however large the table grows.  A log
names the parts that count; it changes only after their files are complete, so
a batch that failed midway is simply written again.  Folders of merged parts
are used again for later ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.changes import read_if_exists

#: Parts that a table may have before small ones are merged.
MOST_PARTS = 16
_LOG = "version BIGINT, batch_id BIGINT, parts ARRAY<STRUCT<name: INT, row_count: BIGINT>>"

Merge = Callable[[DataFrame], DataFrame]


def _latest(spark: SparkSession, root: str) -> Row:
    """The newest entry of the log.  Entries take turns in two folders, so one is always whole."""
    logs = [read_if_exists(spark, f"{root}/log/{turn}", _LOG) for turn in range(2)]
    entries = [row for log in logs if log is not None for row in log.collect()]
    return max(entries, key=lambda row: row["version"], default=Row(version=-1, batch_id=None, parts=[]))


def _paths(root: str, parts: list[Row]) -> list[str]:
    return [f"{root}/parts/{p['name']}" for p in parts]


def _replace(spark: SparkSession, root: str, rows: DataFrame, before: Row, batch_id: int, merged: list[Row]) -> Row:
    """Write ``rows`` as a part in place of the ``merged`` ones, and log it.  Without a row, no part is logged."""
    used = {p["name"] for p in before["parts"]}
    name = next(i for i in range(len(used) + 1) if i not in used)
    rows.write.mode("overwrite").parquet(f"{root}/parts/{name}")
    size = spark.read.schema(rows.schema).parquet(f"{root}/parts/{name}").count()
    if not size:
        return before
    parts = [p for p in before["parts"] if p not in merged] + [Row(name=name, row_count=size)]
    log = Row(version=before["version"] + 1, batch_id=batch_id, parts=parts)
    spark.createDataFrame([log], _LOG).coalesce(1).write.mode("overwrite").parquet(f"{root}/log/{log['version'] % 2}")
    return log


def _small(parts: list[Row]) -> list[Row]:
    """The two smallest parts, and each next one that is at most twice as large as all before it."""
    ordered = sorted(parts, key=lambda p: p["row_count"])
    total = 0
    for i, part in enumerate(ordered):
        if i >= 2 and part["row_count"] > 2 * total:
            return ordered[:i]
        total += part["row_count"]
    return ordered


def last_batch(spark: SparkSession, root: str) -> int | None:
    """Id of the batch that was added last."""
    return _latest(spark, root)["batch_id"]


def add_part(spark: SparkSession, root: str, rows: DataFrame, batch_id: int, merge: Merge) -> None:
    """Add a batch, one row for each of its keys.

    Rows carry ``version``, which grows from part to part.  ``merge`` makes one
    row a key of the rows of several parts, ``version`` included.
    """
    log = _latest(spark, root)
    log = _replace(spark, root, rows.withColumn("version", F.lit(log["version"] + 1).cast("long")), log, batch_id, [])
    if len(log["parts"]) > MOST_PARTS:
        small = _small(log["parts"])
        _replace(spark, root, merge(spark.read.parquet(*_paths(root, small))), log, batch_id, small)


def read_parts(spark: SparkSession, root: str, schema: str, merge: Merge) -> DataFrame:
    """The table, one row a key; ``schema`` is that of its rows without ``version``."""
    parts = _latest(spark, root)["parts"]
    full = f"{schema}, version BIGINT"
    rows = spark.read.schema(full).parquet(*_paths(root, parts)) if parts else spark.createDataFrame([], full)
    return merge(rows).drop("version")
