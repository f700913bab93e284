"""Change history of the processed results, and day-by-day dimension merges.

The history is an ordinary Parquet table appended once per load:
the key, the row's values after the change (or the removed row for a
delete), ``version``, ``op`` and ``changed_at``.  Any earlier state is rebuilt with
:func:`lakeforge.operators.changes.as_of`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators import changes
from lakeforge.operators.ordering import number_rows
from lakeforge.plans import racing
from lakeforge.session import work_dir
from lakeforge.sources.tables import table

KEYS = ["result_id", "race_id"]
VALUES = ["driver_id", "constructor_id", "grid", "position", "position_text", "position_order",
          "points", "laps", "milliseconds", "file_date"]
#: No version is later than this one.
LAST_VERSION = 2**31 - 1
HISTORY_COLUMNS = [*KEYS, "version", "op", *VALUES]


#: A snapshot of the table is kept for every so many versions.
SNAPSHOT_EVERY = 8


@dataclass
class ResultsHistory:
    """Where a recorded history lives and which version is which."""

    history_path: str
    snapshot_path: str
    versions: list[tuple[int, object]]  # (version, delivery date or None for the delete)

    @property
    def last_delivery_version(self) -> int:
        return self.versions[-2][0]

    def results_as_of(self, spark: SparkSession, version: int) -> DataFrame:
        """The results at a version: the nearest snapshot before it and the changes since."""
        history = spark.read.parquet(self.history_path)
        if version < 0:
            return changes.as_of(history, KEYS, version, VALUES)
        base = min(version, self.versions[-1][0]) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        snapshot = spark.read.parquet(f"{self.snapshot_path}/version={base}")
        return changes.as_of(history, KEYS, version, VALUES, (base, snapshot))


def _write(changed: DataFrame, path: str) -> None:
    """Append history rows; a version has a folder of its own, so a read takes only the versions that it needs."""
    changed.select(*HISTORY_COLUMNS, "changed_at").write.mode("append").partitionBy("version").parquet(path)


def results_changes(raw_results: DataFrame, versions: DataFrame, cutoff_position: int = 10) -> DataFrame:
    """What each delivery inserts or updates, and what a final delete removes, in one pass.

    ``versions`` numbers the deliveries (``file_date``, ``version``).  The rows
    of a key are compared with each other only, so no delivery is replayed.
    """
    rows = racing.process_fact(raw_results, "results").join(F.broadcast(versions), "file_date")
    per_key = Window.partitionBy(*KEYS).orderBy("version")
    rows = rows.withColumn("op", F.when(F.lag("version").over(per_key).isNull(), "insert").otherwise("update"))
    rows = rows.withColumn("is_last", F.lead("version").over(per_key).isNull()).withColumn("changed_at", F.col("file_date").cast("timestamp"))
    last = versions.agg((F.max("version") + 1).alias("version"), (F.date_add(F.max("file_date"), 1)).cast("timestamp").alias("changed_at"))
    removed = (rows.where(F.col("is_last") & (F.col("position") > cutoff_position)).drop("version", "changed_at", "op")
               .crossJoin(F.broadcast(last)).withColumn("op", F.lit("delete")))
    return rows.unionByName(removed).select(*HISTORY_COLUMNS, "changed_at")


def record_results_history(spark: SparkSession, raw_results: DataFrame, root: str,
                           cutoff_position: int = 10) -> ResultsHistory:
    """Write the history of all results deliveries, with snapshots.

    Version 0 is the table after the first delivery (every row an insert);
    version v follows delivery v+1; a final version deletes rows placed beyond
    ``cutoff_position``.  A version's change time is midnight UTC of its
    delivery date; the final one's is a day after the last.
    """
    dates = racing.deliveries(raw_results)
    recorded = ResultsHistory(f"{root}/history", f"{root}/snapshots", [*enumerate(dates), (len(dates), None)])
    versions = spark.createDataFrame([(d, v) for v, d in enumerate(dates)], "file_date DATE, version INT")
    _write(results_changes(raw_results, versions, cutoff_position), recorded.history_path)
    history, snapshot = spark.read.parquet(recorded.history_path), None
    for version in range(0, len(dates) + 1, SNAPSHOT_EVERY):
        path = f"{recorded.snapshot_path}/version={version}"
        changes.as_of(history, KEYS, version, VALUES, snapshot).write.parquet(path)
        snapshot = version, spark.read.parquet(path)
    return recorded


def _recorded(spark: SparkSession, tables_dir: str) -> ResultsHistory:
    return record_results_history(spark, table(spark, tables_dir, "results"),
                                  work_dir(spark, "results-history"))


def results_change_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows per results delivery plus the final delete of rows placed beyond tenth."""
    rec = _recorded(spark, tables_dir)
    return spark.read.parquet(rec.history_path).select(*HISTORY_COLUMNS)


def results_as_of_job(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """Results as they stood at ``version`` (default: after the last delivery)."""
    rec = _recorded(spark, tables_dir)
    return rec.results_as_of(spark, rec.last_delivery_version if version is None else version)


def results_at_time(history: DataFrame, as_of: str) -> DataFrame:
    """Results as they stood at a point in time: after the latest version changed at or before it."""
    upto = history.where(F.col("changed_at") <= F.lit(as_of).cast("timestamp"))
    return changes.as_of(upto, KEYS, LAST_VERSION, VALUES)


def results_at_time_job(spark: SparkSession, tables_dir: str, as_of: str = "2021-07-01 00:00:00 UTC") -> DataFrame:
    """Results as they stood at the given time."""
    return results_at_time(spark.read.parquet(_recorded(spark, tables_dir).history_path), as_of)


def results_history_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per history version with its delivery date and change counts."""
    rec = _recorded(spark, tables_dir)
    versions = spark.createDataFrame([(v, d) for v, d in rec.versions],
                                     "version INT, delivery_date DATE")
    out = changes.history_summary(spark.read.parquet(rec.history_path), versions)
    return out.select("version", "delivery_date", "inserted", "updated", "deleted")


def restore_deleted_results_job(spark: SparkSession, tables_dir: str,
                                earlier_version: int | None = None) -> DataFrame:
    """Insert-only merge of rows deleted since ``earlier_version``; recorded as a version."""
    rec = _recorded(spark, tables_dir)
    last = rec.versions[-1][0]
    current = rec.results_as_of(spark, last)
    earlier = rec.results_as_of(spark, rec.last_delivery_version if earlier_version is None else earlier_version)
    restored = changes.restore_missing(current, earlier, KEYS)
    brought_back = earlier.join(current.select(*KEYS), KEYS, "left_anti")
    _write(changes.record_changes(None, brought_back, KEYS, last + 1, op="insert").withColumn("changed_at", F.current_timestamp()), rec.history_path)
    return restored


def expire_results_history_job(spark: SparkSession, tables_dir: str,
                               cutoff: int | None = None) -> DataFrame:
    """History rows still needed to rebuild every version from ``cutoff`` on."""
    rec = _recorded(spark, tables_dir)
    c = rec.last_delivery_version if cutoff is None else cutoff
    return changes.expire_history(spark.read.parquet(rec.history_path), KEYS, c).select(
        *HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# Day-by-day dimension merge


def three_day_merge(spark: SparkSession, drivers: DataFrame, times: Sequence[str]) -> DataFrame:
    """Merge three overlapping daily driver extracts in order.

    The drivers are split by id rank into four equal quarters D1..D4
    (``floor(n / 4)`` ids each).  Day 1 holds D1 and D2 as stored; day 2
    holds D2 and D3 and day 3 holds D1 and D4, both with upper-cased names.
    A match sets dob, names and ``updated_date``; a new id is inserted with
    ``created_date``.
    """
    n = drivers.count()
    k = n // 4
    names = drivers.select(F.col("driverId").alias("driver_id"), "dob",
                           F.col("name.forename").alias("forename"),
                           F.col("name.surname").alias("surname"))
    ranked = number_rows(names, "driver_id", "__rank")
    ranked = ranked.withColumn("__q", F.floor((F.col("__rank") - 1) / F.lit(max(k, 1))) + 1)
    ranked = ranked.filter(F.col("__rank") <= 4 * k)

    def day(quarters, upper):
        rows = ranked.filter(F.col("__q").isin(quarters)).drop("__rank", "__q")
        if upper:
            rows = rows.withColumns({"forename": F.upper("forename"), "surname": F.upper("surname")})
        return rows

    days = [day([1, 2], False), day([2, 3], True), day([1, 4], True)]
    cols = ["driver_id", "dob", "forename", "surname"]
    target = None
    for rows, t in zip(days, times):
        now = F.lit(t).cast("timestamp")
        target = changes.merge(target, rows, ["driver_id"],
                               update={"dob": "dob", "forename": "forename", "surname": "surname"},
                               insert={c: c for c in cols}, now=now)
        target = target.checkpoint(eager=True)
    return target.select(*cols, "created_date", "updated_date")
