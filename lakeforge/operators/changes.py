"""Row changes on Parquet tables: upserts, merges, conditional updates and an
ordinary change-history table (key + values + ``version`` + ``op``).

No storage format is involved: a merge produces a new DataFrame, and
:func:`merge_into_path` publishes it by rewriting only the partitions the
change touches.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeforge.session import work_dir


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           null_safe: bool = False) -> DataFrame:
    """Replace target rows whose key is in ``source`` and insert the rest.

    A missing target is a first load.  NULL keys never match, so such rows
    are kept on both sides, unless ``null_safe`` makes NULL a key value of
    its own.  ``source`` must hold one row per key.
    """
    if target is None:
        return source
    source = source.select(*target.columns) if set(target.columns) <= set(source.columns) else source
    if null_safe:
        s = source.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
        cond = None
        for i, k in enumerate(keys):
            c = target[k].eqNullSafe(s[f"__k{i}"])
            cond = c if cond is None else cond & c
        kept = target.join(s, cond, "left_anti")
    else:
        kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def merge(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
          update: Mapping[str, Column | str], insert: Mapping[str, Column | str],
          now: Column, created_col: str = "created_date",
          updated_col: str = "updated_date") -> DataFrame:
    """MERGE with per-column clauses.

    Matched keys take the ``update`` assignments (expressions over the
    source columns, referenced as ``s.<name>``, or plain source column names)
    and ``updated_col = now``; other target columns keep their value.
    Unmatched source rows are inserted with the ``insert`` assignments,
    ``created_col = now`` and NULL elsewhere.  Presence flags, not key NULLs,
    tell the sides apart; NULL keys never match.
    """
    def expr(v):
        return F.col(f"s.{v}") if isinstance(v, str) else v

    if target is None:
        cols = list(insert) + [created_col, updated_col]
        ins = source.alias("s").select(*[expr(v).alias(k) for k, v in insert.items()],
                                       now.alias(created_col),
                                       F.lit(None).cast("timestamp").alias(updated_col))
        return ins.select(*cols)
    tcols = target.columns
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    only_s = F.col("t.__t").isNull()
    out = []
    for c in tcols:
        tv = F.col(f"t.{c}")
        if c == updated_col:
            v = F.when(matched, now).otherwise(F.when(only_s, F.lit(None)).otherwise(tv))
        elif c == created_col:
            v = F.when(only_s, now).otherwise(tv)
        else:
            upd = expr(update[c]) if c in update else tv
            ins = expr(insert[c]) if c in insert else F.lit(None)
            v = F.when(matched, upd).when(only_s, ins).otherwise(tv)
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Conditional assignment computed from the old row values.

    Rows where the predicate is NULL are left unchanged.
    """
    cond = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(cond, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; NULL keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def evolve(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append rows with extra columns; older rows get typed NULLs."""
    return existing.unionByName(incoming, allowMissingColumns=True)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None on a first load.

    Pass the table's ``schema`` when it is partitioned: folder names carry
    no type, and partition values read without a schema are inferred (a
    64-bit id would come back as a 32-bit integer).
    """
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table this library wrote, with its declared column types and order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def publish_partitions(spark: SparkSession, df: DataFrame, target_path: str,
                       partition_by: Sequence[str] | None, first_load: bool) -> None:
    """Write ``df`` into ``target_path`` replacing only the partitions it holds.

    ``df`` may be computed from the target itself.  A dynamic partition
    overwrite removes old files only after all new ones are written; a table
    without partitions is first written to a fresh staging folder below the
    shared checkpoint root.  Rows are rebalanced on the partition columns
    before the write: adaptive execution then writes few files per partition
    folder while still splitting a very large partition over several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if first_load:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target_path)
        return
    if partition_by:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(target_path))
        return
    stage = work_dir(spark, "stage")
    df.write.mode("overwrite").parquet(stage)
    read_table(spark, stage, df.schema).write.mode("overwrite").parquet(target_path)


#: Most partition values a merge lists explicitly to prune the target scan.
MAX_PRUNED_PARTITIONS = 10_000
#: Marker in a tracked-partition set: too many partitions, merge by listing.
UNTRACKED = "__untracked__"


def touched_partitions(target: DataFrame, source: DataFrame, partition_col: str) -> DataFrame:
    """Rows of ``target`` in the partitions that ``source`` holds.

    The distinct partition values of the source (read with a bound) become
    a literal filter, which Spark prunes at the scan; beyond the bound a
    semi-join is used instead.
    """
    vals = [r[0] for r in source.select(partition_col).distinct()
            .limit(MAX_PRUNED_PARTITIONS + 1).collect()]
    if len(vals) > MAX_PRUNED_PARTITIONS:
        return target.join(source.select(partition_col).distinct(), partition_col, "left_semi")
    present = [v for v in vals if v is not None]
    cond = F.col(partition_col).isin(present) if present else F.lit(False)
    if len(present) < len(vals):
        cond = cond | F.col(partition_col).isNull()
    return target.filter(cond)


def partition_values(df: DataFrame, partition_col: str, limit: int | None = None) -> list:
    """Distinct values of a partition column (at most ``limit + 1`` when bounded)."""
    q = df.select(partition_col).distinct()
    if limit is not None:
        q = q.limit(limit + 1)
    return [r[0] for r in q.collect()]


def partition_path(root: str, col: str, value) -> str:
    """Folder of one partition, named as Spark names it."""
    name = "__HIVE_DEFAULT_PARTITION__" if value is None or value == "" else re.sub(
        r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))
    return f"{root.rstrip('/')}/{col}={name}"


def read_partitions(spark: SparkSession, root: str, col: str, values, schema) -> DataFrame:
    """Only the listed partitions of a table, read by path (no listing of the rest).

    ``values`` must all exist; an empty list gives an empty frame.
    """
    paths = [partition_path(root, col, v) for v in values]
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", root).parquet(*paths)
            .select(*[f.name for f in schema.fields]))


def read_touched(spark: SparkSession, source: DataFrame, target_path: str,
                 partition_col: str, known: set, schema) -> DataFrame:
    """Rows of a tracked table in the partitions that ``source`` holds.

    Few partitions are read by path; a source with very many is matched with a
    semi-join.  Both give the same rows.
    """
    vals = None if UNTRACKED in known else partition_values(source, partition_col, MAX_PRUNED_PARTITIONS)
    if vals is not None and len(vals) <= MAX_PRUNED_PARTITIONS:
        return read_partitions(spark, target_path, partition_col, [v for v in vals if v in known], schema)
    target = read_if_exists(spark, target_path, schema)
    if target is None:
        return spark.createDataFrame([], schema)
    return (target.join(source.select(partition_col).distinct(), partition_col, "left_semi")
            .select(*[f.name for f in schema.fields]))


def merge_into_known(spark: SparkSession, source: DataFrame, target_path: str,
                     keys: Sequence[str], partition_col: str, known: set,
                     null_safe: bool = False, count: bool = False, combine=None,
                     schema=None, touched: list | None = None) -> int | None:
    """Upsert into an integer-partitioned table whose partition values are tracked.

    ``known`` holds the partition values already in the table (updated
    here).  Only the existing touched partitions are read, by path, so a
    merge costs the partitions it rewrites and never lists the whole table.
    ``combine(affected, source)`` replaces the plain upsert (for MERGE
    clauses); it must return rows in the table's ``schema`` (default: the
    source's).  With ``count``, returns the change in the table's row count.
    ``touched`` names the source's partition values where they are known.
    """
    schema = schema or source.schema
    if touched is not None and len(touched) <= MAX_PRUNED_PARTITIONS:
        return _merge_into_known(spark, source, target_path, keys, partition_col, known, null_safe, count, combine, schema, touched)
    # The source is asked for its partitions and then merged, but computed once.
    source = source.persist()
    try:
        return _merge_into_known(spark, source, target_path, keys, partition_col, known, null_safe, count, combine, schema)
    finally:
        source.unpersist()


def _merge_into_known(spark: SparkSession, source: DataFrame, target_path: str, keys: Sequence[str], partition_col: str,
                      known: set, null_safe: bool, count: bool, combine, schema, vals: list | None = None) -> int | None:
    cols = [f.name for f in schema.fields]
    if UNTRACKED in known:
        vals = None
    elif vals is None:
        vals = partition_values(source, partition_col, MAX_PRUNED_PARTITIONS)
    if vals is None or len(vals) > MAX_PRUNED_PARTITIONS:
        # Too many partitions to track on the driver: merge with a listing
        # of the table and a semi-join instead, from now on.
        known.add(UNTRACKED)
        if combine is None:
            before = read_if_exists(spark, target_path, schema) if count else None
            n_before = 0 if before is None else before.count()
            merge_into_path(spark, source, target_path, keys, partition_col, null_safe)
            if count:
                return read_table(spark, target_path, schema).count() - n_before
            return None
        target = read_if_exists(spark, target_path, schema)
        affected = None if target is None else touched_partitions(target, source, partition_col)
        merged = combine(affected, source).select(*cols)
        publish_partitions(spark, merged, target_path, [partition_col], first_load=target is None)
        return None
    first_load = not known
    affected = None if first_load else read_partitions(spark, target_path, partition_col, [v for v in vals if v in known], schema)
    # Rows are counted in the files, which say how many they hold.
    n_before = affected.count() if count and affected is not None else 0
    merged = combine(affected, source) if combine else upsert(affected, source, keys, null_safe)
    publish_partitions(spark, merged.select(*cols), target_path, [partition_col], first_load)
    known.update(vals)
    return read_partitions(spark, target_path, partition_col, vals, schema).count() - n_before if count else None


def merge_into_path(spark: SparkSession, source: DataFrame, target_path: str,
                    keys: Sequence[str], partition_col: str | None,
                    null_safe: bool = False) -> DataFrame:
    """Upsert ``source`` into the Parquet table at ``target_path``.

    With a ``partition_col`` that is part of the key, only the partitions
    present in ``source`` are read (semi-join, pruned at the scan) and
    rewritten; the rest of the table is untouched.  Creates the table on a
    first load.  Running the same source twice leaves the same rows.
    """
    target = read_if_exists(spark, target_path, source.schema)
    if target is None:
        publish_partitions(spark, source, target_path,
                           [partition_col] if partition_col else None, first_load=True)
        return read_table(spark, target_path, source.schema)
    cols = source.columns
    target = target.select(*cols)
    src = source
    affected = touched_partitions(target, src, partition_col) if partition_col else target
    merged = upsert(affected.select(*cols), src, keys, null_safe)
    publish_partitions(spark, merged.select(*cols), target_path,
                       [partition_col] if partition_col else None, first_load=False)
    return read_table(spark, target_path, source.schema)


def overwrite_partitions(spark: SparkSession, df: DataFrame, target_path: str,
                         partition_col: str) -> DataFrame:
    """Replace only the partitions present in ``df``; create the table on first load.

    The partition column is moved last, as a partitioned table stores it.
    """
    ordered = df.select(*[c for c in df.columns if c != partition_col], partition_col)
    first = read_if_exists(spark, target_path, ordered.schema) is None
    publish_partitions(spark, ordered, target_path, [partition_col], first_load=first)
    return read_table(spark, target_path, ordered.schema)


def refresh_affected(spark: SparkSession, source: DataFrame, changed: DataFrame, key: str,
                     compute, target_path: str) -> DataFrame:
    """Recompute in full only the ``key`` values that ``changed`` touches.

    ``compute`` maps the source rows of the affected keys to the rows to
    publish; they replace those partitions of the target, also where none is
    left.  The source must not be the target itself.
    """
    return replace_partitions(spark, compute(touched_partitions(source, changed, key)), changed, target_path, key)


def replace_partitions(spark: SparkSession, rows: DataFrame, changed: DataFrame, target_path: str,
                       partition_col: str) -> DataFrame:
    """Overwrite exactly the partitions that ``changed`` names with ``rows``.

    A partition without a new row is overwritten with an empty file, as a
    dynamic overwrite would leave its old rows.  Only such partitions are
    listed on the driver.  ``rows`` must not be read from the target; running
    this again with the same input leaves the same table.
    """
    rows = rows.select(*[c for c in rows.columns if c != partition_col], partition_col).persist()
    try:
        before = read_if_exists(spark, target_path, rows.schema)
        writer = rows.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col)
        writer.option("partitionOverwriteMode", "static" if before is None else "dynamic").parquet(target_path)
        if before is not None:
            same = lambda a, b: F.col(f"{a}.{partition_col}").eqNullSafe(F.col(f"{b}.{partition_col}"))
            values = lambda df, name: df.select(partition_col).distinct().alias(name)
            lost = values(changed, "c").join(values(rows, "r"), same("c", "r"), "left_anti")
            # Most refreshes lose no partition; then the table isn't looked through.
            if not lost.isEmpty():
                nothing = rows.drop(partition_col).limit(0)
                stored = read_table(spark, target_path, rows.schema)
                for (value,) in values(stored, "b").join(lost.alias("l"), same("b", "l"), "left_semi").collect():
                    nothing.write.mode("overwrite").parquet(partition_path(target_path, partition_col, value))
    finally:
        rows.unpersist()
    return read_table(spark, target_path, rows.schema)


# ---------------------------------------------------------------------------
# Change history: an ordinary table of (keys, values, version, op)


def record_changes(before: DataFrame | None, changed: DataFrame, keys: Sequence[str],
                   version: int, op: str | None = None) -> DataFrame:
    """History rows for one load.

    ``changed`` holds the rows a version wrote (or removed, with
    ``op='delete'``).  Without ``op``, a row is an ``insert`` when its key
    was absent from ``before`` and an ``update`` when it was present; with
    no ``before`` (adopting an existing table) every row is an insert.
    """
    if op is not None:
        out = changed.withColumn("op", F.lit(op))
    elif before is None:
        out = changed.withColumn("op", F.lit("insert"))
    else:
        present = before.select(*keys).distinct().withColumn("__present", F.lit(True))
        out = (changed.join(present, list(keys), "left")
               .withColumn("op", F.when(F.col("__present"), "update").otherwise("insert"))
               .drop("__present"))
    return out.withColumn("version", F.lit(version).cast("int"))


def as_of(history: DataFrame, keys: Sequence[str], version: int,
          value_cols: Sequence[str], snapshot: tuple[int, DataFrame] | None = None) -> DataFrame:
    """Table contents at ``version``: latest row per key at or before it, minus deletes.

    A ``snapshot`` (its version, at most ``version``, and the table then) takes
    the place of all changes up to it, so that only later ones are read.
    """
    upto = history.filter(F.col("version") <= version).select(*keys, *value_cols, "version", "op")
    if snapshot is not None:
        base = snapshot[1].select(*keys, *value_cols).withColumns({"version": F.lit(snapshot[0]), "op": F.lit("insert")})
        upto = upto.filter(F.col("version") > snapshot[0]).unionByName(base)
    packed = F.struct(F.col("version"), F.col("op"), *[F.col(c) for c in value_cols])
    latest = upto.groupBy(*keys).agg(F.max(packed).alias("_h"))
    return (latest.filter(F.col("_h.op") != "delete")
            .select(*keys, *[F.col(f"_h.{c}").alias(c) for c in value_cols]))


def history_summary(history: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """One row per version with insert, update and delete counts.

    ``versions`` (``version`` plus any descriptive columns) lists every
    version so that one with no history rows still appears with zeros.
    """
    counts = history.groupBy("version").agg(
        F.count_if(F.col("op") == "insert").alias("inserted"),
        F.count_if(F.col("op") == "update").alias("updated"),
        F.count_if(F.col("op") == "delete").alias("deleted"))
    if versions is None:
        return counts
    return (versions.join(counts, "version", "left")
            .fillna(0, subset=["inserted", "updated", "deleted"]))


def restore_missing(current: DataFrame, earlier: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: bring back earlier rows whose key is gone."""
    missing = earlier.join(current.select(*keys), list(keys), "left_anti")
    return current.unionByName(missing.select(*current.columns))


def expire_history(history: DataFrame, keys: Sequence[str], cutoff: int) -> DataFrame:
    """Drop rows superseded at or before ``cutoff``.

    A row is superseded at the version of the next row for its key; later
    states stay reconstructible with :func:`as_of`.
    """
    w = Window.partitionBy(*keys).orderBy("version")
    nxt = F.lead("version").over(w)
    return (history.withColumn("__next", nxt)
            .filter(F.col("__next").isNull() | (F.col("__next") > cutoff))
            .drop("__next"))
