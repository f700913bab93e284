"""Layer promotion: apply one transform to every table of a lake layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def promote_layer(spark: SparkSession, src_root: str, dst_root: str, tables: Iterable[str],
                  fn: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> list[str]:
    """Read each table of ``src_root``, transform it, write it to ``dst_root``."""
    written = []
    for name in tables:
        df = spark.read.format(fmt).load(f"{src_root.rstrip('/')}/{name}")
        out = f"{dst_root.rstrip('/')}/{name}"
        fn(df).write.mode("overwrite").format(fmt).save(out)
        written.append(out)
    return written


def convert_to_columnar(spark: SparkSession, src: str, dst: str, schema, header: bool = True,
                        sep: str = ",") -> tuple[DataFrame, int]:
    """Delimited text to Parquet with one load time for the run.

    Values are read with the declared types and written unchanged (no
    whitespace trimming; NULL stays NULL).  The written row count is
    observed during the write itself, not by a second scan; it is logged and
    returned with the table.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    rows = (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(src))
    obs = Observation("written")
    out = rows.withColumn("loaded_at", F.current_timestamp()).observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").parquet(dst)
    written = int(obs.get["rows"])
    log.info("wrote %d rows to %s", written, dst)
    return spark.read.parquet(dst), written
