"""lakeforge: DataFrame jobs for lakehouse ingestion, reports, text extraction,
streams, recommendations and graph analytics on Apache Spark.

Every operator is a plain function that takes and returns DataFrames (or a
path for the writers); jobs in :mod:`lakeforge.plans` compose them.
"""

__version__ = "0.1.0"
