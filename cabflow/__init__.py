"""cabflow: monthly taxi and ride-hail trip batches on Spark.

Loads monthly trip files under declared schemas, reconciles drifting column
types, keeps date-partitioned tables with append, backfill and incremental
refresh, cleans high-volume trips and enriches them with pickup and drop-off
zones, builds revenue and demand marts and runs data-quality checks, all as
Spark DataFrame jobs.
"""

__version__ = "0.1.0"
