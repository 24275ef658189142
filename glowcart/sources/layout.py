"""Physical layouts of the shop tables that later jobs can prune or co-locate on.

``write_partitioned_tables`` copies a folder of tables, writing the order header
table partitioned by ``orders_year`` so that reports restricted to some years
read only those folders (static and dynamic partition pruning), and the order
lines sorted by ``orders_id`` within each file so that row-group statistics skip
most files for a range of orders.  The copy keeps every table name, so every job
runs unchanged on it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from glowcart.sources.schemas import TABLES
from glowcart.sources.tables import scan_table, table_path


def write_partitioned_tables(spark: SparkSession, source_root: str, target_root: str,
                             lines_per_file: int = 5_000_000) -> list[str]:
    """Write every table under ``source_root`` to ``target_root``; returns the tables written."""
    written = []
    for name in TABLES:
        try:
            df = scan_table(spark, source_root, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # this deployment does not have the table
        writer = df.write.mode("overwrite")
        if name == "shop_orders":
            writer = df.repartition("orders_year", F.pmod(F.hash("orders_id"), F.lit(16))).write.mode("overwrite").partitionBy("orders_year")
        elif name == "order_details":
            writer = (df.repartitionByRange("orders_id").sortWithinPartitions("orders_id").write
                      .mode("overwrite").option("maxRecordsPerFile", lines_per_file))
        writer.parquet(table_path(target_root, name))
        written.append(name)
    return written
