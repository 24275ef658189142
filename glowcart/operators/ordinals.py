"""Positions within a group that stay balanced when one group is huge.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row of a
key to one task.  With a seller holding a third of all orders that task sorts a
third of the table.  ``position_within`` instead range-partitions on
(key, order...), so a hot key is split over many tasks by its sort columns, numbers
rows inside each task, and adds to each run of a key the number of its rows in
earlier tasks.  The offsets come from a table with one row per (task, key) run,
whose window per key spans at most as many rows as there are partitions.

The numbered rows are materialised once with ``checkpoint()`` (in the shared
checkpoint folder) before the offsets are computed from them.  Range boundaries
are sampled per shuffle, so evaluating the range shuffle twice could cut the
data at different places; reading both branches from one written copy keeps the
task numbering consistent, and also survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.session import checkpoint_root


def position_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``keys`` following ``order``.

    ``order`` must make a total order inside a key (end it with a unique column);
    the result is then the same as ``row_number()`` over that window.
    """
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (df.repartitionByRange(num_partitions, *sort_cols) if num_partitions
              else df.repartitionByRange(*sort_cols))
    checkpoint_root(df.sparkSession)
    tagged = (ranged.sortWithinPartitions(*sort_cols)
              .withColumn("_run_part", F.spark_partition_id())
              .withColumn("_run_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    run_keys = ["_run_part", *keys]
    runs = (tagged.groupBy(*run_keys)
            .agg(F.min("_run_row").alias("_run_first"), F.count(F.lit(1)).alias("_run_rows")))
    before = Window.partitionBy(*keys).orderBy("_run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_run_offset", F.coalesce(F.sum("_run_rows").over(before), F.lit(0)))
    out = _join_runs(tagged, runs.drop("_run_rows"), run_keys)
    return (out.withColumn(name, (F.col("_run_row") - F.col("_run_first") + F.col("_run_offset") + 1)
                           .cast("int"))
            .drop("_run_part", "_run_row", "_run_first", "_run_offset"))


def _join_runs(tagged: DataFrame, runs: DataFrame, run_keys: list[str]) -> DataFrame:
    t = tagged.alias("t")
    r = runs.alias("r")
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in run_keys]
    return t.join(r, on=cond, how="inner").select("t.*", "r._run_first", "r._run_offset")
