"""Skew-safe positions in a global order.

A window with no ``partitionBy`` moves a whole table into one task. The
helpers here rank rows with a range-partitioned sort instead: Spark
samples the sort keys, so even a key holding a third of the rows is cut
across many partitions. Each partition numbers its own rows, and a
prefix sum over the per-partition counts (one row per partition, a
proven bound) gives the offset to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so partitions are fixed.

    Both the per-partition numbering and the per-partition counts must
    see the same assignment of rows to partitions; a reliable checkpoint
    pins it and survives the loss of an executor.
    """
    from acctlens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_position(df: DataFrame, order: list[Column | str],
                    name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that
    positions do not depend on partitioning.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *cols)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = _freeze(ranged)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")
                          ).drop("_pid", "_local", "_offset")


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_pid", F.spark_partition_id()))
    return _freeze(ranged)


def global_scan(df: DataFrame, order: list[Column | str],
                scans: dict[str, tuple[str, Column, bool]],
                partitions: int | None = None) -> DataFrame:
    """Prefix sums and maxima over a global total order, without a hot task.

    ``scans`` maps an output name to ``(kind, expr, inclusive)`` where
    ``kind`` is ``"sum"`` or ``"max"``; the result is the sum or maximum
    of ``expr`` over all rows before each row in ``order`` (and the row
    itself when ``inclusive``). Rows are range-partitioned on ``order``
    and each partition scans its own slice; a second, tiny scan over one
    summary row per partition supplies what earlier partitions add.

    A per-key running value (a per-account counter, the previous row of
    the same account) is a global scan whose order starts with the key:
    compare or subtract within the key, or carry the key inside a
    ``max`` over a struct that starts with it.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _ranged(df, cols, partitions)
    w_all = Window.partitionBy("_pid").orderBy(*cols)
    whole = w_all.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (ranged.withColumn("_rn", F.row_number().over(w_all))
             .withColumn("_cnt", F.count(F.lit(1)).over(whole)))
    for name, (kind, expr, inclusive) in scans.items():
        agg = F.sum if kind == "sum" else F.max
        upto = w_all.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn(f"_i_{name}", agg(expr).over(upto))
        if not inclusive:
            local = local.withColumn(f"_l_{name}", agg(expr).over(
                w_all.rowsBetween(Window.unboundedPreceding, -1)))
        else:
            local = local.withColumn(f"_l_{name}", F.col(f"_i_{name}"))
    hashable = all(
        not isinstance(ranged.select(expr).schema[0].dataType, (StructType, ArrayType))
        for _kind, expr, _inc in scans.values())
    if hashable:
        # Numbers: a hash aggregate per partition is cheaper than reading
        # the last row of a second window pass.
        summary = ranged.groupBy("_pid").agg(*[
            (F.sum if kind == "sum" else F.max)(expr).alias(f"_i_{name}")
            for name, (kind, expr, _inc) in scans.items()])
    else:
        # Structs would force a sorted aggregate; the last row of each
        # partition already holds the partition's whole aggregate.
        summary = local.where(F.col("_rn") == F.col("_cnt")).select(
            "_pid", *[f"_i_{name}" for name in scans])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, (kind, _expr, _inc) in scans.items():
        agg = F.sum if kind == "sum" else F.max
        carry_cols.append(agg(f"_i_{name}").over(before).alias(f"_c_{name}"))
    # Bounded by the number of partitions, so safe to broadcast.
    carries = summary.select("_pid", *carry_cols)
    out = local.join(F.broadcast(carries), "_pid").drop(
        "_rn", "_cnt", *[f"_i_{name}" for name in scans])
    for name, (kind, _expr, _inc) in scans.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            value = F.coalesce(car, F.lit(0)) + F.coalesce(loc, F.lit(0))
        else:
            value = F.greatest(car, loc)
        out = out.withColumn(name, value).drop(f"_l_{name}", f"_c_{name}")
    return out.drop("_pid")


def running_before(rows: DataFrame, key: str, period: str, order: str,
                   values: dict[str, tuple[str, Column]]) -> DataFrame:
    """Sums and maxima over the rows of the same ``key`` before each row in ``order``.

    ``values`` maps an output name to ``("sum" or "max", expr)``; NULL where there is
    nothing before. Rows are followed within a period, and one row per key and period
    carries what came before, so a busy key is spread over its periods.
    """
    agg = {"sum": F.sum, "max": F.max}
    within = (Window.partitionBy(key, period).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(key, period).agg(*[agg[how](expr).alias(name)
                                            for name, (how, expr) in values.items()])
    carried = whole.select(key, period, *[agg[how](name).over(earlier).alias(f"_c_{name}")
                                          for name, (how, _) in values.items()])
    out = rows.withColumns({f"_w_{name}": agg[how](expr).over(within)
                            for name, (how, expr) in values.items()}).join(carried, [key, period])
    for name, (how, _) in values.items():
        both = [F.col(f"_w_{name}"), F.col(f"_c_{name}")]
        total = both[0] + both[1] if how == "sum" else F.greatest(*both)
        out = out.withColumn(name, F.coalesce(total, *both)).drop(f"_w_{name}", f"_c_{name}")
    return out
