"""Estimates and samples: distinct counts, quantiles, heavy hitters.

Each is a single aggregate with map-side partial aggregation, so a hot
key (one address behind most failures, one account under attack) is
combined before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.sources.tables import unique_rows


def _ok():
    """The log row's success flag."""
    return F.col("is_authenticated")


def distinct_ips_approx(sys_log: DataFrame) -> DataFrame:
    """Distinct addresses per account.

    Most accounts have few addresses, where any sketch is off by whole
    numbers. Distinct pairs are counted exactly instead; they combine before
    the shuffle, and a hot account is spread over its addresses.
    """
    pairs = (sys_log.where(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
             .select("user_id", "ip_address").distinct())
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("approx_ips"))


def _quantile_rows(values: DataFrame, col: str, qs: list[float],
                   accuracy: int) -> DataFrame:
    est = values.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.explode(F.arrays_zip(qarr.alias("q"),
                                             F.col("_v").alias("value")))
                      .alias("z")).select("z.q", "z.value")


def attempt_count_quantiles(sys_log: DataFrame,
                            qs=(0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """Quantiles of the number of logged attempts per account.

    ``percentile_approx`` keeps a mergeable summary per partition; its
    rank error is at most count / ``accuracy``.
    """
    per_user = (sys_log.where(F.col("user_id").isNotNull())
                .select("sys_log_id", "user_id").distinct().groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    out = _quantile_rows(per_user, "n", list(qs), accuracy)
    return out.select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def order_value_quantiles(order_totals: DataFrame,
                          qs=(0.25, 0.5, 0.75, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Quantiles of order value computed from lines (one value per order)."""
    values = order_totals.where(F.col("line_total").isNotNull())
    out = _quantile_rows(values, "line_total", list(qs), accuracy)
    return out.select(F.col("q").cast("double"),
                      F.col("value").cast("decimal(38,2)"))


def heavy_hitter_ips(sys_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses behind at least ``share`` of all failed logins.

    Rows delivered again are no further logins. The per-address failure counts are exact: partial aggregation makes a
    count per address as cheap as a sketch and needs no error margin.
    """
    fails = unique_rows(sys_log.where(~_ok()), "sys_log_id", "ip_address")
    total = fails.count()
    counts = (fails.where(F.col("ip_address").isNotNull())
              .groupBy("ip_address").agg(F.count(F.lit(1)).alias("est_failures")))
    return counts.where(F.col("est_failures") >= F.lit(share * total))


def sys_log_sample(sys_log: DataFrame, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct log rows.

    Each id is kept when a seeded hash of it falls below ``fraction``: the
    decision depends on the id alone, not on partitioning or row order,
    so the same seed and input give the same rows. Copies of a row share
    its id and fate; they are collapsed after the filter, on 1% of the rows.
    """
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.col("sys_log_id"), F.lit(seed)), F.lit(scale)) / float(scale)
    return (sys_log.where(u < fraction).distinct()
            .select("sys_log_id", "user_id", "ip_address", "email",
                    "attempted_at", "is_authenticated"))
