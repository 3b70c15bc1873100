"""Demand for products in the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.session import checkpoint_root
from acctlens.sources.tables import unique_rows

HALF_LIVES = (24, 12, 6, 3, 1)  # months after which a month's units count half


def demand_forecast(shop_orders: DataFrame, order_lines: DataFrame,
                    ahead: int = 3) -> DataFrame:
    """Units of each product expected in the next ``ahead`` months, and in as many before.

    The forecast is a mean of the product's earlier months in which recent ones weigh
    more. How much more is chosen by what would have forecast the latest known months
    best over all products. The last ``ahead`` months are forecast from the months before
    them alone, next to their true units. Lines without an order are left out; without
    any lines the result is empty.
    """
    checkpoint_root(order_lines.sparkSession)
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    # One row per product and month from here on.
    monthly = (unique_rows(order_lines, "order_line_id", "order_id", "product_id", "quantity")
               .join(shop_orders.select("order_id", number.alias("number")), "order_id")
               .groupBy("product_id", "number").agg(F.sum("quantity").alias("units"))
               .checkpoint())
    first, last = monthly.agg(F.min("number"), F.max("number")).first()
    if last is None:
        first, last = 0, -1

    def mean(until: int, half_life: int) -> Column:
        """Weighted mean of the months up to ``until``; months without lines count as zero."""
        total = sum(0.5 ** ((until - month) / half_life) for month in range(first, until + 1))
        weight = F.pow(F.lit(0.5), (until - F.col("number")) / half_life)
        units = F.sum(F.when(F.col("number") <= until, F.col("units") * weight))
        return F.greatest(F.coalesce(units / (total or 1.0), F.lit(0.0)), F.lit(0.0))

    ends = [last - 2 * ahead, last - ahead, last]
    known = range(last - 2 * ahead + 1, last + 1)
    products = monthly.groupBy("product_id").agg(
        *[mean(end, half_life).alias(f"mean_{place}_{half_life}")
          for place, end in enumerate(ends) for half_life in HALF_LIVES],
        *[F.coalesce(F.sum(F.when(F.col("number") == month, F.col("units"))), F.lit(0))
          .alias(f"units_{month - last}") for month in known])

    def missed(place: int, half_life: int) -> Column:
        months = range(ends[place] + 1, ends[place] + ahead + 1)
        return F.sum(sum(F.abs(F.col(f"mean_{place}_{half_life}") - F.col(f"`units_{m - last}`"))
                         for m in months))

    errors = products.agg(*[missed(place, half_life).alias(f"{place}_{half_life}")
                            for place in (0, 1) for half_life in HALF_LIVES]).first()
    best = [min(HALF_LIVES, key=lambda h: errors[f"{place}_{h}"] or 0.0) for place in (0, 1)]

    def month_row(month: int) -> Column:
        tested = month <= last
        chosen = f"mean_1_{best[0]}" if tested else f"mean_2_{best[1]}"
        units = F.col(f"`units_{month - last}`") if tested else F.lit(None)
        return F.struct(F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1))
                        .alias("month"), F.col(chosen).alias("forecast_units"),
                        units.cast("bigint").alias("actual_units"))

    rows = F.array(*[month_row(month) for month in range(last - ahead + 1, last + ahead + 1)])
    return products.select("product_id", F.inline(rows))
