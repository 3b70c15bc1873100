"""Sales reporting: lines with their dimensions, totals at every level, shipping backlog."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions import line_amount
from acctlens.operators.orders import MONEY_SUM
from acctlens.sources.tables import unique_rows

DIMENSIONS = ["order_month", "buyer_country", "supplier_country", "delivery_option"]


def _country() -> Column:
    return F.lower(F.regexp_replace("country", r"^\s+|\s+$", ""))


def sales_lines(shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                suppliers: DataFrame, users: DataFrame) -> DataFrame:
    """Every order line once, with its month, countries and delivery option.

    A dimension is NULL where the order, buyer, product or supplier is not found.
    """
    buyers = unique_rows(users, "user_id", "country").select(
        "user_id", _country().alias("buyer_country"))
    orders = shop_orders.join(buyers, "user_id", "left").select(
        "order_id", F.trunc("order_date", "month").alias("order_month"), "buyer_country",
        "delivery_option")
    sold = products.join(suppliers, "supplier_id", "left").select(
        "product_id", _country().alias("supplier_country"))
    lines = unique_rows(order_lines, "order_line_id", "order_id", "product_id", "quantity",
                        "unit_price")
    return (lines.join(orders, "order_id", "left").join(sold, "product_id", "left")
            .select("order_line_id", "order_id", "product_id", *DIMENSIONS, "quantity",
                    line_amount().alias("revenue")))


def sales_totals(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue for every combination of the dimensions.

    Only the supplier's country differs within an order. Lines are therefore added up
    per order, and per order and supplier's country, after which orders are counted
    by plain sums; no level needs to tell orders apart again.
    """
    def level(keys: list[str], always: list[str]) -> DataFrame:
        per_order = lines.groupBy("order_id", *keys).agg(
            F.sum("quantity").alias("units"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        base = per_order.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        free = [key for key in keys if key not in always]
        sets = [[F.col(key) for key in (*always, *some)]
                for n in range(len(free) + 1) for some in combinations(free, n)]
        named = F.concat_ws(",", *[F.when(F.grouping(key) == 0, F.lit(key)) for key in keys])
        totals = base.groupingSets(sets, *keys).agg(
            named.alias("grouped_by"), F.sum("orders").alias("orders"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        return totals.where(F.col("orders").isNotNull())

    of_orders = level([name for name in DIMENSIONS if name != "supplier_country"], [])
    return (level(DIMENSIONS, ["supplier_country"])
            .unionByName(of_orders, allowMissingColumns=True)
            .select("grouped_by", *DIMENSIONS, "orders", "units", "revenue"))


def shipping_backlog(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines ordered, shipped and still open per warehouse and day, without gaps.

    A line shipped before its order's date counts as shipped on that date. Lines without
    an order are left out; a NULL warehouse is one of its own.
    """
    ordered_on = F.to_date("order_date")
    lines = (unique_rows(order_lines, "order_line_id", "order_id", "warehouse_id", "quantity",
                         "shipped_date")
             .join(shop_orders.select("order_id", ordered_on.alias("ordered_on")), "order_id"))
    shipped_on = F.when(F.col("shipped_date").isNotNull(),
                        F.greatest("shipped_date", "ordered_on"))
    moves = F.explode(F.array(
        F.struct(F.col("ordered_on").alias("day"), F.lit(1).alias("ordered"),
                 F.lit(0).alias("shipped"), F.col("quantity").alias("units")),
        F.struct(shipped_on.alias("day"), F.lit(0).alias("ordered"),
                 F.lit(1).alias("shipped"), (-F.col("quantity")).alias("units"))))
    daily = (lines.select("warehouse_id", moves.alias("m")).where(F.col("m.day").isNotNull())
             .groupBy("warehouse_id", "m.day").agg(
                 F.sum("m.ordered").alias("ordered_lines"),
                 F.sum("m.shipped").alias("shipped_lines"), F.sum("m.units").alias("units")))
    # From here on there is at most one row per warehouse and day.
    span = Window.partitionBy("warehouse_id").orderBy("day")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    idle = daily.select("warehouse_id").distinct().select(
        "warehouse_id", days.alias("day"), *[F.lit(0).cast("bigint").alias(name) for name in
                                             ("ordered_lines", "shipped_lines", "units")])
    full = daily.unionByName(idle).groupBy("warehouse_id", "day").agg(
        *[F.sum(name).alias(name) for name in ("ordered_lines", "shipped_lines", "units")])
    return full.select(
        "warehouse_id", "day", "ordered_lines", "shipped_lines",
        F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(span).alias("open_lines"),
        F.sum("units").over(span).alias("open_units"))
