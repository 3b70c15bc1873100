"""Order, order-line and catalog operators.

Lines are pre-aggregated per order or per product before they meet the
order or catalog tables, so joins see one row per key on the aggregated
side. Lookup tables (warehouses, payment methods, delivery options,
colors) have a fixed size; Spark broadcasts them on its own size check
(``spark.sql.autoBroadcastJoinThreshold``) and falls back to a shuffle
join otherwise. One product sits on many lines; adaptive execution
splits that skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions import line_amount
from acctlens.operators.ordered import global_position
from acctlens.sources.tables import unique_rows

MONEY_SUM = "decimal(38,2)"


def distinct_lines(order_lines: DataFrame, *cols: str) -> DataFrame:
    """Order lines with delivered copies collapsed, keeping ``cols``.

    Copies share the line id and are identical, so a ``distinct`` over the
    needed columns is exact and reads only those columns.
    """
    cols = cols or tuple(order_lines.columns)
    return unique_rows(order_lines, "order_line_id", *cols)


def per_order_lines(order_lines: DataFrame) -> DataFrame:
    """Per order: number of lines, units and exact line total."""
    return (distinct_lines(order_lines, "order_id", "quantity", "unit_price")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("units"),
                 F.sum(line_amount()).cast(MONEY_SUM).alias("line_total")))


def order_details(shop_orders: DataFrame, users: DataFrame,
                  delivery_options: DataFrame,
                  payment_methods: DataFrame) -> DataFrame:
    """Each order with its buyer's email, delivery option and payment method."""
    buyers = unique_rows(users, "user_id", "email")
    delivery = delivery_options.select(
        F.col("delivery_id").alias("delivery_option"), "delivery_type",
        "delivery_price")
    payment = payment_methods.select(
        F.col("payment_id").alias("payment_method"), "payment_type")
    out = (shop_orders.join(buyers, "user_id", "left")
           .join(delivery, "delivery_option", "left")
           .join(payment, "payment_method", "left"))
    return out.select("order_id", "user_id", "email", "order_date",
                      "total_amount", "fulfillment", "delivery_option",
                      "delivery_type", "delivery_price", "payment_method",
                      "payment_type")


def order_line_details(order_lines: DataFrame, shop_orders: DataFrame,
                       products: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Each line with its order, catalog product and warehouse.

    Lines whose order or product is missing are left out; the line keeps
    the name and price it was sold with.
    """
    orders = shop_orders.select("order_id", "order_date", "user_id")
    catalog = products.select("product_id",
                              F.col("product_name").alias("catalog_name"),
                              F.col("unit_price").alias("list_price"))
    depots = warehouse.select("warehouse_id", "warehouse_name")
    out = (distinct_lines(order_lines, "order_id", "product_id", "product_name",
                          "quantity", "unit_price", "shipped_date", "warehouse_id")
           .join(orders, "order_id")
           .join(catalog, "product_id")
           .join(depots, "warehouse_id", "left"))
    return out.select("order_line_id", "order_id", "order_date", "user_id",
                      "product_id", "product_name", "catalog_name", "quantity",
                      "unit_price", "list_price", "shipped_date",
                      "warehouse_name")


def product_catalog(products: DataFrame, suppliers: DataFrame,
                    colors: DataFrame) -> DataFrame:
    """Each product with its supplier and color; unknown suppliers drop out."""
    sup = suppliers.select("supplier_id", "org_name",
                           F.col("country").alias("supplier_country"))
    col = colors.select(F.col("color_id").alias("color"), "color_name")
    out = products.join(sup, "supplier_id").join(col, "color", "left")
    return out.select("product_id", "product_name", "supplier_id", "org_name",
                      "supplier_country", "color_name", "unit_price",
                      "is_active")


def order_totals(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Recomputed order totals, flagging stored totals that disagree.

    The line total is rounded half up to whole units; tax and delivery
    are not part of it. An order with no lines has NULL totals.
    """
    per_order = per_order_lines(order_lines).select("order_id", "line_total")
    out = shop_orders.select("order_id", "total_amount").join(
        per_order, "order_id", "left")
    computed = F.round("line_total", 0).cast("bigint")
    return out.select(
        "order_id", "total_amount", "line_total",
        computed.alias("computed_total"),
        (~F.col("total_amount").cast("bigint").eqNullSafe(computed)).alias("mismatch"))


def revenue_by_day(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, units and revenue per order day, from lines of known orders."""
    per_order = per_order_lines(order_lines)
    days = shop_orders.select("order_id",
                              F.to_date("order_date").alias("order_day"))
    return (per_order.join(days, "order_id").groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("line_total").cast(MONEY_SUM).alias("revenue")))


def revenue_by_product(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per product seen on lines."""
    lines = distinct_lines(order_lines, "product_id", "order_id", "quantity",
                           "unit_price")
    per_product_order = (lines.groupBy("product_id", "order_id")
                         .agg(F.sum("quantity").alias("units"),
                              F.sum(line_amount()).alias("revenue")))
    per_product = (per_product_order.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.sum("units").cast("bigint").alias("units"),
                        F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    names = products.select("product_id",
                            F.col("product_name").alias("catalog_name"))
    return (per_product.join(names, "product_id", "left")
            .select("product_id", "catalog_name", "orders", "units", "revenue"))


def revenue_by_supplier_country(order_lines: DataFrame, products: DataFrame,
                                suppliers: DataFrame) -> DataFrame:
    """Lines, units and revenue per supplier country (lower-cased, trimmed)."""
    per_product = (distinct_lines(order_lines, "product_id", "quantity", "unit_price")
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum("quantity").alias("units"),
                        F.sum(line_amount()).alias("revenue")))
    country = F.lower(F.regexp_replace("country", r"^\s+|\s+$", ""))
    sup = suppliers.select("supplier_id", country.alias("country"))
    prod = products.select("product_id", "supplier_id").join(
        sup, "supplier_id", "left")
    out = per_product.join(prod, "product_id", "left")
    return (out.groupBy("country")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def payment_delivery_mix(shop_orders: DataFrame, payment_methods: DataFrame,
                         delivery_options: DataFrame) -> DataFrame:
    """Orders and stored order value per payment method and delivery option."""
    mix = (shop_orders.groupBy("payment_method", "delivery_option")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("total_amount").cast("bigint").alias("stored_value")))
    pay = payment_methods.select(F.col("payment_id").alias("payment_method"),
                                 "payment_type")
    dlv = delivery_options.select(F.col("delivery_id").alias("delivery_option"),
                                  "delivery_type")
    out = mix.join(pay, "payment_method", "left").join(dlv, "delivery_option",
                                                       "left")
    return out.select("payment_method", "delivery_option", "payment_type",
                      "delivery_type", "orders", "stored_value")


def order_spend(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per buyer: orders, first and last order time and line spend."""
    per_order = per_order_lines(order_lines).select("order_id", "line_total")
    orders = shop_orders.where(F.col("user_id").isNotNull()).select(
        "order_id", "user_id", "order_date")
    out = orders.join(per_order, "order_id", "left")
    return (out.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("order_date").alias("first_order_at"),
                 F.max("order_date").alias("last_order_at"),
                 F.coalesce(F.sum("line_total"), F.lit(0))
                 .cast(MONEY_SUM).alias("spend")))


def customer_order_stats(shop_orders: DataFrame,
                         order_lines: DataFrame) -> DataFrame:
    """Per buyer: order count, first and last order, spend and spend per order."""
    out = order_spend(shop_orders, order_lines)
    return out.select("user_id", "orders", "first_order_at", "last_order_at",
                      "spend",
                      (F.col("spend").cast("double") / F.col("orders"))
                      .alias("avg_order_spend"))


def top_products(order_lines: DataFrame, products: DataFrame,
                 k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; smaller id wins a tie."""
    top = (revenue_by_product(order_lines, products)
           .orderBy(F.col("revenue").desc(), "product_id").limit(k))
    # At most k rows, so the unpartitioned window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), "product_id")).cast("int"))
    return ranked.select("rank", "product_id", "catalog_name", "units", "revenue")


def fulfilled_orders_unshipped(shop_orders: DataFrame,
                               order_lines: DataFrame) -> DataFrame:
    """Orders marked fulfilled that still have lines with no ship date."""
    per_order = (distinct_lines(order_lines, "order_id", "shipped_date")
                 .groupBy("order_id")
                 .agg(F.count_if(F.col("shipped_date").isNull())
                      .alias("unshipped_lines"),
                      F.count(F.lit(1)).alias("lines"))
                 .where(F.col("unshipped_lines") > 0))
    done = shop_orders.where(F.col("fulfillment")).select("order_id")
    return done.join(per_order, "order_id").select("order_id",
                                                   "unshipped_lines", "lines")


def line_price_drift(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines charged at a price other than the product's list price."""
    catalog = products.select("product_id",
                              F.col("unit_price").alias("list_price"))
    out = distinct_lines(order_lines, "product_id", "unit_price").join(
        catalog, "product_id")
    return (out.where(F.col("unit_price") != F.col("list_price"))
            .select("order_line_id", "product_id", "unit_price", "list_price",
                    (F.col("unit_price") - F.col("list_price"))
                    .cast("decimal(11,2)").alias("diff")))


def orders_without_lines(shop_orders: DataFrame,
                         order_lines: DataFrame) -> DataFrame:
    """Orders that no order line refers to."""
    return (shop_orders.join(order_lines.select("order_id"), "order_id",
                             "left_anti")
            .select("order_id", "user_id", "order_date", "total_amount"))


def warehouse_shipments(order_lines: DataFrame,
                        warehouse: DataFrame) -> DataFrame:
    """Shipped lines and units per warehouse and month of shipping."""
    shipped = distinct_lines(order_lines, "warehouse_id", "shipped_date", "quantity") \
        .where(F.col("shipped_date").isNotNull())
    per_month = (shipped.groupBy("warehouse_id",
                                 F.trunc("shipped_date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("quantity").cast("bigint").alias("units")))
    names = warehouse.select("warehouse_id", "warehouse_name")
    return (per_month.join(names, "warehouse_id", "left")
            .select("warehouse_id", "month", "warehouse_name", "lines", "units"))


def rfm_segments(shop_orders: DataFrame, order_lines: DataFrame,
                 as_of: str) -> DataFrame:
    """Score buyers 1 to 5 on recency, frequency and spend.

    Each measure sorts the buyers from worst to best (ties by user id); a
    buyer at position p of N scores ``1 + floor(5 (p - 1) / N)``. The
    positions come from range-partitioned sorts, not one-task windows.
    """
    stats = order_spend(shop_orders, order_lines)
    base = stats.select(
        "user_id",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("last_order_at"))
        .cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("spend").alias("monetary"))
    scored = base
    for measure, order in (("recency_days", F.col("recency_days").desc()),
                           ("frequency", F.col("frequency").asc()),
                           ("monetary", F.col("monetary").asc())):
        scored = global_position(scored, [order, F.col("user_id").asc()],
                                 name=f"_p_{measure}")
    # The buyer count is one number; positions run from 1 to it.
    buyers = F.lit(base.count())
    for measure, score in (("recency_days", "r_score"), ("frequency", "f_score"),
                           ("monetary", "m_score")):
        scored = scored.withColumn(
            score, (F.lit(1) + F.floor(F.lit(5) * (F.col(f"_p_{measure}") - 1)
                                       / buyers)).cast("int"))
    return scored.select(
        "user_id", "recency_days", "frequency", "monetary", "r_score",
        "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("segment"))


def buyer_retention(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """How many of each month's new buyers order again in later months, and their spend.

    A cohort is the buyers whose first order fell in the same month. One row
    per cohort and number of months since with at least one order.
    """
    lines = (distinct_lines(order_lines, "order_id", "quantity", "unit_price")
             .groupBy("order_id").agg(F.sum(line_amount()).alias("revenue")))
    orders = (shop_orders.where(F.col("user_id").isNotNull())
              .select("order_id", "user_id", F.trunc("order_date", "month").alias("_month")))
    firsts = orders.groupBy("user_id").agg(F.min("_month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    later = F.months_between("_month", "cohort_month").cast("int")
    # Buyers and months combine first, so a busy buyer is one row afterwards.
    monthly = (orders.join(lines, "order_id", "left").join(firsts, "user_id")
               .groupBy("cohort_month", later.alias("months_later"), "user_id")
               .agg(F.count(F.lit(1)).alias("_orders"), F.sum("revenue").alias("_revenue")))
    return (monthly.groupBy("cohort_month", "months_later").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_orders").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_later", "cohort_size", "buyers",
                (F.col("buyers") / F.col("cohort_size")).alias("retention"), "orders", "revenue"))
