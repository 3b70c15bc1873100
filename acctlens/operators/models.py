"""Learned jobs: account segments, product recommendations, attack scores.

All three use Spark ML estimators, which train with distributed passes
over the data (k-means, alternating least squares, logistic regression
by L-BFGS), and features built with DataFrame aggregates.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions import email_key
from acctlens.operators.keys import keep
from acctlens.operators.matching import best_new_items
from acctlens.operators.ordered import global_position
from acctlens.operators.orders import distinct_lines
from acctlens.operators.reports import user_activity_summary
from acctlens.session import checkpoint_root

BEHAVIOUR_FEATURES = ["log_successes", "log_failures", "failure_share",
                      "log_orders", "log_spend", "distinct_ips"]


def behaviour_features(users: DataFrame, sys_log: DataFrame, shop_orders: DataFrame,
                       order_lines: DataFrame) -> DataFrame:
    """Per-account login and purchase features (log-scaled counts, shares)."""
    profile = user_activity_summary(users, sys_log, shop_orders, order_lines)
    ips = (sys_log.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.countDistinct("ip_address").alias("distinct_ips")))
    total = F.col("successes") + F.col("failures")
    return (profile.join(ips, "user_id", "left").select(
        "user_id", "successes", "failures", "orders", "spend",
        F.log1p("successes").alias("log_successes"),
        F.log1p("failures").alias("log_failures"),
        F.when(total > 0, F.col("failures") / total).otherwise(0.0).alias("failure_share"),
        F.log1p("orders").alias("log_orders"),
        F.log1p(F.col("spend").cast("double")).alias("log_spend"),
        F.log1p(F.coalesce("distinct_ips", F.lit(0))).alias("distinct_ips")))


def user_behavior_clusters(users: DataFrame, sys_log: DataFrame,
                           shop_orders: DataFrame, order_lines: DataFrame,
                           k: int = 4, seed: int = 7) -> DataFrame:
    """Segment accounts with k-means on standardized behaviour features.

    Returns ``user_id, segment`` plus the raw counts, and ``distance``, the
    distance to the segment's center in standardized units.
    """
    feats = behaviour_features(users, sys_log, shop_orders, order_lines)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    model = pipe.fit(feats)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(feats)
    center = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    vec = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vec, F.element_at(center, F.col("segment") + 1),
                   lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("user_id", F.col("segment").cast("int"), "successes",
                      "failures", "orders", "spend", dist.alias("distance"))


def product_recommendations(shop_orders: DataFrame, order_lines: DataFrame,
                            products: DataFrame, k: int = 5, rank: int = 8,
                            seed: int = 7) -> DataFrame:
    """Top ``k`` products per buyer that the buyer has not bought.

    Implicit-feedback ALS on units bought per (buyer, product). Ids of any
    size are first numbered densely, as the estimator takes 32-bit ones. A
    buyer's own products are left out while the best ones are searched.
    """
    bought = (distinct_lines(order_lines, "order_id", "product_id", "quantity").join(
        shop_orders.select("order_id", "user_id").where(F.col("user_id").isNotNull()),
        "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.sum("quantity").cast("float").alias("units")))
    checkpoint_root(bought.sparkSession)
    buyers = global_position(bought.select("user_id").distinct(), ["user_id"], "buyer")
    items = global_position(bought.select("product_id").distinct(), ["product_id"], "item")
    buyers = buyers.withColumn("buyer", F.col("buyer").cast("int"))
    items = items.withColumn("item", F.col("item").cast("int"))
    rated = (bought.join(buyers, "user_id").join(items, "product_id")
             .select("buyer", "item", "units").checkpoint())
    named = (products.select("product_id", F.col("product_name").alias("catalog_name"))
             .join(items, "product_id", "right"))
    if rated.isEmpty():
        return rated.sparkSession.createDataFrame(
            [], "user_id long, rank int, product_id long, catalog_name string, score double")
    model = ALS(userCol="buyer", itemCol="item", ratingCol="units", implicitPrefs=True,
                rank=rank, seed=seed, coldStartStrategy="drop", nonnegative=True).fit(rated)
    own = rated.groupBy(F.col("buyer").alias("id")).agg(F.collect_list("item").alias("own"))
    fresh = best_new_items(model.userFactors.join(own, "id"), model.itemFactors, k).join(
        named, "item")
    ranked = fresh.withColumn("rank", F.row_number().over(
        Window.partitionBy("buyer").orderBy(F.col("score").desc(), "product_id")))
    return (ranked.where(F.col("rank") <= k).join(buyers, "buyer")
            .select("user_id", "rank", "product_id", "catalog_name", "score"))


def log_history(sys_log: DataFrame) -> DataFrame:
    """Log rows ``n`` and failures ``f`` by account, address and normalized email.

    Written once: training reads it many times over.
    """
    log = sys_log.select("sys_log_id", "user_id", "ip_address", "email",
                         "is_authenticated").distinct()
    return keep(log.groupBy("user_id", "ip_address", email_key("email").alias("_ek")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_authenticated")).alias("f")),
        "log_history")


def _attempt_features(rows: DataFrame, sys_log: DataFrame, loo: bool) -> DataFrame:
    """``history_features`` of attempts that have an ``email``, from the log itself."""
    return history_features(rows.withColumn("_ek", email_key("email")), log_history(sys_log), loo)


def history_features(rows: DataFrame, history: DataFrame, loo: bool) -> DataFrame:
    """Address, email and account-address history features of attempts.

    Rates are smoothed failure shares of the log rows from the same
    address and the same normalized email, and an address is known if the
    account has logged in from it. With ``loo`` (training on the
    log itself) each row's own outcome is left out of all of them.
    """
    by_ip = history.groupBy("ip_address").agg(F.sum("n").alias("ip_n"), F.sum("f").alias("ip_f"))
    by_ek = history.groupBy("_ek").agg(F.sum("n").alias("ek_n"), F.sum("f").alias("ek_f"))
    known = (history.where((F.col("n") > F.col("f")) & F.col("user_id").isNotNull())
             .groupBy("user_id", "ip_address").agg(F.sum(F.col("n") - F.col("f")).alias("_known")))
    out = (rows.join(by_ip, "ip_address", "left").join(by_ek, "_ek", "left")
           .join(known, ["user_id", "ip_address"], "left"))
    own = F.col("label") if loo else F.lit(0.0)
    one = F.lit(1.0) if loo else F.lit(0.0)
    prior = 0.5
    return out.select(
        "*",
        ((F.greatest(F.coalesce("ip_f", F.lit(0.0)) - own, F.lit(0.0)) + prior)
         / (F.greatest(F.coalesce("ip_n", F.lit(0)) - one, F.lit(0.0)) + 1.0))
        .alias("ip_fail_rate"),
        ((F.greatest(F.coalesce("ek_f", F.lit(0.0)) - own, F.lit(0.0)) + prior)
         / (F.greatest(F.coalesce("ek_n", F.lit(0)) - one, F.lit(0.0)) + 1.0))
        .alias("email_fail_rate"),
        F.log1p(F.greatest(F.coalesce("ip_n", F.lit(0)) - one, F.lit(0.0)))
        .alias("ip_volume"),
        # A successful row (label 0) is itself one of the logins counted.
        (F.coalesce("_known", F.lit(0)) - (one - own) > 0).cast("double")
        .alias("known_address"),
        F.col("user_id").isNotNull().cast("double").alias("has_account"),
        F.col("ip_address").isNull().cast("double").alias("no_address"))


RISK_FEATURES = ["ip_fail_rate", "email_fail_rate", "ip_volume", "known_address",
                 "has_account", "no_address"]


def train_risk_model(sys_log: DataFrame, seed: int = 7):
    """Logistic regression of a log row failing on its history features."""
    return _fit_risk_model(log_history(sys_log))


def _fit_risk_model(history: DataFrame):
    """Rows that agree in account, address, email and outcome have the same features, so
    they train as one row that weighs as much as all of them. Features are scaled by their
    deviation over single rows; the estimator's own would depend on the grouping."""
    outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("f").alias("weight")),
                       F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("f")).alias("weight")))
    log = (history.select("user_id", "ip_address", "_ek", F.inline(outcomes))
           .where(F.col("weight") > 0))
    feats = keep(history_features(log, history, loo=True)
                 .groupBy("label", *RISK_FEATURES).agg(F.sum("weight").cast("double").alias("weight")),
                 "risk_features")
    total = F.sum("weight")
    variances = feats.agg(*[
        (F.sum(F.col("weight") * F.col(c) * F.col(c)) - F.sum(F.col("weight") * F.col(c))
         * F.sum(F.col("weight") * F.col(c)) / total) / F.greatest(total - 1, F.lit(1.0))
        for c in RISK_FEATURES]).first()
    scale = [1 / math.sqrt(x) if x and x > 1e-12 else 0.0 for x in variances]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw"),
        ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01, standardization=False)])
    return pipe.fit(feats)


def login_risk_scores(users: DataFrame, sys_log: DataFrame,
                      login_attempts: DataFrame) -> DataFrame:
    """Attack likelihood of every login attempt, from past log behaviour.

    The model learns from the log which addresses, emails and
    address-account pairs go with failed logins; an attempt's score is its
    predicted probability of being a failure.
    """
    from acctlens.operators.logins import accounts_by_email, distinct_attempts
    history = log_history(sys_log)
    model = _fit_risk_model(history)
    att = (distinct_attempts(login_attempts.select("attempt_id", "email", "ip_address"))
           .select("attempt_id", "ip_address", email_key("email").alias("_ek"))
           .join(accounts_by_email(users).select(F.col("email_key").alias("_ek"), "user_id"),
                 "_ek", "left"))
    scored = model.transform(history_features(att, history, loo=False))
    return scored.select("attempt_id", "user_id",
                         vector_to_array("probability")[1].alias("risk"),
                         *RISK_FEATURES)
