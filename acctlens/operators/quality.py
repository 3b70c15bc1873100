"""Constraint audits: row rules, duplicate keys, orphans and a table report.

Plain Parquet files enforce no primary key, NOT NULL, length limit or
foreign key, so the constraints of the shop schema become audits that
return the offending rows. Each audit is one pass per table; rules are
evaluated together and exploded, not run as one scan per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions import email_key, utf16_length
from acctlens.operators.keys import keep, to_all_tasks
from acctlens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS

# Required columns of the accounts table.
USER_NOT_NULL = ["email", "pwd_hash", "first_name", "last_name", "street_name",
                 "street_number", "postal_code", "city", "country", "user_type"]
# Column limits of the accounts table in UTF-16 code units.
USER_MAX_UNITS = {"email": 255, "first_name": 255, "last_name": 255,
                  "street_name": 255, "city": 255, "pwd_hash": 128,
                  "postal_code": 30, "country": 60, "salt": 36}


def row_violations(users: DataFrame) -> DataFrame:
    """``user_id, column_name, rule`` for every broken rule of an account row.

    NULL: a required value is missing. LENGTH: more UTF-16 code units than
    the column allows. VALUE: a user type other than A or C, or a street
    number outside the smallint range. A NULL breaks only NULL.
    """
    rows = users.dropDuplicates()
    checks = []
    for c in USER_NOT_NULL:
        checks.append(F.when(F.col(c).isNull(),
                             F.struct(F.lit(c).alias("column_name"),
                                      F.lit("NULL").alias("rule"))))
    for c, limit in USER_MAX_UNITS.items():
        checks.append(F.when(utf16_length(c) > limit,
                             F.struct(F.lit(c).alias("column_name"),
                                      F.lit("LENGTH").alias("rule"))))
    checks.append(F.when(F.col("user_type").isNotNull()
                         & ~F.col("user_type").isin("A", "C"),
                         F.struct(F.lit("user_type").alias("column_name"),
                                  F.lit("VALUE").alias("rule"))))
    checks.append(F.when(~F.col("street_number").cast("int").between(-32768, 32767),
                         F.struct(F.lit("street_number").alias("column_name"),
                                  F.lit("VALUE").alias("rule"))))
    broken = rows.select("user_id", F.explode(F.array_compact(F.array(*checks)))
                         .alias("v"))
    return broken.select("user_id", "v.column_name", "v.rule").distinct()


def _key_dups(df: DataFrame, table: str, column: str, key) -> DataFrame:
    # Count rows per key value first (a cheap partial aggregate on one
    # column); only rows of repeated values are then compared whole.
    keyed = df.withColumn("_k", key)
    repeated = keep(keyed.where(F.col("_k").isNotNull()).groupBy("_k")
                    .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1),
                    "repeated_keys")
    distinct = (keyed.join(to_all_tasks(repeated.select("_k")), "_k", "left_semi")
                .distinct().groupBy("_k").agg(F.count(F.lit(1)).alias("distinct_rows")))
    per_key = repeated.join(distinct, "_k")
    return per_key.select(F.lit(table).alias("table_name"),
                          F.lit(column).alias("key_column"),
                          F.col("_k").cast("string").alias("key_value"),
                          F.col("rows").cast("bigint"),
                          F.col("distinct_rows").cast("bigint"))


def key_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary-key values of every table, and repeated account emails.

    ``tables`` holds raw reads (exact repeats included). ``rows`` counts the
    rows holding a value, ``distinct_rows`` the distinct whole rows among them.
    """
    parts = [_key_dups(df, name, PRIMARY_KEYS[name], F.col(PRIMARY_KEYS[name]))
             for name, df in tables.items()]
    if "users" in tables:
        parts.append(_key_dups(tables["users"], "users", "email",
                               email_key("email")))
    return reduce(DataFrame.unionByName, parts)


def fk_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL child key values with no parent row, for every edge.

    ``child_rows`` counts the raw child rows that hold the value.
    """
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        keys = tables[parent].select(F.col(key).alias("_pk")).distinct()
        vals = (tables[child].where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("child_value"))
                .agg(F.count(F.lit(1)).alias("child_rows")))
        orphan = vals.join(keys, vals["child_value"] == keys["_pk"], "left_anti")
        parts.append(orphan.select(F.lit(f"{child}.{col}").alias("edge"),
                                   F.col("child_value").cast("bigint"),
                                   F.col("child_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def quarantine_rows(tables: dict[str, DataFrame], name: str,
                    duplicates: DataFrame | None = None,
                    orphans: DataFrame | None = None) -> DataFrame:
    """Rows of ``name`` that break a key rule or point to no parent.

    ``reason`` lists NULL_KEY, REPEATED_KEY and ORPHAN as they apply. Results of
    ``key_duplicates`` and ``fk_orphans`` that are at hand are used again.
    """
    key, df = PRIMARY_KEYS[name], tables[name]
    edges = [column for child, column, parent, _ in FOREIGN_KEYS
             if child == name and parent in tables]
    if duplicates is None:
        duplicates = keep(key_duplicates({name: df}), "key_duplicates")
    if orphans is None and edges:
        orphans = keep(fk_orphans(tables), "fk_orphans")
    repeated = duplicates.where((F.col("table_name") == name) & (F.col("key_column") == key))
    out = df.join(to_all_tasks(repeated.select(F.col("key_value").cast("bigint").alias("_key"))),
                  F.col(key) == F.col("_key"), "left")
    orphan = F.lit(False)
    for column in edges:
        missing = orphans.where(F.col("edge") == f"{name}.{column}").select(
            F.col("child_value").alias(f"_no_{column}"))
        out = out.join(to_all_tasks(missing), F.col(column) == F.col(f"_no_{column}"), "left")
        orphan = orphan | F.col(f"_no_{column}").isNotNull()
    reasons = F.array_compact(F.array(
        F.when(F.col(key).isNull(), F.lit("NULL_KEY")),
        F.when(F.col("_key").isNotNull(), F.lit("REPEATED_KEY")),
        F.when(orphan, F.lit("ORPHAN"))))
    return (out.withColumn("reason", reasons).where(F.size("reason") > 0)
            .select(*df.columns, "reason"))


def table_report(tables: dict[str, DataFrame],
                 quarantined: dict[str, DataFrame] | None = None) -> DataFrame:
    """One quality row per table.

    ``rows`` raw rows; ``exact_repeats`` rows minus distinct rows;
    ``repeated_keys`` key values on more than one row; ``null_keys`` rows
    with a NULL key; ``orphan_rows`` rows with a dangling foreign key.
    All but the first are read off the rows of ``quarantine_rows``: a row with
    a key value of its own cannot repeat another row.
    """
    parts = []
    for name, df in tables.items():
        key = F.col(PRIMARY_KEYS[name])
        bad = quarantined[name] if quarantined else quarantine_rows(tables, name)
        found = bad.groupBy(*bad.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy(key).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
            F.sum(F.when(F.array_contains("reason", "ORPHAN"), F.col("_n"))).alias("_orphans"))
        counts = found.agg(
            F.sum(F.col("_rows") - F.col("_distinct")).alias("exact_repeats"),
            F.count_if(key.isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
            F.sum(F.when(key.isNull(), F.col("_rows"))).alias("null_keys"),
            F.sum("_orphans").alias("orphan_rows"))
        # Both sides are single-row aggregates.
        report = df.agg(F.count(F.lit(1)).alias("rows")).crossJoin(counts)
        parts.append(report.select(
            F.lit(name).alias("table_name"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("rows", "exact_repeats", "repeated_keys", "null_keys",
                        "orphan_rows")]))
    return reduce(DataFrame.unionByName, parts)
