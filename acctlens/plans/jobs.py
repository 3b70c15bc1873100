"""Jobs over a folder of shop tables.

Each job takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``), reads what it needs with the declared
schemas and returns a DataFrame. Parameters default to the values the
shop's reports use. Jobs that write (snapshots, clean tables, stream
sinks) write below a fresh folder in ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from acctlens.operators import (abuse, accounts, archive, baskets, closing, forecast, graph,
                                history, locations, logins, orders, pseudonyms, quality,
                                recovery, replay, reports, sales, sketches)
from acctlens.session import work_dir
from acctlens.sources import ingest
from acctlens.sources.growing import GrowingTables
from acctlens.sources.schemas import SCHEMAS
from acctlens.sources.snapshots import publish, published
from acctlens.sources.tables import read_raw, read_table, table_path

ALL_TABLES = list(SCHEMAS)


class Tables:
    """Lazy raw reads of the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_raw(self.spark, self.root, name)

    def all(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in ALL_TABLES}


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Reads and scans -----------------------------------------------------------

def table_scan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def sys_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.sys_log_ingest(spark, table_path(root, "sys_log"),
                                 work_dir(spark, "sys_log_ingest"))


def login_attempts_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.login_attempts_ingest(spark, table_path(root, "login_attempts"),
                                        work_dir(spark, "login_attempts_ingest"))


def orders_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest.orders_ingest(spark, table_path(root, "shop_orders"),
                                table_path(root, "order_lines"),
                                work_dir(spark, "orders_ingest"))


def table_write_clustered(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.table_write_clustered(
        t.sys_log, work_dir(spark, "sys_log_by_email"))


def users_by_last_name(spark, root, value="KVARNSTRÖM "):
    return reports.users_by_last_name(Tables(spark, root).users, value)


def users_by_street_name(spark, root, value="harbour lane"):
    return reports.users_by_street_name(Tables(spark, root).users, value)


def users_by_postal_code(spark, root, lo="40", hi="45"):
    return reports.users_by_postal_code(Tables(spark, root).users, lo, hi)


def syslog_by_email(spark, root, value: str | None = None):
    t = Tables(spark, root)
    if value is None:
        # The default lookup is the email of account 1: one value.
        row = t.users.where(F.col("user_id") == 1).select("email").first()
        value = row["email"] if row else ""
    return reports.syslog_by_email(t.sys_log, value)


# Audits ---------------------------------------------------------------------

def row_violations(spark, root):
    return quality.row_violations(Tables(spark, root).users)


def key_duplicates(spark, root):
    return quality.key_duplicates(Tables(spark, root).all())


def fk_orphans(spark, root):
    return quality.fk_orphans(Tables(spark, root).all())


def tables_audit(spark, root):
    """Validate every table; write the report, quarantines and audit rows."""
    tables = Tables(spark, root).all()
    out = work_dir(spark, "tables_audit")
    quality.row_violations(tables["users"]).write.parquet(f"{out}/row_violations")
    duplicates = _save(quality.key_duplicates(tables), f"{out}/key_duplicates")
    orphans = _save(quality.fk_orphans(tables), f"{out}/fk_orphans")
    quarantined = {name: _save(quality.quarantine_rows(tables, name, duplicates, orphans),
                               f"{out}/quarantine/{name}") for name in tables}
    return _save(quality.table_report(tables, quarantined), f"{out}/report")


def email_collisions(spark, root):
    return reports.email_collisions(Tables(spark, root).users)


def log_email_mismatch(spark, root):
    t = Tables(spark, root)
    return reports.log_email_mismatch(t.sys_log, t.users)


# Login reports --------------------------------------------------------------

def user_login_counts(spark, root):
    t = Tables(spark, root)
    return reports.user_login_counts(t.users, t.sys_log)


def user_last_logins(spark, root):
    t = Tables(spark, root)
    return reports.user_last_logins(t.users, t.sys_log)


def login_failure_counters(spark, root):
    return reports.login_failure_counters(Tables(spark, root).sys_log)


def last_failed_login(spark, root):
    return reports.last_failed_login(Tables(spark, root).sys_log)


def daily_login_stats(spark, root):
    return reports.daily_login_stats(Tables(spark, root).sys_log)


def ip_failure_report(spark, root):
    return reports.ip_failure_report(Tables(spark, root).sys_log)


def top_attacked_accounts(spark, root):
    t = Tables(spark, root)
    return reports.top_attacked_accounts(t.sys_log, t.users)


def new_ip_successes(spark, root):
    return reports.new_ip_successes(Tables(spark, root).sys_log)


def dormant_users(spark, root, as_of="2024-12-01 00:00:00"):
    t = Tables(spark, root)
    return reports.dormant_users(t.users, t.sys_log, as_of)


def unknown_email_attempts(spark, root):
    t = Tables(spark, root)
    return reports.unknown_email_attempts(t.users, t.login_attempts)


def user_activity_summary(spark, root):
    t = Tables(spark, root)
    return reports.user_activity_summary(t.users, t.sys_log, t.shop_orders,
                                         t.order_lines)


def login_sessions(spark, root):
    return logins.login_sessions(Tables(spark, root).sys_log)


def credential_stuffing_ips(spark, root):
    return logins.credential_stuffing_ips(Tables(spark, root).sys_log)


def shared_ip_account_groups(spark, root):
    return graph.shared_ip_account_groups(Tables(spark, root).sys_log)


# Login checks and the lockout replay -----------------------------------------

def login_verify_credentials(spark, root):
    t = Tables(spark, root)
    return logins.login_verify_credentials(t.users, t.login_attempts).select(
        "attempt_id", "user_id", "password_ok", "is_active")


def login_known_ip(spark, root):
    t = Tables(spark, root)
    return logins.login_known_ip(t.users, t.sys_log, t.login_attempts)


def passwords_hash(spark, root):
    t = Tables(spark, root)
    return logins.attempt_hashes(t.users, t.login_attempts)


def login_failure_bursts(spark, root):
    t = Tables(spark, root)
    verified = logins.login_verify_credentials(t.users, t.login_attempts)
    return logins.login_failure_bursts(verified)


def replay_table(spark, root, verified: DataFrame | None = None) -> DataFrame:
    """Run the lockout replay and write its outcomes as a table.

    ``verified`` are the attempts with their password checks, if these are at hand.
    """
    t = Tables(spark, root)
    out = replay.login_replay(t.users, t.sys_log, t.login_attempts, verified)
    return _save(out, work_dir(spark, "login_replay"))


def login_replay(spark, root):
    return replay_table(spark, root)


def lockout_intervals(spark, root):
    return replay.lockout_intervals(replay_table(spark, root))


def account_status_as_of(spark, root, at="2024-12-15 00:00:00"):
    return replay.account_status_as_of(Tables(spark, root).users,
                                       replay_table(spark, root), at)


def login_outcome_daily(spark, root):
    return replay.login_outcome_daily(replay_table(spark, root))


def login_location_check(spark, root):
    t = Tables(spark, root)
    ranges = spark.read.parquet(table_path(root, "ip_ranges"))
    verified = logins.login_verify_credentials(t.users, t.login_attempts)
    # The replay and the location check both go on from the same password checks.
    verified = _save(verified.select("attempt_id", "user_id", "attempted_at", "ip_address",
                                     "password_ok", "is_active"),
                     work_dir(spark, "verified_attempts"))
    return locations.login_location_check(verified, t.sys_log, ranges,
                                          replay_table(spark, root, verified))


def _growing_log(spark: SparkSession, root: str, folder: str | None) -> GrowingTables:
    """The login log with what was added to it below ``folder``, by default nothing yet."""
    return GrowingTables(spark, folder or work_dir(spark, "login_log"),
                         sys_log=table_path(root, "sys_log"))


def _attempts_batch(attempts: DataFrame) -> str:
    """Name of a batch of attempts, the same in every run over them."""
    low, high = attempts.agg(F.min("attempt_id"), F.max("attempt_id")).first()
    return f"attempts {low} to {high}"


NEW_LOG_ROWS = StructType([SCHEMAS["sys_log"]["sys_log_id"], SCHEMAS["login_attempts"]["attempt_id"],
                           *SCHEMAS["sys_log"].fields[1:]])


def syslog_append(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Add the judged attempts to the log as one new part; returns the new rows.

    Only the new rows are written. With the ``folder`` of an earlier run the log goes
    on from there, and attempts that it has already are not added again.
    """
    t, log = Tables(spark, root), _growing_log(spark, root, folder)
    batch = _attempts_batch(t.login_attempts)
    if not log.done(batch):
        new = accounts.syslog_append(log.read("sys_log", SCHEMAS["sys_log"]),
                                     replay_table(spark, root), t.login_attempts).outcomes
        log.publish(batch, added={"sys_log": log.write("sys_log", new)})
    return log.read("sys_log", NEW_LOG_ROWS, batch)


OVERVIEW = (
    "user_id bigint, email string, attempts bigint, successes bigint, failures bigint,"
    " success_pct double, last_success_at timestamp_ntz, last_failure_at timestamp_ntz,"
    " locked_until timestamp_ntz, effective_active boolean")


def login_log_close(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Judge the attempts, add them to the log and bring the account overview up to date.

    Outcomes, log and overview change together. A run over the same ``folder`` after a
    stop at any step gives the same tables: a batch that was published is only read.
    """
    t, books = Tables(spark, root), _growing_log(spark, root, folder)
    batch = _attempts_batch(t.login_attempts)
    if not books.done(batch):
        log = books.read("sys_log", SCHEMAS["sys_log"])
        judged = books.write("outcomes", replay.login_replay(t.users, log, t.login_attempts))
        outcomes = spark.read.parquet(judged)
        added = books.write("sys_log", accounts.syslog_append(log, outcomes,
                                                              t.login_attempts).outcomes)
        new = spark.read.schema(SCHEMAS["sys_log"]).parquet(added)
        overview = books.write("overview", closing.account_overview(
            t.users, log.unionByName(new), outcomes,
            t.login_attempts.agg(F.max("attempted_at")).first()[0]))
        books.publish(batch, added={"outcomes": judged, "sys_log": added},
                      replaced={"overview": overview})
    return books.read("overview", OVERVIEW)


FIRST_LOGINS = (
    "user_id bigint, signed_up_at timestamp_ntz, attempt_id bigint, first_login_at timestamp_ntz,"
    " ip_address string, wrong_passwords bigint")


def first_logins(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Admit the first login of every new account and record it in the log as a success.

    From then on its address is a known one. Runs over the same ``folder`` add no login
    twice.
    """
    t, log = Tables(spark, root), _growing_log(spark, root, folder)
    attempts = spark.read.schema(SCHEMAS["login_attempts"]).parquet(
        table_path(root, "signup_logins"))
    batch = f"first logins of {_attempts_batch(attempts)}"
    if not log.done(batch):
        calls = t.account_calls.select("call_id", F.col("called_at").alias("signed_up_at"),
                                       "email", "password", "is_active")
        signed_up = (accounts.users_add(t.users, t.account_calls).outcomes
                     .where(F.col("outcome") == "ADDED").select("call_id", "user_id")
                     .join(calls, "call_id"))
        found = log.write("first_logins", closing.first_logins(signed_up, attempts))
        entered = spark.read.parquet(found).where(F.col("attempt_id").isNotNull())
        rows = accounts.identity_assign(
            log.read("sys_log", SCHEMAS["sys_log"]),
            entered.withColumn("attempted_at", F.col("first_login_at"))
            .withColumn("is_authenticated", F.lit(True)),
            "sys_log_id", ["attempted_at", "attempt_id"])
        log.publish(batch, added={
            "first_logins": found,
            "sys_log": log.write("sys_log", rows.select(*NEW_LOG_ROWS.fieldNames()))})
    return log.read("first_logins", FIRST_LOGINS, batch)


ARCHIVED = StructType([*SCHEMAS["sys_log"].fields]).add("month", DateType())


def sys_log_archive(spark: SparkSession, root: str, folder: str | None = None,
                    cutoff: str = "2024-09-01 00:00:00") -> DataFrame:
    """Move log rows from before ``cutoff`` to an archive; returns the summary of all moved.

    Archive, remaining log and summary change together, so a run that stops loses and
    repeats nothing. With the ``folder`` of an earlier run, rows that came late are moved
    too, and rows that the archive has already are dropped from the log.
    """
    books = _growing_log(spark, root, folder)
    log = books.read("sys_log", SCHEMAS["sys_log"]).distinct()
    is_old = F.col("attempted_at") < F.lit(cutoff).cast("timestamp_ntz")
    old = archive.not_archived(
        log.where(is_old).withColumn("month", F.trunc("attempted_at", "month")),
        books.read("archive", ARCHIVED, partitioned=True))
    # Sorted into ranges of time, so that a task writes to few months.
    moved = books.write("archive", old.repartitionByRange("attempted_at", "sys_log_id"), "month")
    left = books.write("sys_log", log.where(~is_old))
    summary = books.write("summary", archive.merged_summaries(
        books.read("summary", archive.SUMMARY),
        archive.log_summary(spark.read.schema(ARCHIVED).parquet(moved))))
    books.publish(f"archived before {cutoff}", added={"archive": moved},
                  replaced={"sys_log": left, "summary": summary})
    return books.read("summary", archive.SUMMARY)


def analytics_export(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write accounts, log and orders under pseudonyms; returns the log's copy.

    Exports with the same ``secret`` can be joined. Without one, a new random secret is
    used once and forgotten.
    """
    t, out = Tables(spark, root), work_dir(spark, "analytics_export")
    names = pseudonyms.Pseudonyms(spark, secret or secrets.token_hex(32))
    publish(spark, out, pseudonyms.export_tables(t.users, t.sys_log, t.shop_orders, names))
    return published(spark, out, "sys_log")


# Account changes ------------------------------------------------------------

def users_resolve(spark, root):
    t = Tables(spark, root)
    return accounts.users_resolve(t.users, t.account_calls).select(
        "call_id", "resolved_user_id", "matched_by")


def identity_assign(spark, root):
    t = Tables(spark, root)
    calls = accounts.calls_of(t.account_calls, "add_user")
    return accounts.identity_assign(t.users, calls, "user_id",
                                    ["called_at", "call_id"],
                                    new_col="new_user_id").select(
        "call_id", "new_user_id")


def users_add(spark, root):
    t = Tables(spark, root)
    change = accounts.users_add(t.users, t.account_calls)
    out = work_dir(spark, "users_add")
    change.tables["users"].write.parquet(f"{out}/users")
    change.tables["mails"].write.parquet(f"{out}/mails")
    return _save(change.outcomes, f"{out}/outcomes")


def users_disable(spark, root):
    t = Tables(spark, root)
    change = accounts.users_disable(t.users, t.account_calls)
    out = work_dir(spark, "users_disable")
    return _save(change.tables["users"], f"{out}/users").select(
        "user_id", "is_active")


def users_delete(spark, root):
    t = Tables(spark, root)
    change = accounts.users_delete(t.users, t.account_calls, t.shop_orders,
                                   t.sys_log)
    out = work_dir(spark, "users_delete")
    publish(spark, out, {"outcomes": change.outcomes, "users": change.tables["users"],
                         "sys_log": change.tables["sys_log"]})
    return published(spark, out, "outcomes")


def _issued(spark, root):
    t = Tables(spark, root)
    return accounts.reset_codes_issue(t.users, t.account_calls)


def reset_codes_issue(spark, root):
    change = _issued(spark, root)
    out = work_dir(spark, "reset_codes_issue")
    change.tables["reset_codes"].write.parquet(f"{out}/reset_codes")
    change.tables["mails"].write.parquet(f"{out}/mails")
    return _save(change.outcomes.select(*accounts.RESET_CODE_COLUMNS),
                 f"{out}/outcomes")


def reset_codes_list(spark, root, as_of="2024-06-30 12:00:00"):
    return accounts.reset_codes_list(_issued(spark, root).tables["reset_codes"],
                                     as_of)


def _resets(spark, root):
    t = Tables(spark, root)
    codes = _issued(spark, root).tables["reset_codes"]
    return accounts.password_resets_apply(t.users, codes, t.account_calls), codes


def password_resets_apply(spark, root):
    change, _codes = _resets(spark, root)
    out = work_dir(spark, "password_resets_apply")
    change.tables["users"].write.parquet(f"{out}/users")
    change.tables["reset_codes"].write.parquet(f"{out}/reset_codes")
    return _save(change.outcomes, f"{out}/outcomes").select(
        "call_id", "outcome", "user_id", "applied")


def reset_code_status(spark, root):
    change, codes = _resets(spark, root)
    return accounts.reset_code_status(codes, change.outcomes,
                                      Tables(spark, root).account_calls)


def reset_code_latency(spark, root):
    return recovery.reset_code_latency(Tables(spark, root).users, _resets(spark, root)[1],
                                       reset_code_status(spark, root))


def lock_recovery(spark, root):
    """What accounts do after each lock, with resets from the call log and the login page."""
    t = Tables(spark, root)
    judged = replay_table(spark, root)
    page_calls = (spark.read.parquet(table_path(root, "reset_calls")).distinct()
                  .withColumn("user_id", F.lit(None).cast("bigint")))
    page_codes = accounts.reset_codes_issue(t.users, page_calls).tables["reset_codes"]
    resets = _resets(spark, root)[0].outcomes.unionByName(
        accounts.password_resets_apply(t.users, page_codes, page_calls).outcomes)
    return recovery.lock_recovery(replay.lockout_intervals(judged), judged, resets)


def account_calls_apply(spark, root):
    from acctlens.operators.calls import account_calls_apply as apply_calls
    t = Tables(spark, root)
    result = apply_calls(t.users, t.account_calls, t.shop_orders, t.sys_log)
    out = work_dir(spark, "account_calls_apply")
    for name, df in result.tables.items():
        df.write.parquet(f"{out}/{name}")
    return _save(result.outcomes, f"{out}/outcomes")


def account_history(spark, root):
    """Every account's versions, written as a table."""
    t = Tables(spark, root)
    found = history.account_history(t.users, t.account_calls, t.shop_orders)
    return _save(found, work_dir(spark, "account_history"))


# Orders -----------------------------------------------------------------------

def order_details(spark, root):
    t = Tables(spark, root)
    return orders.order_details(t.shop_orders, t.users, t.delivery_options,
                                t.payment_methods)


def order_line_details(spark, root):
    t = Tables(spark, root)
    return orders.order_line_details(t.order_lines, t.shop_orders, t.products,
                                     t.warehouse)


def product_catalog(spark, root):
    t = Tables(spark, root)
    return orders.product_catalog(t.products, t.suppliers, t.colors)


def order_totals(spark, root):
    t = Tables(spark, root)
    return orders.order_totals(t.shop_orders, t.order_lines)


def revenue_by_day(spark, root):
    t = Tables(spark, root)
    return orders.revenue_by_day(t.shop_orders, t.order_lines)


def revenue_by_product(spark, root):
    t = Tables(spark, root)
    return orders.revenue_by_product(t.order_lines, t.products)


def revenue_by_supplier_country(spark, root):
    t = Tables(spark, root)
    return orders.revenue_by_supplier_country(t.order_lines, t.products,
                                              t.suppliers)


def payment_delivery_mix(spark, root):
    t = Tables(spark, root)
    return orders.payment_delivery_mix(t.shop_orders, t.payment_methods,
                                       t.delivery_options)


def customer_order_stats(spark, root):
    t = Tables(spark, root)
    return orders.customer_order_stats(t.shop_orders, t.order_lines)


def top_products(spark, root):
    t = Tables(spark, root)
    return orders.top_products(t.order_lines, t.products)


def fulfilled_orders_unshipped(spark, root):
    t = Tables(spark, root)
    return orders.fulfilled_orders_unshipped(t.shop_orders, t.order_lines)


def line_price_drift(spark, root):
    t = Tables(spark, root)
    return orders.line_price_drift(t.order_lines, t.products)


def orders_without_lines(spark, root):
    t = Tables(spark, root)
    return orders.orders_without_lines(t.shop_orders, t.order_lines)


def warehouse_shipments(spark, root):
    t = Tables(spark, root)
    return orders.warehouse_shipments(t.order_lines, t.warehouse)


def rfm_segments(spark, root, as_of="2025-01-01"):
    t = Tables(spark, root)
    return orders.rfm_segments(t.shop_orders, t.order_lines, as_of)


def product_pairs(spark, root):
    return baskets.product_pairs(Tables(spark, root).order_lines)


def frequent_product_sets(spark, root):
    return baskets.frequent_product_sets(Tables(spark, root).order_lines)


# Estimates --------------------------------------------------------------------

def distinct_ips_approx(spark, root):
    return sketches.distinct_ips_approx(Tables(spark, root).sys_log)


def attempt_count_quantiles(spark, root):
    return sketches.attempt_count_quantiles(Tables(spark, root).sys_log)


def heavy_hitter_ips(spark, root):
    return sketches.heavy_hitter_ips(Tables(spark, root).sys_log)


def sys_log_sample(spark, root, fraction=0.01, seed=42):
    return sketches.sys_log_sample(Tables(spark, root).sys_log, fraction, seed)


def order_value_quantiles(spark, root):
    t = Tables(spark, root)
    return sketches.order_value_quantiles(
        orders.order_totals(t.shop_orders, t.order_lines))


# Learned jobs -----------------------------------------------------------------

def user_behavior_clusters(spark, root):
    from acctlens.operators import models
    t = Tables(spark, root)
    return models.user_behavior_clusters(t.users, t.sys_log, t.shop_orders,
                                         t.order_lines)


def product_recommendations(spark, root):
    from acctlens.operators import models
    t = Tables(spark, root)
    return models.product_recommendations(t.shop_orders, t.order_lines, t.products)


def login_risk_scores(spark, root):
    from acctlens.operators import models
    t = Tables(spark, root)
    return models.login_risk_scores(t.users, t.sys_log, t.login_attempts)


# Misuse and loyalty ------------------------------------------------------------

def weak_passwords(spark, root):
    t = Tables(spark, root)
    return abuse.weak_passwords(t.account_calls, accounts.users_add(t.users, t.account_calls)
                                .outcomes, _resets(spark, root)[0].outcomes)


def reset_code_abuse(spark, root):
    t = Tables(spark, root)
    sources = spark.read.parquet(table_path(root, "call_sources"))
    return abuse.reset_code_abuse(t.users, t.account_calls, _resets(spark, root)[0].outcomes,
                                  sources)


def attacks_by_user_type(spark, root):
    t = Tables(spark, root)
    verified = logins.login_verify_credentials(t.users, t.login_attempts)
    return abuse.attacks_by_user_type(t.users, verified, logins.login_failure_bursts(verified),
                                      lockout_intervals(spark, root))


def session_address_changes(spark, root):
    return logins.session_address_changes(Tables(spark, root).sys_log)


def buyer_retention(spark, root):
    t = Tables(spark, root)
    return orders.buyer_retention(t.shop_orders, t.order_lines)


def sales_mart(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the sales lines and their totals, published together; returns the totals."""
    t = Tables(spark, root)
    mart = GrowingTables(spark, folder or work_dir(spark, "sales_mart"))
    lines = mart.write("lines", sales.sales_lines(t.shop_orders, t.order_lines, t.products,
                                                  t.suppliers, t.users))
    totals = mart.write("totals", sales.sales_totals(spark.read.parquet(lines)))
    mart.publish("all", replaced={"lines": lines, "totals": totals})
    return spark.read.parquet(totals)


def shipping_backlog(spark, root):
    t = Tables(spark, root)
    return sales.shipping_backlog(t.shop_orders, t.order_lines)


def demand_forecast(spark, root):
    t = Tables(spark, root)
    return forecast.demand_forecast(t.shop_orders, t.order_lines)
