"""SQL access: the password-hash function and the two login views.

``register(spark, root)`` lets SQL users write
``SELECT * FROM user_logins`` or ``hash_password(pw, salt)``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from acctlens.functions.columns import HASH_INPUT_UNITS
from acctlens.plans import jobs

HASH_PASSWORD_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION hash_password(password STRING, salt STRING)
RETURNS STRING
RETURN upper(sha2(substring(encode(concat_ws('', password, upper(salt)), 'UTF-16LE'),
                            1, {2 * HASH_INPUT_UNITS}), 512))
"""


def register_functions(spark: SparkSession) -> None:
    """Define ``hash_password`` as a SQL function of this session."""
    spark.sql(HASH_PASSWORD_SQL)


def register_views(spark: SparkSession, root: str) -> None:
    """Temporary views over the tables under ``root``.

    Every table under its own name, plus ``user_logins`` (latest success
    and failure per account) and ``login_counts`` (attempts, successes,
    failures and success rate per account).
    """
    t = jobs.Tables(spark, root)
    for name, df in t.all().items():
        df.createOrReplaceTempView(name)
    jobs.user_last_logins(spark, root).createOrReplaceTempView("user_logins")
    jobs.user_login_counts(spark, root).createOrReplaceTempView("login_counts")


def register(spark: SparkSession, root: str) -> None:
    register_functions(spark)
    register_views(spark, root)
