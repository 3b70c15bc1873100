"""acctlens: account, login-audit and order analytics on Apache Spark.

The library turns a small shop database (accounts, a login log, login
attempts, account procedure calls and orders) into DataFrame jobs:
reports over the login log, a batch and streaming replay of the timed
three-strike lockout rule, bulk account changes, data-quality audits
and order analytics.

Every operator is a plain function from DataFrames to a DataFrame.
Jobs in :mod:`acctlens.plans` read the Parquet tables of a folder and
wire the operators together.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
