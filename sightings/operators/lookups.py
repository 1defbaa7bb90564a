"""Address-search results: the current account table, conflicts and searches that never hit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_accounts_merge(lookup_rows: DataFrame) -> DataFrame:
    """One row per account from its latest (observed_at, seq) search result.

    `lookup_rows` must hold each seq once, since n_lookups counts them. Columns: account, complete_address, subdivision_id, searched, first_seen_at, last_seen_at,
    n_lookups. A NULL address in the latest result is kept.
    """
    latest = F.max_by(F.struct("complete_address", "subdivision_id", "searched"), F.struct("observed_at", "seq"))
    folded = (
        lookup_rows.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            latest.alias("v"),
            F.min("observed_at").alias("first_seen_at"),
            F.max("observed_at").alias("last_seen_at"),
            F.count(F.lit(1)).alias("n_lookups"),
        )
    )
    return folded.select(
        "account", "v.complete_address", "v.subdivision_id", "v.searched", "first_seen_at", "last_seen_at", "n_lookups"
    )


def lookup_account_conflicts(lookup_rows: DataFrame) -> DataFrame:
    """Accounts reported with two or more distinct addresses or groups."""
    return (
        lookup_rows.where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            F.count_distinct("complete_address").alias("n_addresses"),
            F.count_distinct("subdivision_id").alias("n_groups"),
        )
        .where((F.col("n_addresses") >= 2) | (F.col("n_groups") >= 2))
    )


def lookup_misses(lookup_attempts: DataFrame) -> DataFrame:
    """Searched texts none of whose searches succeeded.

    Input: one row per lookup seq with request_key, status, observed_at and outcome.
    Output: searched, n_attempts, n_not_found (404s), last_observed_at.
    """
    return (
        lookup_attempts.groupBy(F.col("request_key").alias("searched"))
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_if(F.col("status") == 404).alias("n_not_found"),
            F.max("observed_at").alias("last_observed_at"),
            F.max(F.col("outcome") == "ok").alias("_hit"),
        )
        .where(~F.col("_hit"))
        .drop("_hit")
    )


# Reference SQL (DuckDB) for searches that never succeeded.
LOOKUP_MISSES_SQL = """
SELECT request_key AS searched, count(*) AS n_attempts, count(*) FILTER (WHERE status = 404) AS n_not_found,
       max(observed_at) AS last_observed_at
FROM (SELECT DISTINCT * FROM responses) WHERE kind = 'lookup'
GROUP BY request_key
HAVING NOT bool_or(status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
"""

_LOOKUP_ROWS = """
SELECT DISTINCT seq, request_key AS searched, json_extract_string(body, '$.waterAccountNumber') AS account,
       json_extract_string(body, '$.completeAddress') AS complete_address,
       json_extract_string(body, '$.subdivisionId') AS subdivision_id, observed_at
FROM responses WHERE kind = 'lookup' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
LOOKUP_ACCOUNTS_MERGE_SQL = f"""
SELECT account, v.a AS complete_address, v.g AS subdivision_id, v.s AS searched,
       first_seen_at, last_seen_at, n_lookups
FROM (
  SELECT account, arg_max({{'a': complete_address, 'g': subdivision_id, 's': searched}}, (observed_at, seq)) AS v,
         min(observed_at) AS first_seen_at, max(observed_at) AS last_seen_at, count(*) AS n_lookups
  FROM ({_LOOKUP_ROWS}) WHERE account IS NOT NULL GROUP BY account
)
"""
LOOKUP_ACCOUNT_CONFLICTS_SQL = f"""
SELECT account, count(DISTINCT complete_address) AS n_addresses, count(DISTINCT subdivision_id) AS n_groups
FROM ({_LOOKUP_ROWS}) WHERE account IS NOT NULL GROUP BY account
HAVING count(DISTINCT complete_address) >= 2 OR count(DISTINCT subdivision_id) >= 2
"""
