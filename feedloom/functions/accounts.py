"""Column expressions for the account fields in a snapshot's ``data`` array."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get

# Maps each flattened field name to its nested path within a ``data`` element.
ACCOUNT_FIELDS = {
    "account_id": "id",
    "name": "name",
    "username": "username",
    "followers_count": "public_metrics.followers_count",
    "following_count": "public_metrics.following_count",
    "listed_count": "public_metrics.listed_count",
    "tweet_count": "public_metrics.tweet_count",
}


def account_values(field: str) -> Column:
    """Return an array of ``field`` for all accounts in a snapshot, with null for missing values."""
    return col(f"data.{ACCOUNT_FIELDS[field]}")


def account_value_at(field: str, position: int) -> Column:
    """Return ``field`` for the account at the 1-based ``position``, or null if out of bounds."""
    if position < 1:
        raise ValueError(f"accounts are counted from 1, not from {position}")
    return get(account_values(field), position - 1)
