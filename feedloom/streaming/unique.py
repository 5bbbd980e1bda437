"""Streaming deduplication of posts, regardless of how late or how often they are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_posts(posts_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by post ID. The state store holds only the IDs and never evicts them."""
    valid_df = posts_df.filter(col("data.id").isNotNull()).select(
        col("data.id").alias("post_id"), "created_at", "data.lang", "data.text"
    )
    return valid_df.dropDuplicates(["post_id"])
