"""Estimate the most mentioned handles with a fixed-size summary.

Uses a Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable Summaries" (2012).
With k counters and N total mentions, counts are never overestimated and are at most N / (k + 1) too low.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, when

from feedloom.operators import handles, ranking
from feedloom.sources.store import LoadId
from feedloom.streaming.sinks import Sink
from feedloom.workspace import cached

DEFAULT_NUM_COUNTERS = 2000

# Sentinel key for the total mention count. No handle is empty, and no handle's count exceeds the total.
_TOTAL_KEY = ""


def find_heavy_hitter_handles(
    posts: DataFrame,
    sink: Sink,
    min_share: float = 0.005,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return all handles with at least ``min_share`` of mentions, and none below ``min_share - 1 / counters``."""
    summary_table = sink.table("result")
    is_total = col("handle") == _TOTAL_KEY

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        counts = batch.select(
            explode(array("handle", lit(_TOTAL_KEY))).alias("handle"),
            lit(1).alias("count"),
        )
        if summary_table.exists():
            counts = counts.union(summary_table.read())
        counts = counts.groupBy("handle").agg(F.sum("count").alias("count"))
        # The total ranks first, followed by the retained handles and then the highest-ranked evicted handle.
        with cached(
            ranking.top_n_overall(
                counts, ranking.count_desc_order("handle"), counters + 2
            )
        ) as top_counts:
            max_evicted_count = (
                top_counts.filter(col("position") == counters + 2)
                .agg(F.max("count"))
                .scalar()
            )
            decremented_count = col("count") - coalesce(
                when(~is_total, max_evicted_count), lit(0)
            )
            summary_table.replace(
                top_counts.select("handle", decremented_count.alias("count")).filter(
                    col("count") > 0
                ),
                load,
            )

    def build_report() -> DataFrame:
        total = summary_table.read().agg(F.max("count")).scalar()
        estimates = (
            summary_table.read()
            .filter(~is_total)
            .toDF("handle", "estimate")
            .withColumn("total", total)
        )
        is_candidate = col("estimate") >= (min_share - 1 / counters) * col("total")
        return estimates.filter(is_candidate).orderBy(desc("estimate"), "handle")

    return sink.each_batch(
        posts.select(handles.explode_mentions()), process_batch, build_report
    )
