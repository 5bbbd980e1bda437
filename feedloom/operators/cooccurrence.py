"""Hashtag co-occurrence: related tags, association rules and graph analysis.

Posts are never self-joined, so even a tag that appears in a third of them causes no join skew.
Combinations are generated within each post and partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from feedloom.functions import text
from feedloom.functions.posts import post_text
from feedloom.operators import graph, ranking, skew
from feedloom.workspace import materialize, materialize_measured

# Two tags share an edge if they co-occur in at least this many rows.
MIN_COOCCURRENCE_COUNT = 2
# Sets with more tags than this are pruned and repartitioned before their pairs are generated.
LARGE_TAG_SET_THRESHOLD = 64


class TagSets:
    """The distinct tag sets in a feed, with their row counts.

    Texts are scanned once, and combinations are generated once per distinct set regardless of repost volume.
    """

    def __init__(
        self, posts: DataFrame, wide_set: int = LARGE_TAG_SET_THRESHOLD
    ) -> None:
        """Build tag sets from posts, or from texts that already have ``tags`` and ``rows`` columns."""
        if "tags" not in posts.columns:
            tagged_posts = posts.filter(post_text().contains("#"))
            posts = tagged_posts.select(
                text.extract_hashtags(post_text()).alias("tags"), lit(1).alias("rows")
            )
        tag_sets = posts.groupBy(sort_array("tags").alias("tags")).agg(
            F.sum("rows").alias("rows")
        )
        num_tags = size("tags")
        self.sets, metrics = materialize_measured(
            tag_sets,
            "tag-sets",
            tagged=F.sum(when(num_tags > 0, col("rows"))),
            wide=count_if(num_tags > wide_set),
        )
        self.tagged_rows = metrics["tagged"] or 0
        self._is_wide = num_tags > wide_set if metrics["wide"] else None

    def singles(self) -> DataFrame:
        """Count the ``rows`` containing each ``tag``."""
        return _count_frequent_itemsets(
            self.sets.select(explode("tags").alias("tag"), "rows"), ["tag"], 1
        )

    def pairs(self, min_support: int) -> DataFrame:
        """Return the tag pairs ``a`` < ``b`` whose ``rows`` count is at least ``min_support``."""
        return _count_frequent_itemsets(
            _extend_combinations(self._by_first_tag(min_support), "b"),
            ["a", "b"],
            min_support,
        )

    def triples(self, pairs: DataFrame, min_support: int) -> DataFrame:
        """Return frequent triples ``a`` < ``b`` < ``c``, extending only frequent :meth:`pairs` (Apriori pruning)."""
        candidate_pairs = _extend_combinations(self._by_first_tag(min_support), "b")
        frequent_pairs = skew.lookup_join(
            candidate_pairs, pairs.select("a", "b"), ["a", "b"], "left_semi"
        )
        return _count_frequent_itemsets(
            _extend_combinations(frequent_pairs, "c"), ["a", "b", "c"], min_support
        )

    def links(self, min_support: int = MIN_COOCCURRENCE_COUNT) -> DataFrame:
        """Return :meth:`pairs` as weighted graph edges."""
        return self.pairs(min_support).toDF("src", "dst", "weight")

    def _by_first_tag(self, min_support: int) -> DataFrame:
        """Explode each set into one row per tag ``a``.

        Large sets are first pruned of tags below ``min_support``, then repartitioned to distribute the work
        across tasks. Pruning never drops a frequent itemset.
        """

        def explode_tags(tag_sets: DataFrame) -> DataFrame:
            return tag_sets.select("*", posexplode("tags").alias("at", "a"))

        if self._is_wide is None:
            return explode_tags(self.sets)
        large_set_tags = self.sets.filter(self._is_wide).withColumn(
            "set_id", sha2(array_join("tags", " "), 256)
        )
        large_set_tags = large_set_tags.select(
            "set_id", "rows", explode("tags").alias("tag")
        )
        frequent_tags = self.singles().filter(col("rows") >= min_support).select("tag")
        pruned = (
            skew.lookup_join(large_set_tags, frequent_tags, ["tag"], "left_semi")
            .groupBy("set_id", "rows")
            .agg(sort_array(collect_list("tag")).alias("tags"))
        )
        repartitioned = explode_tags(pruned).repartition("set_id", "a").drop("set_id")
        return explode_tags(self.sets.filter(~self._is_wide)).unionByName(repartitioned)


def _extend_combinations(combinations: DataFrame, output_col: str) -> DataFrame:
    """Extend each combination with every tag in its set that sorts after the combination's last tag."""
    remaining_tags = combinations.withColumn(
        "tags", F.slice("tags", col("at") + 2, size("tags"))
    ).drop("at")
    return remaining_tags.select("*", posexplode("tags").alias("at", output_col))


def _count_frequent_itemsets(
    combinations: DataFrame, tag_cols: list[str], min_support: int
) -> DataFrame:
    return (
        combinations.groupBy(*tag_cols)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") >= min_support)
    )


def find_related_tags(posts: DataFrame, limit: int = 5) -> DataFrame:
    """Return each tag's top related tags by Jaccard similarity (rows with both tags / rows with either)."""
    tag_sets = TagSets(posts)
    edges = tag_sets.links()
    for endpoint in ("src", "dst"):
        edges = skew.lookup_join(
            edges, tag_sets.singles().toDF(endpoint, f"{endpoint}_rows"), [endpoint]
        )
    jaccard = col("weight") / (col("src_rows") + col("dst_rows") - col("weight"))
    neighbors = graph.symmetrize_edges(
        edges.select("src", "dst", "weight", jaccard.alias("jaccard"))
    )
    order_by = [desc("jaccard"), desc("together"), "partner"]
    return ranking.top_n_per_group(
        neighbors.toDF("tag", "partner", "together", "jaccard"), "tag", order_by, limit
    )


def mine_association_rules(
    posts: DataFrame, min_support: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules from two tags to a third, with their support, confidence and lift."""
    tag_sets = TagSets(posts)
    pairs = materialize(tag_sets.pairs(min_support), "pairs")

    def make_rule(antecedent_a: str, antecedent_b: str, consequent: str) -> Column:
        return struct(
            col(antecedent_a).alias("tag_a"),
            col(antecedent_b).alias("tag_b"),
            col(consequent).alias("implied"),
        )

    candidate_rules = tag_sets.triples(pairs, min_support).select(
        inline(
            array(
                make_rule("a", "b", "c"),
                make_rule("a", "c", "b"),
                make_rule("b", "c", "a"),
            )
        ),
        col("rows").alias("support"),
    )
    confident_rules = (
        skew.lookup_join(
            candidate_rules,
            pairs.toDF("tag_a", "tag_b", "pair_rows"),
            ["tag_a", "tag_b"],
        )
        .withColumn("confidence", col("support") / col("pair_rows"))
        .filter(col("confidence") >= min_confidence)
    )
    lift = col("confidence") * tag_sets.tagged_rows / col("implied_rows")
    return skew.lookup_join(
        confident_rules, tag_sets.singles().toDF("implied", "implied_rows"), ["implied"]
    ).select("tag_a", "tag_b", "implied", "support", "confidence", lift.alias("lift"))


def find_tag_components(posts: DataFrame) -> DataFrame:
    """Return the connected component (``family``), component size and degree of each tag in the graph."""
    edges = materialize(TagSets(posts).links(), "links")
    degrees = (
        edges.select(explode(array("src", "dst")).alias("node")).groupBy("node").count()
    )
    components = graph.label_groups_by_min_node(
        graph.connected_components(edges).join(degrees, "node"), "component"
    )
    return components.select("node", "component", "size", "count").toDF(
        "tag", "family", "family_size", "links"
    )


def detect_tag_communities(posts: DataFrame) -> DataFrame:
    """Return the weighted degree (``strength``) and community of each tag in the graph."""
    communities = graph.label_groups_by_min_node(
        graph.detect_communities(TagSets(posts).links()), "community"
    )
    return communities.select(col("node").alias("tag"), "strength", "community")


def find_shortest_tag_paths(posts: DataFrame, source_tag: str) -> DataFrame:
    """Return the minimum hop count and predecessor of each tag reachable from ``source_tag``."""
    return graph.shortest_paths(
        TagSets(posts).links(), source_tag.lower()
    ).withColumnRenamed("node", "tag")


def compute_tag_affinity(
    posts: DataFrame, source_tag: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each tag in the graph by personalized PageRank from ``source_tag``. The scores sum to 1."""
    scores = graph.personalized_pagerank(
        TagSets(posts).links(), source_tag.lower(), iterations, damping
    )
    return scores.withColumnRenamed("node", "tag")
