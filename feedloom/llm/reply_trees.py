"""Select the best root-to-leaf paths in reply trees, using only self-joins and built-in expressions.

*Messages* have the columns tree_id, message_id, parent_id, role, text and score. Each self-join doubles the
ancestor distance (pointer jumping), so a thread of n messages takes about log2(n) joins. These joins carry only
ids and sums. Paths are never collected into a single row, and texts are joined once, to the selected paths.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from feedloom.llm.batches import sanitized_text
from feedloom.workspace import materialize, materialize_measured


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to messages, each replying to the previous one in its conversation.

    Duplicate rows are kept. Null turns sort last, and ties are broken by role and text.
    Rows with a null ``conv_id`` form one conversation. Message ids are assigned globally over evenly sized
    range partitions, so a long conversation is spread across many tasks.
    """
    normalized = turns.select(
        col("conv_id").alias("tree_id"), "turn", _role(), sanitized_text().alias("text")
    )
    sort_keys = "tree_id", asc_nulls_last("turn"), "role", "text"
    partitioned = normalized.withColumn(
        "range", spark_partition_id()
    ).repartitionByRange(*sort_keys, "range")
    index_cols = {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(index_cols), "turns"
    )
    # Compute one offset per partition to make the row ids consecutive across partitions.
    offset = F.sum(count("*")).over(Window.orderBy("range")) - F.max("place")
    with_offsets = indexed.join(
        indexed.groupBy("range").agg(offset.alias("shift")), "range"
    )
    message_id = col("place") + col("shift")
    id_cols = message_id.alias("message_id"), (message_id - 1).alias("parent_id")
    return with_offsets.select(
        "tree_id", *id_cols, "role", "text", lit(0.0).alias("score")
    )


def select_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return (tree_id, branch, path_score, turn, role, text) per message on each tree's top ``max_branches`` paths.

    Paths are ranked by mean message score, then by length (both descending), then by leaf id.
    ``branch`` is 1-based and ``turn`` is 0-based. A null score counts as 0, and a null role or text as empty.
    A message whose parent is null or missing is a root, and messages in or below a cycle are excluded. Null is
    a valid ``tree_id`` or ``message_id``. Messages are deduplicated by keeping the row with the highest
    score, with ties broken by parent, role and text. Other columns are ignored.
    """
    messages = materialize(_deduplicate_messages(messages), "messages")
    *jump_tables, final_table = _build_ancestor_tables(
        messages.select("node", "up", lit(1).cast("bigint").alias("depth"), "total")
    )
    parents = messages.select(col("up").alias("node")).dropna().distinct()
    leaves = final_table.filter(col("up").isNull()).join(parents, "node", "left_anti")

    rank_window = Window.partitionBy("node.tree").orderBy(
        desc("path_score"), desc("depth"), "node"
    )
    path_nodes = (
        leaves.withColumn("path_score", col("total") / col("depth"))
        .select(
            F.row_number().over(rank_window).alias("branch"),
            "path_score",
            "node",
            (col("depth") - 1).alias("turn"),
        )
        .filter(col("branch") <= max_branches)
    )
    # Rebuild the paths from the longest jump to the shortest, adding each node's ancestor at that distance.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("up").alias("node"), (col("turn") - 2**level).alias("turn")
        )
        node_and_ancestor = inline(array(struct("node", "turn"), ancestor))
        joined = path_nodes.join(
            jump_table.select("node", "up").dropna(), "node", "left"
        )
        path_nodes = joined.select("branch", "path_score", node_and_ancestor).filter(
            col("turn") >= 0
        )
    with_texts = path_nodes.join(messages, "node")
    return with_texts.select(
        col("node.tree").alias("tree_id"),
        "branch",
        "path_score",
        "turn",
        "role",
        "text",
    )


def _role() -> Column:
    return coalesce("role", lit("")).alias("role")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def build_node_key(column: str) -> Column:
        message_id = col(column).cast(messages.select("message_id").schema[0].dataType)
        return struct(col("tree_id").alias("tree"), message_id.alias("message"))

    normalized = messages.select(
        build_node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), build_node_key("parent_id")).alias("up"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("total"),
        _role(),
        sanitized_text().alias("text"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("total"), "up", "role", "text")
    )
    return (
        normalized.withColumn("version", row_number)
        .filter("version = 1")
        .drop("version")
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables: table k has each node's ancestor 2**k steps ``up``, and that path's ``depth`` and ``total``.

    In the last table, ``up`` is null and the depth and score sums reach the root, except for nodes in or below a cycle.
    """
    has_ancestor = col("up").isNotNull()
    levels = [nodes]
    n_unresolved = nodes.filter(has_ancestor).count()
    while n_unresolved:
        ancestors = nodes.toDF("up", "further", "more_depth", "more_total")
        sums = [
            col(name) + coalesce(f"more_{name}", lit(0)) for name in ("depth", "total")
        ]
        next_jumps = (
            nodes.filter(has_ancestor)
            .join(ancestors, "up", "left")
            .select("node", "further", *sums)
        )
        nodes, metrics = materialize_measured(
            nodes.filter(~has_ancestor).union(next_jumps), "jumps", open=count("up")
        )
        levels.append(nodes)
        n_unresolved = metrics["open"] if metrics["open"] < n_unresolved else 0
    return levels
