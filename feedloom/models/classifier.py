"""A naive Bayes classifier over the distinct terms of a post."""

import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrays_zip, col, lit, sort_array

from feedloom.sources import files

# Terms are hashed into buckets, and the model stores one 8-byte weight per label and bucket. Capping the number
# of weights bounds the size of the model sent to the executors, regardless of vocabulary size.
MAX_WEIGHTS = 1 << 21
# Total pseudocount per label for additive smoothing, divided evenly across the buckets.
PRIOR_PSEUDOCOUNT = 4000

_COMPLETION_MARKER = ".complete"


def fit(
    examples: DataFrame,
    labels: Sequence[str],
    with_scores: bool = False,
    max_weights: int = MAX_WEIGHTS,
) -> PipelineModel:
    """Fit on ``terms`` and ``label`` without vocabulary pruning. ``labels`` must list exactly the labels present.

    The model adds ``predicted`` and, optionally, per-label ``scores`` to rows with ``terms``, without a shuffle.
    """
    num_buckets = max(max_weights // len(labels), 1)
    hasher = HashingTF(
        inputCol="terms", outputCol="features", binary=True, numFeatures=num_buckets
    )
    indexed = examples.withColumn(
        "index", array_position(lit(list(labels)), col("label")) - 1
    )
    scores_col = "scores" if with_scores else ""
    estimator = NaiveBayes(
        labelCol="index",
        rawPredictionCol=scores_col,
        probabilityCol="",
        smoothing=PRIOR_PSEUDOCOUNT / num_buckets,
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(labels)
    )
    return PipelineModel(
        [hasher, estimator.fit(hasher.transform(indexed)), label_decoder]
    )


def top_labels(labels: Sequence[str], k: int) -> Column:
    """Return the top ``k`` labels of a transformed row, in descending order of ``scores``."""
    scored_labels = arrays_zip(
        vector_to_array(col("scores")).alias("score"), lit(list(labels)).alias("label")
    )
    return F.slice(sort_array(scored_labels, asc=False), 1, k)["label"]


def save(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a new model version in ``folder``, then write the completion marker that makes it current."""
    path = f"{folder}/model-{time.time_ns()}"
    model.save(path)
    files.create_text(spark, f"{path}{_COMPLETION_MARKER}", "")


def load(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model in ``folder`` that :func:`save` marked as complete."""
    names = files.list_child_names(spark, folder) if files.exists(spark, folder) else []
    markers = [name for name in names if name.endswith(_COMPLETION_MARKER)]
    if not markers:
        raise FileNotFoundError(f"no model has been stored in {folder}")
    return PipelineModel.load(
        f"{folder}/{markers[-1].removesuffix(_COMPLETION_MARKER)}"
    )
