"""Model training and inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.models import classifier, followers, origin, suggestions, topics
from feedloom.operators import growth
from feedloom.plans.job import job
from feedloom.sources.tables import Source, read_table
from feedloom.workspace import new_output_path


@job("account_lookups", shown_by=["size_band"])
def follower_gain_model(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate followers gained per post for each account size band, controlling for elapsed time.

    Fits gain = intercept + per_post * activity + per_day * days to the deltas in ``follower_growth`` by least
    squares. ``size_band`` is the number of digits in the follower count. Bands that cannot be fitted have null
    coefficients.
    """
    return followers.fit_gain_regression(
        growth.compute_intervals(read_table(spark, source, "account_lookups"))
    )


@job("account_lookups", shown_by=["account_id", "taken_at"])
def follower_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each account's follower forecast against actual counts, holding out the last week.

    ``predicted`` extrapolates from the last known count, ``baseline``, at the account's typical growth rate. An
    account needs at least five observations before the holdout week.
    """
    return followers.backtest(read_table(spark, source, "account_lookups"))


@job("account_lookups", shown_by=["-size", "account_id"])
def account_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster accounts into segments by size, posting rate and growth.

    ``size``, ``posting`` and ``growth`` are the signed logarithms of followers, posts per day and gain per day,
    and ``segment`` is the k-means cluster. An account must have been observed for at least a day.
    """
    return followers.cluster_accounts(
        read_table(spark, source, "account_lookups"), segments
    )


@job("posts")
def predict_post_country(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stored_model: str | None = None,
    max_countries: int = origin.MAX_COUNTRIES,
    max_weights: int = classifier.MAX_WEIGHTS,
) -> DataFrame:
    """Predict the country of posts without a geo-tag and, for validation, of the last week's geo-tagged posts.

    Trains a classifier on the words and languages of older geo-tagged posts and saves it to ``output``. Pass that
    folder as ``stored_model`` to score all posts of a later capture without retraining. Words are feature-hashed
    into a model with ``max_weights`` weights, so a higher value reduces collisions in a large vocabulary. The job
    fails if the places span more than ``max_countries`` countries.
    """
    posts = read_table(spark, source, "posts", numbered=True)
    if stored_model:
        return origin.predict(posts, classifier.load(spark, stored_model))
    training_posts, scoring_posts = origin.split(posts)
    model = origin.train(training_posts, max_countries, max_weights)
    if model:
        classifier.save(spark, model, output or new_output_path(spark, "origin-model"))
    return origin.predict(scoring_posts, model)


@job("hashtag_posts")
def suggest_hashtags(
    spark: SparkSession, source: Source, max_weights: int = classifier.MAX_WEIGHTS
) -> DataFrame:
    """Suggest five hashtags for each post in the last week, using a model trained on earlier weeks' text.

    The candidates are the 50 most frequent tags, and a post's own hashtags are excluded from its features. Returns
    posts with at least one candidate tag, listing those tags as ``actual`` alongside the ``suggested`` ones. Words
    are feature-hashed into a model with ``max_weights`` weights.
    """
    posts = read_table(spark, source, "hashtag_posts", numbered=True)
    return suggestions.suggest_for_recent_posts(posts, max_weights=max_weights)


@job("hashtag_posts", shown_by=["-day", "-posts", "topic"])
def hashtag_feed_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Extract topics from the #America feed, with their representative words, hashtags and daily share.

    Each hashtag community is a topic, labeled with its first tag in sort order. Each distinct post is assigned to
    the topic matching the most of its words and hashtags, or to the null topic if none match.
    """
    return topics.topics_by_day(read_table(spark, source, "hashtag_posts"))
