"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from tallyhouse.functions import rules
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset

# Features with a lower standard deviation are constant up to rounding error and are ignored.
_MIN_STDDEV = 1e-9


def segment_users(
    transactions: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster users with k-means on four features, each scaled to unit variance."""
    features = {
        "log_count": log(count("*")),
        "mean_log_amount": avg(log(rules.absolute_amount())),
        "promo_share": avg(rules.has_promo().cast("int")),
        "transfer_share": avg(rules.is_transfer().cast("int")),
    }
    aggregates = [feature.alias(name) for name, feature in features.items()]
    users = materialize(transactions.groupBy("user_id").agg(*aggregates))
    stddevs = (
        users.agg(*[stddev_pop(name).alias(name) for name in features]).first().asDict()
    )
    non_constant = [name for name in features if (stddevs[name] or 0) > _MIN_STDDEV]
    scaled = [col(name) / stddevs[name] for name in non_constant]
    if not scaled:
        return users.withColumn("segment", lit(0))
    vectors = users.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to five segments by activity, amount size, promo usage and transfer share."""
    return segment_users(open_dataset(spark, data_dir).clean)
