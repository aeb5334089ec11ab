"""Identity resolution: link user ids by case-insensitive UUID matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    when,
)

from tallyhouse.core.directories import (
    deduplicate_users,
    with_test_flag,
    with_user_kind,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.dataset import open_dataset


def _lowercase_uuid(df: DataFrame) -> DataFrame:
    return df.withColumn("user_uuid", lower("user_uuid"))


def _filter_nonempty_uuids(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty UUID, which identifies no user, and lowercase the rest."""
    return _lowercase_uuid(df.filter("user_uuid != ''"))


def compare_test_list(
    users: DataFrame, test_users: DataFrame, raw: DataFrame
) -> DataFrame:
    """Reconcile the test user list with directory flags, returning a row per listed or flagged UUID.

    The result is 'not_listed' if the UUID is only flagged in the directory, 'not_flagged' if any
    user with that UUID is unflagged, 'no_such_user' if no user has it, and 'agreed' otherwise.
    """
    listed_uuids = test_users.select(col("test_user_uuid").alias("user_uuid"))
    user_flags = deduplicate_users(users).select("user_uuid", "is_test_user")
    test_flag = col("is_test_user")
    accounts = (
        _filter_nonempty_uuids(
            user_flags.unionByName(listed_uuids, allowMissingColumns=True)
        )
        .groupBy("user_uuid")
        .agg(
            bool_or(test_flag.isNull()).alias("is_listed"),
            count_if(test_flag != 0).alias("flagged_users"),
            count_if(test_flag == 0).alias("unflagged_users"),
        )
        .filter("is_listed OR flagged_users > 0")
    )
    raw_counts = (
        _filter_nonempty_uuids(raw)
        .groupBy("user_uuid")
        .agg(count("*").alias("raw_rows"))
    )
    verdict = (
        when(~col("is_listed"), "not_listed")
        .when(col("unflagged_users") > 0, "not_flagged")
        .when(col("flagged_users") == 0, "no_such_user")
        .otherwise("agreed")
    )
    account_stats = accounts.join(raw_counts, "user_uuid", "left").fillna(
        {"raw_rows": 0}
    )
    return account_stats.withColumn("verdict", verdict)


def attribute_by_uuid(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Match guest and unknown-user rows to known users by UUID.

    Each row gets a candidate count, and a recovered user id if there is exactly one candidate.
    """
    uuid_user_pairs = (
        _filter_nonempty_uuids(users).select("user_uuid", "user_id").distinct()
    )
    is_unambiguous = count("*") == 1
    uuid_lookup = (
        with_test_flag(uuid_user_pairs, users)
        .groupBy("user_uuid")
        .agg(
            count("*").alias("candidate_users"),
            when(is_unambiguous, F.max("user_id")).alias("recovered_user_id"),
            when(is_unambiguous, F.max("is_test")).alias("is_test_user"),
        )
    )
    unattributed = with_user_kind(raw, users).filter(
        "user_kind IN ('guest', 'unknown')"
    )
    return lookup_join(_lowercase_uuid(unattributed), uuid_lookup, "user_uuid").select(
        "_ingest_seq",
        "transaction_id",
        "user_id",
        coalesce("candidate_users", lit(0)).alias("candidate_users"),
        "recovered_user_id",
        "is_test_user",
    )


def cluster_identities(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user id with its cluster's id, size and whether it contains a test user.

    The cluster id is the minimum user id in the cluster. Users that share a UUID are each linked
    to the minimum user id for that UUID rather than pairwise.
    """
    identities = raw.selectExpr("user_id", "user_uuid", "false AS is_test").unionByName(
        users.selectExpr("user_id", "user_uuid", "is_test_user != 0 AS is_test")
    )
    pairs = materialize(
        _lowercase_uuid(identities.filter("user_id IS NOT NULL"))
        .groupBy("user_id", "user_uuid")
        .agg(bool_or("is_test").alias("is_test"))
    )
    shared_uuids = (
        pairs.filter("user_uuid != ''")
        .groupBy("user_uuid")
        .agg(F.min("user_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(pairs, shared_uuids, "user_uuid", "inner").select(
        "user_id", "first_holder"
    )
    members = (
        pairs.groupBy("user_id")
        .agg(bool_or("is_test").alias("is_test"))
        .join(
            connected_components(edges).withColumnRenamed("node", "user_id"),
            "user_id",
            "left",
        )
        .withColumn("cluster_id", coalesce("component", "user_id"))
    )
    cluster_stats = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), bool_or("is_test").alias("has_test_user")
    )
    enriched_members = lookup_join(members, cluster_stats, "cluster_id")
    return enriched_members.select(
        "user_id", "cluster_id", "cluster_size", "has_test_user"
    )


def check_test_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test user list with the user directory's flags and count the affected rows."""
    dataset = open_dataset(spark, data_dir)
    return compare_test_list(dataset.users, dataset.test_users, dataset.raw)


def recover_unattributed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover user ids for guest and unknown-user rows whose UUID matches exactly one user."""
    dataset = open_dataset(spark, data_dir)
    return attribute_by_uuid(dataset.raw, dataset.users)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids transitively by shared UUID to find duplicate accounts and account rings."""
    dataset = open_dataset(spark, data_dir)
    return cluster_identities(dataset.raw, dataset.users)
