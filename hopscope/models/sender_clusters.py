"""Cluster source addresses by behaviour to distinguish servers, clients and scanners without labelled data."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    try_divide,
)

from hopscope.functions.packets import volume_aggregates
from hopscope.plans.lineage import checkpoint_and_count
from hopscope.plans.shaping import run_concurrently

FEATURE_COLUMNS = ("packet_count", "mean_length", "peer_count", "service_count")


def build_sender_profiles(packets: DataFrame) -> DataFrame:
    """Compute each sender's packet count, mean packet length, and distinct destination address and port counts."""
    return (
        packets.groupBy("src_ip", "dst_ip", "dst_l4_port")
        .agg(*volume_aggregates(), F.count("total_length").alias("sized"))
        .groupBy("src_ip")
        .agg(
            F.sum("packet_count").alias("packet_count"),
            coalesce(try_divide(F.sum("total_bytes"), F.sum("sized")), lit(0.0)).alias(
                "mean_length"
            ),
            count_distinct("dst_ip").alias("peer_count"),
            count_distinct("dst_l4_port").alias("service_count"),
        )
    )


def cluster_senders(packets: DataFrame, k: int = 5, num_starts: int = 3) -> DataFrame:
    """Return sender profiles with a ``cluster`` assigned by k-means on log-scaled features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_starts`` seeded runs is used.
    """
    features = array_to_vector(
        array(*(log1p(greatest(col(name), lit(0))) for name in FEATURE_COLUMNS))
    )
    senders, count = checkpoint_and_count(
        build_sender_profiles(packets).withColumn("features", features)
    )
    if not count:
        return senders.drop("features").withColumn("cluster", lit(0))
    estimators = (
        KMeans(k=k, predictionCol="cluster", maxIter=100, seed=seed)
        for seed in range(num_starts)
    )
    models = run_concurrently(
        packets.sparkSession,
        *(partial(estimator.fit, senders) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(senders)
        .drop("features")
    )
