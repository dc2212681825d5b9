"""Shared helpers for the two flow classifiers: the train/test split and a reproducible random forest."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, least, lit, when

from hopscope.plans.lineage import checkpoint_df
from hopscope.schemas import FLOW_KEY

TEST_SPLIT_MODULUS = 5
FLOWS_PER_TASK = 20_000
# Sentinel for missing values. Real features are non-negative, so a tree can isolate it with a split.
MISSING_VALUE = -1.0


def assign_train_test_split() -> Column:
    """Assign about 20% of flows to ``test``, the rest to ``train``. Both directions of a connection share a split."""
    is_test = (
        col("src_l4_port").cast("long") + col("dst_l4_port")
    ) % TEST_SPLIT_MODULUS == 0
    return when(is_test, "test").otherwise("train")


def build_feature_vector(feature_cols: Iterable[str]) -> Column:
    """Build the ``features`` vector from a flow's transport protocol and ports, followed by ``feature_cols``."""
    ports = col("src_l4_port"), col("dst_l4_port")
    values = [col("protocol") == "TCP", *ports, least(*ports), *map(col, feature_cols)]
    imputed = (coalesce(value.cast("double"), lit(MISSING_VALUE)) for value in values)
    return array_to_vector(array(*imputed)).alias("features")


def build_random_forest(depth: int) -> RandomForestClassifier:
    """Create a random forest with a fixed seed that predicts ``label`` from ``features``."""
    return RandomForestClassifier(
        numTrees=20,
        maxDepth=depth,
        maxBins=64,
        featureSubsetStrategy="onethird",
        seed=0,
    )


def fit_and_save(
    stages: Sequence[Estimator], flows: DataFrame, path: str
) -> PipelineModel | None:
    """Fit a pipeline of ``stages`` and save it to ``path``, which must not exist. Return None if ``flows`` is empty.

    Random forest sampling depends on partitioning and row order. Both are derived from the flow keys and row count
    alone, so training produces the same model on any cluster.
    """
    count = flows.count()
    if not count:
        return None
    train_df = checkpoint_df(
        flows.repartition(1 + count // FLOWS_PER_TASK, *FLOW_KEY).sortWithinPartitions(
            *FLOW_KEY
        )
    )
    Pipeline(stages=list(stages)).fit(train_df).save(path)
    # Reload the model to drop its training summary, which would serialise the SparkSession into every task.
    return PipelineModel.load(path)
