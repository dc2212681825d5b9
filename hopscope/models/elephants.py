"""Predict elephant flows from their first packets, early enough to route them over a dedicated path."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, when

from hopscope.functions.arithmetic import sum_or_zero
from hopscope.models.forests import (
    build_feature_vector,
    fit_and_save,
    build_random_forest,
    assign_train_test_split,
)
from hopscope.operators.flows import get_ingress_flow_packets
from hopscope.plans.lineage import checkpoint_df
from hopscope.schemas import FLOW_KEY

NUM_INITIAL_PACKETS = 5
ELEPHANT_BYTES = 20_000
FOREST_DEPTH = 6
# Tells MLlib that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def extract_early_flow_features(ingress_packets: DataFrame) -> DataFrame:
    """Build ``features`` from each flow's first five packets, dropping flows with fewer.

    Expects the output of :func:`get_ingress_flow_packets`.
    """

    def get_packet_value(position: int, column: str) -> Column:
        return F.max(when(col("place") == position, col(column)))

    positions = range(1, NUM_INITIAL_PACKETS + 1)
    feature_exprs = {
        **{
            f"length_{position}": get_packet_value(position, "total_length")
            for position in positions
        },
        **{
            f"gap_{position}": get_packet_value(position, "timestamp_seconds")
            - get_packet_value(position - 1, "timestamp_seconds")
            for position in positions[1:]
        },
        "bytes": F.sum("total_length"),
        "length_range": F.max("total_length").cast("long") - F.min("total_length"),
        "greatest_payload": F.max("payload_length"),
        "pushes": count_if(col("tcp_flags").startswith("[PSH")),
        "closes": count_if(col("tcp_flags").rlike(r"^\[(FIN|RST)")),
    }
    # Spark applies the limit in every task before the shuffle, so a large flow shuffles only five rows per task.
    position = row_number().over(
        Window.partitionBy(*FLOW_KEY).orderBy("timestamp_seconds", "id")
    )
    return (
        ingress_packets.withColumn("place", position)
        .filter(col("place") <= NUM_INITIAL_PACKETS)
        .groupBy(*FLOW_KEY)
        .agg(
            count("*").alias("seen"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter(col("seen") == NUM_INITIAL_PACKETS)
        .select(*FLOW_KEY, build_feature_vector(feature_exprs))
    )


def score_flows(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Add ``score``, the elephant flow probability from 0 to 1, to the output of :func:`extract_early_flow_features`."""
    return model.transform(flows).select(
        *flows.columns, vector_to_array("probability")[1].alias("score")
    )


def predict_elephant_flows(
    packets: DataFrame,
    ports: DataFrame,
    links: DataFrame,
    model_path: str,
    elephant_bytes: int = ELEPHANT_BYTES,
) -> DataFrame:
    """Fit a model on the ``train`` split to predict which flows reach ``elephant_bytes``, save it, and score all flows."""
    ingress_df = get_ingress_flow_packets(packets, ports, links)
    labels_df = ingress_df.groupBy(*FLOW_KEY).agg(
        (sum_or_zero("total_length") >= elephant_bytes).alias("is_elephant")
    )
    flows_df = checkpoint_df(
        extract_early_flow_features(ingress_df)
        .join(labels_df, list(FLOW_KEY))
        .withColumn("split", assign_train_test_split())
    )
    label = (
        col("is_elephant").cast("double").alias("label", metadata=BINARY_LABEL_METADATA)
    )
    model = fit_and_save(
        [build_random_forest(FOREST_DEPTH)],
        flows_df.filter("split = 'train'").select("*", label),
        model_path,
    )
    scored_df = (
        flows_df.withColumn("score", lit(0.5))
        if model is None
        else score_flows(model, flows_df)
    )
    return scored_df.drop("features")
