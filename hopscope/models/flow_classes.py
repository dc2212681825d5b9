"""Predict a flow's application class from its ports, packet sizes, flags and timing."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from hopscope.functions.packets import in_flow
from hopscope.models.forests import (
    build_feature_vector,
    fit_and_save,
    build_random_forest,
    assign_train_test_split,
)
from hopscope.plans.lineage import checkpoint_df
from hopscope.schemas import FLOW_KEY

FOREST_DEPTH = 8


def extract_flow_features(packets: DataFrame) -> DataFrame:
    """Build ``features`` for each flow. Most are ratios or min/max values, which do not grow with the hop count."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    duration = F.max("timestamp_seconds") - F.min("timestamp_seconds")
    payload_length = col("payload_length")
    feature_exprs = {
        "sightings": count("*"),
        "duration": duration,
        "mean_gap": duration / count("*"),
        "least_length": F.min("total_length"),
        "mean_length": avg("total_length"),
        "greatest_length": F.max("total_length"),
        "length_range": F.max("total_length").cast("long") - F.min("total_length"),
        "mean_payload": avg(when(payload_length > 0, payload_length)),
        "empty_share": fraction_where(payload_length == 0),
        "stamped_share": fraction_where(col("tsval").isNotNull()),
        "greatest_window": F.max("window_size"),
        "mss": F.max("mss"),
        **{
            f"{flag}_share": fraction_where(col("tcp_flags").startswith(f"[{flag}"))
            for flag in ("SYN", "FIN", "RST", "PSH")
        },
    }
    flows_df = (
        packets.filter(in_flow())
        .groupBy(*FLOW_KEY)
        .agg(*(expr.alias(name) for name, expr in feature_exprs.items()))
    )
    return flows_df.select(*FLOW_KEY, build_feature_vector(feature_exprs))


def get_consistent_labels(flow_labels: DataFrame) -> DataFrame:
    """Return the ``known_class`` of each labelled flow, dropping flows with conflicting labels."""
    labels_df = flow_labels.groupBy(*FLOW_KEY).agg(
        F.min("app_class").alias("known_class"), F.max("app_class").alias("other")
    )
    return labels_df.filter(col("known_class") == col("other")).drop("other")


def predict_classes(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Add ``predicted_class`` to :func:`extract_flow_features` output, using a model saved by :func:`classify_flows`."""
    predicted_class = lit(list(model.stages[0].labelsArray[0]))[
        col("prediction").cast("int")
    ]
    return model.transform(flows).select(
        *flows.columns, predicted_class.alias("predicted_class")
    )


def classify_flows(
    packets: DataFrame, flow_labels: DataFrame, model_path: str
) -> DataFrame:
    """Fit a model on the labelled ``train`` split, save it, and predict a class for every flow."""
    flows_df = checkpoint_df(
        extract_flow_features(packets)
        .join(get_consistent_labels(flow_labels), list(FLOW_KEY), "left")
        .withColumn(
            "split",
            when(col("known_class").isNull(), "unlabelled").otherwise(
                assign_train_test_split()
            ),
        )
    )
    # Reserving an index for unseen labels lets the forest be fitted even if the training data has only one class.
    indexer = StringIndexer(
        inputCol="known_class", outputCol="label", handleInvalid="keep"
    )
    model = fit_and_save(
        [indexer, build_random_forest(FOREST_DEPTH)],
        flows_df.filter("split = 'train'"),
        model_path,
    )
    if model is None:
        return flows_df.drop("features").withColumn(
            "predicted_class", lit(None).cast("string")
        )
    return predict_classes(model, flows_df).drop("features")
