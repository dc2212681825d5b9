from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from hopscope.models import elephants, flow_classes
from hopscope.models.forests import assign_train_test_split
from hopscope.models.load_forecast import forecast_switch_load
from hopscope.queries import estimates
from hopscope.queries.flows import FORWARDED_PACKETS_CTE
from hopscope.queries.shared_sql import FLOW_KEY, HAS_FLOW_KEY, ENRICHED_PACKETS_CTE
from hopscope.sources.tables import read_tables
from tests.support.tables import (
    assert_same_rows,
    packet,
    collect_rows,
    run_duckdb_query,
    make_table_df,
)

TRAIN_TEST_SPLIT_EXPR = "if((src_l4_port + dst_l4_port) % 5 = 0, 'test', 'train')"
LABELLED_FLOWS_SQL = f"""
SELECT *, if(known_class IS NULL, 'unlabelled', {TRAIN_TEST_SPLIT_EXPR}) AS split
FROM (SELECT DISTINCT {FLOW_KEY} FROM packets WHERE {HAS_FLOW_KEY})
LEFT JOIN (SELECT {FLOW_KEY}, max(app_class) AS known_class FROM flow_labels GROUP BY ALL
           HAVING count(DISTINCT app_class) = 1) USING ({FLOW_KEY})
"""
SIZED_FLOWS_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT {FLOW_KEY}, coalesce(sum(total_length), 0) >= 20000 AS is_elephant, {TRAIN_TEST_SPLIT_EXPR} AS split
FROM entered WHERE {HAS_FLOW_KEY} GROUP BY {FLOW_KEY} HAVING count(*) >= 5
"""
SENDER_PROFILES_SQL = """
SELECT src_ip, count(*) AS packet_count, coalesce(avg(total_length), 0) AS mean_length,
       count(DISTINCT dst_ip) AS peer_count, count(DISTINCT dst_l4_port) AS service_count
FROM packets GROUP BY ALL
"""
SWITCH_LOAD_SQL = f"""
WITH {ENRICHED_PACKETS_CTE}
SELECT switch_name, floor(us / 5e6)::BIGINT AS bucket, ln(1 + sum(greatest(total_length, 0))) AS y
FROM seen WHERE capture_direction = 'out' AND switch_name IS NOT NULL GROUP BY ALL
"""
SWITCH_GAPS_SQL = f"WITH {FORWARDED_PACKETS_CTE} SELECT switch_name, list(gap) AS gaps FROM forwarded WHERE gap > 0 GROUP BY ALL"


def test_every_flow_is_assigned_a_class_from_training_set(spark, data_dir):
    result = estimates.classify_flows(spark, data_dir)
    assert_same_rows(
        result.drop("predicted_class"), run_duckdb_query(data_dir, LABELLED_FLOWS_SQL)
    )
    rows = result.collect()
    assert {row.predicted_class for row in rows} <= {
        row.known_class for row in rows if row.split == "train"
    }


def test_classifier_learns_without_test_label_leakage(spark, sample_dir, tmp_path):
    packets, labels = read_tables(spark, sample_dir, "packets", "flow_labels")
    rows = collect_rows(
        flow_classes.classify_flows(packets, labels, str(tmp_path / "model"))
    )
    is_correct = [
        row["predicted_class"] == row["known_class"]
        for row in rows
        if row["split"] == "test"
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= 0.8

    corrupted_labels = labels.withColumn(
        "app_class",
        when(assign_train_test_split() == "test", "other").otherwise(col("app_class")),
    )
    retrained_result = flow_classes.classify_flows(
        packets.repartition(3), corrupted_labels, str(tmp_path / "again")
    )
    assert_same_rows(retrained_result.drop("known_class", "split"), rows)

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        flow_classes.predict_classes(
            saved_model, flow_classes.extract_flow_features(packets)
        ).drop("features"),
        rows,
    )


def test_single_training_class_is_always_predicted(spark, tmp_path):
    packets = make_table_df(spark, "packets", [packet(), packet(src_l4_port=7)])
    labels = make_table_df(spark, "flow_labels", [packet(app_class="web")])
    result = flow_classes.classify_flows(packets, labels, str(tmp_path / "model"))
    assert [row.predicted_class for row in result.collect()] == ["web", "web"]


def test_scores_every_flow_with_at_least_five_packets(spark, data_dir):
    result = estimates.predict_elephant_flows(spark, data_dir)
    assert_same_rows(result.drop("score"), run_duckdb_query(data_dir, SIZED_FLOWS_SQL))
    assert all(0 <= row.score <= 1 for row in result.collect())


def test_elephant_flow_model_meets_auc_threshold_on_test_split(spark, large_sample_dir):
    test_rows = (
        estimates.predict_elephant_flows(spark, large_sample_dir)
        .filter("split = 'test'")
        .collect()
    )
    elephant_scores, mouse_scores = (
        np.array([row.score for row in test_rows if row.is_elephant == label])
        for label in (True, False)
    )
    assert min(len(elephant_scores), len(mouse_scores)) >= 20
    assert (1 + np.sign(elephant_scores[:, None] - mouse_scores).mean()) / 2 >= 0.9


def test_early_flow_features_ignore_later_packets(spark):
    early_packets = [packet(timestamp_seconds=float(second)) for second in range(5)]
    all_packets = [
        *early_packets,
        packet(timestamp_seconds=4.0, total_length=9000, tcp_flags="[FIN,"),
    ]
    expected, actual = (
        elephants.extract_early_flow_features(
            make_table_df(spark, "packets", rows)
        ).collect()
        for rows in (early_packets, all_packets)
    )
    assert expected == actual != []


def _find_min_clustering_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(50):
        centroids = points[rng.choice(len(points), k)]
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_sender_clusters_have_low_kmeans_cost(spark, data_dir):
    result = estimates.cluster_senders(spark, data_dir)
    assert_same_rows(
        result.drop("cluster"),
        run_duckdb_query(data_dir, SENDER_PROFILES_SQL),
        tolerance=1e-12,
    )
    if rows := result.collect():
        points = np.log1p(np.maximum([row[1:5] for row in rows], 0))
        clusters, assignments = np.unique(
            [row.cluster for row in rows], return_inverse=True
        )
        centroids = np.array(
            [
                points[assignments == index].mean(axis=0)
                for index in range(len(clusters))
            ]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert set(clusters) <= set(range(5))
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
        assert distances[
            np.arange(len(rows)), assignments
        ].sum() <= 2 * _find_min_clustering_cost(points, 5)


def test_forecast_matches_dense_ridge_regression(spark, data_dir):
    load = Counter(
        {
            (row["switch_name"], row["bucket"]): row["y"]
            for row in run_duckdb_query(data_dir, SWITCH_LOAD_SQL)
        }
    )
    buckets = [bucket for _, bucket in load]
    expected = []
    for switch in {switch for switch, _ in load}:
        y = np.array(
            [load[switch, bucket] for bucket in range(min(buckets), max(buckets) + 1)]
        )
        design_matrix = np.column_stack([np.ones(len(y) - 2), y[1:-1], y[:-2]])
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, 1, 1]),
            design_matrix.T @ y[2:],
        )
        forecast = max(0.0, np.expm1(coefficients @ [1, y[-1], y[-2]]))
        coefficients_by_name = dict(zip(["intercept", "lag1", "lag2"], coefficients))
        expected.append(
            {
                "switch_name": switch,
                "bucket_count": len(y) - 2,
                **coefficients_by_name,
                "forecast_bytes": forecast,
            }
        )
    assert_same_rows(
        estimates.forecast_switch_load(spark, data_dir), expected, tolerance=1e-9
    )


def test_forecast_is_null_with_insufficient_history(spark, awkward_dir):
    packets = make_table_df(spark, "packets", [packet(), packet(timestamp_seconds=5.0)])
    result = forecast_switch_load(
        packets, *read_tables(spark, awkward_dir, "ports", "switches")
    )
    assert result.collect() == [("s1", 0, None, None, None, None)]


def test_learned_flowlet_gap_minimizes_within_class_variance(spark, data_dir):
    gaps_by_switch = {
        row["switch_name"]: np.array(row["gaps"])
        for row in run_duckdb_query(data_dir, SWITCH_GAPS_SQL)
    }
    rows = estimates.learn_flowlet_gap(spark, data_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(
        name for name, gaps in gaps_by_switch.items() if len(set(gaps)) > 1
    )
    for row in rows:
        gaps = gaps_by_switch[row.switch_name]
        costs = {
            threshold: sum(
                len(group) * np.log(group).var()
                for group in (gaps[gaps <= threshold], gaps[gaps > threshold])
            )
            for threshold in np.unique(gaps)[:-1]
        }
        assert (row.gap_count, row.short_count) == (
            len(gaps),
            (gaps <= row.gap_us).sum(),
        )
        assert costs[row.gap_us] == pytest.approx(min(costs.values()))
