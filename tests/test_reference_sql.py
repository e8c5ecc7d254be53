"""Every report with a reference query must return exactly its rows.

The reference queries restate each definition in DuckDB SQL over the same
tables; both run on the small table sets, including the one with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, duck
from lapse.plans import clusters, daily, neighbors, samples, snapshots, text

CASES = [
    (daily, "select_app"), (daily, "tenure_days"), (daily, "dedupe_account_days"),
    (daily, "series_windows"), (daily, "multi_metric_windows"), (daily, "exclude_low_level"),
    (daily, "window_samples"), (daily, "horizon_labels"), (daily, "horizon_labels_literal"),
    (daily, "class_distribution"), (daily, "label_drift"), (daily, "window_funnel"), (daily, "quantized_series_windows"),
    (daily, "trailing_counters"), (daily, "label_settling"),
    (snapshots, "decode_snapshot_metrics"), (snapshots, "snapshot_audit"),
    (snapshots, "eligibility_funnel"), (snapshots, "three_state_funnel"),
    (snapshots, "snapshot_features"), (snapshots, "retention_labels"), (snapshots, "churn_labels"),
    (snapshots, "three_state_labels"), (snapshots, "backfill_snapshot_days"), (snapshots, "day_coverage_check"),
    (text, "ingest_day_lines"), (text, "day_lines_audit"), (text, "read_labeled_samples"),
    (text, "sample_lines_audit"),
    (samples, "score_binary"), (samples, "binary_metrics"), (samples, "auc"),
    (samples, "evaluate_batches"), (samples, "summarize_batches"),
    (neighbors, "nearest_neighbor"), (neighbors, "class_centroids"), (neighbors, "class_separation"),
    (neighbors, "nearest_centroid"), (neighbors, "mean_distance_classify"),
    (clusters, "cluster_profiles"), (clusters, "average_radius"), (clusters, "flag_rare_clusters"),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, tables, module, name):
    root, con = tables
    df = getattr(module, name)(spark, root)
    assert_same(df, con, getattr(module, name.upper() + "_SQL"))
