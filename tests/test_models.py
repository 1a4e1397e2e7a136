"""Evaluate the ML models on held-out data or against a simple baseline."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from ringledger.plans import models
from ringledger.queries.common import latest_day
from ringledger.queries.plain_sql import load_query_sql
from ringledger.queries.subscribers import port_out_risk
from ringledger.schemas import PORTING_DETAILS
from tests.support import to_multiset, make_df, read_csv, run_sql, make_snapshot_df

HELD_OUT_SQL = """
    WITH out AS (FROM mnp_details WHERE nprefix IN ('QPI', 'QPE', 'QPQ'))
    SELECT DISTINCT msisdn, (msisdn IN (SELECT msisdn FROM out))::INT
    FROM udc_snapshots
    WHERE cdrtime = DATE '2025-12-25' AND msisdn LIKE '2011%' AND msisdn[-1] IN ('0', '1', '2')
      AND msisdn NOT IN (SELECT msisdn FROM out WHERE mnp_date <= DATE '2025-12-25')"""
FEATURES = (
    "cfb",
    "cfnrc",
    "cfnry",
    "hold",
    "caw",
    "dcf",
    "clir",
    "colp",
    "prbt",
    "cfu",
)


def test_scores_every_held_out_msisdn(spark, data_dir):
    predictions = port_out_risk(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        run_sql(data_dir, HELD_OUT_SQL)[1]
    )
    assert all(0 <= row.risk <= 1 for row in predictions)


def test_risk_meets_auc_and_calibration_thresholds_on_held_out_data(spark):
    predictions = port_out_risk(
        spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    ).toPandas()
    positives, negatives = (
        predictions.risk[predictions.ported_out == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.70
    assert predictions.risk.mean() == pytest.approx(
        predictions.ported_out.mean(), abs=0.03
    )


def test_saved_model_scores_new_data_and_ignores_held_out_labels(spark, tmp_path):
    rows = [
        {"msisdn": f"2011{n:03}", "obo": "1" if n < 100 else None} for n in range(300)
    ]
    train_positives = [row["msisdn"] for row in rows[:100] if row["msisdn"][-1] > "2"]
    held_out_positives = [
        row["msisdn"] for row in rows[100:] if row["msisdn"][-1] <= "2"
    ]
    port_outs = [
        (date(2026, 1, 9), msisdn, "2011", "QPI")
        for msisdn in train_positives + held_out_positives
    ]
    details_df = make_df(spark, PORTING_DETAILS, port_outs)
    model_path = str(tmp_path / "model")
    models.train_port_out_model(
        make_snapshot_df(spark, rows), details_df, date(2026, 1, 3), model_path
    )

    scoring_df = make_snapshot_df(
        spark, [{"obo": "1"}, {"obo": ""}, {"msisdn": "20100"}]
    )
    risks = dict(models.score_port_out_risk(scoring_df, model_path).collect())
    assert risks == pytest.approx({"20110": 1, "20111": 0}, abs=0.05)


def test_segments_fit_no_worse_than_most_frequent_vectors_baseline(
    spark, data_dir, tmp_path
):
    assignments = models.segment_subscriptions(
        latest_day(spark, data_dir), str(tmp_path / "s")
    ).collect()
    feature_bits_sql = " || ".join(
        f"bool_or(\"{name}\" = '1')::INT" for name in FEATURES
    )
    sql = f"SELECT mscid, {feature_bits_sql} FROM ({load_query_sql('latest_day')}) WHERE tick <> '' GROUP BY mscid"
    assert to_multiset(row[:2] for row in assignments) == to_multiset(
        run_sql(data_dir, sql)[1]
    )

    vector_counts = Counter(row.features for row in assignments)
    segment_sizes = Counter(row.segment for row in assignments)
    assert len({row[1:] for row in assignments}) == len(vector_counts)
    assert sorted(segment_sizes) == list(range(min(5, len(vector_counts))))
    assert {
        int(row["segment"]): int(row["size"]) for row in read_csv(tmp_path / "s")
    } == segment_sizes

    baseline_centroids = sorted(
        vector_counts, key=lambda features: (-vector_counts[features], features)
    )[:5]
    baseline_inertia = sum(
        min(
            (int(row.features, 2) ^ int(centroid, 2)).bit_count()
            for centroid in baseline_centroids
        )
        for row in assignments
    )
    clusters = [
        [list(row.features) for row in assignments if row.segment == segment]
        for segment in segment_sizes
    ]
    inertia = sum(
        len(cluster) * np.array(cluster, float).var(axis=0).sum()
        for cluster in clusters
    )
    assert inertia <= baseline_inertia
