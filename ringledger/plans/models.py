"""Train, save and apply the machine learning models."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from ringledger.operators import port_out, segments
from ringledger.plans.steps import side_by_side
from ringledger.storage.exports import export_csv
from ringledger.storage.workspace import checkpoint_reliably

log = logging.getLogger(__name__)


def train_port_out_model(
    snapshots: DataFrame, porting_details: DataFrame, base_day: date, model_path: str
) -> DataFrame:
    """Train on ``base_day``, save the model to a new path and score the holdout set."""
    examples = checkpoint_reliably(
        port_out.build_labelled_examples(snapshots, porting_details, base_day)
    )
    train_df = examples.filter("NOT held_out")
    holdout_df = examples.filter("held_out").drop("held_out")
    if train_df.isEmpty():
        log.warning(
            "no number to learn from on %s: no model is saved, every risk is 0.5",
            base_day,
        )
        return holdout_df.selectExpr("msisdn", "ported_out", "0.5D AS risk")

    model = port_out.train_model(train_df)
    predictions = port_out.predict_port_out_risk(model, holdout_df)
    _, auc = side_by_side(
        snapshots.sparkSession,
        lambda: model.save(model_path),
        lambda: port_out.area_under_roc(predictions),
    )
    log.info("saved %s; held-out area under the ROC curve: %.3f", model_path, auc)
    return predictions


def score_port_out_risk(snapshot: DataFrame, model_path: str) -> DataFrame:
    """Predict port-out risk for every home number in a daily snapshot using a saved model."""
    model = LogisticRegressionModel.load(model_path)
    return port_out.predict_port_out_risk(
        model, port_out.build_profile_features(snapshot)
    )


def segment_subscriptions(
    snapshot: DataFrame, summary_path: str, num_segments: int = 5
) -> DataFrame:
    """Cluster a daily snapshot, export segment sizes and feature rates, and return assignments."""
    vectors = segments.build_feature_vectors(snapshot)
    model = segments.fit_segments(vectors, num_segments)
    export_csv(segments.describe_segments(model).orderBy("segment"), summary_path)
    return segments.assign_segments(vectors, model)
