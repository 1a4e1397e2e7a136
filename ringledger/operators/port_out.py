"""Predict port-out risk for home-operator MSISDNs from their subscriber profiles."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import profile
from ringledger.functions.carriers import HOME_OPERATOR, IS_ROUTED_TO_COMPETITOR
from ringledger.functions.profile import ACTIVITY_TIME_COLUMNS
from ringledger.functions.rules import is_set
from ringledger.schemas import ATTRIBUTES

_IDENTIFIER_COLUMNS = (
    "imsi",
    "epsimeisv",
    "impi",
    "epsuseripv4address",
    *profile.FORWARDING_LABELS,
)
_CATEGORICAL_COLUMNS = tuple(
    name
    for name in ATTRIBUTES
    if name not in ("msisdn", "vlradd", *_IDENTIFIER_COLUMNS, *ACTIVITY_TIME_COLUMNS)
)
_IDLE_DAY_THRESHOLDS = (3, 7, 14, 30, 60)
_NUM_HASHED_FEATURES = 1 << 14


def build_profile_features(snapshot: DataFrame) -> DataFrame:
    """Build a hashed ``features`` vector per home MSISDN from its lowest-``mscid`` subscription.

    Categorical codes are encoded by value, identifiers by presence and activity times by recency.
    """
    flags = [is_set(name) for name in ("vlradd", *_IDENTIFIER_COLUMNS)]
    flags += [
        profile.IS_ROAMING,
        f"{profile.IS_VOLTE} AND NOT {profile.IS_VOLTE_READY}",
    ]
    flags += [
        f"{name} > {days}"
        for name in ACTIVITY_TIME_COLUMNS
        for days in _IDLE_DAY_THRESHOLDS
    ]
    values_sql = ", ".join(
        [
            *_CATEGORICAL_COLUMNS,
            *(f"if({condition}, 'yes', 'no')" for condition in flags),
        ]
    )
    tokens_expr = f"transform(array({values_sql}), (value, place) -> hash(place, coalesce(value, '')))"
    idle_days = {
        name: F.expr(f"datediff(cdrtime, try_to_date(left({name}, 8), 'yyyyMMdd'))")
        for name in ACTIVITY_TIME_COLUMNS
    }
    tokens_df = (
        snapshot.filter(F.col("msisdn").startswith(HOME_OPERATOR.prefix))
        .withColumns(idle_days)
        .selectExpr("msisdn", "mscid", f"{tokens_expr} AS traits")
        .groupBy("msisdn")
        .agg(F.expr("min(struct(mscid, traits)).traits AS traits"))
    )
    hashing_tf = HashingTF(numFeatures=_NUM_HASHED_FEATURES, binary=True)
    return (
        hashing_tf.setInputCol("traits")
        .setOutputCol("features")
        .transform(tokens_df)
        .drop("traits")
    )


def build_labelled_examples(
    snapshots: DataFrame, details: DataFrame, base_day: date
) -> DataFrame:
    """Label home MSISDNs not yet ported out on ``base_day`` by whether they ported out later.

    MSISDNs ending in 0, 1 or 2 are marked ``held_out`` and reserved for model evaluation.
    """
    port_out_dates = (
        details.filter(IS_ROUTED_TO_COMPETITOR)
        .groupBy("msisdn")
        .agg(F.min("mnp_date").alias("left_on"))
    )
    return (
        build_profile_features(snapshots.filter(F.col("cdrtime") == base_day))
        .join(port_out_dates, "msisdn", "left")
        .filter(F.isnull("left_on") | (F.col("left_on") > base_day))
        .selectExpr(
            "msisdn",
            "features",
            "int(left_on IS NOT NULL) AS ported_out",
            "right(msisdn, 1) IN ('0', '1', '2') AS held_out",
        )
    )


def train_model(examples: DataFrame) -> LogisticRegressionModel:
    """Train a logistic regression model until convergence.

    Most features are not predictive of porting, so L1 regularization is used to prune them.
    """
    estimator = LogisticRegression(
        labelCol="ported_out",
        family="binomial",
        regParam=0.005,
        elasticNetParam=1.0,
        tol=1e-4,
    )
    return estimator.setMaxIter(2**31 - 1).fit(examples)


def predict_port_out_risk(
    model: LogisticRegressionModel, features_df: DataFrame
) -> DataFrame:
    """Add the predicted port-out probability as ``risk`` and drop ``features``."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return (
        model.transform(features_df).select(*features_df.columns, risk).drop("features")
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of ``risk`` against the ``ported_out`` label."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="ported_out"
    )
    return evaluator.evaluate(predictions)
