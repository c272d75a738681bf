"""Transaction fraud scoring with a logistic regression trained on analyst review labels.

Spark ML fits the weights. They are stored as JSON and applied without a shuffle, so scoring costs
little more than the scan.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    floor,
    from_json,
    lit,
    log1p,
    pmod,
    sign,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from rowrinse import storage
from rowrinse.functions.amounts import strict_amount
from rowrinse.functions.dates import (
    age_band,
    strict_date,
    strict_hour,
    timestamp_ntz_literal,
)
from rowrinse.functions.text import normalize_category
from rowrinse.operators.cleanse import drop_blank_keys, to_flag
from rowrinse.operators.versions import get_latest_per_key
from rowrinse.tables import KEY_COLUMNS, literal_table

# One-hot encoded features, with one weight per level.
CATEGORICAL_FEATURES = (
    "amount_sign",
    "hour",
    "quarter_of_day",
    "weekday",
    "category",
    "gender",
    "age_band",
)
FEATURES = ("log_amount", *CATEGORICAL_FEATURES)

# L2 regularization strength. It is fixed, so its effect shrinks as the training set grows.
RIDGE_PENALTY = 10.0
# Categories are free text, so they are hashed to this many levels. That bounds the model's size,
# and still gives every category a weight.
MAX_CATEGORY_LEVELS = 2**20

# Task completion order affects the last digits of the weights. Rounding makes them reproducible.
_WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class FraudModel:
    """Log-odds coefficients: an intercept, a log-amount slope, and one per categorical level."""

    intercept: float
    per_log_amount: float
    weights: dict[str, dict[str, float]]

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        return cls(**json.loads(storage.read_text(spark, path)))

    def chance(self, category_weight: Column) -> Column:
        terms = [self.per_log_amount * col("log_amount"), category_weight] + [
            from_json(lit(json.dumps(level_weights)), "map<string, double>")[
                col(feature)
            ]
            for feature, level_weights in self.weights.items()
            if feature != "category"
        ]
        return 1 / (1 + exp(-sum(map(zeroifnull, terms), self.intercept)))


class FraudMetrics(NamedTuple):
    """Evaluation metrics for the test split. ROC AUC is None unless both classes are present."""

    n_test_rows: int
    n_frauds: int
    area_under_roc: float | None
    brier_score: float | None


def build_transaction_features(raw_transactions: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for each transaction's latest version. Invalid values count as missing."""
    amount = strict_amount(col("amt"))
    trans_date = strict_date(col("trans_date"))
    hour = strict_hour(col("trans_time"))
    category = normalize_category(col("category"))
    categorical_exprs = {
        "amount_sign": coalesce(sign(amount).cast("string"), lit("unknown")),
        "hour": hour,
        "quarter_of_day": floor(hour / 6),
        "weekday": weekday(trans_date),
        "category": when(
            category.isNotNull(), pmod(xxhash64(category), MAX_CATEGORY_LEVELS)
        ),
        "gender": to_flag(col("gender")),
        "age_band": age_band(strict_date(col("dob")), trans_date),
    }
    versions = drop_blank_keys(raw_transactions, ["txn_id", *KEY_COLUMNS]).select(
        "txn_id",
        "landed_at",
        log1p(F.abs(amount)).alias("log_amount"),
        *[expr.cast("string").alias(name) for name, expr in categorical_exprs.items()],
    )
    return get_latest_per_key(versions, ["txn_id"], ["landed_at"]).drop("landed_at")


def with_labels(
    features: DataFrame, reviews: DataFrame, test_from: datetime
) -> DataFrame:
    """Add ``fraud_label`` from the latest review, and assign ``data_split`` by review time."""
    is_train = col("reviewed_at") < timestamp_ntz_literal(test_from)
    labels = get_latest_per_key(
        reviews, ["txn_id"], ["reviewed_at", "review_id"]
    ).select(
        "txn_id",
        (col("is_fraud") == 1).cast("int").alias("fraud_label"),
        when(is_train, "train").otherwise("test").alias("data_split"),
    )
    return features.join(labels, "txn_id", "left").fillna({"data_split": "unreviewed"})


def train(labelled: DataFrame) -> FraudModel:
    """Fit the model on the ``train`` split only.

    One featureless row per class acts as a prior, so the fit is defined even with no fraud cases.
    """
    train_df = labelled.filter(col("data_split") == "train").select(
        "fraud_label", *FEATURES
    )
    levels = _collect_factor_levels(train_df)
    if not levels:
        return FraudModel(0.0, 0.0, {})
    prior = literal_table(labelled.sparkSession, [(0,), (1,)], "fraud_label int")
    examples = train_df.unionByName(prior, allowMissingColumns=True)
    lr_model = LogisticRegression(
        labelCol="fraud_label",
        family="binomial",
        regParam=RIDGE_PENALTY / examples.count(),
        standardization=False,
        tol=1e-4,
    ).fit(_with_feature_vector(examples, levels))

    slope, *level_weights = (
        lr_model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    )
    weights = {feature: {} for feature in CATEGORICAL_FEATURES}
    for (feature, level), weight in zip(levels, level_weights, strict=True):
        weights[feature][level] = weight
    return FraudModel(round(lr_model.intercept, _WEIGHT_DIGITS), slope, weights)


def score(features: DataFrame, model: FraudModel) -> DataFrame:
    """Replace the feature columns with ``score``, the predicted fraud probability."""
    category_weights = model.weights.get("category", {}).items()
    weights = literal_table(
        features.sparkSession, category_weights, "category string, _weight double"
    )
    weighted = features.join(broadcast(weights), "category", "left")
    return weighted.withColumn("score", model.chance(col("_weight"))).drop(
        *FEATURES, "_weight"
    )


def evaluate(scored: DataFrame) -> FraudMetrics:
    test_df = scored.filter(col("data_split") == "test")
    label = col("fraud_label")
    squared_error = (col("score") - label) ** 2
    totals = test_df.agg(count("*"), count_if(label == 1), avg(squared_error))
    n_rows, n_frauds, brier = totals.first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="fraud_label"
    )
    auc = evaluator.evaluate(test_df) if 0 < n_frauds < n_rows else None
    return FraudMetrics(n_rows, n_frauds, auc, brier)


def _collect_factor_levels(examples: DataFrame) -> list[tuple[str, str]]:
    """Collect distinct (feature, level) pairs: a few dozen plus up to ``MAX_CATEGORY_LEVELS``."""
    levels = (
        examples.unpivot([], list(CATEGORICAL_FEATURES), "factor", "level")
        .dropna()
        .distinct()
    )
    return sorted(map(tuple, levels.collect()))


def _with_feature_vector(
    examples: DataFrame, levels: list[tuple[str, str]]
) -> DataFrame:
    """Add the ``features`` vector: the log amount followed by the one-hot encoded levels."""
    tokens = array_compact(
        array(*[concat(lit(f"{name}="), name) for name in CATEGORICAL_FEATURES])
    )
    vocabulary = [f"{feature}={level}" for feature, level in levels]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "tokens", "levels")
    assembler = VectorAssembler(
        inputCols=["log_amount", "levels"], outputCol="features"
    )
    tokenized = examples.withColumn("tokens", tokens).fillna({"log_amount": 0.0})
    return assembler.transform(encoder.transform(tokenized))
