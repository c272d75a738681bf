"""Queries that train, save and apply the models on the service's tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowrinse.models import categories, fraud
from rowrinse.sinks.writers import write_parquet, write_report
from rowrinse.tables import read_table
from rowrinse.workspace import materialize, resolve_output_paths

TEST_FROM = datetime(2025, 2, 1)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train on reviews before ``test_from``, score all transactions and evaluate the test split."""
    output_names = ("model.json", "scores", "quality.json")
    model_path, scores_path, report_path = resolve_output_paths(
        spark, output, *output_names
    )
    features = fraud.build_transaction_features(
        read_table(spark, data_dir, "raw_transactions")
    )
    reviews = read_table(spark, data_dir, "fraud_reviews")
    labelled = materialize(fraud.with_labels(features, reviews, test_from))
    model = fraud.train(labelled)
    model.save(spark, model_path)
    scores = write_parquet(fraud.score(labelled, model), scores_path)
    write_report(spark, report_path, fraud.evaluate(scores)._asdict())
    return scores


def category_fill_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Learn category rules from the train split, predict all rows and evaluate the test split."""
    model_path, filled_path, report_path = resolve_output_paths(
        spark, output, "model", "filled", "quality.json"
    )
    raw_transactions = read_table(spark, data_dir, "raw_transactions")
    transactions = materialize(
        categories.build_category_dataset(raw_transactions, test_from)
    )
    rules = write_parquet(categories.learn_rules(transactions), model_path)
    predictions = write_parquet(categories.predict(transactions, rules), filled_path)
    write_report(spark, report_path, categories.evaluate(predictions)._asdict())
    return predictions
