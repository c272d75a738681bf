"""Train/test splits, held-out metrics and data leakage checks for the ML models."""

import json
from collections import defaultdict
from datetime import datetime
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from rowrinse.functions.dates import timestamp_ntz_literal
from rowrinse.models import categories, fraud
from rowrinse.models.queries import TEST_FROM, category_fill_model, fraud_score_model
from rowrinse.sinks.writers import write_parquet
from rowrinse.sources.readers import read_stage
from rowrinse.tables import read_table, table_path
from rowrinse.workspace import materialize_and_count
from tests import plain
from tests.support import assert_rows_equal, read_table_rows, table


@pytest.fixture(scope="module")
def scored(spark, medium_dir, tmp_path_factory):
    # A session can't be serialized once it has observed metrics, so models must not reference it.
    materialize_and_count(spark.range(1))
    output_dir = tmp_path_factory.mktemp("fraud")
    return output_dir, fraud_score_model(spark, medium_dir, str(output_dir))


@pytest.fixture(scope="module")
def filled(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("categories")
    return output_dir, category_fill_model(spark, medium_dir, str(output_dir))


class TestFraud:
    def test_every_transaction_has_latest_label_and_valid_score(self, spark, data_dir):
        reviews = read_table_rows(data_dir, "fraud_reviews")
        reviews.sort(key=lambda review: (review["reviewed_at"], review["review_id"]))
        labels = {
            review["txn_id"]: (
                int(review["is_fraud"] == 1),
                "train" if review["reviewed_at"] < TEST_FROM else "test",
            )
            for review in reviews
        }
        txn_ids = {
            row["txn_id"]
            for row in read_table_rows(data_dir, "raw_transactions")
            if all(plain.is_filled(row[name]) for name in ("txn_id", "acct_num", "ssn"))
        }
        scores_df = fraud_score_model(spark, data_dir)
        expected = [
            (txn_id, *labels.get(txn_id, (None, "unreviewed")), True)
            for txn_id in txn_ids
        ]
        assert_rows_equal(
            scores_df.withColumn("score", col("score").between(0, 1)), expected
        )

    def test_held_out_auc_meets_threshold_and_matches_report(self, scored):
        output_dir, scores_df = scored
        test_rows = scores_df.filter("data_split = 'test'").collect()
        non_fraud_scores, fraud_scores = (
            [row.score for row in test_rows if row.fraud_label == x] for x in (0, 1)
        )
        auc = (
            np.sign(np.subtract.outer(fraud_scores, non_fraud_scores)).mean() + 1
        ) / 2
        report = json.loads((output_dir / "quality.json").read_text())
        assert auc >= 0.7
        assert report["area_under_roc"] == pytest.approx(auc, abs=0.01)

    def test_held_out_labels_do_not_leak_into_scores(
        self, spark, medium_dir, scored, tmp_path
    ):
        is_held_out = col("reviewed_at") >= timestamp_ntz_literal(TEST_FROM)
        label = col("is_fraud")
        flipped_reviews_df = read_table(spark, medium_dir, "fraud_reviews").withColumn(
            "is_fraud", when(is_held_out, 1 - label).otherwise(label)
        )
        raw_df = read_table(spark, medium_dir, "raw_transactions")
        write_parquet(flipped_reviews_df, table_path(str(tmp_path), "fraud_reviews"))
        write_parquet(raw_df, table_path(str(tmp_path), "raw_transactions"))
        rescored_df = fraud_score_model(spark, str(tmp_path))
        assert_rows_equal(
            rescored_df.drop("fraud_label"), scored[1].drop("fraud_label")
        )

    def test_saved_model_reproduces_scores(self, spark, medium_dir, scored):
        output_dir, scores_df = scored
        features_df = fraud.build_transaction_features(
            read_table(spark, medium_dir, "raw_transactions")
        )
        model = fraud.FraudModel.load(spark, str(output_dir / "model.json"))
        assert_rows_equal(
            fraud.score(features_df, model), scores_df.select("txn_id", "score")
        )

    def test_rare_predictive_category_raises_score_at_high_cardinality(
        self, spark, empty_dir
    ):
        is_rare = col("id") < 2
        raw_df = spark.range(30_002).select(
            col("id").cast("string").alias("txn_id"),
            *[lit("1").alias(key) for key in ("acct_num", "ssn")],
            when(is_rare, "rare")
            .otherwise(expr("string(id % 10000)"))
            .alias("category"),
        )
        raw_df = read_table(spark, empty_dir, "raw_transactions").unionByName(
            raw_df, True
        )
        features_df = fraud.build_transaction_features(raw_df)
        txn_id = col("txn_id").cast("int")
        label = ((txn_id < 2) | (txn_id > 27_000)).cast("int")
        train_df = features_df.withColumns(
            {"fraud_label": label, "data_split": lit("train")}
        )
        scores = dict(
            fraud.score(features_df.filter(txn_id < 3), fraud.train(train_df)).collect()
        )
        assert scores["0"] > 1.1 * scores["2"]


class TestCategories:
    def test_every_transaction_has_correct_split_and_category_seen_in_training(
        self, spark, data_dir
    ):
        versions = defaultdict(list)
        for row in read_table_rows(data_dir, "raw_transactions"):
            versions[row["txn_id"]].append(row)
        expected = []
        for txn_id in filter(plain.is_filled, versions):
            raw_labels = filter(
                plain.is_filled, (row["category"] for row in versions[txn_id])
            )
            label = min(
                (plain.lower_ascii(text).strip(" ") for text in raw_labels),
                default=None,
            )
            is_before_cutoff = (
                min(row["landed_at"] for row in versions[txn_id]) < TEST_FROM
            )
            split = "train" if is_before_cutoff else "test"
            expected.append((txn_id, label, split if label else "fill"))

        predictions_df = category_fill_model(spark, data_dir)
        assert_rows_equal(predictions_df.drop("predicted_category"), expected)
        train_labels = {label for _, label, split in expected if split == "train"}
        assert {
            row.predicted_category for row in predictions_df.collect()
        } <= train_labels

    def test_held_out_accuracy_meets_threshold_and_matches_report(self, filled):
        output_dir, predictions_df = filled
        test_rows = predictions_df.filter("data_split = 'test'").collect()
        accuracy = np.mean(
            [row.predicted_category == row.known_category for row in test_rows]
        )
        report = json.loads((output_dir / "quality.json").read_text())
        assert accuracy >= 0.7
        assert report == {
            "n_test_rows": len(test_rows),
            "accuracy": pytest.approx(accuracy),
        }

    def test_saved_model_reproduces_predictions_without_labels(
        self, spark, medium_dir, filled
    ):
        output_dir, predictions_df = filled
        unlabeled_df = read_table(spark, medium_dir, "raw_transactions").withColumn(
            "category", lit("")
        )
        transactions_df = categories.build_category_dataset(unlabeled_df, TEST_FROM)
        result_df = categories.predict(
            transactions_df, read_stage(spark, str(output_dir / "model"))
        )
        compare_cols = ["txn_id", "predicted_category"]
        assert_rows_equal(
            result_df.select(compare_cols), predictions_df.select(compare_cols)
        )

    def test_last_token_of_long_memo_can_determine_prediction(self):
        filler = " ".join(map("".join, product(ascii_lowercase, repeat=3)))
        labeled_rows = [("kibble", "pets"), ("diesel", "fuel"), ("diesel", "fuel")] * 9
        rows = [*labeled_rows, (f"{filler * 10} kibble", None)]
        raw_df = table(
            "txn_id string, memo string, category string",
            *[(str(i), *row) for i, row in enumerate(rows)],
        ).withColumns(
            {
                "merchant": lit(""),
                "amt": lit(""),
                "landed_at": timestamp_ntz_literal(TEST_FROM),
            }
        )
        transactions_df = categories.build_category_dataset(raw_df, datetime.max)
        predictions_df = categories.predict(
            transactions_df, categories.learn_rules(transactions_df)
        )
        assert_rows_equal(
            predictions_df.filter("data_split = 'fill'"), [("27", None, "fill", "pets")]
        )
