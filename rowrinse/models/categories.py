"""Impute missing spending categories with a decision list (Yarowsky, 1994).

A transaction's features (the ``cue`` column) are its merchant, each word in the merchant name and
memo, and its amount bucket. The model is a table with one rule per feature, holding the feature's
most frequent category and a confidence score. The matching rule with the highest confidence gives
the prediction. Training and inference use aggregations and joins, so they scale to any number of
merchants, words and categories.

Many transactions share the same ``purchase`` (merchant, memo and amount bucket), so features are
extracted once per distinct purchase.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rowrinse.functions.amounts import strict_amount
from rowrinse.functions.columns import row_digest
from rowrinse.functions.dates import timestamp_ntz_literal
from rowrinse.functions.text import (
    blank_to_null,
    lower_ascii,
    normalize_category,
    normalize_merchant,
)
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.workspace import materialize

# Number of observations after which a feature's own statistics outweigh the prior for its type.
PRIOR_STRENGTH = 5

_FEATURE_KEYS = ["kind", "cue"]


class CategoryMetrics(NamedTuple):
    n_test_rows: int
    accuracy: float | None


def build_category_dataset(raw_df: DataFrame, test_from: datetime) -> DataFrame:
    """Return one row per ``txn_id`` with its ``known_category``, ``data_split`` and ``purchase``.

    Unlabeled transactions go to the ``fill`` split. Labeled transactions go to ``train`` if they
    first landed before ``test_from``, and to ``test`` otherwise.
    """
    known_category = F.min(normalize_category(col("category")))
    data_split = (
        when(known_category.isNull(), "fill")
        .when(F.min("landed_at") < timestamp_ntz_literal(test_from), "train")
        .otherwise("test")
    )
    amount = F.min(strict_amount(col("amt")))
    purchase = struct(
        normalize_merchant(F.min(blank_to_null(col("merchant")))).alias("shop"),
        lower_ascii(F.min(blank_to_null(col("memo")))).alias("memo"),
        floor(log2(F.abs(amount) + 1)).cast("string").alias("size"),
    )
    return (
        drop_blank_keys(raw_df, ["txn_id"])
        .groupBy("txn_id")
        .agg(
            known_category.alias("known_category"),
            data_split.alias("data_split"),
            purchase.alias("purchase"),
        )
    )


def learn_rules(transactions_df: DataFrame) -> DataFrame:
    """Learn a ``category`` and ``confidence`` for every feature in the ``train`` split.

    Confidence estimates a rule's accuracy on unseen rows. For rare features it is smoothed toward
    a prior based on the label consistency of the feature type, so a merchant seen once outweighs a
    memo word that recurred by chance.
    """
    train_df = transactions_df.filter(col("data_split") == "train")
    purchases_df = train_df.groupBy("purchase", "known_category").count()
    n = col("count")
    most_frequent = F.min(struct((-n).alias("rarity"), "known_category"))
    feature_stats_df = materialize(
        _extract_features(purchases_df)
        .groupBy(*_FEATURE_KEYS, "known_category")
        .agg(F.sum(n).alias("count"))
        .groupBy(*_FEATURE_KEYS)
        .agg(
            most_frequent["known_category"].alias("category"),
            (-most_frequent["rarity"]).alias("n_right"),
            F.sum(n).alias("n_seen"),
            try_divide(F.sum(n * (n - 1.0)), F.sum(n) - 1).alias("n_consistent"),
        )
    )
    n_recurring = F.sum(when(col("n_seen") > 1, col("n_seen")))
    consistency = zeroifnull(F.round(try_divide(F.sum("n_consistent"), n_recurring), 6))
    # Small enough to broadcast: one row for each of the five feature types.
    priors_df = broadcast(
        feature_stats_df.groupBy("kind").agg(consistency.alias("prior"))
    )
    smoothed_correct = col("n_right") - 1 + PRIOR_STRENGTH * col("prior")
    confidence = smoothed_correct / (col("n_seen") - 1 + PRIOR_STRENGTH)
    return feature_stats_df.join(priors_df, "kind").select(
        *_FEATURE_KEYS, "category", confidence.alias("confidence")
    )


def predict(transactions_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each transaction's ID, known category, split and ``predicted_category``."""
    # Use a digest as the join key to avoid copying a long memo to each of its exploded word rows.
    keyed_df = transactions_df.withColumn("digest", row_digest(["purchase"]))
    purchases_df = materialize(keyed_df.groupBy("digest", "purchase").count())
    best_category = F.max(struct("confidence", "category"))["category"]
    predictions_df = (
        join_skewed(
            _extract_features(purchases_df).select("digest", *_FEATURE_KEYS),
            rules_df,
            _FEATURE_KEYS,
            "left",
        )
        .groupBy("digest")
        .agg(best_category.alias("predicted_category"))
    )
    hot_keys = find_hot_keys_from_counts(purchases_df, ["digest"], "count")
    return join_skewed(
        keyed_df.drop("purchase"), predictions_df, ["digest"], "left", hot_keys
    ).drop("digest")


def evaluate(predictions_df: DataFrame) -> CategoryMetrics:
    is_correct = col("predicted_category").eqNullSafe(col("known_category"))
    test_df = predictions_df.filter(col("data_split") == "test")
    return CategoryMetrics(
        *test_df.agg(count("*"), avg(is_correct.cast("int"))).first()
    )


def _extract_features(purchases_df: DataFrame) -> DataFrame:
    """Return one row per purchase and feature. The constant ``any`` feature is the fallback."""
    features_by_kind = {
        "shop": array("purchase.shop"),
        "shop_word": _words(col("purchase.shop")),
        "memo_word": _words(col("purchase.memo")),
        "amount": array("purchase.size"),
        "any": array(lit("any")),
    }
    feature_structs = [
        struct(lit(kind).alias("kind"), values.alias("cue"))
        for kind, values in features_by_kind.items()
    ]
    features_df = purchases_df.select("*", inline(array(*feature_structs)))
    return features_df.withColumn("cue", explode("cue")).filter(col("cue").isNotNull())


def _words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))
