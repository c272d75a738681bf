"""Queries that run each operator over the full corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from rowrinse.llm.decontamination import find_contamination
from rowrinse.llm.jaccard_join import cluster_near_duplicates
from rowrinse.llm.language_id import fit_language_model, identify_languages
from rowrinse.llm.mixing import plan_mix
from rowrinse.llm.personal_data import DETECTORS, find_personal_data
from rowrinse.llm.quality_classifier import fit_quality_network, score_quality
from rowrinse.llm.quality_rules import BASE_RULES, apply_rules
from rowrinse.llm.secret_scan import BASE_PATTERNS, find_secrets
from rowrinse.llm.spans import summarize_spans
from rowrinse.llm.substring_dedup import remove_repeated_passages
from rowrinse.llm.tables import read_corpus

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    network = fit_quality_network(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    normalized = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(normalized, 256).alias("kept_sha256")
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email and IP addresses, card and phone numbers and other PII in each document."""
    with_spans = find_personal_data(read_corpus(spark, data_dir))
    base_kinds = [detector.kind for detector in DETECTORS if detector.base]
    return with_spans.select("doc_id", *summarize_spans(col("spans"), base_kinds))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or re-parameterised."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    results = find_contamination(read_corpus(spark, data_dir), benchmark)
    counts = [
        size(name).alias(f"n_{name}") for name in ("copied_items", "varied_items")
    ]
    return results.select("doc_id", "contaminated", *counts)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a mix with source weights 5, 2 and 1."""
    return plan_mix(read_corpus(spark, data_dir)).tally()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document and classify them as live, example or placeholder."""
    spans = col("spans")
    summary = summarize_spans(spans, [pattern.kind for pattern in BASE_PATTERNS])
    verdicts = array_join(spans["verdict"], ",").alias("verdicts")
    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id", *summary, verdicts
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, and whether it fails a base rule or passes all rules."""
    results = apply_rules(read_corpus(spark, data_dir), report=REPORTED_MEASURES)
    base_failed = greatest(*[rule(results) for rule in BASE_RULES.values()])
    return results.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
