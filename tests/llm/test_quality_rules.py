"""Tests for quality rules: metrics against a Python reference, rule order and short-circuiting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrinse.llm import queries, sql
from rowrinse.llm.quality_rules import RULES, RuleEstimate, apply_rules, plan_cascade
from rowrinse.llm.text_measures import Measures
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    fetch_sql_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_query_plan, read_table_rows


def expected_quality_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + k
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
    }


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB7#<😀\0 \n\n\r\v", "a ", "é b\n"])), min_size=1
    )
)
def test_metrics_match_python_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists] * 2 + [None]
    metrics = Measures(pa.array(texts, pa.string()))
    for name in expected_quality_metrics(""):
        assert metrics[name].tolist() == [
            expected_quality_metrics(text)[name] for text in texts
        ]


def test_each_rule_rejects_expected_texts_and_handles_edge_cases():
    valid_text = generate_text("good", 100)
    cases = [
        (valid_text, None),
        (valid_text, None),
        (generate_text("long", 200_000), None),
        (generate_text(1, 50), None),
    ]
    cases += [(text, "too_short") for text in (None, "", generate_text(1, 49))]
    cases += [
        (f"{valid_text} {valid_text}", "repeated_words"),
        (valid_text.replace(" ", "# "), "symbols"),
        (valid_text + "\nMenu" * 5, "repeated_lines"),
        (valid_text.upper(), "shouting"),
        (" ".join(map(str, range(1000, 1100))), "mostly_digits"),
        (" ".join(map(chr, range(0x430, 0x490))), "short_words"),
        (valid_text.replace(" ", "x" * 20 + " "), "long_words"),
    ]
    rows = [(i % 5 or None, *case) for i, case in enumerate(cases)]
    result_df = apply_rules(documents(rows, "fault"), report=["n_words"])
    expected = [
        (failed_rule, failed_rule, failed_rule is None) for _, failed_rule in cases
    ]
    assert_rows_equal(result_df.select("fault", "failed_rule", "kept"), expected)
    assert "Exchange" not in get_query_plan(result_df)
    assert_input_columns_preserved(result_df, "kept", "n_words")


def test_orders_rules_by_marginal_rejections_per_cost():
    def make_rule_with_cost(n_steps, should_reject):
        return lambda metrics: sum(range(n_steps)) and should_reject(metrics["n_words"])

    rules = {
        "dear": make_rule_with_cost(10_000_000, lambda n: n <= 90),
        "redundant": make_rule_with_cost(1_000_000, lambda n: n <= 30),
        "cheap": make_rule_with_cost(100_000, lambda n: n <= 40),
    }
    plan = plan_cascade(documents([(n, "word " * n) for n in range(1, 101)]), rules)
    assert [step.rule for step in plan] == ["cheap", "dear", "redundant"]
    assert np.allclose([step.rejected for step in plan], [40 / 100, 50 / 60, 0])


def test_cascade_short_circuits_after_first_failed_rule():
    def apply_later_rule(metrics):
        if "short" in metrics.texts.to_pylist():
            raise RuntimeError("This text was rejected already")
        return metrics["n_words"] > 2

    rules = {"later": apply_later_rule, "first": lambda metrics: metrics["n_words"] < 2}
    docs_df = documents(enumerate(["short", "just right", "far too long"])).coalesce(1)
    result_df = apply_rules(
        docs_df, rules, plan=[RuleEstimate("first", 1, 1), RuleEstimate("later", 1, 1)]
    )
    assert_rows_equal(
        result_df.select("doc_id", "failed_rule"),
        [(0, "first"), (1, None), (2, "later")],
    )


def test_empty_table_returns_no_rows():
    assert apply_rules(documents([])).collect() == []


def test_query_matches_python_reference(spark, medium_dir):
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        metrics = expected_quality_metrics(row["text"])
        base_failed = (
            metrics["n_words"] < 50
            or 2 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        passes_all_rules = not any(rule(metrics) for rule in RULES.values())
        expected.append(
            (row["doc_id"], *list(metrics.values())[:5], base_failed, passes_all_rules)
        )
    assert_rows_equal(queries.quality_rules(spark, medium_dir), expected)


def test_query_matches_sql_reference(spark, medium_dir):
    expected = fetch_sql_rows(sql.QUALITY_RULE_RESULTS, medium_dir)
    assert_rows_equal(queries.quality_rules(spark, medium_dir), expected)
