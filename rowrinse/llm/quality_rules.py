"""Heuristic quality rules, applied as a cascade that rejects failing documents cheaply.

Each rule's cost and rejections are profiled on a sample. Rules then run in descending order of
rejections per second, each only on the documents that passed all earlier rules. The order affects
the cost and which failed rule is reported, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowrinse.llm.batches import to_struct_array, apply_text_udf, iter_batch_slices
from rowrinse.llm.rows import with_struct_fields
from rowrinse.llm.samples import SampleLimits
from rowrinse.llm.text_measures import Measures

# A rule returns a boolean mask of failing texts. It looks up only the metrics it needs, by name.
Rule = Callable[[Measures], np.ndarray]

BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda metrics: metrics["n_words"] < 50,
    "repeated_words": lambda metrics: 100 * metrics["n_repeat_words"]
    > 50 * metrics["n_words"],
}
RULES: Mapping[str, Rule] = {
    **BASE_RULES,
    "symbols": lambda metrics: 100 * metrics["n_symbols"] > 10 * metrics["n_words"],
    "repeated_lines": lambda metrics: 100 * metrics["n_dup_lines"]
    > 50 * metrics["n_lines"],
    "shouting": lambda metrics: 100 * metrics["n_capitals"]
    > 50 * metrics["word_chars"],
    "mostly_digits": lambda metrics: 100 * metrics["n_digits"]
    > 50 * metrics["word_chars"],
    "short_words": lambda metrics: metrics["word_chars"] < 2 * metrics["n_words"],
    "long_words": lambda metrics: metrics["word_chars"] > 15 * metrics["n_words"],
}


class RuleEstimate(NamedTuple):
    """A rule's cost per document and its rejection rate among the documents that reach it."""

    rule: str
    seconds: float
    rejected: float


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    sample: SampleLimits = SampleLimits(1_000),
) -> list[RuleEstimate]:
    """Return rule estimates in execution order, or in the given order if the table is empty.

    Rules overlap, so each is chosen greedily based on the sample rows not yet rejected.
    """
    candidates = docs.select("doc_id", lit(0).alias("label"), "text").dropna(
        subset="doc_id"
    )
    texts = sample.collect(sample.draw(candidates, sample.count_labels(candidates)), 1)[
        "text"
    ]
    profiles = {name: _profile_rule(rule, texts) for name, rule in rules.items()}
    plan, remaining = [], np.ones(len(texts), bool)
    while profiles:
        estimates = [
            RuleEstimate(
                name,
                seconds,
                float((failed & remaining).sum() / max(remaining.sum(), 1)),
            )
            for name, (seconds, failed) in profiles.items()
        ]
        plan.append(
            max(estimates, key=lambda est: (est.rejected / est.seconds, -est.seconds))
        )
        remaining &= ~profiles.pop(plan[-1].rule)[1]
    return plan


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    plan: Sequence[RuleEstimate] | None = None,
) -> DataFrame:
    """Add a ``kept`` flag and, for rejected rows, the ``failed_rule``, without a shuffle.

    Metrics named in ``report`` are also added, so they are computed for every row. If ``plan`` is
    omitted, it is built from the documents. Null texts are treated as empty and have no words.
    Rules depend only on the full text, so duplicate rows get the same result.
    """
    ordered_rules = {
        step.rule: rules[step.rule] for step in plan or plan_cascade(docs, rules)
    }
    fields = [
        *(f"{name}: bigint" for name in report),
        "kept: boolean",
        "failed_rule: string",
    ]
    cascade = partial(_run_cascade, {**ordered_rules, **rules}, report)
    return with_struct_fields(
        docs, apply_text_udf(cascade, f"struct<{', '.join(fields)}>")
    )


def _profile_rule(rule: Rule, texts: pa.Array) -> tuple[float, np.ndarray]:
    """Return a rule's CPU seconds per text, including metric computation, and its failure mask."""
    failed, seconds = np.zeros(len(texts), bool), 1e-9
    for batch_slice in iter_batch_slices(texts):
        start = time.thread_time()
        failed[batch_slice] = rule(Measures(texts[batch_slice]))
        seconds += (time.thread_time() - start) / len(texts)
    return seconds, failed


def _run_cascade(
    rules: Mapping[str, Rule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    metrics = Measures(texts)
    reported = {name: metrics[name] for name in report}
    failed_rule_names = np.full(len(texts), None, object)
    remaining = np.arange(len(texts))
    for name, rule in rules.items():
        failed = rule(metrics)
        failed_rule_names[remaining[failed]] = name
        if failed.all():
            break
        if failed.any():
            metrics, remaining = metrics.only(~failed), remaining[~failed]
    failed_rule = pa.array(failed_rule_names, pa.string())
    return to_struct_array(
        {**reported, "kept": pc.is_null(failed_rule), "failed_rule": failed_rule}
    )
