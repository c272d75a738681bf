"""Unsupervised record linkage that finds accounts with the same holder without using the SSN.

Implements the Fellegi-Sunter (1969) model. Each field is weighted by its probability of agreeing
in matching pairs (m) relative to non-matching pairs (u). The u probabilities are estimated from
value frequencies. The m probabilities and the prior match probability are fitted to the agreement
pattern counts by expectation maximization (EM).

Blocking limits comparisons to accounts that agree on at least two fields. Within an exact-match
group, each account is compared only with a few representatives. The connected components of the
high-probability links then identify each holder's accounts.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from rowrinse import storage
from rowrinse.functions.columns import all_of
from rowrinse.functions.identifiers import nullify_placeholder_birth_date, normalize_ssn
from rowrinse.functions.text import blank_to_null, normalize_name, extract_digits
from rowrinse.holders.records import VERSION_ORDER
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.graph import connected_components
from rowrinse.operators.similarity import MAX_EDIT_DISTANCE, fuzzy_self_join
from rowrinse.operators.skew import find_hot_keys, join_skewed
from rowrinse.workspace import materialize, materialize_and_count

FIELDS = ("name", "dob", "address", "phone")
AGREEMENT_COLUMNS = tuple(f"same_{field}" for field in FIELDS)
MIN_AGREEING_FIELDS = 2

_EM_ITERATIONS = 500


@dataclass(frozen=True)
class LinkageModel:
    """The prior match probability and the m and u probabilities for each of ``FIELDS``."""

    match_share: float
    m: list[float]
    u: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinkageModel:
        return cls(**json.loads(storage.read_text(spark, path)))

    def weight(self) -> Column:
        """Return a pair's match weight (log2 likelihood ratio). Missing fields contribute zero."""
        return sum(
            when(col(agreement_col), math.log2(m / u))
            .when(~col(agreement_col), math.log2((1 - m) / (1 - u)))
            .otherwise(0.0)
            for agreement_col, m, u in zip(
                AGREEMENT_COLUMNS, self.m, self.u, strict=True
            )
        )

    def probability(self) -> Column:
        odds = self.match_share / (1 - self.match_share) * F.pow(2.0, self.weight())
        return odds / (1 + odds)


def link_holders(
    records: DataFrame,
    model: LinkageModel | None = None,
    min_probability: float = 0.9,
    name_sample_size: int = 20_000,
) -> tuple[DataFrame, LinkageModel]:
    """Score candidate account pairs with ``model``, fitting a new model if none is given.

    Pairs that reach ``min_probability`` get a ``holder_id``: the smallest account number in their
    connected component. ``same_ssn`` does not affect the score, so a null or false value on a
    linked pair indicates a missing or incorrect SSN.

    The rate of chance fuzzy name matches is estimated from about ``name_sample_size`` accounts.
    All other steps use every account.
    """
    profiles, n_accounts = materialize_and_count(build_holder_profiles(records))
    pairs, n_pairs = materialize_and_count(
        _compare_pairs(_generate_candidate_pairs(profiles), profiles)
    )
    if model is None:
        pattern_counts = {
            row[:-1]: row[-1]
            for row in pairs.groupBy(*AGREEMENT_COLUMNS).count().collect()
        }
        is_sampled = pmod(xxhash64("acct_num"), max(n_accounts, 1)) < name_sample_size
        u_probabilities = _estimate_u_probabilities(
            profiles, _estimate_fuzzy_name_match_rate(profiles.filter(is_sampled))
        )
        model = fit_model(pattern_counts, u_probabilities, math.comb(n_accounts, 2))

    is_linked = model.probability() >= min_probability
    components = connected_components(pairs.filter(is_linked)).withColumnRenamed(
        "node", "b"
    )
    hot_keys = find_hot_keys(pairs, ["b"], n_pairs)
    scored_pairs = join_skewed(pairs, components, ["b"], "left", hot_keys).select(
        col("a").alias("acct_a"),
        col("b").alias("acct_b"),
        *AGREEMENT_COLUMNS,
        "same_ssn",
        model.weight().alias("match_weight"),
        model.probability().alias("match_probability"),
        when(is_linked, col("component")).alias("holder_id"),
    )
    return scored_pairs, model


def build_holder_profiles(records: DataFrame) -> DataFrame:
    """Return each account's latest valid name, birth date, address, phones and SSN, normalized."""
    phone_digits = transform(
        "phones", lambda phone: blank_to_null(extract_digits(phone))
    )
    phones = array_distinct(array_compact(phone_digits))
    street, postcode = (
        blank_to_null(col("address")[field]) for field in ("street", "postcode")
    )
    normalized_columns = {
        "name": normalize_name(blank_to_null(col("full_name"))),
        "dob": nullify_placeholder_birth_date(col("dob")).cast("string"),
        "address": normalize_name(concat(street, lit(" "), postcode)),
        "phones": when(F.size(phones) > 0, phones),
        "ssn": normalize_ssn(col("ssn")),
    }
    latest_values = [
        max_by(name, when(col(name).isNotNull(), struct(*VERSION_ORDER))).alias(name)
        for name in normalized_columns
    ]
    versions = drop_blank_keys(records, ["acct_num"]).withColumns(normalized_columns)
    return versions.groupBy("acct_num").agg(*latest_values)


def fit_model(
    pattern_counts: dict[tuple, int], u: list[float], n_all_pairs: int
) -> LinkageModel:
    """Fit the model by EM to the pair count of each agreement pattern (True/False/None per field).

    Pairs that agree on fewer than two fields are excluded by blocking, so each iteration also
    estimates the number of matches among these unobserved pairs and their agreement patterns.
    """
    all_patterns = list(product((True, False, None), repeat=len(FIELDS)))
    agrees = np.array(
        [[level is True for level in pattern] for pattern in all_patterns]
    )
    is_present = np.array(
        [[level is not None for level in pattern] for pattern in all_patterns]
    )
    is_observable = agrees.sum(axis=1) >= MIN_AGREEING_FIELDS
    counts = (
        np.array([pattern_counts.get(pattern, 0) for pattern in all_patterns])
        * is_observable
    )
    non_null_rate = (counts @ is_present + 1) / (counts.sum() + 2)

    def compute_likelihoods(agreement_probs: np.ndarray) -> np.ndarray:
        present_probs = non_null_rate * np.where(
            agrees, agreement_probs, 1 - agreement_probs
        )
        return np.where(is_present, present_probs, 1 - non_null_rate).prod(axis=1)

    def estimate_prior(n_matches: float) -> float:
        return (min(n_matches, n_all_pairs) + 1) / (n_all_pairs + 2)

    u_likelihoods = compute_likelihoods(np.array(u))
    m = np.full(len(FIELDS), 0.8)
    prior = estimate_prior(counts.sum())
    for _ in range(_EM_ITERATIONS):
        m_likelihoods = compute_likelihoods(m)
        observed_matches = (
            counts
            * prior
            * m_likelihoods
            / (prior * m_likelihoods + (1 - prior) * u_likelihoods)
        )
        match_counts = np.where(
            is_observable,
            observed_matches,
            observed_matches.sum() * m_likelihoods / m_likelihoods[is_observable].sum(),
        )
        m = (match_counts @ agrees + 1) / (match_counts @ is_present + 2)
        prior = estimate_prior(match_counts.sum())
    return LinkageModel(float(prior), m.tolist(), u)


def _estimate_u_probabilities(
    profiles: DataFrame, fuzzy_name_rate: float
) -> list[float]:
    """Estimate each field's u probability as the fraction of all value pairs that agree."""
    arrays = [array("name"), array("dob"), array("address"), col("phones")]
    field_columns = [
        values.alias(field) for field, values in zip(FIELDS, arrays, strict=True)
    ]
    unpivoted = profiles.unpivot([], field_columns, "field", "values")
    values = unpivoted.select("field", explode(array_compact("values")).alias("value"))
    n = col("count").cast("double")
    equal_pairs = F.sum(n * (n - 1) / 2)
    all_pairs = F.sum(n) * (F.sum(n) - 1) / 2
    frequencies = values.groupBy("field", "value").count()
    agreement_rates = dict(
        frequencies.groupBy("field").agg((equal_pairs + 1) / (all_pairs + 2)).collect()
    )
    exact_name_rate, *other_rates = (
        agreement_rates.get(field, 0.5) for field in FIELDS
    )
    return [exact_name_rate + (1 - exact_name_rate) * fuzzy_name_rate, *other_rates]


def _estimate_fuzzy_name_match_rate(profiles: DataFrame) -> float:
    """Estimate the fraction of pairs with different names that are within edit distance 2."""
    name_counts = materialize(
        profiles.groupBy(col("name").alias("text")).count().dropna()
    )
    n = col("count")
    (n_fuzzy_matches,) = (
        fuzzy_self_join(name_counts).agg(F.sum(n * col("other.count"))).first()
    )
    (n_different,) = name_counts.agg((F.sum(n) ** 2 - F.sum(n * n)) / 2).first()
    return (n_fuzzy_matches or 0) / ((n_different or 0) + 1)


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate pairs ``a`` < ``b`` that yield the same connected components as comparing all pairs.

    A score depends only on which fields agree, differ or are missing. Accounts are grouped by each
    field subset, with one representative per null pattern in each group. If two members match,
    each also matches the other's representative, and the two representatives match each other.
    """
    field_subsets = [
        subset for size in (1, 2, 3) for subset in combinations(FIELDS[1:], size)
    ]
    blocking_keys = [
        _build_blocking_key(fields, col("name")) for fields in field_subsets
    ]
    blocking_keys += [
        _build_blocking_key(fields, lit(""))
        for fields in field_subsets
        if len(fields) > 1
    ]
    memberships, n_memberships = materialize_and_count(
        profiles.withColumn("phone", explode_outer("phones")).select(
            col("acct_num").alias("a"),
            sum(
                isnull(field).cast("int") * 2**i for i, field in enumerate(FIELDS)
            ).alias("gaps"),
            inline(array_compact(array(blocking_keys))),
        )
    )
    grouped = memberships.groupBy("block", "group", "text", "gaps")
    representatives = materialize(grouped.agg(F.min("a").alias("b")))
    distinct_names = materialize(
        representatives.filter(col("text") != "").select("block", "text").distinct()
    )
    symmetric_pairs = expr(
        "stack(2, text, other.text, other.text, text) AS (text, misspelt)"
    )
    similar_names = fuzzy_self_join(distinct_names, ["block"]).select(
        "block", symmetric_pairs
    )
    fuzzy_targets = join_skewed(
        representatives, similar_names, ["block", "text"]
    ).select("group", "misspelt", "b")
    join_keys = ["group", "text"]
    targets = representatives.select(*join_keys, "b").union(fuzzy_targets)
    pairs = join_skewed(
        memberships,
        targets,
        join_keys,
        hot_keys=find_hot_keys(memberships, join_keys, n_memberships),
    )
    ordered_pairs = pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_pairs.filter(col("a") < col("b")).distinct()


def _build_blocking_key(fields: tuple[str, ...], text: Column) -> Column:
    """Build a blocking key struct, or return null if any input is null.

    ``group`` hashes all ``fields``. ``block`` hashes only the first and scopes fuzzy name matching.
    """
    block, group = (
        xxhash64(lit(" ".join(subset)), *subset) for subset in (fields[:1], fields)
    )
    is_complete = all_of(isnotnull(value) for value in (*fields, text))
    blocking_key = struct(
        block.alias("block"), group.alias("group"), text.alias("text")
    )
    return when(is_complete, blocking_key)


def _compare_pairs(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each pair's agreement flags. A flag is null if either account lacks the field."""
    candidates, n_candidates = materialize_and_count(candidates)
    pairs = candidates
    for side in ("a", "b"):
        side_profiles = profiles.select(
            col("acct_num").alias(side), struct("*").alias(f"of_{side}")
        )
        hot_keys = find_hot_keys(candidates, [side], n_candidates)
        pairs = join_skewed(pairs, side_profiles, [side], hot_keys=hot_keys)
    a, b = col("of_a"), col("of_b")
    return pairs.select(
        "a",
        "b",
        (levenshtein(a["name"], b["name"], MAX_EDIT_DISTANCE) >= 0).alias("same_name"),
        (a["dob"] == b["dob"]).alias("same_dob"),
        (a["address"] == b["address"]).alias("same_address"),
        arrays_overlap(a["phones"], b["phones"]).alias("same_phone"),
        (a["ssn"] == b["ssn"]).alias("same_ssn"),
    )
