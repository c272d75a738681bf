"""Detect credentials and classify them by how many owners share them. Runs entirely in the JVM.

A value shared by many unrelated owners is assumed to come from a tutorial or template. A
random-looking value with few owners is probably live. Only each value's SHA-256 hash leaves the
scan. Offsets are in code points and end-exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from rowrinse.llm.rows import row_key, join_results
from rowrinse.llm.spans import mask_spans
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.workspace import materialize, release_materialized

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

# Matches common placeholder strings and values that are a single plain word.
_PLACEHOLDER_PATTERN = r"(?i:changeme|dummy|example|placeholder|redacted|xxxxx|your[_-])|\A[A-Z]?[a-z]+\.?\z"
_MIN_DISTINCT_CHARACTERS = 5


@dataclass(frozen=True)
class SecretPattern:
    """A pattern for one ``kind`` of credential.

    The value is captured by ``group`` and must have at least ``min_length`` characters. Every match
    contains one of the ``hints``, so the regex search is skipped for texts that contain none.
    """

    kind: str
    regex: str
    hints: tuple[str, ...] = ("",)
    group: int = 0
    min_length: int = 0

    def matches(self, text: Column) -> Column:
        """Return leftmost non-overlapping matches with their preceding gaps, or null if none."""
        has_hint = greatest(lit(False), *[text.contains(hint) for hint in self.hints])
        matches = arrays_zip(
            split(text, self.regex).alias("gap"),
            regexp_extract_all(text, lit(self.regex), 0).alias("match"),
            regexp_extract_all(text, lit(self.regex), self.group).alias("value"),
        )
        return when(has_hint & text.rlike(self.regex), matches)


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]++)-----END [A-Z ]*PRIVATE KEY-----"
)

BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, (":", "="), group=2, min_length=6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
PATTERNS = (
    *BASE_PATTERNS,
    SecretPattern(
        "service_token", r"\b(?:gh[oprsu]|[rs]k_live|npm)_[A-Za-z0-9]{24,}", ("_",)
    ),
    SecretPattern(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ("eyJ",)
    ),
    SecretPattern(
        "url_login",
        r"(?<=://)[^\s:/@]++:([^\s/@]++)(?=@)",
        ("@",),
        group=1,
        min_length=6,
    ),
    SecretPattern("private_key", _KEY_BLOCK, ("-----BEGIN",), group=1),
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns and the thresholds for classifying a value as an example.

    Repositories are scoped by owner, so the same name under two owners counts as two repositories.
    All null owners count as one owner, and an owner's null repositories count as one repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    patterns: Sequence[SecretPattern] = PATTERNS,
) -> DataFrame:
    """Scan each full text and add ``spans``, sorted by start offset and then by pattern order.

    Each span includes its value's ``n_owners`` and ``n_repositories`` across all documents, and a
    ``verdict`` of live, example or placeholder. Null or empty texts have no spans. Duplicate rows
    are all returned with the same spans, but are counted once.
    """
    matches = materialize(_extract_matches(docs, ownership, patterns))
    secret_counts = materialize(
        matches.groupBy("secret", "owner", "repository")
        .agg(count("*").alias("n"))
        .groupBy("secret", "owner")
        .agg(F.sum("n").alias("n"), count("*").alias("n_repositories"))
        .groupBy("secret")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
        )
    )
    hot_keys = find_hot_keys_from_counts(secret_counts, ["secret"], "n")
    with_counts = join_skewed(
        _compute_match_offsets(matches), secret_counts, ["secret"], hot_keys=hot_keys
    )
    results = materialize(
        with_counts.groupBy("key").agg(_collect_spans(ownership).alias("spans"))
    )
    release_materialized(matches, secret_counts)
    with_spans = join_results(docs, row_key(), results)
    return with_spans.withColumn("spans", coalesce("spans", array()))


def mask_live_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Run ``find_secrets`` and replace each live span in ``text`` with a tag like ``[ACCESS]``."""
    live_spans = F.filter("spans", lambda span: span["verdict"] == LIVE)
    return find_secrets(docs, ownership).withColumn(
        "text", mask_spans(col("text"), live_spans)
    )


def _extract_matches(
    docs: DataFrame, ownership: OwnershipConfig, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Return one row per match, keeping too-short matches because later offsets depend on them."""
    pattern_matches = [
        struct(
            lit(order).alias("order"),
            lit(pattern.kind).alias("kind"),
            lit(pattern.min_length).alias("min_length"),
            pattern.matches(col("text")).alias("matches"),
        )
        for order, pattern in enumerate(patterns)
    ]
    scanned = docs.select(
        row_key().alias("key"),
        col(ownership.owner).alias("owner"),
        col(ownership.repository).alias("repository"),
        "text",
    ).select("key", "owner", "repository", inline(array(pattern_matches)))
    id_cols = "key", "owner", "repository", "order", "kind"
    matches = scanned.select(
        *id_cols, "min_length", posexplode("matches").alias("number", "hit")
    )
    value = col("hit.value")
    has_varied_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return matches.filter(value.isNotNull()).select(
        *id_cols,
        "number",
        length("hit.gap").alias("gap"),
        length("hit.match").alias("length"),
        (length(value) >= col("min_length")).alias("is_valid"),
        (has_varied_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias("looks_live"),
        unhex(sha2(value, 256)).alias("secret"),
    )


def _compute_match_offsets(matches: DataFrame) -> DataFrame:
    """Return the valid matches of each distinct document, with ``start`` and ``end`` offsets."""
    window = Window.partitionBy("key", "order").orderBy("number")
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .withColumn("start", col("end") - col("length"))
        .filter("is_valid")
    )


def _collect_spans(ownership: OwnershipConfig) -> Column:
    is_example = (col("n_owners") >= ownership.example_owners) & (
        col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    span = struct(
        "kind", "start", "end", verdict.alias("verdict"), "n_owners", "n_repositories"
    )
    return sort_array(collect_list(struct("start", "order", span.alias("span"))))[
        "span"
    ]
