"""An exact similarity join for Levenshtein distance of at most two, without a cross join.

Each string is split into four segments. Two edits affect at most two of them, so the other two also
appear in the edited string, shifted by at most two positions (the pigeonhole filter of Li, Deng,
Wang and Feng, 2011). Each string is indexed by a hash of every such segment pair, and only strings
that share a bucket are compared. Buckets that remain oversized because many strings share segments
are split recursively on the parts that may differ. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    col,
    concat,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rowrinse.functions.columns import all_of
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.workspace import materialize, materialize_and_count

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 4
# Comparing a string with this many others costs about as much as rebucketing it.
CROWDED_BUCKET = 200


class _EditLayout(NamedTuple):
    """The two segments that may be edited, and the length deltas of the first and of the string."""

    first: int
    second: int
    shift: int
    growth: int


def fuzzy_join(
    texts: DataFrame, targets: DataFrame, block: Sequence[str] = ()
) -> DataFrame:
    """Join each row to all targets with the same blocking key and a text within two edits.

    Both tables have the ``block`` columns and ``text``, which together are unique and never null.
    Returns the row, the target as the struct ``other``, and ``edit_distance``. Targets produce
    seven times as many index entries per row, so they should be the smaller table.
    """
    length_deltas = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    return _find_verified_matches(
        texts, targets, block, length_deltas, is_wanted=lit(True)
    )


def fuzzy_self_join(texts: DataFrame, block: Sequence[str] = ()) -> DataFrame:
    """Self-join a table as in ``fuzzy_join``, returning each pair of distinct texts once."""
    own, other = (
        struct(F.length(text), col(text)) for text in ("own.text", "other.text")
    )
    return _find_verified_matches(
        texts, texts, block, range(MAX_EDIT_DISTANCE + 1), is_wanted=own < other
    )


def _find_verified_matches(
    texts: DataFrame,
    targets: DataFrame,
    block: Sequence[str],
    length_deltas: Sequence[int],
    is_wanted: Column,
) -> DataFrame:
    entries = _build_index_entries(texts, block, "own")
    probes = _build_index_entries(targets, block, "other")
    may_match = _passes_bigram_filter("own", "other") & _passes_bigram_filter(
        "other", "own"
    )
    same_block = all_of(col("own")[name] == col("other")[name] for name in block)
    # With separate filters, Spark would compute the expensive distance before the cheap predicates.
    distance = when(
        may_match & is_wanted & same_block,
        levenshtein("own.text", "other.text", MAX_EDIT_DISTANCE),
    )
    return (
        _generate_candidate_pairs(entries, probes, length_deltas, in_blocks=bool(block))
        .select("own.*", "other", distance.alias("edit_distance"))
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def _build_index_entries(
    texts: DataFrame, block: Sequence[str], name: str
) -> DataFrame:
    return texts.select(
        struct("*").alias(name),
        _bigram_bitmask(col("text")).alias(f"{name}_bigrams"),
        xxhash64(lit(0), *block).alias("bucket"),
        col("text").alias("rest"),
    )


def _bigram_bitmask(text: Column) -> Column:
    """Hash the character bigrams of ``text`` into a 64-bit mask."""

    def set_bigram_bit(mask: Column, start: Column) -> Column:
        position = pmod(F.hash(text.substr(start, lit(2))), lit(64))
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))

    starts = sequence(lit(1), greatest(F.length(text), lit(1)))
    return aggregate(starts, lit(0).cast("long"), set_bigram_bit)


def _passes_bigram_filter(before: str, after: str) -> Column:
    """Cheaply prune most candidates, using the fact that an edit removes at most two bigrams."""
    missing_bigrams = col(f"{before}_bigrams").bitwiseAND(
        bitwise_not(f"{after}_bigrams")
    )
    return bit_count(missing_bigrams) <= 2 * MAX_EDIT_DISTANCE


def _generate_candidate_pairs(
    entries: DataFrame, probes: DataFrame, length_deltas: Sequence[int], in_blocks: bool
) -> DataFrame:
    """Pair entries and probes that share a bucket, repeatedly splitting oversized buckets."""
    entry_layouts = [
        _EditLayout(*pair, 0, 0) for pair in combinations(range(NUM_SEGMENTS), 2)
    ]
    probe_layouts = [
        layout for layout in _enumerate_edit_layouts() if layout.growth in length_deltas
    ]
    candidates, pending = [], (entries, probes)
    if in_blocks:
        pairs, pending = _join_small_buckets(entries, probes)
        candidates.append(pairs)
    while pending:
        entries = _rebucket_by_segments(pending[0], entry_layouts)
        probes = _rebucket_by_segments(pending[1], probe_layouts)
        pairs, pending = _join_small_buckets(entries, probes)
        candidates.append(pairs)
    return reduce(DataFrame.unionByName, candidates)


def _join_small_buckets(
    entries: DataFrame, probes: DataFrame
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Return the pairs from small buckets, and the entries and probes of any oversized buckets."""
    # Strings that can differ in only two characters all match, so splitting them prunes nothing.
    sizes = (
        entries.filter(F.length("rest") > MAX_EDIT_DISTANCE).groupBy("bucket").count()
    )
    oversized, n_oversized = materialize_and_count(
        sizes.filter(col("count") > CROWDED_BUCKET)
    )
    if not n_oversized:
        return _join_on_bucket(entries, probes), None
    hot_buckets = find_hot_keys_from_counts(oversized, ["bucket"], "count")
    join_oversized = partial(
        join_skewed, lookup=oversized, keys=["bucket"], hot_keys=hot_buckets
    )
    pending = tuple(
        materialize(join_oversized(rows, how="left_semi")) for rows in (entries, probes)
    )
    return _join_on_bucket(join_oversized(entries, how="left_anti"), probes), pending


def _join_on_bucket(entries: DataFrame, probes: DataFrame) -> DataFrame:
    # Spark's size estimates ignore the row explosion from indexing, so neither side may be broadcast.
    hinted_entries = entries.drop("rest").hint("merge")
    return join_skewed(probes.drop("rest"), hinted_entries, ["bucket"], keep_width=True)


def _enumerate_edit_layouts() -> list[_EditLayout]:
    """List every way two edits can shift the segments. Adjacent segments count as one span."""
    pairs = combinations(range(NUM_SEGMENTS), 2)
    return sorted(
        {
            _EditLayout(
                first,
                second,
                first_delta if second > first + 1 else 0,
                first_delta + second_delta,
            )
            for (first, second), first_delta, second_delta in product(
                pairs, (-1, 0, 1), (-1, 0, 1)
            )
        }
    )


def _rebucket_by_segments(rows: DataFrame, layouts: Iterable[_EditLayout]) -> DataFrame:
    """For each layout, hash the unedited segments into ``bucket``; keep the others in ``rest``."""
    rest = col("rest")
    shift = col("shift")
    length_delta = col("growth")
    length = F.length(rest) - length_delta

    def segment_offset(segment: Column) -> Column:
        return floor(segment * length / NUM_SEGMENTS).cast("int")

    offsets = [
        lit(0),
        segment_offset(col("first")),
        segment_offset(col("first") + 1) + shift,
        segment_offset(col("second")) + shift,
        segment_offset(col("second") + 1) + length_delta,
        length + length_delta,
    ]
    prefix, first, middle, second, suffix = (
        rest.substr(start + 1, end - start) for start, end in zip(offsets, offsets[1:])
    )
    span = rest.substr(offsets[1] + 1, offsets[4] - offsets[1])
    edited = when(col("second") == col("first") + 1, span).otherwise(
        concat(first, second)
    )
    bucket = xxhash64("bucket", length, "first", "second", prefix, middle, suffix)
    layout_array = array(
        *[struct(*[lit(value) for value in layout]) for layout in layouts]
    )
    return (
        rows.select("*", inline(layout_array).alias(*_EditLayout._fields))
        .filter(length >= 0)
        .withColumns({"bucket": bucket, "rest": edited})
        .drop(*_EditLayout._fields)
    )
