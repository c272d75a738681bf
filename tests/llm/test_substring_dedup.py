"""Tests for substring deduplication against a brute-force search of all word windows."""

import pytest

from rowrinse.llm import queries, sql, substring_dedup
from rowrinse.llm.substring_dedup import Anchoring, remove_repeated_passages
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    edited,
    force_window_hash_collisions,
    generate_text,
    fetch_sql_rows,
    split_words,
)
from tests.support import assert_rows_equal


def brute_force_dedup(rows, window_size):
    def extract_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in extract_windows(split_words(text)) if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(extract_windows(words)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(rows, anchoring):
    result_df = remove_repeated_passages(documents(rows), anchoring)
    result_rows = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    actual = [(*row[:3], split_words(row.text)) for row in result_rows]
    assert sorted(actual, key=str) == sorted(
        brute_force_dedup(rows, anchoring.window), key=str
    )
    return result_df


def test_detects_only_full_window_duplicates_at_every_offset_pair():
    texts = []
    for first_offset in range(31):
        for second_offset in range(31):
            passage = generate_text(
                (first_offset, second_offset),
                49 + (first_offset != second_offset or first_offset % 2),
            )
            for offset in (first_offset, second_offset):
                texts.append(f"{generate_text(len(texts), offset)} {passage}")
    assert_matches_brute_force(list(enumerate(texts)), Anchoring())


@pytest.mark.parametrize("anchoring", [Anchoring(), Anchoring(8, 7, (0, 1, 3))])
def test_handles_edge_cases_and_high_frequency_passage(hot_keys_everywhere, anchoring):
    passage = generate_text("passage", 60)
    other_passage = generate_text("other", 50)
    long_text = generate_text("long", 100_000)
    rows = [
        (i, f"{generate_text(i, i % 40)}\n\t{passage} {generate_text(-i, 5)}")
        for i in range(100, 200)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n "),
        (None, passage),
        (None, other_passage),
        (-5, passage.upper()),
    ]
    rows += [
        (4, long_text),
        (5, edited(long_text, 900, 0)),
        (6, f"{other_passage} {other_passage}"),
        (6, other_passage),
    ]
    rows += [(300, f"{passage} {other_passage}")] * 2 + [
        (7, "same " * 300),
        (8, "x " + "same " * 50),
    ]
    assert_input_columns_preserved(
        assert_matches_brute_force(rows, anchoring), "n_words"
    )


def test_preserves_surrounding_whitespace_and_null_texts():
    passage = generate_text("passage", 50)
    rows = [(1, passage), (2, f"A  title\n{passage}\r\n\tend\n"), (3, None)]
    result_df = remove_repeated_passages(documents(rows)).select("doc_id", "text")
    assert_rows_equal(
        result_df, [(1, passage), (2, "A  title\n\r\n\tend\n"), (3, None)]
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    force_window_hash_collisions(monkeypatch, substring_dedup)
    assert_matches_brute_force(
        [(i, generate_text(i % 5, 80)) for i in range(7)], Anchoring()
    )


def test_empty_table_returns_no_rows():
    assert remove_repeated_passages(documents([])).collect() == []


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        Anchoring(period=7, cover=(0, 1, 2))


def test_query_matches_sql_reference(spark, medium_dir):
    expected = fetch_sql_rows(sql.SUBSTRING_DEDUP, medium_dir)
    assert_rows_equal(queries.substring_dedup(spark, medium_dir), expected)
