"""Tests for benchmark contamination detection. All questions are synthetic."""

import random
import re

import pytest

from rowrinse.llm import decontamination, queries, templates
from rowrinse.llm.decontamination import find_contamination
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    force_window_hash_collisions,
    generate_text,
)
from tests.support import assert_rows_equal, read_table_rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market with {}, and then {} carries the basket for {} {} while {} rests."
    " How far does {} go in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", "Ann", 2, "miles", "Bob", "Ann"
)
SHORT_BENCHMARK_ITEM = "Which river flows through the oldest town?"


@pytest.mark.parametrize("broadcast_windows", [decontamination.BROADCAST_WINDOWS, 0])
@pytest.mark.usefixtures("hot_keys_everywhere")
def test_detects_copies_and_consistent_variants(monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    monkeypatch.setattr(
        decontamination, "MAX_FILTER_CELLS", 2**10 if broadcast_windows else 1
    )
    variant_text = QUESTION_TEMPLATE.format(
        "Élo", "12.5", "km", "Kim", "Élo", "seven", "km", "Kim", "Élo"
    )
    inconsistent_text = QUESTION_TEMPLATE.format(
        "Lee", 4, "km", "Kim", "Max", 4, "hours", "Sam", "Joe"
    )
    clean = ([], [])
    copy = ([1], [])
    variant = ([], [1])
    cases = [
        *[(f"{generate_text(i, i)} {BENCHMARK_ITEM}", *copy) for i in range(20)],
        ("“" + BENCHMARK_ITEM.upper().replace(" ", " \n") + "”", *copy),
        (" ".join(BENCHMARK_ITEM.split()[3:16]), *copy),
        (" ".join(BENCHMARK_ITEM.split()[3:15]), *clean),
        (f"{generate_text('long', 200_000)} {variant_text}", *variant),
        *[(variant_text, *variant)] * 2,
        (inconsistent_text, *clean),
        (re.sub("market|basket|rests", "other", BENCHMARK_ITEM), *clean),
        (f"{SHORT_BENCHMARK_ITEM} {variant_text}", [2], [1]),
        *[(text, *clean) for text in (None, "", "Yes.", generate_text("clean", 500))],
    ]
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "Yes."),
        (4, None),
        (5, ""),
    )
    rows = [(i % 3 or None, text) for i, (text, *_) in enumerate(cases)]
    result_df = find_contamination(documents(rows), benchmark_df)
    assert_rows_equal(
        result_df.select("text", "copied_items", "varied_items", "contaminated"),
        [
            (text, copied_items, varied_items, bool(copied_items or varied_items))
            for text, copied_items, varied_items in cases
        ],
    )
    assert_input_columns_preserved(result_df, "contaminated")


def test_detects_variants_with_multiword_names_and_numbers():
    mary, jean = "Mary Lee", "Jean-Luc Van Damme"
    multiword_text = QUESTION_TEMPLATE.format(
        mary, "twenty-five", "km", jean, mary, "two hundred", "km", jean, mary
    )
    inconsistent_text = QUESTION_TEMPLATE.format(
        mary, 4, "km", jean, "Lee Mary", 4, "days", "Jean Roe", "Mary Roe"
    )
    short_template = "Did {} sell {} apples at the fair today?"
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        (1, BENCHMARK_ITEM),
        (2, short_template.format(f"Sir {jean}", "one hundred five")),
    )
    cases = [
        (f"Practice Test\n{multiword_text}", [1]),
        (inconsistent_text, []),
        (short_template.format("Kim", 12), [2]),
        (short_template.format("Kim, Lee", 12), []),
    ]
    result_df = find_contamination(
        documents((i, text) for i, (text, _) in enumerate(cases)), benchmark_df
    )
    assert_rows_equal(result_df.select("text", "varied_items"), cases)


def test_shared_template_or_instruction_does_not_fan_out_matches():
    def make_question(n):
        return QUESTION_TEMPLATE.format(
            "Ann", n, "km", "Bob", "Ann", n + 1, "km", "Bob", "Ann"
        )

    instruction = "choose the best of the answers to this question about {} and give a reason for it"
    items = [(i, make_question(2 * i)) for i in range(300)]
    items += [
        (i, f"{instruction.format('Rome')} {generate_text(i, 20)}")
        for i in range(300, 600)
    ]
    cases = [
        (
            QUESTION_TEMPLATE.format("Kim", 9, "m", "Lee", "Kim", 4, "m", "Lee", "Kim"),
            [],
            [0],
        ),
        (make_question(14), [0, 7], []),
        (instruction.format("Rome"), [300], []),
        (instruction.format("Oslo"), [], [300]),
        (items[450][1], [300, 450], []),
    ]
    docs_df = documents((i, text) for i, (text, *_) in enumerate(cases))
    result_df = find_contamination(docs_df, table(BENCHMARK_SCHEMA, *items))
    assert_rows_equal(result_df.select("text", "copied_items", "varied_items"), cases)


def test_matches_brute_force_when_items_share_windows():
    def sample_names(seed, names):
        return random.Random(seed).choices(names.split(), k=8)

    def is_one_to_one(item_names, doc_names):
        return (
            len(set(zip(item_names, doc_names)))
            == len(set(item_names))
            == len(set(doc_names))
        )

    template = " ".join(f"{{}} {generate_text(i, 4)}" for i in range(8))
    names_per_item = [sample_names(i, "Ann Bob Eve") for i in range(150)]
    names_per_doc = [sample_names(1000 + i, "Kim Lee Max") for i in range(150)]
    expected = [
        (i, any(is_one_to_one(item_names, doc_names) for item_names in names_per_item))
        for i, doc_names in enumerate(names_per_doc)
    ]
    assert 5 < sum(is_contaminated for _, is_contaminated in expected) < 100
    benchmark_df = table(
        BENCHMARK_SCHEMA,
        *[(i, template.format(*names)) for i, names in enumerate(names_per_item)],
    )
    docs_df = documents(
        (i, template.format(*names)) for i, names in enumerate(names_per_doc)
    )
    result_df = find_contamination(docs_df, benchmark_df, min_consistency=1)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    force_window_hash_collisions(monkeypatch, templates)
    docs_df = documents([(1, BENCHMARK_ITEM), (2, generate_text(2, 40))])
    benchmark_df = table(BENCHMARK_SCHEMA, (1, BENCHMARK_ITEM))
    result_df = find_contamination(docs_df, benchmark_df)
    assert_rows_equal(
        result_df.select("doc_id", "contaminated"), [(1, True), (2, False)]
    )


def test_handles_empty_tables_and_null_item_id():
    docs_df = documents([(1, BENCHMARK_ITEM)])
    benchmark_df = table(BENCHMARK_SCHEMA, (None, BENCHMARK_ITEM))
    assert find_contamination(docs_df, benchmark_df).first().contaminated
    assert not find_contamination(docs_df, table(BENCHMARK_SCHEMA)).first().contaminated
    assert find_contamination(documents([]), benchmark_df).collect() == []


def test_query_flags_documents_with_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)}

    benchmark_ngrams = set().union(
        *[
            extract_ngrams(item["text"])
            for item in read_table_rows(medium_dir, "benchmark")
        ]
    )
    docs = read_table_rows(medium_dir, "documents")
    expected = [
        (doc["doc_id"], bool(extract_ngrams(doc["text"]) & benchmark_ngrams))
        for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.decontamination(spark, medium_dir)
    assert_rows_equal(result_df.select("doc_id", "contaminated"), expected)
