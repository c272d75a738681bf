"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrinse.llm import queries
from rowrinse.llm.personal_data import DETECTORS, find_personal_data, mask_personal_data
from tests.llm.support import assert_input_columns_preserved, documents
from tests.support import assert_rows_equal, get_query_plan, read_table_rows


def is_card(value, digits):
    luhn_digits = "".join(
        str(int(digit) << i % 2) for i, digit in enumerate(digits[::-1])
    )
    return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}
TEXT_FRAGMENTS = [
    *"a@.+- _(😀٣\n",
    "1",
    "255",
    "256",
    "a@b.c",
    "1.2",
    "4242 4242 4242 4242",
    "+1 555 0100",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5).map("".join))
def test_base_detectors_find_leftmost_valid_matches(text):
    spans = [
        span for detector in DETECTORS if detector.base for span in detector.find(text)
    ]
    assert {(span["kind"], span["start"], span["end"]) for span in spans} == set(
        find_reference_spans(text)
    )


def test_masks_pii_based_on_checksums_and_context():
    long_runs = "a" * 10**6 + " " + "9" * 10**6
    cases = {
        "😀 ann@example.com_bo@example.org!": "😀 [EMAIL][EMAIL]!",
        "4242-4242-4242-4242, 4242-4242-4242-4243": "[CARD], 4242-4242-4242-4243",
        "192.0.2.1 or 192.0.2.256": "[IP] or 192.0.2.256",
        "2001:db8::1 at 10:30:15": "[IPV6] at 10:30:15",
        "DE89 3704 0044 0532 0130 00 OK": "[IBAN] OK",
        "DE88 3704 0044 0532 0130 00": "DE88 3704 0044 0532 0130 00",
        "Routing 123456780, not 123456781": "Routing [ROUTING], not 123456781",
        "We counted 123456780": "We counted 123456780",
        "Call (202) 555-0100": "Call [LOCAL_PHONE]",
        "Call +1 (202) 555-0100": "Call [PHONE]",
        "It is 123-45-6789": "It is [SSN]",
        "Order 123-45-6789, version 1.2.3.4": "Order 123-45-6789, version [IP]",
        "ann@192.0.2.1 overlaps": "[EMAIL] overlaps",
        f"{long_runs} x 1.2.3.4 a@b.c": f"{long_runs} x [IP] [EMAIL]",
        "\ufeffsee 192.0.2.1\ufeff\uffff "
        * 50_000: "\ufeffsee [IP]\ufeff\uffff "
        * 50_000,
        "": "",
        None: None,
    }
    rows = [(i % 3 or None, text) for i, text in enumerate([*cases, ""])]
    masked_df = mask_personal_data(documents(rows))
    assert_rows_equal(
        masked_df.select("text"), [(text,) for text in [*cases.values(), ""]]
    )
    assert "Exchange" not in get_query_plan(masked_df)
    assert_input_columns_preserved(masked_df, "spans")


@pytest.mark.parametrize(
    ("word", "score"), [("Server", 0.9), ("See", 0.6), ("Version", 0.3)]
)
def test_context_words_adjust_confidence_score(word, score):
    (detector,) = [detector for detector in DETECTORS if detector.kind == "ip"]
    assert [span["score"] for span in detector.find(f"{word} 192.0.2.1")] == [score]


def test_empty_table_returns_no_rows():
    assert find_personal_data(documents([])).collect() == []


def test_query_matches_python_reference(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }
    for row in queries.personal_data_scan(spark, medium_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_PII_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
