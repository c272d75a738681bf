"""Detect and mask personal data (PII).

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm
them, and context words raise or lower their score. Offsets are in code points and end-exclusive.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowrinse.llm.batches import apply_text_udf
from rowrinse.llm.spans import mask_spans

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, base: boolean>>"

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
# Words suggesting that a nearby number is dummy data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy fake invoice isbn order sample serial sku version".split()
)

_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "score": "float64",
        "base": "bool",
    }
)


@dataclass(frozen=True)
class Detector:
    """A detector for one format of one ``kind`` of personal data.

    A valid match starts at ``score``, gaining ``CONTEXT_WEIGHT`` near a ``context`` word and losing
    it near a negative context word. Matches from a ``base`` detector are reported at any score.
    ``pattern`` must be valid in both Python and RE2. If it starts with a repeated character class,
    set ``run`` to that class to avoid restarting the search at every character of a long run.
    """

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    base: bool = False
    run: str | None = None

    def find(self, text: str) -> Iterator[dict]:
        for match in self._matches(text):
            if self.is_valid(match[0]):
                start, end = match.span()
                score = self._score_in_context(text, start, end)
                yield dict(
                    kind=self.kind, start=start, end=end, score=score, base=self.base
                )

    def _matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches in linear time."""
        match_regex = re.compile(self.pattern, re.ASCII)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}", re.ASCII)
            if self.run
            else match_regex
        )
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield match
            position = match.end()

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        nearby_words = set(_CONTEXT_WORD.findall(f"{before} {after}".lower()))
        evidence = bool(nearby_words.intersection(self.context.split())) - bool(
            nearby_words & NEGATIVE_CONTEXT_WORDS
        )
        return round(min(max(self.score + CONTEXT_WEIGHT * evidence, 0.0), 1.0), 2)


def _parse_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card_number(value: str) -> bool:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _parse_digits(value)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Validate the ISO 13616 mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_routing_number(value: str) -> bool:
    """Validate the 3-7-1 checksum of a US bank routing number."""
    return np.dot(_parse_digits(value), [3, 7, 1] * 3) % 10 == 0


def is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(value: str) -> bool:
    return 9 <= len(_parse_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    return all(float(octet) <= 255 for octet in value.split("."))


def is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_MAILBOX}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IPV6 = r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"
_LOCAL_PHONE = r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b"

_EMAIL_CONTEXT = "contact correo courriel email mail write"
_IP_CONTEXT = "address client host ip login server"
_CARD_CONTEXT = "amex card carte credit debit karte mastercard tarjeta visa"
_PHONE_CONTEXT = "call cell fax mobile phone tel telefon teléfono téléphone"
_BANK_CONTEXT = "aba account bank compte cuenta iban konto routing transfer"

DETECTORS = (
    Detector("email", _EMAIL, bool, 0.8, _EMAIL_CONTEXT, base=True, run=_MAILBOX),
    Detector("ip", r"\d+(?:\.\d+){3}", is_ipv4, 0.6, _IP_CONTEXT, base=True, run=r"\d"),
    Detector("card", r"\d(?:[ -]?\d)+", is_card_number, 0.7, _CARD_CONTEXT, base=True),
    Detector(
        "phone", r"\+\d[ ().0-9-]+\d", is_phone_number, 0.6, _PHONE_CONTEXT, base=True
    ),
    Detector("iban", rf"\b(?:{_IBAN})\b", is_iban, 0.8, _BANK_CONTEXT),
    Detector(
        "ssn",
        r"\b\d{3}-\d\d-\d{4}\b",
        is_social_security_number,
        0.5,
        "security social ssn",
    ),
    Detector("routing", r"\b\d{9}\b", is_routing_number, 0.3, _BANK_CONTEXT),
    Detector("ipv6", _IPV6, is_ipv6, 0.6, _IP_CONTEXT),
    Detector("local_phone", _LOCAL_PHONE, is_phone_number, 0.3, _PHONE_CONTEXT),
)


def find_personal_data(
    docs: DataFrame, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Scan each full text and add ``spans``, sorted by start offset and then by detector order.

    Non-``base`` spans must reach ``min_score`` and are dropped if contained in a base span. Null or
    empty texts have no spans. Only ``text`` is read, so duplicate rows get the same spans. No
    shuffle is required.
    """
    return docs.withColumn(
        "spans", apply_text_udf(partial(_scan, detectors, min_score), SPANS_TYPE)
    )


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a tag like ``[EMAIL]``."""
    with_spans = find_personal_data(docs, min_score)
    return with_spans.withColumn(
        "text", mask_spans(with_spans["text"], with_spans["spans"])
    )


def _scan(detectors: Sequence[Detector], min_score: float, texts: pa.Array) -> pa.Array:
    """Find spans in a batch, prefiltering with Arrow so that Python only scans matching texts."""
    spans = [[] for _ in range(len(texts))]
    for detector in detectors:
        has_match = pc.match_substring_regex(texts, detector.pattern)
        for row in pc.indices_nonzero(has_match).to_pylist():
            spans[row] += detector.find(texts[row].as_py())
    return pa.array(
        [list(_filter_reportable_spans(row_spans, min_score)) for row_spans in spans],
        pa.list_(_SPAN_ARROW_TYPE),
    )


def _filter_reportable_spans(spans: list[dict], min_score: float) -> Iterator[dict]:
    max_base_end = 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["base"]:
            max_base_end = max(max_base_end, span["end"])
        if span["base"] or (span["score"] >= min_score and span["end"] > max_base_end):
            yield span
