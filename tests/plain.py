"""Brute-force, pure Python reference implementations of the library's rules, for use in tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import yaml

from rowrinse.tables import REQUIRED_COLUMNS, TEXT_COLUMNS

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_TO_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


def is_filled(text: str | None) -> bool:
    return bool(text and text.strip(" "))


def lower_ascii(text: str) -> str:
    return text.translate(_TO_LOWER)


def normalize_name(text: str) -> str:
    return " ".join(filter(None, lower_ascii(text).split(" ")))


def sanitized(text: str | None) -> str:
    parts = (text or "").removesuffix("\n").split("-")
    matches_format = list(map(len, parts)) == [4, 2, 2] and "".join(parts).isdecimal()
    is_in_range = (
        matches_format and int(parts[1]) in range(13) and int(parts[2]) in range(1, 32)
    )
    return text if is_in_range else "0000-00-00"


def edit_distance(left: str, right: str, max_distance: int = 2) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``max_distance``."""
    if abs(len(left) - len(right)) > max_distance:
        return None
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
        if min(costs) > max_distance:
            return None
    return costs[-1] if costs[-1] <= max_distance else None


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


@dataclass(frozen=True)
class CsvFile:
    """A CSV file parsed character by character, up to the first record with malformed quoting."""

    header: list[str]
    records: list[list[str]]
    is_well_quoted: bool

    @classmethod
    def parse(cls, body: str) -> CsvFile:
        records = []
        fields = []
        value = ""
        state = "start"
        for token in [*re.findall(r"(?s)\r\n|.", body.removeprefix("\ufeff")), "\n"]:
            if token == '"':
                value += '"' if state == "closed" else ""
                state = {"bare": "broken", "quoted": "closed"}.get(state, "quoted")
            elif state == "quoted":
                value += token
            elif token == ",":
                fields = [*fields, value]
                value = ""
                state = "start"
            elif token in ("\n", "\r\n"):
                records += [[*fields, value]] if fields or state != "start" else []
                fields, value, state = [], "", "start"
            else:
                value = value + token
                state = "broken" if state == "closed" else "bare"
            if state == "broken":
                break
        return cls(records[0] if records else [], records[1:], state == "start")

    def file_fault(self) -> str | None:
        if not self.is_well_quoted:
            return "broken_quoting"
        if not self.header:
            return "empty_file"
        return None if set(REQUIRED_COLUMNS) <= set(self.header) else "missing_column"

    def record_fault(self, fields: list[str]) -> str | None:
        if len(fields) != len(self.header):
            return (
                "too_few_fields"
                if len(fields) < len(self.header)
                else "too_many_fields"
            )
        return "repeated_header" if fields == self.header else None

    def faults(self) -> list[tuple]:
        if self.file_fault():
            return [(0, self.file_fault(), None)]
        return [
            (record_number, self.record_fault(fields), len(fields))
            for record_number, fields in enumerate(self.records, start=1)
            if self.record_fault(fields)
        ]

    def sound_records(self) -> list[tuple]:
        valid_records = [
            fields for fields in self.records if not self.record_fault(fields)
        ]
        row_dicts = [
            dict(zip(self.header[::-1], fields[::-1])) for fields in valid_records
        ]
        values = [
            tuple(row.get(name) or None for name in TEXT_COLUMNS) for row in row_dicts
        ]
        return [] if self.file_fault() else values

    def ledger_line(self) -> tuple[str, int, int]:
        if self.file_fault():
            return "refused", 0, 0
        return "loaded", len(self.sound_records()), len(self.faults())


_BUILTIN_TRANSFORMS = {
    "sanitize_dates": sanitized,
    "trim_spaces": lambda text: text and text.strip(" "),
    "upper_ascii": lambda text: text and text.translate(_TO_UPPER),
}


def apply_tenant_spec(spec_yaml: str, rows: Iterable[dict]) -> list[tuple] | None:
    """Return the rows transformed by a tenant's spec, or None if the spec is invalid."""
    try:
        spec = yaml.safe_load(spec_yaml)
        io_config = spec["dataSource"]
        transform_specs = spec["transformSpecs"]
        steps = [
            (_BUILTIN_TRANSFORMS[item["udfName"]], item["features"])
            for item in transform_specs
        ]
        formats = {
            io_config["sourceDataType"].lower(),
            io_config["targetDataType"].lower(),
        }
        return_types = {item["returnType"] for item in transform_specs}
        has_locations = io_config["sourceLocation"] and io_config["destinationLocation"]
    except (yaml.YAMLError, KeyError, TypeError):
        return None
    if not (
        has_locations and formats <= {"csv", "parquet"} and return_types <= {"string"}
    ):
        return None
    output_rows = []
    for row in rows:
        values = {name: row[name] for name in TEXT_COLUMNS}
        for transform, features in steps:
            for name in filter(values.__contains__, features):
                values[name] = transform(values[name])
        output_rows.append(tuple(value or None for value in values.values()))
    return output_rows
