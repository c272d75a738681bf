"""Recover records from delivered files that strict extraction rejects.

The lenient parser differs from RFC 4180 in three ways. The delimiter is the most frequent
candidate in the header line. A quote is treated as a literal unless it encloses a whole field. The
last field of a truncated file is dropped, since its value is incomplete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    element_at,
    exists,
    flatten,
    forall,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from rowrinse.functions import csv_text
from rowrinse.functions.columns import all_of, names_where
from rowrinse.functions.csv_text import LINE_END, QUOTED_FIELD
from rowrinse.functions.text import matches
from rowrinse.sources.landing import FileLayout, spread_records

DELIMITERS = (",", ";", "\t", "|")

# Commas in these patterns are placeholders for the file's detected delimiter.
_FIELD_PATTERN = rf"(?>{QUOTED_FIELD}(?=[,]|{LINE_END}|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD_PATTERN = rf"(?!{LINE_END}|\z){_FIELD_PATTERN}(?:[,]{_FIELD_PATTERN})*+"
_UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'


def salvage_files(files: DataFrame, layout: FileLayout = FileLayout()) -> DataFrame:
    """Return one row per record from files with malformed quoting or a non-comma delimiter.

    ``salvaged`` indicates whether the expected columns are populated, ``repairs`` lists the issues
    handled (``other_delimiter``, ``stray_quote``, ``cut_off``), and ``raw_text`` is the original. A
    record is salvaged only if its fields align with the header and the required ones are complete.
    """
    header = col("header")
    raw_fields = col("raw_fields")
    fields = col("fields")
    has_missing_fields = size(raw_fields) < size(header)
    is_truncated = col("is_last") & (
        matches(element_at(raw_fields, -1), _UNCLOSED_FIELD_PATTERN)
        | (has_missing_fields & col("ends_abruptly"))
    )
    n_complete_fields = size(raw_fields) - col("cut_off").cast("int")
    records_df = (
        spread_records(_extract_records(_find_salvageable_files(files, layout)))
        .withColumn("raw_fields", _extract_raw_fields(col("raw_text")))
        .withColumn("cut_off", is_truncated)
        .withColumn(
            "fields", F.slice(_parse_field_values(raw_fields), 1, n_complete_fields)
        )
    )

    is_aligned = (size(raw_fields) == size(header)) | (
        has_missing_fields & col("cut_off")
    )
    has_required = all_of(
        array_position(header, name).between(1, size(fields))
        for name in layout.required
    )
    repairs = {
        "other_delimiter": col("delimiter") != ",",
        "stray_quote": exists(
            F.slice(raw_fields, 1, n_complete_fields), _has_stray_quote
        ),
        "cut_off": col("cut_off"),
    }
    return records_df.withColumn(
        "salvaged", is_aligned & has_required & (fields != header)
    ).select(
        "rel_path",
        col("record_no").cast("long"),
        "salvaged",
        names_where(repairs).alias("repairs"),
        *[
            when(
                col("salvaged"), csv_text.get_field_by_name(fields, header, name)
            ).alias(name)
            for name in layout.expected
        ],
        "raw_text",
    )


def _find_salvageable_files(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the files to reparse leniently, with their ``text`` and detected ``delimiter``."""
    text = col("text")
    header_line = regexp_extract(text, r"[^\r\n]++", 0)
    delimiter_counts = [
        struct(
            regexp_count(header_line, lit(f"[{delimiter}]")).alias("uses"),
            lit(-rank).alias("preference"),
            lit(delimiter).alias("delimiter"),
        )
        for rank, delimiter in enumerate(DELIMITERS)
    ]
    is_loadable = layout.is_loadable(
        csv_text.split_fields(csv_text.extract_header_record(text))
    )
    return (
        files.select(
            "rel_path", csv_text.strip_byte_order_mark(col("body")).alias("text")
        )
        .withColumn("delimiter", greatest(*delimiter_counts)["delimiter"])
        .filter(
            ~csv_text.is_well_quoted(text) | ((col("delimiter") != ",") & ~is_loadable)
        )
    )


def _extract_records(files: DataFrame) -> DataFrame:
    """Explode each file into records numbered from 1, excluding the header."""
    records = col("records")
    return (
        files.withColumn(
            "records",
            regexp_extract_all("text", _substitute_delimiter(_RECORD_PATTERN), 0),
        )
        .withColumn("header", _parse_field_values(_extract_raw_fields(get(records, 0))))
        .withColumn("records", flatten(transform(records, _split_merged_records)))
        .withColumns(
            {"n_records": size(records), "ends_abruptly": ~col("text").endswith("\n")}
        )
        .select("*", posexplode_outer(records).alias("record_no", "raw_text"))
        .filter(col("record_no") > 0)
        .withColumn("is_last", col("record_no") == col("n_records") - 1)
    )


def _split_merged_records(record: Column) -> Column:
    """Split records that were merged when two stray quotes were parsed as one multiline field."""
    lines = F.filter(split(record, LINE_END), lambda line: line != "")
    all_complete = forall(
        lines, lambda line: size(_extract_raw_fields(line)) == size("header")
    )
    return when(record.contains("\n") & all_complete, lines).otherwise(array(record))


def _substitute_delimiter(pattern: str) -> Column:
    return replace(lit(pattern), lit(","), col("delimiter"))


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(record, "delimiter"), _substitute_delimiter(f"({_FIELD_PATTERN})[,]"), 1
    )


def _parse_field_values(raw_fields: Column) -> Column:
    def parse_field(field: Column) -> Column:
        return when(matches(field, QUOTED_FIELD), csv_text.unquote(field)).otherwise(
            field
        )

    return transform(raw_fields, parse_field)


def _has_stray_quote(field: Column) -> Column:
    return field.contains('"') & ~matches(field, QUOTED_FIELD)
