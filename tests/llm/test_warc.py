"""Tests for writing and reading WARC files and auditing deliberately corrupted replicas."""

import gzip
import hashlib
import shutil
from datetime import datetime, timezone

import pytest

from rowrinse.llm import fixity
from rowrinse.llm.fixity import audit_replicas, compare_manifests, make_manifest
from rowrinse.llm.warc import encode_record, read_warc, write_warc
from tests.llm.support import generate_text
from tests.support import assert_rows_equal, table

PAGE_SCHEMA = "page_id bigint, url string, html string, file string"
CRAWLED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
LEAF_BYTES = 1000


def record(page_id, text=None):
    html = (text or generate_text(page_id, 100)).encode()
    return encode_record(
        str(page_id), f"https://example.com/{page_id}", html, "2025-01-01T00:00:00Z"
    )


def rewritten(compressed, old, new):
    return gzip.compress(gzip.decompress(compressed).replace(old, new), 1, mtime=0)


def flip_bit(data):
    return data[:99] + bytes([data[99] ^ 1]) + data[100:]


def write_replicas(root, replicas):
    for name, files in replicas.items():
        (root / name / "deep er").mkdir(parents=True)
        for file, records in files.items():
            (root / name / file).write_bytes(b"".join(records))
    return {name: str(root / name) for name in replicas}


def test_edge_case_pages_round_trip_for_any_segment_size(spark, tmp_path):
    texts = [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "é😀",
        generate_text("long", 300_000),
        "twice",
        "twice",
    ]
    rows = [(1, "https://example.com/a b\r\nc", text, "own") for text in texts]
    pages_df = table(PAGE_SCHEMA, *rows, (None, None, "bare", None))
    archive_dir = str(tmp_path / "a 100%")
    assert (
        sum(
            row.n_records
            for row in write_warc(pages_df, archive_dir, CRAWLED_AT, 3).collect()
        )
        == 8
    )
    expected = [
        ("https://example.com/a%20b%0D%0Ac", text or "", True) for text in texts
    ]
    for segment_bytes in (1001, 2**25):
        records_df = read_warc(spark, archive_dir, segment_bytes)
        actual_df = records_df.selectExpr(
            "headers['warc-target-uri']", "string(block)", "is_sound"
        )
        assert_rows_equal(actual_df, [*expected, ("", "bare", True)])
    files = list((tmp_path / "a 100%").iterdir())
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir, CRAWLED_AT)


def test_audit_locates_byte_range_and_record_of_flipped_bit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fixity, "SEGMENT_BYTES", 7 * LEAF_BYTES)
    valid = [record(page_id) for page_id in range(90)]
    corrupted = [*valid[:60], flip_bit(valid[60]), *valid[61:]]
    replicas = {
        "a": {"f": valid, "one": valid[:1]},
        "b": {"f": corrupted, "one": valid[:1]},
    }
    audit = audit_replicas(
        spark, write_replicas(tmp_path, replicas), LEAF_BYTES, fan_out=4
    )

    start = sum(map(len, valid[:60]))
    expected_finding = (
        "f",
        "b",
        "unreadable",
        start,
        start + len(valid[60]),
        "https://example.com/60",
    )
    assert_rows_equal(audit.records.drop("record_id"), [expected_finding])
    leaf_offsets = {
        (offset // LEAF_BYTES * LEAF_BYTES,) for offset in (start, start + 99)
    }
    assert_rows_equal(audit.ranges.select("start"), leaf_offsets)
    root_hash = hashlib.sha256(
        b"\0" + 2 * hashlib.sha256(valid[0]).digest()
    ).hexdigest()
    identical_df = audit.files.filter("finding = 'identical'").select(
        "file", "replica", "root"
    )
    assert_rows_equal(identical_df, [("one", "a", root_hash), ("one", "b", root_hash)])


def test_audit_attributes_each_corruption_type_to_affected_replica(spark, tmp_path):
    valid = [record(page_id) for page_id in (0, 1, 2, 3, 3)]
    corrupted_files = {
        "deep er/cut": [*valid[:2], valid[2][:50]],
        "dropped": [valid[0], *valid[2:]],
        "edited": [rewritten(valid[0], generate_text(0, 1).encode(), b"x"), *valid[1:]],
        "redated": [rewritten(valid[0], b"2025", b"1999"), *valid[1:]],
        "padded": [*valid, b"\x1f\x8b\x08 no record"],
    }
    intact_files = {**dict.fromkeys(corrupted_files, valid), "lost": valid[:1]}
    replica_dirs = write_replicas(
        tmp_path, {"a": intact_files, "b": corrupted_files, "c": intact_files}
    )
    audit = audit_replicas(spark, replica_dirs, LEAF_BYTES)
    expected = [("deep er/cut", "unreadable", 2), ("deep er/cut", "unreadable", 3)]
    expected += [
        ("dropped", "unreadable", 1),
        ("edited", "corrupt", 0),
        ("redated", "disputed", 0),
    ]
    assert_rows_equal(
        audit.records.selectExpr("replica", "file", "finding", "int(right(url, 1))"),
        [("b", *finding) for finding in [*expected, ("lost", "unreadable", 0)]],
    )
    findings = audit.report().filter("level != 'record'").collect()
    assert {(row.level, row.file, row.finding) for row in findings} == {
        (level, file, "divergent")
        for level in ("file", "range")
        for file in intact_files
    }


def test_audit_reports_record_corrupted_in_all_replicas(spark, tmp_path):
    files = {
        "f": [
            record(0),
            record(1),
            rewritten(record(1), generate_text(1, 1).encode(), b"x"),
        ]
    }
    audit = audit_replicas(
        spark, write_replicas(tmp_path, {"a": files, "b": files}), LEAF_BYTES
    )
    expected = [(name, "corrupt", len(record(0) + record(1))) for name in "ab"]
    assert_rows_equal(audit.records.select("replica", "finding", "start"), expected)
    assert audit.ranges.collect() == []


def test_audits_single_replica_against_stored_manifest(spark, tmp_path):
    valid = [record(page_id) for page_id in range(20)]
    manifest_path = str(tmp_path / "manifest")
    replica_dir = write_replicas(tmp_path, {"a": {"f": valid}})["a"]
    make_manifest(spark, replica_dir, LEAF_BYTES).write.parquet(manifest_path)
    (tmp_path / "a" / "f").write_bytes(
        b"".join([*valid[:7], flip_bit(valid[7]), *valid[8:]])
    )
    baseline_df = spark.read.parquet(manifest_path)
    current_df = make_manifest(spark, replica_dir, LEAF_BYTES)
    findings_df = compare_manifests({"then": baseline_df, "now": current_df}).records
    expected_finding = ("now", "unreadable", "https://example.com/7")
    assert_rows_equal(
        findings_df.select("replica", "finding", "url"), [expected_finding]
    )


def test_uncompressed_files_support_any_segment_size_and_auditing(spark, tmp_path):
    texts = [
        generate_text(0, 100),
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(2, 5000),
        generate_text(3, 100),
        "last",
    ]
    valid = [
        gzip.decompress(record(page_id, text)) for page_id, text in enumerate(texts)
    ]
    bad_length_record = valid[0].replace(b"Content-Length: ", b"Content-Length:9")
    corrupted = [
        bad_length_record,
        *valid[1:3],
        valid[3][:-9] + b"edits\r\n\r\n",
        valid[4][:-5],
    ]
    replica_dirs = write_replicas(
        tmp_path, {"a": {"f.warc": valid}, "b": {"f.warc": corrupted}}
    )
    for segment_bytes in (97, 2**25):
        records_df = read_warc(spark, replica_dirs["a"], segment_bytes)
        assert_rows_equal(
            records_df.selectExpr("string(block)", "is_sound"),
            [(text, True) for text in texts],
        )
    findings_df = audit_replicas(spark, replica_dirs, LEAF_BYTES).records
    assert_rows_equal(
        findings_df.selectExpr("replica", "finding", "int(right(url, 1))"),
        [("b", "unreadable", 0), ("b", "corrupt", 3), ("b", "unreadable", 4)],
    )


def test_returns_embedded_record_regardless_of_segment_boundaries(spark, tmp_path):
    outer_payload = generate_text(0, 100) + gzip.decompress(record(1, "inner")).decode()
    files = {"f.warc": [gzip.decompress(record(0, outer_payload))]}
    replica_dir = write_replicas(tmp_path, {"a": files})["a"]
    for segment_bytes in (97, 2**25):
        records_df = read_warc(spark, replica_dir, segment_bytes)
        assert_rows_equal(
            records_df.selectExpr("string(block)"), [(outer_payload,), ("inner",)]
        )


def test_whole_file_compression_raises_error_with_file_name(spark, tmp_path):
    single_gzip_member = gzip.compress(gzip.decompress(record(0) + record(1)))
    replica_dir = write_replicas(
        tmp_path, {"a": {"whole.warc.gz": [single_gzip_member]}}
    )["a"]
    with pytest.raises(Exception, match="whole.warc.gz must compress each record"):
        read_warc(spark, replica_dir).collect()


def test_empty_table_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(table(PAGE_SCHEMA), str(tmp_path / "a"), CRAWLED_AT).collect() == []
    )
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    audit = audit_replicas(spark, {name: str(tmp_path / name) for name in "ab"})
    assert audit.report().collect() == []
