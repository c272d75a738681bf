"""Tests for the pipeline stages, from raw documents to training mix. The credential is fake."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import length, raise_error

import corpus_pipeline
from rowrinse.llm.tables import read_corpus
from rowrinse.tables import table_path
from rowrinse.workspace import materialize
from tests.llm.support import documents, edited, generate_text
from tests.llm.test_language_id import SYLLABLES, generate_language_text
from tests.support import assert_rows_equal, read_files_recursively, read_table_rows

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = list(corpus_pipeline.COLUMNS)


def make_corpus_df(rows):
    return documents(rows, "lang", "source").withColumn(
        "n_chars", length("text").cast("long")
    )


def test_each_stage_removes_only_expected_documents(spark, small_dir):
    benchmark_text = read_table_rows(small_dir, "benchmark")[0]["text"]
    texts = {i: generate_text(i, 200) for i in range(20)}
    texts |= {
        20: "12 34",
        21: "Ελληνικά κείμενα",
        22: texts[1],
        23: edited(texts[2], 2, 0),
    }
    texts |= {
        24: f"{generate_text(24, 200)} {benchmark_text}",
        25: f"{generate_text(25, 200)} password=madeUp01",
    }
    docs_df = make_corpus_df(
        (i, text, "xx" if i < 10 else None, f"s{i % 2}") for i, text in texts.items()
    )
    remaining_ids = set(texts)
    for stage, removed_ids in zip(STAGES.values(), [{20, 21}, {22, 23}, {24}, set()]):
        docs_df = materialize(stage(spark, docs_df, small_dir))
        remaining_ids -= removed_ids
        assert docs_df.columns == COLUMNS
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    texts[25] = f"{generate_text(25, 200)} [ASSIGN]"
    for row in STAGES["source_mix"](spark, docs_df, small_dir).collect():
        assert (row.text, row.lang, row.n_chars) == (
            texts[row.doc_id],
            "xx",
            len(row.text),
        )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 3, 4, None, None]),
        ("near_duplicates", [1, 2, 3, 4, None, None]),
        ("decontamination", [1, 2, 3, 3, 4, None, None]),
        ("secret_scan", [1, 2, 3, 3, 4, None, None]),
        ("source_mix", [3, 3, 4, None, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_table(spark, small_dir, name, kept):
    rows = [
        (1, None, None, None),
        (2, "", "xx", "a"),
        (4, generate_text("long", 100_000), "xx", None),
    ]
    rows += [
        (3, generate_text(3, 80), "xx", "a"),
        (None, generate_text(4, 80), None, "a"),
    ] * 2
    result_df = STAGES[name](spark, make_corpus_df(rows), small_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)
    assert STAGES[name](spark, make_corpus_df([]), small_dir).collect() == []


def test_language_filter_without_labels_keeps_texts_containing_letters(
    spark, small_dir
):
    docs_df = make_corpus_df(
        [(1, "é", None, None), (2, "12", None, None), (3, None, None, None)]
    )
    assert [
        row.doc_id for row in STAGES["language_id"](spark, docs_df, small_dir).collect()
    ] == [1]


def test_language_filter_keeps_texts_mixing_known_languages(spark, small_dir):
    languages = list(SYLLABLES) * 20
    rows = [
        (i, generate_language_text(language, 40, i), language, "a")
        for i, language in enumerate(languages)
    ]
    multilingual_text = " ".join(
        generate_language_text(language, 40, 100) for language in SYLLABLES
    )
    rows += [
        (100 + i, multilingual_text, language, "a")
        for i, language in enumerate([*SYLLABLES, None])
    ]
    filtered_df = STAGES["language_id"](
        spark, make_corpus_df([*rows, (200, "Ελληνικά", None, "a")]), small_dir
    )
    assert_rows_equal(filtered_df.select("doc_id"), [row[:1] for row in rows])


def test_language_filter_drops_only_unknown_languages_regardless_of_script(
    spark, medium_dir
):
    # The sentences and random letters are synthetic test data.
    unknown_language_texts = [
        "Wczoraj wieczorem poszliśmy na długi spacer wzdłuż rzeki, a potem zjedliśmy kolację.",
        "Это предложение написано по-русски, и оно довольно длинное.",
        "".join(random.Random(0).choices(string.ascii_lowercase + "   ", k=1500)),
    ]
    corpus_df = read_corpus(spark, medium_dir)
    docs_df = corpus_df.union(
        make_corpus_df(
            (None, text, None, "a") for text in unknown_language_texts
        ).select(COLUMNS)
    )
    filtered_df = STAGES["language_id"](spark, docs_df, medium_dir)
    assert_rows_equal(filtered_df.select("doc_id"), corpus_df.select("doc_id"))


def test_pipeline_removes_duplicates_and_benchmark_contamination(spark, small_dir):
    mixed_rows = corpus_pipeline.run(spark, small_dir).collect()
    texts = {row.doc_id: " ".join(row.text.split()) for row in mixed_rows}
    benchmark_items = [
        " ".join(item["text"].split())
        for item in read_table_rows(small_dir, "benchmark")
    ]
    assert (
        len(set(texts.values()))
        == len(texts)
        > 0.6 * len(read_table_rows(small_dir, "documents"))
    )
    assert not any(item in text for item in benchmark_items for text in texts.values())
    assert (
        len({(row.shard, row.position) for row in mixed_rows})
        == len(mixed_rows)
        > len(texts)
    )


def test_resumes_from_checkpoint_only_if_input_is_unchanged(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.filter(raise_error("stopped on purpose").isNull())

    data_dir = str(tmp_path / "data")
    output_root = tmp_path / "run"
    for table_name in ("documents", "benchmark"):
        read_corpus(spark, small_dir, table_name).write.parquet(
            table_path(data_dir, table_name)
        )
    first_stage, second_stage = corpus_pipeline.STAGES[2:4]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (second_stage[0], fail_stage)]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, str(output_root))
    checkpoint_files = read_files_recursively(output_root / first_stage[0])

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, second_stage])
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    corpus_pipeline.main(["--data_dir", data_dir, "--output_root", str(output_root)])
    expected_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        spark.read.parquet(str(output_root / second_stage[0])), expected_df
    )
    assert f"{second_stage[0]}\t{expected_df.count()}" in capsys.readouterr().out
    assert (
        checkpoint_files
        and read_files_recursively(output_root / first_stage[0]) == checkpoint_files
    )

    expected_df.limit(1).write.parquet(table_path(data_dir, "documents"), mode="append")
    for checkpoint_dir in (str(output_root), data_dir):
        with pytest.raises(FileExistsError, match="holds no run"):
            corpus_pipeline.run_with_checkpoints(spark, data_dir, checkpoint_dir)
