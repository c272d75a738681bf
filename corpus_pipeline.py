"""Build a training data mix from raw documents in five stages.

Each stage reads the previous stage's output and is materialized as Parquet before the next starts.
All stages except the last return the ``documents`` schema; extra input columns are dropped.
Every stage supports empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    length,
    row_number,
    size,
    when,
    xxhash64,
)

from rowrinse import storage
from rowrinse.llm.decontamination import find_contamination
from rowrinse.llm.jaccard_join import cluster_near_duplicates
from rowrinse.llm.language_id import (
    LETTER_PATTERN,
    fit_language_model,
    identify_languages,
)
from rowrinse.llm.mixing import MixConfig, mix_sources
from rowrinse.llm.secret_scan import mask_live_secrets
from rowrinse.llm.tables import read_corpus
from rowrinse.session import get_session
from rowrinse.sinks.writers import write_parquet
from rowrinse.tables import table_path
from rowrinse.workspace import materialize, release_materialized

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents to the languages that appear in the corpus labels.

    Documents whose text is null or has no letters are dropped; those mixing known languages are
    kept. A null ``lang`` is filled with the predicted language. If the corpus has no labels, all
    documents containing a letter are returned unchanged.
    """
    docs, model = docs.select(*COLUMNS), fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    filtered_df = identify_languages(docs, model).filter(
        col("known_score") >= MIN_LANGUAGE_SCORE
    )
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Among rows with the same ID, the one whose text sorts first is kept. Rows with a null ID or no
    words are not clustered and are kept.
    """
    duplicates_df = cluster_near_duplicates(docs).filter(
        col("doc_id") != col("component_id")
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(*COLUMNS[1:]))
    docs = docs.select(*COLUMNS)
    has_id = col("doc_id").isNotNull()
    ranked_df = (
        docs.filter(has_id)
        .join(duplicates_df, "doc_id", "anti")
        .withColumn("rank", rank)
    )
    return (
        ranked_df.filter(col("rank") == 1)
        .drop("rank")
        .unionByName(docs.filter(~has_id))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept."""
    flagged_df = find_contamination(
        docs.select(*COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that appear to be live and update ``n_chars``. No rows are dropped."""
    masked_df = mask_live_secrets(docs.select(*COLUMNS))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, then shuffle and shard them.

    Adds ``shard``, ``position`` and ``epoch`` columns. Texts with no words are dropped, a null
    source is treated as its own source, and duplicate rows count once.
    """
    mixed_df = mix_sources(docs.select(*COLUMNS), MixConfig(whole_documents=True))
    return mixed_df.select(*COLUMNS, "shard", "position", "epoch")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the materialized training mix."""
    docs = read_corpus(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_root: str
) -> dict[str, DataFrame]:
    """Run all stages, checkpoint each to ``<output_root>/<stage>``, and return every output.

    ``output_root`` must either not exist or belong to an earlier run on the same, unchanged input,
    in which case that run resumes after its last completed stage.
    """
    fingerprint_path = storage.join(output_root, "_inputs")
    fingerprint = _fingerprint_inputs(spark, data_dir)
    if not storage.exists(spark, output_root):
        storage.write_text(spark, fingerprint_path, fingerprint)
    if (
        not storage.exists(spark, fingerprint_path)
        or storage.read_text(spark, fingerprint_path) != fingerprint
    ):
        raise FileExistsError(
            f"{output_root} holds no run over {data_dir} as it is now"
        )
    docs, outputs = read_corpus(spark, data_dir), {}
    for name, stage in STAGES:
        stage_path = storage.join(output_root, name)
        if not storage.is_committed(spark, stage_path):
            write_parquet(stage(spark, docs, data_dir), stage_path)
        docs = outputs[name] = spark.read.parquet(storage.escape_glob(stage_path))
    return outputs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [table_path(data_dir, name) for name in ("documents", "benchmark")]
    files_df = spark.read.load(table_paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data_dir", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output_root", required=True, help="a new folder, or a stopped run's"
    )
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        get_session(), args.data_dir, args.output_root
    ).items():
        print(f"{name}\t{df.count()}")


if __name__ == "__main__":
    main()
