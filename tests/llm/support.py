"""Test helpers for generating synthetic documents and edge-case document tables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowrinse.tables import table_path
from tests.support import table

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = """
    _ __ _salt a.b block contaminated epoch hash kept key label lang_pred n n_words owner position
    rank score shard shared shingles size spans
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words, so that texts from different seeds share no word sequences."""
    rng = random.Random(str(seed))
    lengths = (rng.randint(2, 11) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("aeiounrstldé", k=length)) for length in lengths
    )


def edited(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def force_window_hash_collisions(monkeypatch, module) -> None:
    """Patch an operator module so every window has the same 64-bit hash, including in its tasks."""
    monkeypatch.setattr(
        module, "window_hashes", lambda hashes, width: np.zeros_like(hashes)
    )


def documents(rows: Iterable[tuple], *extra_columns: str) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_columns``, plus ``CLASHING_NAMES``."""
    ddl = ", ".join(
        ["doc_id bigint", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    return table(ddl, *rows).withColumns({name: lit("own") for name in CLASHING_NAMES})


def assert_input_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    preserved_columns = [
        f"`{name}`" for name in CLASHING_NAMES if name not in replaced_columns
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {
        value for row in result_df.select(preserved_columns).collect() for value in row
    } == {"own"}


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()
