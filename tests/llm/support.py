"""Synthetic text and helpers for the corpus operator tests."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def generate_text(seed: int, length: int = 80) -> str:
    """Generate synthetic sentences that pass as clean text, with almost no n-gram overlap between seeds."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for i in range(length)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def index_by_first_column(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}


def read_sample_rows(sample_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(sample_dir) / f"{table_name}.parquet").to_pylist()
