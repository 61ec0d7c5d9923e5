"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

# Column names used by the operators, added to test inputs to catch name collisions.
CLASHING_NAMES = """
    bucket row place name key keys size copies shard slot score spans start end node part text_hash _salt _range
    position offset ids length digest kept component_id vector label.x
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "a\x00b",
    "\xa0",
    "é É 😀",
    "é É 😀",
    "x" * 700,
    "ab " * 300,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "so", "ku", "mé", "lo", "ßa", "in", "er"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["the"], [words[index], f"new{seed}"]]
        )
    return " ".join(words)


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple[int, str | None]]:
    """Pair texts with unique, unsorted IDs, including negative values and values beyond 32 bits."""
    texts = list(texts)
    return list(zip(random.Random(0).sample(range(-(2**34), 2**34), len(texts)), texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CLASHING_NAMES))


def documents(
    spark, rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return with_clashing_columns(make_df(spark, rows, schema).coalesce(2))


def columns(table: pa.Table, *names: str) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in names)))
