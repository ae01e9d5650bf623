"""Synthetic texts and reference implementations for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "item",
        "count",
        "rest",
        "removed",
        "repeats",
        "line_nos",
        "input_0",
    ),
    *("cell", "draw", "rate", "levels", "tokens", "component_id", "size", "a.b"),
)


def create_texts_df(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return frame(spark, texts.items(), TEXTS_SCHEMA).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_clashing_columns_survive(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words, using only two substitutes so variants share edits."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = rng.choice(["xxxxx", "yyyyy"])
    return " ".join(tokens)


def find_similarity_components(sets: Mapping[Hashable, set], threshold: float) -> dict:
    """Map each key to the smallest key in its connected component under Jaccard similarity."""
    min_similarity, components = Fraction(str(threshold)), {key: key for key in sets}
    for (key_a, set_a), (key_b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and overlap >= min_similarity * (len(set_a) + len(set_b) - overlap)
            and components[key_a] != components[key_b]
        ):
            min_root, max_root = sorted((components[key_a], components[key_b]))
            components = {
                key: min_root if root == max_root else root
                for key, root in components.items()
            }
    return components
