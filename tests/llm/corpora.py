"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.reshape import create_local_df

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "count",
    "node",
    "part",
    "component",
    "spans",
    "size",
    "digest",
    "token_ids",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "one",
    "Über É 日本語 \U0001f600 nul\x00byte",
    "\n\nline\n\n",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or `(doc_id, text)` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def brute_force_components(n_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for right in range(n_nodes):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(left, right):
                min_label, max_label = sorted((labels[left], labels[right]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
