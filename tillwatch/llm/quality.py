"""A k-nearest-neighbours document quality classifier using latent semantic analysis (LSA).

Each text is represented as a bag of hashed terms: words, word-shape bigrams (case, digits,
punctuation and length), and word and trigram repetition features. Term weights are reduced with
truncated singular value decomposition (Deerwester et al., 1990).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.llm import frames
from tillwatch.llm.batches import Columns, batch_to_columns, map_texts
from tillwatch.llm.ragged import Ragged, from_bytes, from_matrix, run_starts
from tillwatch.llm.tokens import (
    WHITESPACE_TRANSLATION,
    GOLDEN_RATIO_64,
    mix64,
    shingles,
    split_words,
)

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 15
# Votes are weighted by cosine similarity to this power, so a few close examples outweigh many
# distant ones.
SHARPNESS = 16
QUALITY_THRESHOLD = 0.3
NEUTRAL_SCORE = 0.5

_WORD_TERMS = 254
_SHAPE_TERMS = 256
_SHAPE_PAIR_TERMS = 256
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _SHAPE_PAIR_TERMS + 3
_PRODUCTS_PER_BLOCK = 500_000
# Similarities within this tolerance are ties, regardless of floating-point evaluation order.
_EPSILON = 1e-9


def _byte_class(code: int) -> int:
    character = chr(code)
    if code >= 128 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else code
    )


_BYTE_CLASSES = np.array([_byte_class(code) for code in range(256)], np.uint64)


class QualityModel(NamedTuple):
    """The LSA projection matrix, and the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on the documents labelled 1 (good) or 0 in `labels` (`doc_id`, `quality`).

    Samples at most `max_examples` documents by a hash of `doc_id`. This bounds the training cost
    and the size of the broadcast model, which holds `max_examples * dimensions` values. Other
    label values, including null, are ignored; multiple labels for a document are averaged. Texts
    are never truncated.
    """
    texts = frames.dedup_texts_by_doc_id(docs)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        weights = from_matrix(_term_weights(from_bytes(chunk["text"]))).to_binary()
        return {"doc_id": chunk["doc_id"], "label": chunk["label"], "weights": weights}

    features = map_texts(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        extract_features,
        "doc_id bigint, label double, weights binary",
    )
    examples = features.toArrow().sort_by("doc_id")
    weights = from_bytes(examples["weights"], np.float16).values.reshape(-1, _N_TERMS)
    projection = _fit_lsa_projection(weights, dimensions)
    return QualityModel(
        projection, _l2_normalize(weights @ projection), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = NEIGHBOURS,
    output_col: str = "score",
) -> DataFrame:
    """Add or overwrite `output_col` with a quality score from 0 to 1.

    The score is the mean label of the `neighbours` nearest examples, including ties, weighted by
    cosine similarity. It depends only on the full `text`, so duplicate rows get equal scores and
    nulls in other columns have no effect. Null, empty and blank texts score 0. Any other text
    scores `NEUTRAL_SCORE` if it is similar to no example or the model has no examples. Empty
    input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    docs = docs.drop(output_col)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        projection, vectors, labels = broadcast_model.value
        weights = _term_weights(from_bytes(chunk["text"]))
        scores = _knn_scores(
            _l2_normalize(weights @ projection), vectors, labels, neighbours
        )
        return batch_to_columns(chunk) | {
            output_col: np.where(weights.any(axis=1), scores, 0.0)
        }

    return map_texts(
        docs, score_chunk, StructType(docs.schema.fields[:]).add(output_col, "double")
    )


def embed(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Embed a small batch of texts as unit vectors in the model's latent space."""
    return _l2_normalize(_term_weights(from_bytes(texts)) @ model.projection)


def _term_weights(texts: Ragged) -> np.ndarray:
    """Return the square roots of each text's term frequencies, normalized per feature group."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    hashes = words.hashes()
    lengths = words.stops - words.starts
    shapes = np.minimum(lengths // 3, 5).astype(np.uint64)
    for positions in (words.starts, words.starts + lengths // 2, words.stops - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[texts.values[positions]]
    shapes = Ragged(mix64(shapes), words.offsets)
    groups = [
        _hashed_counts(
            Ragged(hashes.values * GOLDEN_RATIO_64, hashes.offsets), _WORD_TERMS
        ),
        _hashed_counts(shapes, _SHAPE_TERMS),
        _hashed_counts(shingles(shapes, 2), _SHAPE_PAIR_TERMS),
        _novelty_counts(hashes),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) for counts in groups
    ]
    return np.sqrt(np.hstack(frequencies)).astype(np.float16)


def _hashed_counts(terms: Ragged, n_terms: int) -> np.ndarray:
    buckets = ((terms.values >> 32) * np.uint64(n_terms) >> 32).astype(np.int64)
    counts = np.bincount(
        terms.owners() * n_terms + buckets, minlength=len(terms.lengths) * n_terms
    )
    return counts.reshape(-1, n_terms)


def _novelty_counts(words: Ragged) -> np.ndarray:
    """Count distinct trigrams, repeated trigrams and consecutive duplicate words per text."""
    trigrams = shingles(words, 3)
    row_ids = words.owners()
    n_distinct = trigrams.distinct().lengths
    n_repeats = np.bincount(
        row_ids[~run_starts(words.values, row_ids)], minlength=len(n_distinct)
    )
    return np.column_stack([n_distinct, trigrams.lengths - n_distinct, n_repeats])


def _fit_lsa_projection(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors of the examples' TF-IDF matrix, scaled by IDF."""
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    gram_matrix = np.zeros((_N_TERMS, _N_TERMS))
    for block in np.array_split(weights, 1 + weights.size // _PRODUCTS_PER_BLOCK):
        tfidf = _l2_normalize(block * idf)
        gram_matrix += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    top_indices = np.flatnonzero(eigenvalues > _EPSILON)[-dimensions:]
    return idf[:, None] * eigenvectors[:, top_indices]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


def _knn_scores(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Score query vectors by brute-force weighted k-NN, computing similarities in blocks."""
    scores = np.full(len(queries), NEUTRAL_SCORE)
    if len(labels) == 0:
        return scores
    kth = max(len(labels) - k, 0)
    block_size = max(_PRODUCTS_PER_BLOCK // len(labels), 1)
    for start in range(0, len(queries), block_size):
        cosines = queries[start : start + block_size] @ vectors.T
        cutoff = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        top_k = np.flatnonzero(cosines >= cutoff)
        (rows, cols), weights = (
            np.divmod(top_k, len(labels)),
            cosines.ravel()[top_k] ** SHARPNESS,
        )
        row_starts = np.flatnonzero(run_starts(rows))
        weighted_sums = np.add.reduceat(weights * labels[cols], row_starts)
        scores[start + rows[row_starts]] = weighted_sums / np.add.reduceat(
            weights, row_starts
        )
    return scores.round(9)
