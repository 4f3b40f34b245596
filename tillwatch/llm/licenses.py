"""Detect license text in documents by k-gram matching and diagonal voting.

Each word k-gram shared by a document and a template votes for an alignment *diagonal*: its
position in the document minus its position in the template. Insertions and deletions shift votes
to neighbouring diagonals, so nearby diagonals are merged. The span covered by the votes is then
verified by word-level alignment against the template.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.batches import Columns, map_texts
from tillwatch.llm.license_templates import TEMPLATES, Template
from tillwatch.llm.ragged import Ragged, from_bytes
from tillwatch.llm.tokens import PUNCTUATION_TRANSLATION, Words, shingles, split_words
from tillwatch.operators.reshape import create_local_df

GRAM_WORDS = 3

_TEMPLATE_GRAMS_SCHEMA = (
    "gram bigint, template int, place int, size int, drift int, quorum int"
)
_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint,"
    " matches array<struct<start bigint, stop bigint, template int, label string, score double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and template `matches`, ordered by position.

    Each match contains the word range [`start`, `stop`), the `template` index, its `label`, and a
    `score`: the fraction of template words found in order within that range. A template with a
    `min_score` of 1 matches every exact occurrence of its words, including overlapping ones.

    Texts are never truncated; null and empty texts have no words and no matches. Rows are
    deduplicated by `doc_id`, rows with a null `doc_id` are dropped, and other columns are
    ignored. Empty input returns no rows.
    """
    texts = frames.dedup_texts_by_doc_id(docs)
    template_words = [_tokenize(pa.array([template.text])) for template in templates]
    if not template_words or any(len(words.starts) == 0 for words in template_words):
        raise ValueError("A scan needs templates, and every template needs a word")
    sizes = [min(gram_words, len(words.starts)) for words in template_words]
    lookup = _template_grams(docs.sparkSession, templates, template_words, sizes)
    hits = _document_grams(texts, sorted(set(sizes))).join(
        frames.broadcast_if_small(lookup), "gram"
    )
    candidates = frames.materialize(_candidate_spans(hits), "license-spans")
    template_tokens = [words.spellings().to_pylist() for words in template_words]

    def verify_spans(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        matches = [[] for _ in range(chunk.num_rows)]
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            for span in spans or ():
                template = templates[span["template"]]
                row_offset = words.offsets[row]
                first = row_offset + span["start"]
                last = row_offset + span["stop"] - 1
                span_tokens = (
                    words.data[words.starts[first] : words.stops[last]]
                    .tobytes()
                    .split()
                )
                match = _score_alignment(
                    span, span_tokens, template_tokens[span["template"]]
                )
                if match["score"] >= template.min_score:
                    matches[row].append(match | {"label": template.label})
        return {
            "doc_id": chunk["doc_id"],
            "n_words": np.diff(words.offsets),
            "matches": matches,
        }

    with_spans = frames.bloom_filtered_join(texts, candidates, ["doc_id"], "left")
    return map_texts(with_spans, verify_spans, _SCAN_SCHEMA)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(from_bytes(texts), PUNCTUATION_TRANSLATION)


def _template_grams(
    spark: SparkSession,
    templates: Sequence[Template],
    tokenized: list[Words],
    sizes: list[int],
) -> DataFrame:
    """Build the template k-gram table, with each template's maximum drift and minimum vote count.

    An edited word affects at most `size` k-grams, so the vote threshold (`quorum`) never rejects
    a span with enough matching words.
    """
    rows = []
    for idx, (template, words, size) in enumerate(
        zip(templates, tokenized, sizes, strict=True)
    ):
        grams = shingles(words.hashes(), size).values.view(np.int64).tolist()
        max_drift = int((1 - template.min_score) * len(words.starts))
        min_votes = max(1, len(grams) - max_drift * size)
        rows += [
            (gram, idx, pos, size, max_drift, min_votes)
            for pos, gram in enumerate(grams)
        ]
    return create_local_df(spark, rows, _TEMPLATE_GRAMS_SCHEMA)


def _document_grams(texts: DataFrame, sizes: list[int]) -> DataFrame:
    def hash_grams(chunk: pa.RecordBatch) -> Columns:
        hashes = _tokenize(chunk["text"]).hashes()
        grams = (shingles(hashes, size) for size in sizes)
        lists = [
            Ragged(values.view(np.int64), offsets).to_lists()
            for values, offsets in grams
        ]
        return {
            "doc_id": pa.concat_arrays([chunk["doc_id"]] * len(sizes)),
            "grams": pa.concat_arrays(lists),
        }

    doc_grams = map_texts(texts, hash_grams, "doc_id bigint, grams array<bigint>")
    return doc_grams.select("doc_id", F.posexplode("grams").alias("position", "gram"))


def _candidate_spans(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect each document's spans with enough votes."""
    keys = ["doc_id", "template", "drift", "quorum"]
    diagonals = hits.groupBy(
        *keys, (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("size")).alias("stop"),
    )
    window = Window.partitionBy(*keys).orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "drift"
    )
    return (
        diagonals.withColumn("is_far", starts_new_band)
        .withColumn("band", F.count_if("is_far").over(window))
        .groupBy(*keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
        .filter(F.col("votes") >= F.col("quorum"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "template"))).alias(
                "spans"
            )
        )
    )


def _score_alignment(
    span: dict, span_tokens: list[bytes], template_tokens: list[bytes]
) -> dict:
    """Score a span by the fraction of template tokens that it matches in order."""
    blocks = SequenceMatcher(
        None, span_tokens, template_tokens, autojunk=False
    ).get_matching_blocks()
    return span | {"score": sum(block.size for block in blocks) / len(template_tokens)}
