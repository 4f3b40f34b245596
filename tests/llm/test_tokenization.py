"""Test the Viterbi encoder and the decoder against the SentencePiece library."""

import os
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillwatch.llm import queries, tokenization
from tillwatch.llm.piece_model import parse_model
from tillwatch.operators.reshape import create_local_df


@pytest.fixture(scope="module")
def model():
    return tokenization.load_model()


@pytest.fixture(scope="module")
def library():
    model_path = Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=str(model_path))


def encode_protobuf_field(field_number, content):
    return bytes([field_number << 3 | 2, len(content)]) + content


def make_unigram_model(scores, trainer=b"\x18\x01\x98\x02\x01"):
    """Serialize a synthetic SentencePiece model, by default unigram with byte fallback."""
    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    pieces += [(text, score, 1) for text, score in scores.items()]
    entries = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(entries)
        + encode_protobuf_field(2, trainer)
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))
    )


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(4)
    pieces = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32_000)]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += ["".join(rng.choices(" \n=-*ae.0", k=60)) for _ in range(200)]
    texts += [" " * n + "x" + "=" * n for n in range(1, 50)]
    texts += [*EDGE_CASE_TEXTS, "</s><s><unk>", "ab" * 700, random_text(1, 50_000)]
    texts += [
        "a" * 100_001,
        " " * 999,
        "=" * 777,
        "".join(rng.choices("acegt", k=30_000)),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    encoded_df = tokenization.encode_texts(docs_df, model, verify=True).cache()
    encoded = collect_by_key(encoded_df)
    decoded = collect_by_key(tokenization.decode_ids(encoded_df, model))
    encoded_df.unpersist()
    for doc_id, text in enumerate(text or "" for text in texts):
        assert encoded[doc_id].token_ids == library.encode(text), text
        assert encoded[doc_id].round_trip and decoded[doc_id].text == text
    assert encoded[0].score == "mine"


@pytest.mark.parametrize("long_word", [3, 256])
def test_unigram_ids_match_sentencepiece(spark, monkeypatch, long_word):
    monkeypatch.setattr("tillwatch.llm.viterbi._LONG_WORD", long_word)
    rng = random.Random(5)
    vocabulary = {"".join(rng.choices("ab▁é", k=rng.randint(1, 4))) for _ in range(150)}
    scores = {text: -rng.randint(1, 9999) / 1024 for text in sorted(vocabulary | {"▁"})}
    model_proto = make_unigram_model(scores)
    texts = ["".join(rng.choices("aabb é?ß", k=rng.randint(0, 30))) for _ in range(300)]
    actual = collect_by_key(
        tokenization.encode_texts(
            make_documents(spark, texts), parse_model(model_proto)
        )
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    assert [actual[n].token_ids for n in range(len(texts))] == processor.encode(texts)


def test_literal_word_boundary_marker_fails_round_trip(spark, model, library):
    (row,) = tokenization.encode_texts(
        make_documents(spark, ["a▁b"]), model, True
    ).collect()
    assert (row.token_ids, row.round_trip) == (library.encode("a▁b"), False)


def test_decodes_control_ids_invalid_bytes_and_nulls(spark, model, library):
    hello_ids = library.encode("Hello there")
    sequences = [
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [3 + 0xFF, *hello_ids],
        [3 + 0x20, *hello_ids],
        [],
    ]
    rows = [*enumerate(sequences), (10, None), (11, [None, *hello_ids])]
    tokens_df = create_local_df(spark, rows, "doc_id bigint, token_ids array<int>")
    actual = collect_by_key(tokenization.decode_ids(tokens_df, model))
    assert [actual[n].text for n in range(len(sequences))] == [
        library.decode(ids) for ids in sequences
    ]
    assert (actual[10].text, actual[11].text) == ("", "Hello there")


def test_encodes_all_rows_and_rejects_models_without_byte_fallback(spark, model):
    docs_df = make_documents(spark, [(None, "a"), (1, "a"), (1, "a")])
    assert len(tokenization.encode_texts(docs_df, model).collect()) == 3
    assert tokenization.encode_texts(make_documents(spark, []), model).collect() == []
    assert (
        tokenization.encode_texts(make_documents(spark, [None]), model)
        .first()
        .token_ids
        == []
    )
    with pytest.raises(ValueError, match="no byte fallback"):
        parse_model(make_unigram_model({"a": -1}, trainer=b"\x18\x01"))


def test_piece_ids_query_on_sample_corpus(spark, folders, library):
    docs = pq.read_table(f"{folders['medium']}/documents.parquet").to_pydict()
    actual = collect_by_key(queries.piece_ids(spark, folders["medium"]))
    for doc_id, ids in zip(docs["doc_id"], library.encode(docs["text"]), strict=True):
        assert tuple(actual[doc_id]) == (doc_id, len(ids), ids, True)
