from __future__ import annotations

import random
import struct

import pytest
import sentencepiece

from tests.llm.support import documents
from tidemark.llm.jobs import load_piece_model, read_table
from tidemark.llm.piece_models import PieceModel
from tidemark.llm.pieces import decode_tokens, encode_texts

EDGE_CASE_TEXTS = ["", " ", "a  b", " " * 40 + "x\n\n y", "\0\t\r\n"]
EDGE_CASE_TEXTS += ["😀𝔘 漢字 ภาษาไทย", "don't.”Stop,!?\n,", "a" * 3000, "<s> <0x41>"]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(path, pieces: list[tuple[str, float, int]]) -> None:
    """Write a SentencePiece unigram model file with a synthetic vocabulary."""
    entries = (
        encode_protobuf_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    path.write_bytes(
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, small_data):
    model, rng = load_piece_model(), random.Random(0)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model.serialized
    )
    texts = EDGE_CASE_TEXTS + [
        row.text for row in read_table(spark, small_data, "documents").collect()
    ]
    texts += [
        "".join(rng.choices(model.pieces[259:], k=30)).replace("▁", " ")
        for _ in range(300)
    ]
    encoded_df = encode_texts(documents(spark, texts), model, verify=True)
    rows = sorted(decode_tokens(encoded_df.drop("text"), model).collect())
    assert [row.token_ids for row in rows] == reference_tokenizer.encode(texts)
    assert [row.text for row in rows] == texts
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_unigram_model_selects_highest_scoring_pieces(spark, tmp_path):
    rng = random.Random(1)
    subwords = {
        "▁" * rng.randrange(2) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    pieces = [
        (subword, -rng.uniform(1, 9), 1) for subword in sorted(subwords | set("▁abc"))
    ]
    write_unigram_model(tmp_path / "m.model", [("<unk>", 0, 2), *pieces])
    texts = [
        " ".join("".join(rng.sample("abcabcxy", rng.randint(1, 8))) for _ in range(5))
        for _ in range(100)
    ]
    model = PieceModel.load(tmp_path / "m.model")
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=model.serialized
    )
    rows = sorted(encode_texts(documents(spark, texts), model).collect())
    for row, expected in zip(rows, reference_tokenizer.encode(texts), strict=True):
        assert sorted(row.token_ids) == sorted(expected)


def test_decodes_edge_case_token_ids(spark):
    model = load_piece_model()
    word_id = model.pieces.index("▁the")
    invalid_byte_id = model.pieces.index("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -1, 10**6],
        [invalid_byte_id],
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    assert [row.text for row in decode_tokens(tokens_df, model).collect()] == [
        None,
        "",
        "the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_rejects_user_defined_pieces(tmp_path):
    write_unigram_model(tmp_path / "m.model", [("<unk>", 0, 2), ("<tag>", 0, 4)])
    with pytest.raises(ValueError, match="ordinary pieces"):
        PieceModel.load(tmp_path / "m.model")
