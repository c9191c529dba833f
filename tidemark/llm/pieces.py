"""SentencePiece encoding and decoding of documents.

Both are row-wise maps with no shuffle. The model is serialized with the tasks, which segment each distinct word once.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tidemark.llm.columns import expand_struct
from tidemark.llm.piece_models import (
    BYTE,
    CONTROL,
    SPACE,
    UNKNOWN,
    Cache,
    PieceModel,
    Segmenter,
)

# The text SentencePiece emits when decoding an unknown piece.
UNKNOWN_TEXT = " ⁇ "


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add `token_ids` and `n_tokens`, matching the SentencePiece library's output for each full text.

    With `verify`, the ids are decoded and `round_trip` indicates whether the result equals the original text. It
    does unless the model's normalization changed the text or the text contains the SentencePiece whitespace marker.
    An empty text has no tokens; a null text has null ids, 0 tokens and a null `round_trip`.
    Rows are encoded independently, regardless of id, in time and memory linear in the text length.
    """

    @arrow_udf("token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify)
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(model)
        decode = _build_decoder(model)
        for texts in batches:
            ids = pa.array(
                (encode(text.as_py()) if text.is_valid else None for text in texts),
                pa.list_(pa.int32()),
            )
            fields = {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
            }
            if verify:
                round_trip_flags = (
                    decode(tokens) == text.as_py() if text.is_valid else None
                    for tokens, text in zip(ids, texts)
                )
                fields["round_trip"] = pa.array(round_trip_flags, pa.bool_())
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # Mark the UDF nondeterministic so that filtering on one field does not make Spark evaluate it twice.
    return expand_struct(docs, encode_udf.asNondeterministic()("text"))


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column.

    Control pieces decode to an empty string, null and out-of-vocabulary ids are treated as unknown, and invalid
    UTF-8 bytes become the replacement character. Null `token_ids` produce a null text.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _build_decoder(model)
        for batch in batches:
            yield pa.array(
                (decode(ids) if ids.is_valid else None for ids in batch), pa.string()
            )

    return df.withColumn("text", decode_udf(col("token_ids").cast("array<long>")))


def _build_encoder(model: PieceModel) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text as token ids. The SentencePiece library is used only for normalization."""
    normalize = sentencepiece.SentencePieceProcessor(
        model_proto=model.serialized
    ).normalize
    split = model.chunk_pattern().findall
    segmenter = Segmenter(model)
    packed_ids_cache = Cache(lambda word: array("i", segmenter.ids(word)).tobytes())
    return lambda text: np.frombuffer(
        b"".join(map(packed_ids_cache.__getitem__, split(normalize(text)))), np.int32
    )


def _build_decoder(model: PieceModel) -> Callable[[pa.ListScalar], str]:
    def piece_to_bytes(piece: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes.fromhex(piece[3:5])
        return {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(piece_type, piece).encode()

    bytes_by_id = np.array(list(map(piece_to_bytes, model.pieces, model.types)), object)
    unknown_id = model.types.index(UNKNOWN)

    def decode(tokens: pa.ListScalar) -> str:
        ids = (
            tokens.values.fill_null(unknown_id)
            if tokens.values.null_count
            else tokens.values
        ).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < len(bytes_by_id)), ids, unknown_id)
        text = b"".join(bytes_by_id[valid_ids].tolist()).decode(errors="replace")
        return (text.removeprefix(SPACE) if model.adds_space else text).replace(
            SPACE, " "
        )

    return decode
