"""64-bit hashing of words and word n-grams, for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Hash texts in slices of about this many bytes, to bound task memory regardless of batch size.
SLICE_BYTES = 2 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def compute_ngram_hashes(
    texts: pa.Array, ngram_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's word count and the hashes of its word n-grams, in order.

    A text with fewer than `ngram_size` words gets one hash covering all of them. Null or blank texts get no hashes.
    """
    texts = texts.fill_null("")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    for slice_start, slice_end in zip(slice_bounds, slice_bounds[1:]):
        word_hashes, parent_indices = _hash_words(texts[slice_start:slice_end])
        word_counts = np.bincount(parent_indices, minlength=slice_end - slice_start)
        # Zero-pad each text so that n-grams never cross into the next one.
        padded = np.zeros(
            len(word_hashes) + (slice_end - slice_start + 1) * ngram_size, np.uint64
        )
        padded[np.arange(len(word_hashes)) + parent_indices * ngram_size] = word_hashes
        ngram_hashes = padded[:-ngram_size].copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= GOLDEN
            ngram_hashes += padded[offset : offset - ngram_size]
        ngram_hashes, start = mix64(ngram_hashes), 0
        for word_count in word_counts.tolist():
            yield word_count, ngram_hashes[
                start : start + max(word_count - ngram_size + 1, min(word_count, 1))
            ]
            start += word_count + ngram_size


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in `texts` and the index of the text it belongs to."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = pc.list_flatten(token_lists).cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return (
        dictionary_hashes[encoded.indices.to_numpy()][is_word],
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
    )
