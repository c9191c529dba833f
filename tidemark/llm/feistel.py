"""A keyed Feistel permutation of mixed-radix numbers, implemented as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.columns import bind_once

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of integers, each less than its radix.

    The even and odd positions form the two Feistel halves. Each round shifts one half, modulo its radices, by
    offsets derived from the SHA-256 of the key, tweak, round number and other half. The domain is exactly
    the set of valid arrays, so no cycle walking is needed.
    """
    rounds = (
        sequence(lit(ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(ROUNDS - 1))
    )

    def apply_round(state: Column, round_num: Column) -> Column:
        fixed_half = array_join(
            F.filter(state, lambda _, pos: pos % 2 != round_num % 2).cast(
                "array<string>"
            ),
            ",",
        )
        digest = sha2(
            concat_ws("|", lit(key), tweak, size(state), round_num, fixed_half), 256
        )

        def shift_half(round_digest: Column) -> Column:
            def shift_symbol(value: Column, pos: Column) -> Column:
                shift = pmod(xxhash64(round_digest, pos), radices[pos])
                shifted = pmod(
                    value - shift if inverse else value + shift, radices[pos]
                )
                return when(pos % 2 == round_num % 2, shifted).otherwise(value)

            return transform(state, shift_symbol)

        return bind_once(digest, shift_half)

    return aggregate(rounds, symbols.cast("array<long>"), apply_round)
