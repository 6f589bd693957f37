"""A keyed, format-preserving permutation of short arrays of integers, as a column expression."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    expr,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

from gradetrail.functions.arrays import let

_ROUNDS = 10

# Maps a symbol and its index to the inclusive bounds of its symbol class, such as the digits.
SymbolClassFn = Callable[[Column, Column], Column]


def between(low: int, high: int) -> Column:
    """Return the symbol class covering `low` to `high`, inclusive."""
    return expr(f"array({low}L, {high}L)")


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network with SHA-256 as its round function.

    The symbols at even and odd indexes form the two halves. Each round adds a keyed hash of one
    half to each symbol of the other, wrapping around within the symbol's class. The `inverse`
    network subtracts the same amounts in reverse order.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(
        self, symbols: Column, class_fn: SymbolClassFn, tweak: Column
    ) -> Column:
        """Apply the permutation selected by `tweak`, preserving the symbol class at each index."""
        secret = lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds, sign = (
            (range(_ROUNDS)[::-1], -1) if self.inverse else (range(_ROUNDS), 1)
        )

        def run_rounds(initial_state: Column, classes: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, index: index % 2 != round_index % 2
                )
                inputs = (
                    part.cast("string")
                    for part in (tweak, classes, round_index, fixed_half)
                )
                digest = sha2(concat_ws("|", secret, *inputs, secret), 256)

                def shift_symbol(
                    digest: Column, symbol: Column, index: Column
                ) -> Column:
                    low = classes[index][0]
                    size = classes[index][1] - classes[index][0] + 1
                    shifted = pmod(
                        symbol - low + sign * (xxhash64(digest, index) % size), size
                    )
                    return when(index % 2 == round_index % 2, low + shifted).otherwise(
                        symbol
                    )

                return let(
                    digest,
                    lambda d: transform(state, lambda s, i: shift_symbol(d, s, i)),
                )

            return aggregate(lit(list(rounds)), initial_state, apply_round)

        return let(
            symbols.cast("array<bigint>"),
            lambda arr: let(
                transform(arr, class_fn), lambda classes: run_rounds(arr, classes)
            ),
        )
