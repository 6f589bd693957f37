"""Higher-order function helpers for iterating within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
)

_STATES_PER_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def scan_left(
    values: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `initial` followed by each successive result of `step(state, value)`.

    Appending to an array copies it, so states are accumulated in blocks.
    """

    def append_state(states: Column, value: Column) -> Column:
        return concat(states, F.array(step(element_at(states, -1), value)))

    def scan_blocks(array: Column) -> Column:
        def append_block(states: Column, block_start: Column) -> Column:
            block = F.slice(array, block_start, _STATES_PER_BLOCK)
            block_states = aggregate(block, F.slice(states, -1, 1), append_state)
            return concat(states, F.slice(block_states, 2, _STATES_PER_BLOCK))

        block_starts = sequence(lit(1), size(array) + 1, lit(_STATES_PER_BLOCK))
        return aggregate(block_starts, F.array(initial), append_block)

    return let(values, scan_blocks)
