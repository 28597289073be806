"""Array helpers that run in time linear in the text length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    sequence,
    transform,
    when,
)


def expand_struct_once(struct: Column | str) -> Column:
    """Expand an expensive struct into columns that can be filtered without recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression,
    which would tokenise every text twice. It does not push a filter below a generator.
    """
    return inline_outer(F.array(struct))


def total(integers: Column | str) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(integers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def start_offsets(tokens: Column) -> Column:
    """Return each token's zero-based start offset when the tokens are joined by single spaces.

    Indexing the characters within each token and finding the zeros takes linear time, whereas a
    running sum that appends to an array copies that array at every step.
    """
    char_indices = flatten(
        transform(tokens, lambda token: sequence(lit(0), length(token)))
    )
    return array_compact(
        transform(char_indices, lambda idx, offset: when(idx == 0, offset))
    )


def array_to_columns(array: Column, prefix: str, count: int) -> list[Column]:
    """Return the first ``count`` elements as columns ``prefix_1``, ``prefix_2``..., null-padded."""
    return [get(array, i).alias(f"{prefix}_{i + 1}") for i in range(count)]
