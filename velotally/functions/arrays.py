"""Helpers for array expressions. Indexes are zero-based."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    concat,
    explode,
    get,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

_FOLD_CHUNK_SIZE = 4096


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(F.array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse an expensive column instead of recomputing it."""
    return explode(F.array(value))


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum the non-null elements of an array, returning 0 if there are none."""
    return aggregate(
        values, lit(0).cast(data_type), lambda total, value: total + zeroifnull(value)
    )


def array_indexes(values: Column, step: int = 1) -> Column:
    """Return every ``step``-th index of an array, or an empty array for empty input."""
    last_index = size(values) - 1
    return when(last_index >= 0, sequence(lit(0), last_index, lit(step))).otherwise(
        F.array()
    )


def indexes_where(flags: Column) -> Column:
    """Return the indexes of the true elements in a boolean array."""
    return array_compact(transform(flags, lambda flag, index: when(flag, index)))


def split_at(values: Column, start_indexes: Column) -> Column:
    """Split an array into ``(start, values)`` chunks beginning at each of the ascending ``start_indexes``.

    Elements before the first start index are dropped.
    """

    def build_chunks(starts: Column) -> Column:
        def build_chunk(start: Column, chunk_index: Column) -> Column:
            end = coalesce(get(starts, chunk_index + 1), size(values))
            # Inside a lambda, ``slice`` would copy the whole array for every chunk.
            elements = transform(
                sequence(start, end - 1), lambda index: get(values, index)
            )
            return struct(start.alias("start"), elements.alias("values"))

        return transform(starts, build_chunk)

    return with_value(start_indexes, build_chunks)


def indexes_by_state(
    values: Column, initial: Column, step: Callable[[Column, Column], Column], flag: str
) -> Column:
    """Left-fold an array and return the indexes where the updated state's ``flag`` field is true.

    A fold copies its accumulator at every step. To keep this cheap for long arrays, each result
    is encoded as a single character and the results are accumulated in chunks.
    """

    def build_acc(state: Column, marks: Column) -> Column:
        return struct(state.alias("state"), marks.alias("marks"))

    def fold_value(acc: Column, value: Column) -> Column:
        def append_mark(state: Column) -> Column:
            return build_acc(
                state, concat(acc["marks"], when(state[flag], "y").otherwise("n"))
            )

        return with_value(step(acc["state"], value), append_mark)

    def fold_chunk(acc: Column, chunk: Column) -> Column:
        def merge_chunk(chunk_acc: Column) -> Column:
            return build_acc(
                chunk_acc["state"], concat(acc["marks"], chunk_acc["marks"])
            )

        return aggregate(
            chunk["values"], build_acc(acc["state"], lit("")), fold_value, merge_chunk
        )

    chunks = with_value(
        values, lambda array: split_at(array, array_indexes(array, _FOLD_CHUNK_SIZE))
    )
    marks = aggregate(chunks, build_acc(initial, lit("")), fold_chunk)["marks"]
    return indexes_where(transform(split(marks, ""), lambda mark: mark == "y"))


def running_sums(values: Column) -> Column:
    """Return the cumulative sums of an integer array. Intended for short arrays."""
    return transform(values, lambda _, index: array_sum(F.slice(values, 1, index + 1)))
