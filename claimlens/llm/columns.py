"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

_SUM_BLOCK_SIZE = 128


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    The key is never null and sorts by ``doc_id``, nulls last. Rows with the same id and text get
    the same key.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark's subexpression elimination does not apply inside lambdas, so an array indexed within a
    ``transform`` would otherwise be recomputed for each element.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using ``lower`` as a fast path for pure ASCII strings."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, uppercase, uppercase.lower())
    )


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each sum starts from the total of the preceding blocks, which is computed once per block.
    Appending to an accumulator instead would copy the whole array at every step.
    """

    def sum_slice(values: Column, start: Column | int, length: Column | int) -> Column:
        return aggregate(F.slice(values, start, length), lit(0), lambda acc, x: acc + x)

    def compute_block_offsets(block_sums: Column) -> Column:
        return transform(block_sums, lambda _, index: sum_slice(block_sums, 1, index))

    def compute_prefix_sums(values: Column) -> Column:
        def sum_prefix(offsets: Column, index: Column) -> Column:
            block_index = (index / _SUM_BLOCK_SIZE).cast("int")
            remainder = index % _SUM_BLOCK_SIZE
            return offsets[block_index] + sum_slice(
                values, index - remainder + 1, remainder + 1
            )

        block_starts = sequence(lit(1), size(values) + 1, lit(_SUM_BLOCK_SIZE))
        block_sums = transform(
            block_starts, lambda start: sum_slice(values, start, _SUM_BLOCK_SIZE)
        )
        return let(
            let(block_sums, compute_block_offsets),
            lambda offsets: transform(
                values, lambda _, index: sum_prefix(offsets, index)
            ),
        )

    return let(numbers, compute_prefix_sums)


def bit_masks(masks: Iterable[int]) -> Column:
    """Convert unsigned 64-bit masks to an array literal of Spark's signed longs."""
    signed_masks = (mask - (mask >> 63 << 64) for mask in masks)
    return expr(
        f"CAST(array({', '.join(f'{mask}L' for mask in signed_masks)}) AS array<bigint>)"
    )
