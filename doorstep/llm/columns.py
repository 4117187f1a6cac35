"""Column expressions shared by the corpus operators."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    array_col: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array, by default its cumulative sum.

    Uses O(log n) passes; appending to an array one element at a time would be quadratic.
    """

    def scan_step(values: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            values,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(x, values[i - stride])
            ),
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, values, scan_step)

    return let(array_col, scan)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign an evaluation fold from the CRC32 of the id, so any engine can reproduce it."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds
