"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

NULL_ID_RANK = 2**63 - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    The optimizer may inline a named column into a lambda, where it is re-evaluated for every
    element. Lambda variables are never inlined.
    """
    return transform(array(value), lambda x: body(x))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def document_rank(doc_id: Column | str) -> Column:
    """Return the sort key that decides which document keeps duplicated text: id, nulls last."""
    return coalesce(doc_id, lit(NULL_ID_RANK))


def hash_fraction(*cols: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)
