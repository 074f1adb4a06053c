"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    exists,
    flatten,
    size,
    transform,
    when,
    zip_with,
)


def fill_forward(values: Column) -> Column:
    """Forward-fill nulls in a string array, replacing leading nulls with ''.

    Runs in linear time by repeating each non-null value up to the index of the next one.
    """
    padded = array_prepend(values, "")
    starts = array_compact(
        transform(padded, lambda value, index: when(value.isNotNull(), index))
    )
    ends = F.slice(array_append(starts, size(padded)), 2, size(padded))
    run_lengths = zip_with(starts, ends, lambda start, end: end - start)
    runs = zip_with(
        array_compact(padded), run_lengths, lambda value, n: array_repeat(value, n)
    )
    filled = F.slice(flatten(runs), 2, size(values))
    return when(exists(values, lambda value: value.isNull()), filled).otherwise(values)
