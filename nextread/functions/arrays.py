"""Column expressions for arrays and vectors."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    sqrt,
    transform,
    when,
)

from nextread.functions.numbers import is_finite


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from JSON, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def pad_array(vector: Column | str, width: int) -> Column:
    """Truncate or null-pad an array to ``width`` elements."""
    padding = array_repeat(lit(None), width)
    return F.slice(concat(coalesce(vector, array()), padding), 1, width)


def to_fixed_width(vector: str, width: int) -> Column:
    """Truncate or zero-pad a vector to ``width``, replacing null and non-finite values with 0."""
    zero = lit(0).cast("float")
    sanitized = transform(
        pad_array(vector, width), lambda x: when(is_finite(x), x).otherwise(zero)
    )
    # Doubles as a null check: with no match, array_contains returns null if any element is null.
    is_complete = (array_size(vector) == width) & ~array_contains(vector, math.nan)
    return when(is_complete & _is_all_finite(vector), col(vector)).otherwise(sanitized)


def finite_or_null(vector: Column) -> Column:
    """Replace NaN and infinite elements of a vector with null."""
    sanitized = transform(vector, lambda x: when(is_finite(x), x))
    return when(_is_all_finite(vector), vector).otherwise(sanitized)


def expand_vector(vector: str, width: int, prefix: str) -> list[Column]:
    """Expand a vector into one column per element, named ``<prefix><index>``."""
    return [expr(f"`{vector}`[{index}] AS {prefix}{index}") for index in range(width)]


def assemble_vector(width: int, prefix: str) -> Column:
    """Reassemble a vector from the columns produced by ``expand_vector``."""
    return expr(f"array({', '.join(f'{prefix}{index}' for index in range(width))})")


def vector_sum(vector: str, width: int) -> Column:
    """Sum vectors element-wise in double precision, with map-side partial aggregation."""
    return expr(
        f"array({', '.join(f'sum(`{vector}`[{index}])' for index in range(width))})"
    )


def vector_norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a vector in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _is_all_finite(vector: Column | str) -> Column:
    """Check that no element is NaN or infinite. Supports codegen, unlike higher-order functions."""
    return (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
