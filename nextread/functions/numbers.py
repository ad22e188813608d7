"""Column expressions for validating, parsing and hashing numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint id. Any other input yields null."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent. Other strings, such as ``nan``, yield null."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return the first 32 bits of the MD5 digest of ``seed:value:...``.

    Sampling on this hash is deterministic regardless of row order, partitioning or task retries,
    and is reproducible outside Spark.
    """
    digest = md5(concat_ws(":", lit(str(seed)), *columns))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(column: Column | str, num_buckets: Column | int) -> Column:
    """Hash values uniformly into zero-based buckets, independently of Spark's shuffle hash."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))
