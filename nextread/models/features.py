"""Select and order the feature columns that the ranker takes as input."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr

from nextread.functions.arrays import finite_or_null, pad_array

# Identifier and label columns, which must never be used as features.
NON_FEATURE_COLUMNS = ("user_id", "item_id", "cohort", "target")


@dataclass(frozen=True)
class FeatureLayout:
    """Feature order: ``scalars``, then ``width`` elements of the optional ``vector`` column."""

    scalars: tuple[str, ...]
    vector: str | None = None
    prefix: str = ""
    width: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, vector: str | None = None, prefix: str = "", width: int = 0
    ) -> "FeatureLayout":
        """Build a layout from every column of ``df`` except its keys and label."""
        scalars = tuple(
            name for name in df.columns if name not in (*NON_FEATURE_COLUMNS, vector)
        )
        return cls(scalars, vector, prefix, width)

    @property
    def names(self) -> tuple[str, ...]:
        """The feature names, in order."""
        return (
            *self.scalars,
            *(f"{self.prefix}{index}" for index in range(self.width)),
        )

    def values(self) -> Column:
        """Return the ``features`` column as an array of doubles, with null for missing values."""
        return self._gather("double({0})", lambda elements: elements)

    def finite_values(self) -> Column:
        """Like ``values``, but also replace NaN and infinite values with null."""
        finite_template = "if(abs(double({0})) < double('inf'), double({0}), NULL)"
        return self._gather(finite_template, finite_or_null)

    def _gather(
        self, sql_template: str, clean_vector: Callable[[Column], Column]
    ) -> Column:
        scalars = expr(
            f"array({', '.join(sql_template.format(f'`{name}`') for name in self.scalars)})"
        )
        if self.vector is None:
            return scalars.alias("features")
        padded_vector = pad_array(
            clean_vector(col(self.vector).cast("array<double>")), self.width
        )
        return concat(scalars, padded_vector).alias("features")
