"""Numeric feature vectors stored in one array column, with feature names tracked separately."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    disambiguate_names,
    strip_case_suffix,
    require_columns,
)
from riskloom.functions.sql import array_of, constant_array, number, quote
from riskloom.sources.scratch import materialize


@dataclass(frozen=True)
class Features:
    """A DataFrame with a ``features`` array of doubles, plus the feature name for each position.

    Missing values are null elements, never NaN. Query plan size is independent of the number of
    features, and aggregations shuffle a small integer position instead of a long name.
    """

    rows: DataFrame
    names: list[str]

    @classmethod
    def pack(
        cls, table: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
    ) -> Features:
        """Assemble numeric ``columns`` into the feature array, passing ``keep_cols`` through."""
        require_columns(table, [*keep_cols, *columns], "the table")
        vector = array_of(map(number, columns), "double")
        packed_df = table.selectExpr(*map(quote, keep_cols), f"{vector} AS features")
        return cls(packed_df, [strip_case_suffix(column) for column in columns])

    def where(self, condition: str) -> Features:
        """Filter rows by a SQL condition."""
        return Features(self.rows.where(condition), self.names)

    def select(self, names: Collection[str]) -> Features:
        """Select the named features, preserving their current order."""
        requested = set(names)
        positions = [
            position for position, name in enumerate(self.names) if name in requested
        ]
        if len(positions) == len(self.names):
            return self
        # Slicing contiguous ranges compiles to plain loops; a higher-order filter has no codegen.
        runs = (
            list(run)
            for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
        )
        slices = [f"slice(features, {run[0][1] + 1}, {len(run)})" for run in runs]
        vector = F.expr(f"concat({', '.join(slices or ['slice(features, 1, 0)'])})")
        return Features(
            self.rows.withColumn("features", vector), [self.names[i] for i in positions]
        )

    def transform(self, sql: str) -> Features:
        """Apply a SQL expression to each element, with ``x`` as its value and ``i`` its position."""
        vector = F.expr(f"transform(features, (x, i) -> {sql})")
        return Features(self.rows.withColumn("features", vector), self.names)

    def materialized(self) -> Features:
        """Materialize the features so that multi-pass operators do not recompute them."""
        return Features(materialize(self.rows), self.names)

    def values(self, *keep_cols: str) -> DataFrame:
        """Explode the feature array into rows of ``keep_cols``, ``position`` and ``value``."""
        # With plain posexplode, Spark infers a filter that builds every array a second time.
        generator = "posexplode_outer" if self.names else "posexplode"
        return self.rows.selectExpr(
            *keep_cols, f"{generator}(features) AS (position, value)"
        )

    def observations(self, *keep_cols: str) -> DataFrame:
        """Return the non-null :meth:`values` plus one null placeholder row per feature.

        Aggregates ignore the null values, but the placeholders guarantee a group for every
        feature, even one with no values.
        """
        non_null_df = self.values(*keep_cols).where("value IS NOT NULL")
        positions = self.rows.sparkSession.range(0, len(self.names), numPartitions=1)
        placeholders = positions.selectExpr("int(id) AS position")
        return non_null_df.unionByName(placeholders, allowMissingColumns=True)

    def name_at(self, position: str = "position") -> str:
        """Build a SQL expression that looks up the feature name at ``position``."""
        return f"{constant_array(self.names, 'string')}[{position}]"

    def named(self, table: DataFrame) -> DataFrame:
        """Replace a table's ``position`` column with a leading ``feature`` name column."""
        return table.selectExpr(f"{self.name_at()} AS feature", "*").drop("position")

    def long(self, *keep_cols: str) -> DataFrame:
        """Convert to long format: ``keep_cols``, ``feature`` and ``value``."""
        return self.values(*keep_cols).selectExpr(
            *keep_cols, f"{self.name_at()} AS feature", "value"
        )

    def wide(self, *keep_cols: str) -> DataFrame:
        """Convert to wide format: ``keep_cols`` followed by one column per feature."""
        elements = (f"features[{position}]" for position in range(len(self.names)))
        return self.rows.selectExpr(*keep_cols, *elements).toDF(
            *keep_cols, *disambiguate_names(self.names)
        )
