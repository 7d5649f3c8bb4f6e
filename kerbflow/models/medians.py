"""A hierarchical group-median model with shrinkage."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.sinks.output import OutputFolder

# Medians are approximated with a bounded-size sketch whose relative rank error is 1 / _ACCURACY.
_ACCURACY = 1000


@dataclass(frozen=True)
class MedianModel:
    """Group medians at increasingly fine levels, each shrunk towards the coarser levels' estimate.

    A group of ``n`` rows gets the weight ``n / (n + caution)``, so small groups have little effect
    and unseen groups have none. Medians suit long-tailed targets and minimise the absolute error,
    and every prediction lies within the range of the training targets.

    ``levels`` lists the grouping columns, from coarse to fine. The fitted model is the DataFrame
    ``groups``, which grows with the number of groups and is applied with regular joins.
    """

    levels: Sequence[Sequence[str]]
    groups: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        levels: Sequence[Sequence[str]],
        caution: float,
    ) -> "MedianModel":
        """Compute the global median and every level's group medians in a single aggregation."""
        count = F.count(target_col)
        groups = train_df.groupingSets([[], *map(list, levels)], *_columns(levels)).agg(
            F.grouping_id().alias("level"),
            F.percentile_approx(F.col(target_col).cast("double"), 0.5, _ACCURACY).alias(
                "median"
            ),
            F.try_divide(count, count + caution).alias("weight"),
        )
        return cls(levels, groups)

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add ``prediction_col``, which is null only if the model had no training data."""
        global_median = self._groups_of([]).select(F.max("median")).scalar()
        predictions = df.withColumn(prediction_col, global_median)
        for level in self.levels:
            prior = F.col(prediction_col)
            median = F.col("median")
            blended = prior + F.col("weight") * (median - prior)
            # Clamp so that floating-point rounding can't push the result past either endpoint.
            low = F.least(prior, median)
            high = F.greatest(prior, median)
            clamped = F.least(F.greatest(blended, low), high)
            joined = predictions.join(self._groups_of(level), list(level), "left")
            predictions = joined.withColumn(prediction_col, clamped).drop(
                "median", "weight"
            )
        return predictions.select(*df.columns, prediction_col)

    def save(self, output: OutputFolder, name: str) -> None:
        """Save the model as one Parquet table, with its levels in the column metadata."""
        metadata = {"levels": json.dumps(self.levels)}
        output.write_table(name, self.groups.withMetadata("level", metadata))

    @classmethod
    def load(cls, output: OutputFolder, name: str) -> "MedianModel":
        """Load a model written by ``save``."""
        groups = output.spark.read.parquet(output.path_of(name))
        return cls(json.loads(groups.schema["level"].metadata["levels"]), groups)

    def saved(self, output: OutputFolder, name: str) -> "MedianModel":
        """Save the model and return the reloaded copy."""
        self.save(output, name)
        return self.load(output, name)

    def _groups_of(self, level: Sequence[str]) -> DataFrame:
        # Spark's grouping id has one bit per column, set if the grouping set excludes the column.
        bits = "".join("0" if name in level else "1" for name in _columns(self.levels))
        return self.groups.where(F.col("level") == int(bits, 2)).select(
            *level, "median", "weight"
        )


def _columns(levels: Sequence[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for level in levels for name in level))
