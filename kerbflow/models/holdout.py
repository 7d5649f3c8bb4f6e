"""Time-based train/test split, so that models are evaluated on later, unseen data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_DIVISOR = 5


def is_held_out(df: DataFrame, period: Column) -> Column:
    """Return a predicate that selects the latest fifth (rounded up) of the distinct periods.

    Periods are calendar hours or days, as strings that sort chronologically.
    """
    periods = df.select(period.alias("period")).distinct()
    n_holdout = math.ceil(periods.count() / HOLDOUT_DIVISOR)
    (cutoff,) = (
        periods.orderBy(F.desc("period"))
        .limit(n_holdout)
        .select(F.min("period"))
        .first()
    )
    return period >= F.lit(cutoff)
