"""Rounding and confidence intervals for rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, when


def round_rate(rate: Column) -> Column:
    """Round to four decimal places for display.

    Scaling first rounds the binary value rather than its shortest decimal representation, so 57/800
    shows as 0.0712 where ``round(rate, 4)`` would give 0.0713.
    """
    return F.round(rate * 10_000) / 10_000


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval, which is reliable for small samples."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper
