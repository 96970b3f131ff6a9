"""Feature scaling, fitted with a single aggregation and applied as a projection.

MLlib's scalers are not used because they divide by the sample standard deviation and map constant features
to 0.5. Distances here are defined by the population standard deviation, with constant features at 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wherewhen.functions.basics import sql_double
from wherewhen.runtime import require_columns
from wherewhen.settings import FEATURES

# Column names for the standardised `FEATURES`.
STANDARD_FEATURES = ("z_lat", "z_lon", "z_sin", "z_cos")

# Smaller ranges are floating-point noise: the sine encodings of hours 3 and 9 differ in the last bit.
CONSTANT_RANGE_TOLERANCE = 1e-13


class Scaler(NamedTuple):
    """Scales each column as `(value - offset) / divisor`. Values outside the fitted range are not clipped."""

    columns: Sequence[str]
    offsets: Sequence[float]
    divisors: Sequence[float]

    def expressions(self) -> list[str]:
        """Return a SQL expression for each scaled column."""
        return [
            f"((`{name}` - {sql_double(offset)}) / {sql_double(divisor)})"
            for name, offset, divisor in zip(*self)
        ]

    def apply(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the scaled columns as `output_cols`."""
        require_columns(df, self.columns)
        scaled_exprs = [
            f"{expr} AS {name}"
            for expr, name in zip(self.expressions(), output_cols, strict=True)
        ]
        return df.selectExpr("*", *scaled_exprs)

    def scale(self, values: np.ndarray) -> np.ndarray:
        """Scale a small in-memory array of points."""
        return (np.asarray(values, dtype=float) - self.offsets) / self.divisors


class FittedScalers(NamedTuple):
    """The standard and min-max scalers, and the number of rows they were fitted on."""

    size: int
    standard: Scaler
    minmax: Scaler


def fit_scalers(df: DataFrame, columns: Sequence[str] = FEATURES) -> FittedScalers:
    """Fit both scalers in one pass. A constant column gets a divisor of 1 and scales to 0."""
    require_columns(df, columns)
    agg_exprs = [
        f"array(avg(`{name}`), stddev_pop(`{name}`), min(`{name}`), max(`{name}`))"
        for name in columns
    ]
    n_rows, *statistics = df.selectExpr("count(*)", *agg_exprs).collect()[0]
    standard, minmax = [], []
    for mean, stddev, low, high in statistics:
        has_variance = mean is not None and high - low > CONSTANT_RANGE_TOLERANCE
        standard.append((mean, stddev) if has_variance else (low or 0.0, 1.0))
        minmax.append((low, high - low) if has_variance else (low or 0.0, 1.0))
    return FittedScalers(
        n_rows,
        Scaler(tuple(columns), *zip(*standard)),
        Scaler(tuple(columns), *zip(*minmax)),
    )


def standard_scale(
    df: DataFrame, scaler: Scaler | None = None
) -> tuple[DataFrame, Scaler]:
    """Add the standardised features, fitting a scaler on `df` if none is given."""
    scaler = scaler or fit_scalers(df).standard
    return scaler.apply(df, STANDARD_FEATURES), scaler


def minmax_scale(
    df: DataFrame, scaler: Scaler | None = None
) -> tuple[DataFrame, Scaler]:
    """Add the features min-max scaled to [0, 1], fitting a scaler on `df` if none is given."""
    scaler = scaler or fit_scalers(df).minmax
    return scaler.apply(df, ("lat_norm", "lon_norm", "sin_norm", "cos_norm")), scaler


def scale_to_unit_cube(df: DataFrame) -> DataFrame:
    """Add `lon_norm`, `lat_norm` and `hour_norm`, scaled to [0, 1] for a 3D plot of location and hour."""
    scaled_df = fit_scalers(df, ("lon", "lat")).minmax.apply(
        df, ("lon_norm", "lat_norm")
    )
    return scaled_df.drop("hour_norm").selectExpr("*", "hour / 23 AS hour_norm")
