"""Regression on daily latitudes: a smooth yearly corridor, and a forecast one week ahead."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.functions import utc
from trackflow.keys import ANIMAL_KEY
from trackflow.operators.groups import window_by
from trackflow.operators.joins import prepare_lookup
from trackflow.operators.regression import fit_least_squares, predict
from trackflow.plans.corridor.template import CORRIDOR_DAY_KEYS
from trackflow.plans.fixes import LATITUDE, compute_daily_positions
from trackflow.session import materialize, materialize_table
from trackflow.sources.dataset import load

DAYS_PER_YEAR = 365.25
FORECAST_DAYS = 7
# The default backtest trains on data before this date and forecasts from this date onwards.
BACKTEST_FROM = date(2024, 7, 1)


def fit_seasonal_curves(
    fixes: DataFrame, harmonics: int = 3, min_days: int = 180
) -> DataFrame:
    """Fit a Fourier series to latitude for each species observed on enough days of the year.

    All observations for a day of year share one fitted value, so their count, mean and variance
    are sufficient to compute the fit and its error.
    """
    species_window = Window.partitionBy("species")
    daily_stats = materialize(
        compute_daily_positions(fixes, LATITUDE)
        .groupBy("species", F.dayofyear("date").alias("day_of_year"))
        .agg(
            F.count("*").alias("n"),
            F.avg("lat").alias("mean"),
            F.var_pop("lat").alias("variance"),
        )
        .withColumn("days_seen", F.count("*").over(species_window))
        .filter(F.col("days_seen") >= min_days)
    )
    angle = 2 * math.pi * F.col("day_of_year") / DAYS_PER_YEAR
    fourier_terms = [
        func(k * angle) for k in range(1, harmonics + 1) for func in (F.sin, F.cos)
    ]
    features = [F.lit(1.0), *fourier_terms]

    n, fitted = F.col("n"), predict(features)
    squared_error = F.sum(n * (F.col("variance") + (F.col("mean") - fitted) ** 2))
    rmse = F.sqrt(squared_error.over(species_window) / F.sum(n).over(species_window))
    return (
        fit_least_squares(daily_stats, ["species"], features, F.col("mean"), weight=n)
        .withColumn(
            "day_of_year", F.explode(F.sequence(F.lit(1), F.lit(utc.MAX_DAYS_OF_YEAR)))
        )
        .join(daily_stats, CORRIDOR_DAY_KEYS, "left")
        .select(
            *CORRIDOR_DAY_KEYS,
            F.zeroifnull(n).alias("observation_count"),
            fitted.alias("fitted_lat"),
            rmse.alias("fit_rmse"),
        )
    )


def _quantize(value: Column) -> Column:
    """Round to a multiple of 1/256 so that sums are exact and fits do not depend on row order."""
    return F.rint(value * 256) / 256


def _is_valid_latitude(column: str) -> Column:
    return (F.col(column) != 0) & (F.abs(column) <= 90)


def backtest_forecast(
    fixes: DataFrame, test_start: date, ridge: float = 5.0
) -> DataFrame:
    """Return week-ahead forecasts and actual daily latitudes from ``test_start`` onwards.

    For each species and week of the year, the change in latitude is a linear function of the
    current latitude: in spring, animals further south have further to travel. Each model is also
    trained on the two adjacent weeks. The ridge penalty shrinks models with few observations
    towards zero movement, which is also the fallback forecast when no model exists.
    """
    horizon_window = window_by(*ANIMAL_KEY).orderBy(F.unix_date("date"))
    horizon_window = horizon_window.rangeBetween(FORECAST_DAYS, FORECAST_DAYS)
    samples = materialize_table(
        compute_daily_positions(fixes, LATITUDE)
        .withColumn("actual_lat", F.first("lat").over(horizon_window))
        .filter(F.col("actual_lat").isNotNull())
        .withColumn("week", F.floor(F.dayofyear("date") / 7))
    )
    train_end = test_start - timedelta(days=FORECAST_DAYS + 1)
    train_df = samples.filter(F.col("date") <= train_end)
    train_df = train_df.filter(
        _is_valid_latitude("lat") & _is_valid_latitude("actual_lat")
    )
    mean_lats = prepare_lookup(
        train_df.groupBy("species").agg(F.avg(_quantize(F.col("lat"))).alias("middle"))
    )

    features = [F.lit(1.0), _quantize((F.col("lat") - F.col("middle")) / 10)]
    model_weeks = [
        F.pmod(F.col("week") + offset, utc.MAX_WEEKS_OF_YEAR) for offset in (-1, 0, 1)
    ]
    models = fit_least_squares(
        train_df.join(mean_lats, "species").withColumn(
            "week", F.explode(F.array(*model_weeks))
        ),
        ["species", "week", "middle"],
        features,
        _quantize(F.col("actual_lat") - F.col("lat")),
        ridge=ridge,
    )
    return (
        samples.filter(F.col("date") >= test_start)
        .join(prepare_lookup(models), ["species", "week"], "left")
        .select(
            *ANIMAL_KEY,
            F.col("date").alias("origin_date"),
            F.col("lat").alias("origin_lat"),
            "actual_lat",
            (F.col("lat") + F.zeroifnull(predict(features))).alias("predicted_lat"),
        )
    )


def seasonal_corridor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth latitude curve per species, giving a corridor even for days without fixes."""
    return fit_seasonal_curves(load(spark, data_dir, "silver_fixes"))


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's predicted and actual latitude one week ahead."""
    return backtest_forecast(load(spark, data_dir, "silver_fixes"), BACKTEST_FROM)
