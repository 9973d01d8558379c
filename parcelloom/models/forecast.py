"""Delivery volume forecasting."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import (
    calendar_months_between,
    truncate_to_month,
    shift_months,
)
from parcelloom.functions.places import department, is_masked
from parcelloom.plans.events import read_deliveries
from parcelloom.settings import HOME_COUNTRY
from parcelloom.workspace import materialize

_MONTHS_PER_YEAR = 12
# In the trend fit, an observation this old has half the weight of the latest one.
_HALF_LIFE_MONTHS = 12
_FIT_ITERATIONS = 50


def forecast_totals(history: list[int], months: int) -> list[float]:
    """Forecast a monthly series using a linear trend with multiplicative seasonality.

    Uses the full history from the first nonzero month, fitting trend and seasonal factors
    alternately. The factors use add-one smoothing, so an unseen calendar month has a factor of 1.
    """
    volumes = np.trim_zeros(np.array(history, dtype=float), "f")
    time = np.arange(-len(volumes), months)
    is_past = time < 0
    design_matrix = np.column_stack([np.ones(len(time)), time + 1])
    month_idx = time[is_past] % _MONTHS_PER_YEAR
    seasonality = np.ones(_MONTHS_PER_YEAR)
    for _ in range(_FIT_ITERATIONS):
        weights = np.sqrt(
            seasonality[month_idx] * 2 ** (time[is_past] / _HALF_LIFE_MONTHS)
        )
        fit = np.linalg.lstsq(
            design_matrix[is_past] * weights[:, None],
            volumes / seasonality[month_idx] * weights,
        )
        trend = np.maximum(design_matrix @ fit[0], 0)
        observed, expected = (
            np.bincount(month_idx, series, _MONTHS_PER_YEAR)
            for series in (volumes, trend[is_past])
        )
        seasonality = (observed + 1) / (expected + 1)
    return (trend * seasonality[time % _MONTHS_PER_YEAR])[~is_past].tolist()


def department_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2024, 5, 1),
    months: int = 6,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Forecast delivered parcels per department, alongside actual and prior-year volumes.

    A single department is too noisy to estimate trend and seasonality, so both are fitted on all
    national totals before `first_month`. The forecast is then allocated to departments in
    proportion to their share of those totals.
    """
    first_month = first_month.replace(day=1)
    month, parcels = F.col("month"), F.col("parcels")
    volumes = materialize(
        read_deliveries(spark, data_dir, "numero_colis", "event_date")
        .filter(
            (F.col("recipient_country") == country)
            & ~is_masked("recipient_postal_code")
        )
        .groupBy(
            department("recipient_postal_code").alias("department"),
            truncate_to_month("event_date").alias("month"),
        )
        .agg(F.count_distinct("numero_colis").alias("parcels"))
    )
    lag = calendar_months_between(month, F.lit(first_month))
    totals_by_lag = dict(
        volumes.filter(month < first_month).groupBy(lag).sum("parcels").collect()
    )
    history = [
        totals_by_lag.get(lag, 0) for lag in range(max(totals_by_lag, default=0), 0, -1)
    ]
    national_forecast = forecast_totals(history, months)

    def sum_parcels_if(condition: Column) -> Column:
        return F.sum(F.when(condition, parcels).otherwise(0))

    share = sum_parcels_if(month < first_month) / max(sum(totals_by_lag.values()), 1)
    monthly_forecasts = [
        F.struct(
            F.lit(shift_months(first_month, n)).alias("month"),
            sum_parcels_if(month == shift_months(first_month, n)).alias("actual"),
            sum_parcels_if(
                month == shift_months(first_month, n - _MONTHS_PER_YEAR)
            ).alias("last_year"),
            (share * total).alias("forecast"),
        )
        for n, total in enumerate(national_forecast)
    ]
    return (
        volumes.groupBy("department")
        .agg(
            F.min("month").alias("since"), F.array(*monthly_forecasts).alias("outlook")
        )
        .filter(F.col("since") < first_month)
        .select("department", F.inline("outlook"))
    )
