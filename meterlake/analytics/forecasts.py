"""Seasonal demand model and forecasts per pickup zone.

The model is multiplicative. Each zone's history is first segmented at changepoints (level shifts,
such as the zone opening or closing), and forecasts start from the last segment's level. Growth,
weekday and month effects are then fitted citywide, with zone-level effects on top. Low-volume zones
therefore shrink towards the citywide pattern, while busy zones follow their own. Outlier days are
downweighted; no count is modified or dropped.

The model is fitted on daily counts, so a window partitioned by zone holds one row per day,
regardless of trip volume.
"""

import datetime as dt
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics import series
from meterlake.functions import dates
from meterlake.functions.dates import Span
from meterlake.functions.values import is_finite
from meterlake.runtime import checkpoint
from meterlake.schemas import PICKUP_TIME_COLUMN, ZONE_COLUMN


@dataclass(frozen=True)
class _EffectPriors:
    """Prior relative standard deviation of each effect.

    Smaller values mean stronger shrinkage, so more trips are needed to move the effect.
    """

    weekday: float
    month: float
    growth: float


_CITY_PRIORS = _EffectPriors(weekday=0.3, month=0.1, growth=0.2)
_ZONE_PRIORS = _EffectPriors(weekday=0.35, month=0.12, growth=0.15)

_CALIBRATION_MONTHS = 6
_NEIGHBOUR_DAYS = 7
_EXACT_DECIMAL_TYPE = "decimal(38, 12)"


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for outlier weighting, changepoint detection and trend damping.

    A day ``odd_day_deviations`` standard deviations from the rolling median gets half weight. The
    history is split at up to ``steps`` changepoints. Each needs a level change by a factor of at
    least ``step_ratio``, at least ``step_days`` weighted days on each side, and a log-likelihood
    ratio of at least ``step_evidence``. After the history, growth is damped over about
    ``trend_years``.
    """

    odd_day_deviations: float = 8.0
    steps: int = 2
    step_ratio: float = 1.75
    step_days: int = 14
    step_evidence: float = 15.0
    trend_years: float = 2.0


def _series_sum(value: Column, *keys: Column | str) -> Column:
    """Sum over each partition, in date order so the floating-point result is deterministic."""
    date_window = Window.partitionBy(*keys).orderBy("date")
    return F.sum(value).over(
        date_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _with_outlier_weights(
    daily: DataFrame, history: Span, config: ForecastConfig
) -> DataFrame:
    """Add a Cauchy ``weight`` to downweight outliers, such as one-off events or duplicate bursts."""
    rolling_window = (
        Window.partitionBy(ZONE_COLUMN)
        .orderBy("date")
        .rowsBetween(-_NEIGHBOUR_DAYS, _NEIGHBOUR_DAYS)
    )
    counts = F.sort_array(
        F.collect_list(F.when(history.holds_date(), F.col("trips"))).over(
            rolling_window
        )
    )
    median = F.get("around", (F.size("around") / 2).cast("int"))
    stddev = F.sqrt(median + 1 + (median / 4) ** 2)
    scaled_residual = (F.col("trips") - median) / (stddev * config.odd_day_deviations)
    weight = F.when(history.holds_date(), 1 / (1 + scaled_residual**2)).otherwise(0.0)
    return (
        daily.withColumn("around", counts).withColumn("weight", weight).drop("around")
    )


def _split_at_changepoint(
    daily: DataFrame, history: Span, config: ForecastConfig
) -> DataFrame:
    """Split each zone's last segment (``era``) at its strongest changepoint, if it has one."""
    zone_window = Window.partitionBy(ZONE_COLUMN)
    segment = F.col("era")
    preceding_window = zone_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily = daily.withColumn(
        "in_era", F.when(segment == F.max(segment).over(zone_window), F.col("weight"))
    )
    weight = F.col("in_era")
    weighted_trips = F.col("in_era") * F.col("trips")
    daily = daily.withColumns(
        {
            "trips_before": F.sum(weighted_trips).over(preceding_window),
            "days_before": F.sum(weight).over(preceding_window),
            "all_trips": _series_sum(weighted_trips, ZONE_COLUMN),
            "all_days": _series_sum(weight, ZONE_COLUMN),
        }
    )
    before = F.col("trips_before"), F.col("days_before")
    total = F.col("all_trips"), F.col("all_days")
    after = F.greatest(total[0] - before[0], F.lit(0.0)), total[1] - before[1]

    def log_likelihood(sums: tuple[Column, Column]) -> Column:
        return F.coalesce(sums[0] * F.log(F.try_divide(*sums)), F.lit(0.0))

    log_likelihood_ratio = (
        log_likelihood(before) + log_likelihood(after) - log_likelihood(total)
    )
    rates = F.try_divide(*before), F.try_divide(*after)
    is_changepoint = (
        (F.greatest(*rates) >= config.step_ratio * F.least(*rates))
        & (F.least(before[1], after[1]) >= config.step_days)
        & (log_likelihood_ratio >= config.step_evidence)
        & history.holds_date()
    )
    changepoint = F.max(
        F.when(is_changepoint, F.struct(log_likelihood_ratio, "date"))
    ).over(zone_window)["date"]
    new_segment = segment + F.coalesce(F.col("date") >= changepoint, F.lit(False)).cast(
        "int"
    )
    return daily.select(
        ZONE_COLUMN, "date", "trips", "weight", new_segment.alias("era")
    )


def _fit_effects(
    daily: DataFrame,
    partition_keys: list[str],
    history: Span,
    priors: _EffectPriors,
    config: ForecastConfig,
) -> DataFrame:
    """Multiply ``expected`` by each segment's level and by the growth, weekday and month effects.

    Each effect is the ratio of observed trips to those expected under the fit so far, shrunk
    towards one as in a gamma-Poisson model. Days are weighted by ``weight``.
    """
    observed = F.col("weight") * F.col("trips")
    expected = F.col("weight") * F.col("expected")

    def sum_over(value: Column, *keys: Column | str) -> Column:
        return _series_sum(value, *partition_keys, *keys)

    def apply_factor(df: DataFrame, factor: Column) -> DataFrame:
        return df.withColumn("expected", F.col("expected") * factor)

    def estimate_effect(key: Column, prior_stddev: float) -> Column:
        pseudocount = prior_stddev**-2
        return (sum_over(observed, key) + pseudocount) / (
            sum_over(expected, key) + pseudocount
        )

    level = F.coalesce(
        F.try_divide(sum_over(observed, "era"), sum_over(expected, "era")), F.lit(0.0)
    )
    month = F.month("date")
    weekday = F.weekday("date")

    # Estimate growth year over year within each calendar month, so seasonality cannot bias it.
    years = F.datediff("date", F.lit(history.last)) / 365.25
    mean_years = F.try_divide(
        sum_over(expected * years, month, "era"), sum_over(expected, month, "era")
    )
    daily = apply_factor(daily, level).withColumn(
        "offset", F.coalesce(years - mean_years, F.lit(0.0))
    )
    offset = F.col("offset")
    growth = sum_over(observed * offset) / (
        sum_over(expected * offset * offset) + priors.growth**-2
    )
    damped_years = config.trend_years * (1 - F.exp(-years / config.trend_years))
    daily = apply_factor(
        daily, F.exp(growth * F.when(years > 0, damped_years).otherwise(years))
    )

    daily = apply_factor(
        apply_factor(daily.drop("offset"), level),
        estimate_effect(weekday, priors.weekday),
    )
    return apply_factor(daily, estimate_effect(month, priors.month))


def predict_expected_demand(
    counts: DataFrame,
    history: Span,
    end_date: dt.date,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Predict each zone's ``expected`` trips for every day after the history, through ``end_date``.

    ``counts`` is the output of ``series.count_daily_zone_trips``.
    """
    daily = series.fill_missing_zone_days(
        counts.filter(history.holds_date()), Span(history.first, end_date)
    )
    daily = _with_outlier_weights(daily, history, config).withColumn("era", F.lit(0))
    for _ in range(config.steps):
        daily = _split_at_changepoint(daily, history, config)
    weight = F.col("weight")
    observed = F.col("weight") * F.col("trips")
    level = F.try_divide(
        _series_sum(observed, ZONE_COLUMN, "era"),
        _series_sum(weight, ZONE_COLUMN, "era"),
    )
    daily = checkpoint(daily.withColumn("level", level))

    # The citywide series is a multiplier on the zone levels. It has one row per day of the span.
    totals = daily.groupBy("date").agg(
        F.sum(observed.cast(_EXACT_DECIMAL_TYPE)).cast("double").alias("seen"),
        F.sum((weight * F.col("level")).cast(_EXACT_DECIMAL_TYPE))
        .cast("double")
        .alias("weight"),
    )
    ratio = F.coalesce(F.try_divide("seen", "weight"), F.lit(0.0))
    citywide = totals.withColumns(
        {"trips": ratio, "expected": F.lit(1.0), "era": F.lit(0)}
    )
    citywide = _fit_effects(citywide, [], history, _CITY_PRIORS, config).select(
        "date", "expected"
    )

    fitted = _fit_effects(
        daily.join(F.broadcast(citywide), "date"),
        [ZONE_COLUMN],
        history,
        _ZONE_PRIORS,
        config,
    )
    return fitted.filter(F.col("date") > history.last).select(
        ZONE_COLUMN, "date", "expected"
    )


def _forecast_with_actuals(
    counts: DataFrame, history: Span, end_date: dt.date, config: ForecastConfig
) -> DataFrame:
    actuals = counts.filter(F.col("date") > history.last).select(
        ZONE_COLUMN, "date", "trips"
    )
    forecast = predict_expected_demand(counts, history, end_date, config)
    return forecast.join(actuals, [ZONE_COLUMN, "date"], "left").fillna({"trips": 0})


def forecast_zone_demand(
    trips: DataFrame,
    history: Span,
    end_date: dt.date,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Return daily forecast and actual trips per zone after the history, through ``end_date``."""
    counts = checkpoint(
        series.count_daily_zone_trips(
            series.filter_by_pickup_span(trips, Span(history.first, end_date))
        )
    )
    return _forecast_with_actuals(counts, history, end_date, config).select(
        ZONE_COLUMN,
        F.col("date").alias("forecast_date"),
        F.col("trips").alias("actual_trips"),
        F.col("expected").alias("forecast_trips"),
    )


def _month_end(day: dt.date, month_offset: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    return dt.date(year, month + 1, 1) - dt.timedelta(days=1)


def _aggregate_by_month(daily: DataFrame, *measures: str) -> DataFrame:
    """Sum the measures by month and ``series``: one per zone, plus a total with a null zone."""
    daily_measures = daily.select(
        ZONE_COLUMN, dates.year("date"), dates.month("date"), *measures
    )
    grouping_sets = [["year", "month", ZONE_COLUMN], ["year", "month"]]
    return (
        daily_measures.groupingSets(grouping_sets, "year", "month", ZONE_COLUMN)
        .agg(
            F.when(F.grouping(ZONE_COLUMN) == 1, "all").otherwise("zone").alias("kind"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select(
            F.struct("kind", ZONE_COLUMN).alias("series"), "year", "month", *measures
        )
    )


def _estimate_model_error(
    counts: DataFrame, history: Span, config: ForecastConfig
) -> DataFrame:
    """Estimate each series' relative monthly forecast variance in excess of Poisson noise.

    The estimate comes from a backtest on the last months of the history. That sample is small, so
    each zone's variance is averaged with the pooled variance of all zones.
    """
    train_span = Span(history.first, _month_end(history.last, -_CALIBRATION_MONTHS))
    monthly = _aggregate_by_month(
        _forecast_with_actuals(counts, train_span, history.last, config),
        "trips",
        "expected",
    )
    expected = F.col("expected")
    residual = F.col("trips") - F.col("expected")
    errors = monthly.groupBy("series").agg(
        F.sum(residual * residual - expected).alias("excess"),
        F.sum(expected * expected).alias("scale"),
    )

    def relative_variance(excess: Column, scale: Column) -> Column:
        return F.greatest(F.try_divide(excess, scale), F.lit(0.0))

    pooled = errors.groupBy(F.col("series.kind").alias("kind")).agg(
        relative_variance(F.sum("excess"), F.sum("scale")).alias("pooled")
    )
    series_variance = relative_variance(F.col("excess"), F.col("scale"))
    # Safe to broadcast: the pooled table has one row for the zones and one for their total.
    return errors.join(
        F.broadcast(pooled), F.col("series.kind") == F.col("kind")
    ).select("series", ((series_variance + F.col("pooled")) / 2).alias("model_error"))


def forecast_monthly_totals(
    trips: DataFrame,
    history: Span,
    months: int = 12,
    coverage: float = 0.9,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Forecast monthly trips and revenue after the history, per zone and overall, with intervals.

    ``series`` is ``zone`` or ``all``; zone forecasts sum to the overall forecast. Revenue is trips
    times the zone's mean ``total_amount``. Prediction intervals have nominal probability
    ``coverage`` and account for both Poisson noise and model error, which grows with the horizon.
    """
    if (
        history.last != _month_end(history.last, 0)
        or history.months <= _CALIBRATION_MONTHS
    ):
        raise ValueError(
            f"The history must be over {_CALIBRATION_MONTHS} months, the last whole."
        )
    amount = F.when(is_finite("total_amount"), F.col("total_amount")).otherwise(0.0)
    counts = checkpoint(
        series.filter_by_pickup_span(trips, history)
        .groupBy(ZONE_COLUMN, dates.date(PICKUP_TIME_COLUMN))
        .agg(
            F.count("*").alias("trips"),
            F.sum(amount).alias("paid"),
            F.sum(amount**2).alias("square"),
        )
    )
    amount_moments = counts.groupBy(ZONE_COLUMN).agg(
        *((F.sum(name) / F.sum("trips")).alias(name) for name in ("paid", "square"))
    )
    expected = F.col("expected")
    daily_forecast = (
        predict_expected_demand(
            counts, history, _month_end(history.last, months), config
        )
        .join(amount_moments, ZONE_COLUMN)
        .withColumns(
            {"revenue": expected * F.col("paid"), "chance": expected * F.col("square")}
        )
    )

    months_ahead = dates.month_index() - (history.last.year * 12 + history.last.month)
    horizon_factor = F.greatest(months_ahead / _CALIBRATION_MONTHS, F.lit(1.0))
    model_error = F.coalesce("model_error", F.lit(0.0)) * horizon_factor
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)

    def build_forecast_columns(
        name: str, mean: Column, noise_variance: Column
    ) -> list[Column]:
        margin = z_score * F.sqrt(noise_variance + model_error * mean * mean)
        return [
            mean.alias(f"forecast_{name}"),
            F.greatest(mean - margin, F.least(mean, F.lit(0.0))).alias(f"{name}_low"),
            (mean + margin).alias(f"{name}_high"),
        ]

    return (
        _aggregate_by_month(daily_forecast, "expected", "revenue", "chance")
        .join(_estimate_model_error(counts, history, config), "series", "left")
        .select(
            F.col("series.kind").alias("series"),
            F.col("series")[ZONE_COLUMN].alias(ZONE_COLUMN),
            "year",
            "month",
            *build_forecast_columns("trips", expected, expected),
            *build_forecast_columns("revenue", F.col("revenue"), F.col("chance")),
        )
    )
