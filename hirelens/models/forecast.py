"""Forecast weekly candidate volume for each funnel step."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    when,
    zeroifnull,
)

from hirelens.frames import union_all
from hirelens.functions.labels import label_at, step_position
from hirelens.functions.numbers import clamp
from hirelens.functions.times import SECONDS_PER_DAY, to_epoch_seconds
from hirelens.operators.events import entries
from hirelens.stages import STAGES, StageModel

_WEEKS_PER_YEAR = 52
_LEVEL_WEEKS = 4
_SMOOTHING_WEEKS = 2

# Added to the numerator and denominator of the seasonal ratio, so low-volume series stay close to their baseline level.
_PRIOR_VOLUME = 20


def weekly_volume_forecast(
    events: DataFrame, start: date, n_weeks: int = 12, stages: StageModel = STAGES
) -> DataFrame:
    """Return the `actual` and `forecast` distinct candidate counts per step and week, from `start` (a Monday).

    The forecast uses only stage entries before `start`. The baseline level is the mean of the last four weeks. It is
    scaled by a seasonal factor: the weighted mean ratio of volume to baseline for the same weeks in all prior years.
    Each year is weighted by the minimum volume of its four baseline weeks, so years that predate the data have little
    effect. With less than a year of history, the forecast equals the baseline level.
    """
    if start.weekday() != 0 or not 0 < n_weeks <= _WEEKS_PER_YEAR - _SMOOTHING_WEEKS:
        raise ValueError(
            f"a forecast starts on a Monday and covers up to {_WEEKS_PER_YEAR - _SMOOTHING_WEEKS} weeks"
        )
    funnel, week = stages.funnel, col("week")
    visits = entries(
        events, [label for step in funnel for label in step.labels]
    ).select(
        step_position("stage_name", funnel).alias("step"),
        floor((col("entered") - to_epoch_seconds(start)) / (7 * SECONDS_PER_DAY)).alias(
            "week"
        ),
        "candidate_id",
    )
    volumes = (
        visits.filter(week < n_weeks)
        .groupBy("step", "week")
        .agg(count_distinct("candidate_id").alias("volume"))
    )

    # Pair each historical week with every forecast horizon (`ahead`). `year` is the number of years back, and `offset`
    # is the number of weeks from the equivalent start week in that year.
    horizons = explode(sequence(lit(0), lit(n_weeks - 1)))
    years_back = ceil(-week / _WEEKS_PER_YEAR)
    history = volumes.filter(week < 0).withColumn(
        "year", explode(array(years_back - 1, years_back))
    )
    history = history.withColumn("ahead", horizons)
    offset = week + _WEEKS_PER_YEAR * col("year")
    volume = col("volume")
    level_volume = when(offset.between(-_LEVEL_WEEKS, -1), volume)
    window_volume = when(F.abs(offset - col("ahead")) <= _SMOOTHING_WEEKS, volume)
    yearly_stats = history.groupBy("step", "ahead", "year").agg(
        (zeroifnull(F.sum(level_volume)) / _LEVEL_WEEKS).alias("level"),
        (zeroifnull(F.sum(window_volume)) / (2 * _SMOOTHING_WEEKS + 1)).alias("later"),
        when(
            (count(level_volume) == _LEVEL_WEEKS) & (col("year") > 0),
            F.min(level_volume),
        ).alias("weight"),
    )
    seasonal_ratio = clamp(
        (col("later") + _PRIOR_VOLUME) / (col("level") + _PRIOR_VOLUME), 1 / 3, 3.0
    )
    seasonal_factor = coalesce(
        F.sum(seasonal_ratio * col("weight")) / F.sum("weight"), lit(1.0)
    )
    level = zeroifnull(F.max(when(col("year") == 0, col("level"))))

    calendar = (
        events.sparkSession.range(len(funnel), numPartitions=1)
        .toDF("step")
        .withColumn("week", horizons)
    )
    weekly_stats = union_all(
        yearly_stats.withColumnRenamed("ahead", "week"),
        volumes.filter(week >= 0),
        calendar,
    )
    forecasts = weekly_stats.groupBy("step", "week").agg(
        zeroifnull(F.max(volume)).alias("actual"),
        F.round(level * seasonal_factor, 6).alias("forecast"),
    )
    return forecasts.select(
        label_at("step", [step.name for step in funnel]).alias("step"),
        date_add(lit(start), (7 * week).cast("int")).alias("week_start"),
        "actual",
        "forecast",
    )
