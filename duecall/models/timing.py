"""Best-time-to-call estimation and call volume forecasting."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.dates import slot_number, slot_start, wall_clock
from duecall.functions.text import is_company
from duecall.models.features import shrunk_rate
from duecall.operators.calls import distinct_calls, identified_calls
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize
from duecall.sources.tables import Source, Tables

# Inclusive hour range of each shift.
PERIODS = {"morning": (0, 11), "afternoon": (12, 15), "evening": (16, 23)}

_HOUR = timedelta(hours=1)
_WEEK_HOURS = 168
# Exponential decay factor for the forecast: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.9


def best_call_period(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    until: date | None = None,
) -> DataFrame:
    """Estimate the best period of the day to reach each person, to split call lists into shifts.

    Uses the calls before ``until``, by default holding out the last two weeks for validation. A
    person's reach rate in a period is shrunk towards a prior: the period's rate for all individuals
    or all companies, scaled by that person's overall reach lift. Their own history in the period
    gains weight as calls accumulate.
    """
    until = until or rules.as_of.date() - timedelta(days=14)
    is_train = F.col("event_ts") < wall_clock(datetime.combine(until, time.min))
    period_filters = {
        name: F.hour("event_ts").between(*hours) for name, hours in PERIODS.items()
    }
    person_stats = materialize(
        identified_calls(Tables(spark, source).interactions.where(is_train), rules)
        .groupBy("tax_id")
        .agg(
            F.count("*").alias("call_count"),
            F.count_if("reached").alias("reached"),
            *(
                F.count_if(in_period).alias(f"{name}_calls")
                for name, in_period in period_filters.items()
            ),
            *(
                F.count_if(in_period & F.col("reached")).alias(f"{name}_reached")
                for name, in_period in period_filters.items()
            ),
        )
        .withColumn("company", is_company("tax_id"))
    )
    overall_rate = (F.sum("reached") + 1) / (F.sum("call_count") + 2)
    base_rates = person_stats.groupBy("company").agg(
        overall_rate.alias("usual"),
        *(
            shrunk_rate(
                F.sum(f"{name}_reached"), F.sum(f"{name}_calls"), overall_rate
            ).alias(name)
            for name in PERIODS
        ),
    )
    lift = shrunk_rate(F.col("reached"), F.col("call_count"), F.col("usual")) / F.col(
        "usual"
    )
    rates = [
        F.struct(
            shrunk_rate(
                F.col(f"{name}_reached"), F.col(f"{name}_calls"), F.col(name) * lift
            ),
            F.lit(name).alias("period"),
        )
        for name in PERIODS
    ]
    best_period = F.greatest(*rates)["period"].alias("best_period")
    # Safe to broadcast: at most two rows, one for individuals and one for companies.
    return person_stats.join(F.broadcast(base_rates), "company").select(
        "tax_id", "call_count", best_period
    )


def interaction_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast a week of hourly call volume from earlier calls, alongside the actual counts.

    The week starts on ``first_day``, by default seven days before the as-of date to allow
    backtesting. The weekly total is extrapolated from the trend of earlier weeks and distributed
    by day-of-week and hour-of-day seasonality. Recent weeks have the highest weight.
    """
    first_day = first_day or rules.as_of.date() - timedelta(days=7)
    first_hour = slot_number(wall_clock(datetime.combine(first_day, time.min)), _HOUR)
    hour = F.col("hour")
    hourly_counts = materialize(
        distinct_calls(Tables(spark, source).interactions)
        .groupBy((slot_number(F.col("event_ts"), _HOUR) - first_hour).alias("hour"))
        .agg(F.count("*").alias("calls"))
    )
    history = (
        hourly_counts.where(hour < 0)
        .withColumn("week", F.floor(hour / _WEEK_HOURS))
        .withColumn("weight", F.pow(F.lit(_WEEKLY_DECAY), -F.col("week")))
    )
    total = _forecast_weekly_total(history)
    forecast = F.get(
        F.lit([total * share for share in _hourly_shares(history)]), hour.cast("int")
    )
    forecast_hours = spark.range(_WEEK_HOURS, numPartitions=1).toDF("hour")
    return forecast_hours.join(hourly_counts, "hour", "left").select(
        slot_start(first_hour + hour, _HOUR).alias("hour_start"),
        F.coalesce("calls", F.lit(0)).alias("actual_calls"),
        forecast.alias("forecast"),
    )


def _forecast_weekly_total(history: DataFrame) -> float:
    """Fit a weighted least-squares trend to the weekly totals and extrapolate it to week 0.

    The first week of the log is usually incomplete, so it is excluded unless it is the only one.
    """
    first_week, last_week = history.agg(F.min("week"), F.max("week")).first()
    if first_week is None:
        return 0.0
    week, calls = F.col("week"), F.col("calls")
    terms = (week, calls, week * week, week * calls)
    mean_week, mean_calls, mean_square, mean_product = (
        history.where((week > first_week) | (week == last_week))
        .groupBy("week")
        .agg(
            F.sum(calls).alias("calls"),
            F.pow(F.lit(_WEEKLY_DECAY), last_week - week).alias("w"),
        )
        .agg(*(F.sum(F.col("w") * term) / F.sum("w") for term in terms))
        .first()
    )
    # The added constant regularises the slope when there are only two or three weeks of data.
    slope = (mean_product - mean_week * mean_calls) / (mean_square - mean_week**2 + 0.5)
    return max(0.0, mean_calls - slope * mean_week)


def _hourly_shares(history: DataFrame) -> list[float]:
    """Return each hour's share of weekly volume: day-of-week share times hour-of-day share."""
    by_hour = history.groupBy(F.pmod("hour", F.lit(_WEEK_HOURS)))
    volume = dict(by_hour.agg(F.sum(F.col("weight") * F.col("calls"))).collect())
    total = sum(volume.values()) or 1.0
    day_shares = [
        sum(volume.get(24 * day + hour, 0) for hour in range(24)) / total
        for day in range(7)
    ]
    hour_shares = [
        sum(volume.get(24 * day + hour, 0) for day in range(7)) / total
        for hour in range(24)
    ]
    return [
        day_share * hour_share for day_share in day_shares for hour_share in hour_shares
    ]
