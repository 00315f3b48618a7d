"""Ranking of each person's phone numbers by predicted answer probability."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.dates import date_of
from duecall.functions.phones import AREA_PATTERN, LOCAL_PATTERN
from duecall.models import logistic
from duecall.models.features import shrunk_rate
from duecall.operators.dialer_calls import (
    distinct_dialable_calls,
    is_answered,
    is_invalid_number,
)
from duecall.operators.joins import lookup_join
from duecall.operators.phones import dialable_phones
from duecall.operators.ranking import with_row_number
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables

_CALL_COUNT_COLUMNS = ("calls", "answers", "invalids")


def best_phone_order(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    test_from: date | None = None,
) -> DataFrame:
    """Train an answer probability model and use it to rank each person's phone numbers.

    Returns every dialable ``phone`` of every person with its ``score`` and ``dial_no``, best
    first. Features come from the number's format, its stored metadata and its call history on
    earlier days. Calls from ``test_from`` on, by default the last four days, are held out: they
    affect no score and are used for the metrics in ``best_phone_order/quality``.
    """
    tables = Tables(spark, source)
    is_train = F.col("day") < (test_from or rules.as_of.date() - timedelta(days=4))
    calls = materialize(distinct_dialable_calls(tables.dialer_calls))
    calls = calls.withColumns({"day": date_of("dialed_ts"), "answered": is_answered()})
    train_calls = calls.where(is_train)
    person_phones = materialize(
        dialable_phones(tables.phones)
        .groupBy("person_id", F.col("clean_phone").alias("phone"))
        .agg(F.min("class_no").alias("class_no"))
    )
    static_features = materialize(_static_phone_features(person_phones))
    call_count, answer_count = train_calls.agg(
        F.count("*"), F.count_if("answered")
    ).first()
    history_features = _history_features((answer_count + 1) / (call_count + 2))

    history_window = (
        Window.partitionBy("phone")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_counts = _aggregate_call_counts(train_calls, "day").withColumns(
        {name: F.sum(name).over(history_window) for name in _CALL_COUNT_COLUMNS}
    )
    daily_features = (
        history_counts.join(static_features, "phone")
        .fillna(0)
        .withColumns(history_features)
    )
    feature_cols = [*static_features.drop("phone").columns, *history_features]
    fitted = logistic.fit(
        materialize(lookup_join(train_calls, daily_features, ["phone", "day"])),
        feature_cols,
        "answered",
    )
    job_dir = f"{resolve_output_dir(spark, output_dir)}/best_phone_order"
    (model,) = logistic.save_models([fitted], StoredTable(spark, f"{job_dir}/model"))

    latest_features = (
        static_features.join(_aggregate_call_counts(train_calls), "phone", "left")
        .fillna(0)
        .withColumns(history_features)
    )
    scores = materialize(latest_features.select("phone", model.chance().alias("score")))
    test_predictions = lookup_join(calls.where(~is_train), scores, "phone")
    StoredTable(spark, f"{job_dir}/quality").replace(
        logistic.evaluate_predictions(test_predictions, "answered", "score")
    )
    scored_phones = materialize(
        lookup_join(person_phones, scores, "phone").drop("class_no")
    )
    ranked = with_row_number(
        scored_phones, ["person_id"], [F.desc("score"), "phone"], "dial_no"
    )
    return ranked.withColumn("dial_no", F.col("dial_no").cast("int"))


def _static_phone_features(person_phones: DataFrame) -> DataFrame:
    """Compute the features of each ``phone`` that do not depend on call history."""
    phone = F.col("phone")
    return (
        lookup_join(
            person_phones, person_phones.groupBy("person_id").count(), "person_id"
        )
        .groupBy("phone")
        .agg(
            F.log(F.count("*")).alias("log_holders"),
            F.log(F.min("count")).alias("log_alternatives"),
            (F.min("class_no") == 0).cast("int").alias("primary"),
            phone.rlike(rf"^{AREA_PATTERN}9\d{{8}}$").cast("int").alias("mobile"),
            phone.rlike(f"^{AREA_PATTERN}(?:{LOCAL_PATTERN})$")
            .cast("int")
            .alias("well_formed"),
        )
    )


def _aggregate_call_counts(calls: DataFrame, *keys: str) -> DataFrame:
    counts = (F.count("*"), F.count_if("answered"), F.count_if(is_invalid_number()))
    return (
        calls.groupBy("phone", *keys)
        .agg(*counts)
        .toDF("phone", *keys, *_CALL_COUNT_COLUMNS)
    )


def _history_features(base_rate: float) -> dict[str, Column]:
    """Build features from :func:`_aggregate_call_counts`; all are 0 for a number never dialed."""
    calls, answers, invalids = map(F.col, _CALL_COUNT_COLUMNS)
    return {
        "log_answer_lift": F.log(shrunk_rate(answers, calls, base_rate) / base_rate),
        "ever_answered": (answers > 0).cast("int"),
        "invalid_share": invalids / (calls + 1),
    }
