"""Propensity models for reaching a person, payment agreements and dialer upload rejections.

Each job saves its model to ``<job>/model`` and its holdout metrics to ``<job>/quality``, and
scores with the reloaded model.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.dates import date_of, wall_clock
from duecall.functions.phones import clean_phones
from duecall.functions.text import is_company, tax_id
from duecall.models import logistic
from duecall.models.features import (
    call_features,
    debt_features,
    overall_reach_rate,
    phone_counts,
    phone_features,
    record_features,
)
from duecall.operators.calls import identified_calls
from duecall.operators.debts import as_debtors, is_agreement
from duecall.operators.joins import lookup_join, with_membership_flag
from duecall.operators.responses import CONTACT_KEY, explode_contact_results
from duecall.rules import DEFAULT_RULES, MAX_PHONES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables


def reach_propensity(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    period_days: int = 14,
) -> DataFrame:
    """Train a reach propensity model and score the people called in the latest period.

    The ``period_days`` before the as-of date are the test period. The model is trained on all
    earlier periods to predict, from call history and stored phones, whether a person called in a
    period is reached in that period. Nothing from the test period onwards leaks into the scores.
    """
    tables = Tables(spark, source)
    days_ago = F.datediff(F.lit(rules.as_of.date()), date_of("event_ts"))
    calls = identified_calls(tables.interactions.where(days_ago > 0), rules)
    calls = materialize(
        calls.select(
            "tax_id", "reached", F.floor((days_ago - 1) / period_days).alias("period")
        )
    )
    period = F.col("period")
    person_window = Window.partitionBy("tax_id").orderBy(period.desc())
    history_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    base_rate = overall_reach_rate(calls.where(period > 0))
    history_features = record_features(
        F.sum("reaches").over(history_window),
        F.sum("calls").over(history_window),
        base_rate,
    )
    phones = (
        as_debtors(tables.persons)
        .join(phone_counts(tables.phones), "debtor_id")
        .groupBy(tax_id("document").alias("tax_id"))
        .agg(F.max("phone_count").alias("phone_count"))
    )
    examples = (
        calls.groupBy("tax_id", "period")
        .agg(F.count("*").alias("calls"), F.count_if("reached").alias("reaches"))
        .select(
            "tax_id",
            "period",
            (F.col("reaches") > 0).alias("was_reached"),
            *history_features,
        )
        .join(phones, "tax_id", "left")
        .withColumns({**phone_features(), "company": is_company("tax_id").cast("int")})
    )
    examples = materialize(examples.drop("phone_count").fillna(0))
    feature_cols = examples.drop("tax_id", "period", "was_reached").columns

    job_dir = f"{resolve_output_dir(spark, output_dir)}/reach_propensity"
    fitted = logistic.fit(examples.where(period > 0), feature_cols, "was_reached")
    (model,) = logistic.save_models([fitted], StoredTable(spark, f"{job_dir}/model"))
    test_df = examples.where(period == 0)
    predictions = test_df.select("tax_id", "was_reached", model.chance().alias("score"))
    return _save_evaluation_metrics(predictions, job_dir)


def agreement_propensity(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    folds: int = 4,
) -> DataFrame:
    """Score each debtor's propensity to make a payment agreement, to prioritise calls.

    Scores are out-of-fold to avoid label leakage: debtors are split into ``folds`` by a hash of
    their id, and each fold is scored by a model fitted on the others.
    """
    tables = Tables(spark, source)
    calls = materialize(
        identified_calls(tables.interactions, rules).select("tax_id", "reached")
    )
    debtors = (
        debt_features(tables.ledger, rules)
        .join(as_debtors(tables.persons), "debtor_id")
        .join(phone_counts(tables.phones), "debtor_id", "left")
        .withColumns({**phone_features(), "tax_id": tax_id("document")})
    )
    debtors = lookup_join(
        debtors, call_features(calls, overall_reach_rate(calls)), "tax_id", "left"
    )
    agreements = tables.ledger.where(is_agreement(rules))
    examples = materialize(
        with_membership_flag(debtors, agreements, "debtor_id", "has_agreement")
        .drop("document", "debtor_name", "tax_id", "phone_count")
        .fillna(0)
    )
    feature_cols = examples.drop("debtor_id", "has_agreement").columns

    job_dir = f"{resolve_output_dir(spark, output_dir)}/agreement_propensity"
    fold = F.pmod(F.hash("debtor_id"), F.lit(folds))
    train_dfs = [examples.where(fold != n) for n in range(folds)]
    fitted = [
        logistic.fit(train_df, feature_cols, "has_agreement") for train_df in train_dfs
    ]
    models = logistic.save_models(fitted, StoredTable(spark, f"{job_dir}/model"))
    score = F.coalesce(
        *(F.when(fold == n, model.chance()) for n, model in enumerate(models))
    )
    predictions = examples.select("debtor_id", "has_agreement", score.alias("score"))
    return _save_evaluation_metrics(predictions, job_dir)


def upload_rejection_risk(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Train a rejection model on past dialer responses and score recently queued contacts.

    Scores the contacts queued from ``since`` on, by default the last four days. Training uses only
    contacts queued and responses sent before that, and features use only a contact's own fields.
    """
    tables = Tables(spark, source)
    since = since or rules.as_of.date() - timedelta(days=4)
    cutoff = wall_clock(datetime.combine(since, time.min))
    is_rejected = F.col("outcome") == "failed"
    labels = (
        explode_contact_results(tables.responses)
        .groupBy(*CONTACT_KEY)
        .agg(
            F.bool_or(is_rejected).alias("was_refused"),
            F.bool_or(F.when(F.col("sent_ts") < cutoff, is_rejected)).alias(
                "was_refused_before"
            ),
        )
    )
    features = {
        name: flag.cast("int") for name, flag in _contact_quality_flags().items()
    }
    examples = materialize(
        lookup_join(
            tables.contacts.withColumns(features), labels, CONTACT_KEY, "left"
        ).select(
            "contact_id", "queued_ts", "was_refused", "was_refused_before", *features
        )
    )
    train_df = examples.where(F.col("queued_ts") < cutoff).dropna(
        subset="was_refused_before"
    )

    job_dir = f"{resolve_output_dir(spark, output_dir)}/upload_rejection_risk"
    fitted = logistic.fit(train_df, list(features), "was_refused_before")
    (model,) = logistic.save_models([fitted], StoredTable(spark, f"{job_dir}/model"))
    test_df = examples.where(F.col("queued_ts") >= cutoff)
    predictions = test_df.select(
        "contact_id", "was_refused", model.chance().alias("risk")
    )
    return _save_evaluation_metrics(predictions, job_dir)


def _contact_quality_flags() -> dict[str, Column]:
    phone_count = F.array_size(empty_if_null("phones"))
    dialable_count = F.array_size(clean_phones("phones"))
    return {
        "no_phones": phone_count == 0,
        "none_dialable": dialable_count == 0,
        "some_undialable": dialable_count < phone_count,
        "too_many_phones": phone_count > MAX_PHONES,
        "no_document": F.col("document").isNull(),
        "no_tax_id": tax_id("document").isNull(),
        "no_name": F.coalesce(F.trim("name"), F.lit("")) == "",
        "malformed_email": F.col("email").contains("@").eqNullSafe(False),
    }


def _save_evaluation_metrics(predictions: DataFrame, job_dir: str) -> DataFrame:
    """Save evaluation metrics for (id, label, score) rows and return the rows unchanged."""
    _, label_col, score_col = predictions.columns
    metrics = logistic.evaluate_predictions(predictions, label_col, score_col)
    StoredTable(predictions.sparkSession, f"{job_dir}/quality").replace(metrics)
    return predictions
