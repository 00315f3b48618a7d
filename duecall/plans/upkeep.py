"""Incremental updates and backfills for stored tables."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.operators.call_lists import (
    IDENTITY_KEY,
    PHONE_COLUMNS,
    callable_debtors,
    campaign_lists,
    campaign_positions,
    to_dialer_layout,
    build_list_rows,
)
from duecall.operators.calls import recent_successful_calls
from duecall.operators.daily_runs import daily_lists
from duecall.operators.debts import as_debtors, ledger_sort_key, listing_entries
from duecall.operators.joins import semi_join
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.ledger_store import LedgerStore
from duecall.sources.stored import KeyedTable, StoredTable
from duecall.sources.tables import Source, Tables

# Number of backfill days computed from a single scan of the sources.
_DAYS_PER_BATCH = 7


def ledger_merge(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored ledger and return its entries.

    The first run does a full load into ``ledger``; later runs write only changed entries.
    Changes may be duplicated, arrive out of order, or be split across any number of loads.
    """
    tables = Tables(spark, source)
    store = LedgerStore(spark, f"{resolve_output_dir(spark, output_dir)}/ledger")
    store.seed(tables.ledger)
    store.merge(tables.ledger_changes)
    return store.entries()


def incremental_mailing_refresh(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply ledger changes to the day's stored campaign lists and return their rows.

    The first run of the day writes the full lists. Later changes replace only the rows of debtors
    whose entries changed and of any debtors who could share a row with them. Changes to other
    sources are not reflected in the remaining rows until the next day's lists are built.
    """
    tables = Tables(spark, source)
    base_dir = resolve_output_dir(spark, output_dir)
    store = LedgerStore(spark, f"{base_dir}/ledger", ledger_sort_key(rules))
    lists = KeyedTable(
        spark, f"{base_dir}/campaign_lists/{rules.as_of.date()}", IDENTITY_KEY
    )
    store.seed(tables.ledger)
    if not lists.exists():
        # The full build and the incremental update share one scan of the interaction log.
        successful_calls = materialize(
            recent_successful_calls(tables.interactions, rules).drop("document_key")
        )
        tables = tables.replacing(interactions=successful_calls)
        full_lists = campaign_lists(tables.replacing(ledger=store.entries()), rules)
        lists.catch_up(store.table.versions, lambda _: (full_lists, None))
    store.merge(tables.ledger_changes)
    lists.catch_up(
        store.table.versions, partial(_recompute_affected_rows, tables, rules, store)
    )
    return lists.read()


def mailing_backfill(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill campaign lists into ``mailing_history`` and return counts per day and campaign.

    Defaults to the week ending on the as-of date. Each day is committed separately, so a restart
    skips completed days; set ``redo`` to overwrite them. Days outside the range are never
    modified.
    """
    last_day = last_day or rules.as_of.date()
    first_day = first_day or last_day - timedelta(days=6)
    if first_day > last_day:
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")
    tables = Tables(spark, source)
    history_dir = f"{resolve_output_dir(spark, output_dir)}/mailing_history"
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    history = {day: StoredTable(spark, f"{history_dir}/{day}") for day in days}

    pending_days = [day for day in days if redo or not history[day].exists()]
    for start in range(0, len(pending_days), _DAYS_PER_BATCH):
        batch_days = pending_days[start : start + _DAYS_PER_BATCH]
        lists = materialize(daily_lists(tables, rules, batch_days))
        for day in batch_days:
            day_rows = lists.where(F.array_contains("listed_on", day))
            history[day].replace(
                to_dialer_layout(day_rows).withColumn("run_date", F.lit(day))
            )

    phone_count = sum((F.col(name) != "").cast("int") for name in PHONE_COLUMNS)
    return (
        reduce(DataFrame.union, (table.read() for table in history.values()))
        .groupBy("run_date", "campanha")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cpfcnpj_cliente").alias("document_count"),
            F.sum(phone_count).alias("phone_count"),
        )
    )


def _recompute_affected_rows(
    tables: Tables, rules: Rules, store: LedgerStore, changed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed list rows and the identity keys affected by ``changed`` entries."""
    debtor_ids = F.explode(F.array("former_debtor_id", "debtor_id")).alias("person_id")
    changed_persons = semi_join(
        tables.persons, changed.select(debtor_ids), ["person_id"]
    )
    affected_persons = materialize(
        semi_join(tables.persons, changed_persons, ["document", "name"])
    )
    affected_debtors = as_debtors(affected_persons)
    entries = listing_entries(store.entries().drop("last_change_id"), rules)
    tables = tables.replacing(
        ledger=materialize(semi_join(entries, affected_debtors, ["debtor_id"]))
    )
    rows = build_list_rows(
        campaign_positions(tables, rules).drop("oldest_due_ts"),
        callable_debtors(tables.replacing(persons=affected_persons), rules),
        materialize(semi_join(tables.phones, affected_persons, ["person_id"])),
    )
    return rows, affected_debtors.select(*IDENTITY_KEY).distinct()
