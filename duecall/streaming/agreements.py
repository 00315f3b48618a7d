"""Streaming job over the ledger's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.operators.debts import is_agreement, is_open
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import resolve_output_dir
from duecall.sources.ledger_store import LedgerStore
from duecall.sources.stored import KeyedTable
from duecall.sources.tables import Source, Tables
from duecall.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    accumulate_counts,
    for_each_batch,
)


def stream_open_agreements(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track which debtors become blocked by a payment agreement and which are released.

    The ledger is read once to seed the open instalments. After that the job tracks only which
    debtor each entry blocks; a change decrements that debtor's count and increments the new one's.
    """
    tables = Tables(spark, source)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/open_agreements"
    ledger_store = LedgerStore(spark, f"{job_dir}/entries")
    debtors = KeyedTable(spark, f"{job_dir}/debtors", ["debtor_id"])
    is_open_agreement = is_open(rules) & is_agreement(rules)
    was_blocked = F.col("open_before") > 0
    is_blocked = F.col("open_after") > 0
    debtor_state = (
        F.when(was_blocked & is_blocked, "still_blocked")
        .when(was_blocked, "released")
        .when(is_blocked, "newly_blocked")
    )

    def update_counts(deltas: DataFrame, label: str) -> None:
        counts = deltas.toDF("debtor_id", "open_before", "open_after").dropna()
        accumulate_counts(debtors, counts, label, {"debtor_state": debtor_state})

    def process_batch(changes: DataFrame, label: str) -> None:
        applied = ledger_store.merge(changes, label)
        increments = applied.select("debtor_id", F.lit(0), F.lit(1))
        update_counts(
            increments.union(applied.select("former_debtor_id", F.lit(0), F.lit(-1))),
            label,
        )

    if not debtors.exists():
        ledger_store.seed(tables.ledger.where(is_open_agreement))
        update_counts(
            ledger_store.entries().select("debtor_id", F.lit(1), F.lit(1)), "seed"
        )
    change_feed = tables.stream("ledger_changes", pace.files_per_batch)
    blocked_debtor = F.when(is_open_agreement, F.col("debtor_id"))
    for_each_batch(
        change_feed.withColumn("debtor_id", blocked_debtor),
        process_batch,
        job_dir,
        pace,
    )
    return debtors.read().dropna(subset="debtor_state")
