"""Test stored tables and the jobs that maintain them across incremental loads and restarts."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duecall import Rules, session
from duecall.operators.debts import agreement_debtors, listing_entries, overdue_debts
from duecall.plans.integrity import orphan_references
from duecall.plans.responses_sql import MAILING_REGISTRY_SQL
from duecall.plans.upkeep import incremental_mailing_refresh, mailing_backfill
from duecall.plans.upkeep_sql import (
    INCREMENTAL_MAILING_REFRESH_SQL,
    MAILING_BACKFILL_SQL,
)
from duecall.session import create_small_dataframe
from duecall.sources.filesystem import MountedFileSystem
from duecall.sources.ledger_store import LedgerStore
from duecall.sources.stored import KeyedTable, StoredTable
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    to_multiset,
    count_scanned_rows,
    measure_shuffled_rows,
    side_plans,
    stopped_before_commit,
)


def test_failed_write_is_not_visible_to_readers(spark, out):
    table = StoredTable(spark, str(out))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    with pytest.raises(Stopped), stopped_before_commit("_commits"):
        table.append(spark.range(5))
    assert table.read().count() == 3

    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    assert to_multiset(table.read()) == to_multiset([[0], [1]])
    obsolete = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete == ["commit=1", "commit=2", "commit=3"]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, out):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "key string, value int")

    table = KeyedTable(spark, str(out), ["key"], compact_after=2)
    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.upsert(
        make_df(("a", 6), (None, 7)),
        cleared=make_df(("a", 0), ("b", 0)),
        label="second",
    )
    table.upsert(make_df(("c", 0)), label="second")
    assert to_multiset(table.read()) == to_multiset([("a", 6), (None, 7), ("c", 5)])
    table.upsert(make_df(("d", 8)))
    assert len(table.versions.live_commits()) == 1
    table.upsert(make_df(("b", 9)), cleared=make_df(("c", 0)))
    assert to_multiset(table.read()) == to_multiset(
        [("a", 6), (None, 7), ("d", 8), ("b", 9)]
    )
    assert to_multiset(
        table.read(among=make_df((None, 0), ("c", 0)).select("key"))
    ) == to_multiset([(None, 7)])


def test_small_upserts_do_not_scan_or_rewrite_large_table(
    spark, out, configure, monkeypatch
):
    table = KeyedTable(spark, str(out), ["id"], compact_after=3)
    table.upsert(spark.range(200_000, numPartitions=2).withColumn("value", F.lit(0)))
    monkeypatch.setattr(
        MountedFileSystem, "names", Mock(side_effect=AssertionError("listed"))
    )
    for n in range(1, 6):
        updates_df = spark.range(n, 6).withColumn("value", F.lit(n))
        table.upsert(updates_df, cleared=spark.range(n + 5, n + 6))
    monkeypatch.undo()
    table = KeyedTable(spark, str(out), ["id"])
    assert [commit.kind for commit in table.versions.live_commits()] == [
        "append",
        "merge",
    ]
    assert to_multiset(table.read(where=F.col("id") < 12)) == to_multiset(
        [(n, n) for n in range(6)] + [(11, 0)]
    )
    assert table.versions.appended(after=1).count() == 20
    configure({"spark.sql.adaptive.enabled": False})
    lookup_df = table.read(among=spark.range(77_777, 77_778))
    assert count_scanned_rows(lookup_df) < 10_000 and to_multiset(
        lookup_df
    ) == to_multiset([(77_777, 0)])


def test_refresh_recovers_from_failure_between_table_commits(
    spark, odd, odd_source, source, out
):
    changes = odd["ledger_changes"]
    first_source, second_source = (
        source(**odd | {"ledger_changes": changes[n::2]}) for n in (0, 1)
    )
    with pytest.raises(Stopped), stopped_before_commit("campaign_lists/.*/2_"):
        incremental_mailing_refresh(spark, first_source, output_dir=out)
    result = incremental_mailing_refresh(spark, second_source, output_dir=out)
    assert_matches_sql(result, odd_source, INCREMENTAL_MAILING_REFRESH_SQL)


def test_refresh_writes_only_affected_debtors(spark, source, out):
    debt = (9, 1, 0, "C", at("2024-01-01"))
    source_dir = source(
        persons=[(1, "Stays", "1"), (2, "Loses", "2"), (3, "Gains", "3")],
        campaigns=[(1, "A")],
        ledger=[(1, 1, *debt), (2, 2, *debt)],
        ledger_changes=[(1, "update", at("2024-01-29"), 2, 3, *debt)],
    )
    result = incremental_mailing_refresh(spark, source_dir, output_dir=out)
    assert to_multiset(result.select("debtor_name")) == to_multiset(
        [["Stays"], ["Gains"]]
    )
    written_df = StoredTable(spark, f"{out}/campaign_lists/2024-01-28").last_append()
    assert {row.debtor_name for row in written_df.collect()} == {"Loses", "Gains"}


def test_refresh_scans_interactions_once_and_skips_closed_entries(
    spark, source, out, configure
):
    configure(
        {"spark.sql.adaptive.enabled": False, "spark.sql.maxMetadataStringLength": 2000}
    )
    due_ts = at("2024-01-01")
    states = [(0, "C"), (0, "A"), (0, None), (None, "C")]
    states += [(status, origin) for status in (1, 2, 3) for origin in "AC"]
    source_dir = source(
        persons=[(n, f"Debtor {n}", str(n)) for n in range(20)],
        campaigns=[(1, "A")],
        ledger=[(n, n % 20, 9, 1, *states[n % 10], due_ts) for n in range(60_000)],
        ledger_changes=[(1, "update", due_ts, 5, 5, 9, 1, 0, "C", due_ts)],
    )
    with side_plans() as plans:
        result = incremental_mailing_refresh(spark, source_dir, output_dir=out)
    assert to_multiset(result.select("document")) == to_multiset([["0"], ["5"], ["10"]])
    store = LedgerStore(spark, f"{out}/ledger")
    for query in (overdue_debts, agreement_debtors, listing_entries):
        assert count_scanned_rows(query(store.entries(), Rules())) < 20_000
    assert (
        count_scanned_rows(store.table.read(among=spark.range(1).toDF("entry_id")))
        < 20_000
    )
    assert "".join(plans).count("interactions.parquet") == 1


def test_refresh_handles_nulls_and_duplicates(spark, source, out):
    due_ts = at("2024-01-01")
    event_ts = at("2024-01-27")
    states = [(0, "C"), (0, "C"), (0, "A"), (None, "C"), (0, None), (0, ""), (1, "C")]
    ledger = [(n, n, None, 1, *state, due_ts) for n, state in enumerate(states)] * 2
    ledger += [(7, None, None, None, None, None, None)]
    changes = [
        (n, "update", event_ts, n, n, None, 1, 0, "C", due_ts) for n in (0, 2, 3)
    ]
    # The document numbers are synthetic.
    source_dir = source(
        persons=[(n, None, [None, "", "2", "3", "4", "5", "6"][n]) for n in range(7)]
        * 2,
        campaigns=[(1, "A")],
        ledger=ledger,
        ledger_changes=changes * 2,
        interactions=[(None, 56, event_ts), ("3", 56, event_ts), ("2", None, event_ts)]
        * 2,
    )
    for _ in range(2):
        result = incremental_mailing_refresh(spark, source_dir, output_dir=out)
        assert to_multiset(result) == to_multiset(
            [("A", None, "", None, []), ("A", None, "2", None, [])]
        )
    unchanged_df = (
        LedgerStore(spark, f"{out}/ledger").entries().where("last_change_id IS NULL")
    )
    assert to_multiset(unchanged_df) == to_multiset(
        (*entry, None) for entry in ledger if entry[0] not in (0, 2, 3)
    )


@pytest.mark.usefixtures("tight_broadcasts")
def test_read_after_large_upserts_does_not_shuffle_unchanged_rows(spark, out):
    table = KeyedTable(spark, str(out), ["id"])
    table.upsert(spark.range(20_000).withColumn("value", F.lit(0)))
    table.upsert(spark.range(100).withColumn("value", F.lit(1)))
    table.upsert(
        spark.range(10).withColumn("value", F.lit(2)), cleared=spark.range(90, 110)
    )
    result, shuffled_rows = measure_shuffled_rows(table.read)
    ids_by_value = {2: range(10), 1: range(10, 90), 0: range(110, 20_000)}
    assert to_multiset(result) == to_multiset(
        (n, value) for value, ids in ids_by_value.items() for n in ids
    )
    assert shuffled_rows < 2000


@pytest.mark.usefixtures("tight_broadcasts")
def test_large_refresh_does_not_shuffle_unaffected_debtors(spark, source, out):
    debt = (9, 1, 0, "C", at("2024-01-01"))
    changed_ts = at("2024-01-29")
    # The document and phone numbers are synthetic.
    tables = {
        "persons": [(n, f"Debtor {n % 4990}", str(n % 4990)) for n in range(5000)],
        "campaigns": [(1, "A")],
        "ledger": [(n, n % 5000, *debt) for n in range(10_000)],
        "phones": [(n % 5000, "11", f"9{n:08d}", 0, 0) for n in range(10_000)],
        "interactions": [
            (str(n), 56, changed_ts, changed_ts) for n in range(0, 5000, 50)
        ],
    }
    changes = [
        (n, "update", changed_ts, n, n + 1, 8, 1, 0, "CCA"[n % 3], debt[-1])
        for n in range(100)
    ]
    incremental_mailing_refresh(spark, source(**tables), output_dir=out)
    updated_source = source(**tables, ledger_changes=changes)
    result, shuffled_rows = measure_shuffled_rows(
        lambda: incremental_mailing_refresh(spark, updated_source, output_dir=out)
    )
    assert_matches_sql(result, updated_source, INCREMENTAL_MAILING_REFRESH_SQL)
    assert shuffled_rows < len(tables["persons"])


def test_backfill_resumes_and_reprocesses_single_days(spark, odd_source, out):
    def get_commit_numbers(day):
        table = StoredTable(spark, f"{out}/mailing_history/2024-01-{day}")
        return [commit.number for commit in table.commits()]

    with pytest.raises(Stopped), stopped_before_commit("2024-01-25"):
        mailing_backfill(spark, odd_source, output_dir=out)
    day = date(2024, 1, 23)
    mailing_backfill(
        spark, odd_source, output_dir=out, first_day=day, last_day=day, redo=True
    )
    result = mailing_backfill(spark, odd_source, output_dir=out)
    assert [get_commit_numbers(day) for day in range(22, 27)] == [
        [1],
        [1, 2],
        [1],
        [2],
        [1],
    ]
    assert_matches_sql(result, odd_source, MAILING_BACKFILL_SQL)


def test_orphans_are_quarantined_with_violated_foreign_key(spark, odd_source, out):
    report_df = orphan_references(spark, odd_source, out).where("orphan_count > 0")
    quarantined_counts = {}
    for name in ("ledger", "phones", "assignments"):
        orphans_df = StoredTable(spark, f"{out}/quarantine/orphans/{name}").read()
        quarantined_counts.update(orphans_df.groupBy("link").count().collect())
    assert quarantined_counts == dict(
        report_df.select("link", "orphan_count").collect()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.duecall.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_checkpoint_dir(spark)
