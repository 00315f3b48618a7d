"""Test that streams match their batch queries regardless of micro-batch boundaries and restarts.

All document and phone numbers are synthetic.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from duecall.sources.stored import KeyedTable, StoredTable
from duecall.streaming import agreements_sql, dialer_sql, interactions_sql
from duecall.streaming.agreements import stream_open_agreements
from duecall.streaming.dialer import (
    stream_dialer_health,
    stream_upload_acknowledgements,
)
from duecall.streaming.intake import stream_csv_intake
from duecall.streaming.interactions import (
    stream_call_sessions,
    stream_hourly_results,
    stream_interaction_ingest,
    stream_list_removals,
    stream_suppression_list,
)
from duecall.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    stopped_before_commit,
    write_table,
)

REFERENCE_QUERIES = vars(agreements_sql) | vars(dialer_sql) | vars(interactions_sql)
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def arrive(tmp_path: Path):
    """Provide a function that appends one file per given table and returns the source directory."""

    def append_files(**tables) -> str:
        for name, rows in tables.items():
            table_dir = tmp_path / f"growing/{name}.parquet"
            file_index = len(list(table_dir.glob("*")))
            write_table(table_dir / "_unfinished", name, rows)
            (table_dir / "_unfinished").rename(table_dir / f"{file_index}.parquet")
        return str(tmp_path / "growing")

    return append_files


@pytest.mark.parametrize(
    ("job", "feeds", "last_table"),
    [
        (stream_interaction_ingest, ["interactions"], "calls"),
        (stream_suppression_list, ["interactions"], "pauses"),
        (stream_hourly_results, ["interactions"], "counts"),
        (stream_call_sessions, ["interactions"], "sessions"),
        (stream_open_agreements, ["ledger_changes"], "debtors"),
        (stream_dialer_health, ["responses"], "windows"),
        (stream_upload_acknowledgements, ["contacts", "responses"], "verdicts"),
    ],
)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, odd, odd_source, arrive, out, job, feeds, last_table
):
    source_dir = arrive(ledger=odd["ledger"])
    for offset in (0, 1):
        arrive(**{name: odd[name][offset::3] for name in feeds})
    commit_failure = stopped_before_commit(f"/{last_table}/_commits/.*batch-1")
    with pytest.raises(StreamingQueryException, match="Stopped"), commit_failure:
        job(spark, source_dir, output_dir=out, pace=ONE_FILE_PER_BATCH)
    arrive(**{name: odd[name][2::3] for name in feeds})
    for _with_and_without_new_rows in range(2):
        result = job(spark, source_dir, output_dir=out, pace=ONE_FILE_PER_BATCH)
        assert_matches_sql(
            result, odd_source, REFERENCE_QUERIES[f"{job.__name__.upper()}_SQL"]
        )


def test_rows_with_null_event_time_are_quarantined(spark, tmp_path, arrive, out):
    (tmp_path / "growing/interactions.parquet").mkdir(parents=True)
    assert stream_interaction_ingest(spark, arrive(), out).isEmpty()
    null_ts_row = ("1", 3, None, at("2024-01-02"))
    valid_row = ("1", 3, at("2024-01-01"), at("2024-01-02"))
    source_dir = arrive(interactions=[null_ts_row, valid_row])
    assert stream_interaction_ingest(spark, source_dir, out).count() == 1
    assert to_multiset(
        StoredTable(spark, f"{out}/interaction_ingest/quarantine").read()
    ) == to_multiset([null_ts_row])
    assert list(out.glob("interaction_ingest/calls/*/event_date=2024-01-01/*.parquet"))


def test_running_stream_picks_up_new_files(spark, arrive, out):
    suppression_table = KeyedTable(
        spark, f"{out}/suppression_list/pauses", ["document_key"]
    )
    source_dir = arrive(interactions=[])
    with ThreadPoolExecutor(1) as pool:
        batch_config = Pace(every="200 milliseconds")
        future = pool.submit(
            stream_suppression_list,
            spark,
            source_dir,
            output_dir=out,
            pace=batch_config,
        )
        try:
            for label in ("batch-0", "batch-1"):
                deadline = monotonic() + 120
                while not (
                    suppression_table.exists(label)
                    or future.done()
                    or monotonic() > deadline
                ):
                    sleep(0.1)
                arrive(interactions=[("1", 56, at("2024-01-28"), at("2024-01-28"))])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_multiset(
        future.result().select("document_key", "is_suppressed")
    ) == to_multiset([("1", True)])


def test_response_can_arrive_before_contact_or_after_midnight(spark, arrive, out):
    def make_response(response_id, external_id, sent_ts):
        body = f'{{"success":[{{"external_id":"{external_id}"}}]}}'
        return (
            response_id,
            response_id,
            "upload_json",
            1,
            1,
            at(sent_ts),
            None,
            1,
            None,
            200,
            body,
        )

    def ingest_and_get_outcomes(**tables):
        result = stream_upload_acknowledgements(spark, arrive(**tables), out)
        return dict(result.select("contact_id", "outcome").collect())

    contacts = [
        {
            "contact_id": n,
            "mailing_id": 1,
            "external_id": external_id,
            "queued_ts": at("2024-01-01 23:30"),
        }
        for n, external_id in enumerate("abc")
    ]
    assert (
        ingest_and_get_outcomes(
            contacts=[], responses=[make_response(1, "a", "2024-01-02 00:30")]
        )
        == {}
    )
    assert ingest_and_get_outcomes(contacts=contacts) == {
        0: "success",
        1: "timed_out",
        2: "timed_out",
    }
    late_responses = [
        make_response(2, "b", "2024-01-02 00:10"),
        make_response(3, "c", "2024-01-02 00:30:01"),
    ]
    assert ingest_and_get_outcomes(responses=late_responses) == {
        0: "success",
        1: "success",
        2: "timed_out",
    }


def test_late_arriving_reach_logged_before_start_does_not_trigger_removal(
    spark, arrive, out
):
    source_dir = arrive(
        persons=[(1, "Ana", "1"), (2, "Rui", "2")],
        campaigns=[(1, "A")],
        ledger=[(n, n, 9, 1, 0, "C", at("2024-01-01")) for n in (1, 2)],
        interactions=[],
    )
    stream_list_removals(spark, source_dir, output_dir=out)
    before = at("2024-01-28 11:00")
    after = at("2024-01-28 13:00")
    arrive(interactions=[("1", 56, before, before), ("2", 56, before, after)])
    assert to_multiset(
        stream_list_removals(spark, source_dir, output_dir=out)
    ) == to_multiset([("A", "2", 1, after)])


def test_removals_keep_earliest_trigger(spark, odd, odd_source, arrive, out):
    noon = at("2024-01-28 12:00")
    new_rows = [row for row in odd["interactions"] if row["logged_ts"] > noon]
    initial_rows = [row for row in odd["interactions"] if row["logged_ts"] <= noon]
    source_dir = arrive(**odd | {"interactions": initial_rows})
    assert stream_list_removals(spark, source_dir, output_dir=out).isEmpty()
    arrive(interactions=new_rows[::2])
    arrive(interactions=new_rows[1::2])
    result = stream_list_removals(
        spark, source_dir, output_dir=out, pace=ONE_FILE_PER_BATCH
    )
    assert not result.isEmpty()
    assert_matches_sql(result, odd_source, interactions_sql.STREAM_LIST_REMOVALS_SQL)


def test_late_call_merges_sessions_across_midnight(spark, arrive, out):
    def ingest_and_get_sessions(*timestamps):
        source_dir = arrive(
            interactions=[("12345678901", 3, at(ts), at(ts)) for ts in timestamps]
        )
        return stream_call_sessions(spark, source_dir, output_dir=out).collect()

    assert len(ingest_and_get_sessions("2024-01-01 23:30", "2024-01-02 00:30")) == 2
    (merged_session,) = ingest_and_get_sessions("2024-01-02 00:00", "2024-01-01 23:30")
    assert merged_session[1:] == (at("2024-01-01 23:30"), at("2024-01-02 00:30"), 3, 0)
    assert ingest_and_get_sessions("2024-01-02 00:00") == [merged_session]


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path, out):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    assert stream_csv_intake(spark, landing_dir, out).isEmpty()

    header = "CPFCNPJ CLIENTE;NOME / RAZAO SOCIAL;TELEFONE_2\r\n"
    content = (
        f'\N{BYTE ORDER MARK}{header}007;"A\r\nB";(11) 3000-0002\r\n\r\n7;;123\n007\n;C'
    )
    for name, text in {
        "1.csv": content,
        "2.csv": header,
        "3.csv": "",
        "4.tmp": content,
    }.items():
        (landing_dir / name).write_bytes(text.encode())
    assert to_multiset(stream_csv_intake(spark, landing_dir, out)) == to_multiset(
        [(1, 4, 1, 2)]
    )

    (landing_dir / "5.csv").write_bytes(content.encode())
    os.utime(landing_dir / "5.csv", (0, 0))
    assert to_multiset(stream_csv_intake(spark, landing_dir, out)) == to_multiset(
        [(1, 4, 1, 2), (5, 4, 1, 2)]
    )
