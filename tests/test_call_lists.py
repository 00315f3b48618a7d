"""Tests for daily mailing lists: a hand-computed example, CSV exports and phone merging."""

import csv
import math
from collections import Counter
from random import Random
from unittest.mock import Mock, create_autospec

import pyarrow.parquet as pq
import pytest

from duecall import Rules
from duecall.plans import mailing
from duecall.plans.debts import collectable_entries
from duecall.plans.list_reports import audit_sample
from duecall.plans.mailing_sql import CAMPAIGN_CSV_RECORDS_SQL, CAMPAIGN_MAILING_SQL
from duecall.plans.phones import phone_slots_wide
from duecall.plans.upkeep import mailing_backfill
from duecall.session import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING, materialize
from duecall.sources.csv_files import read_contacts
from duecall.sources.filesystem import FileSystem, MountedFileSystem
from duecall.sources.stored import StoredTable
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    measure_shuffled_rows,
    run_sql,
)

HEADER = "\ufeffCOD;CPFCNPJ CLIENTE;NOME / RAZAO SOCIAL;CAMPANHA;" + ";".join(
    f"TELEFONE_{number}" for number in range(1, 21)
)

# All persons, tax IDs and phone numbers are synthetic.
EXAMPLE_TABLES = {
    "persons": [
        (1, "Ana", "111.111.111-11"),
        (2, "Bruno", "222.222.222-22"),
        (3, "Carla", "333.333.333-33"),
        (4, "Delta Ltda", "44.444.444/0001-44"),
        (5, "Eva", "555.555.555-55"),
        (6, "Eva", "555.555.555-55"),
        (90, "Credor X", None),
        (91, "Credor Y", None),
    ],
    "ledger": [
        (1, 1, 90, 1, 0, "C", at("2023-10-30 23:59")),
        (2, 1, 91, 1, 0, "I", at("2023-10-29")),
        (3, 2, 90, 1, 0, "C", at("2024-01-01")),
        (4, 2, 91, 12, 0, "A", at("2024-06-01")),
        (5, 3, 90, 1, 0, "C", at("2024-01-01")),
        (6, 4, 90, 1, 0, "C", at("2024-01-28")),
        (7, 4, 91, 1, 0, "C", at("2024-01-28 12:00")),
        (8, 5, 90, 1, 0, "C", at("2024-01-01")),
        (9, 6, 90, 1, 0, "C", at("2020-01-01")),
        (10, 7, 90, 1, 0, "C", at("2024-01-01")),
    ],
    "phones": [
        (1, "21", "3000-0002", 1, 0),
        (1, "11", "900000001", None, None),
        (1, "31", "20000000", 0, 0),
        (1, None, "900000003", 1, 0),
        (1, "11", "900000004", 1, 1),
        (5, "11", "900000005", 1, 0),
        (6, "21", "900000006", 1, 0),
    ],
    "campaigns": [(1, "A/B"), (12, "Excluded")],
    "negotiators": [(7, "Rui"), (8, "Sol")],
    "assignments": [(1, 1, 8), (1, 1, 7), (5, 1, 7), (6, 1, 7)],
    "interactions": [
        ("33333333333", 56, at("2024-01-21 12:00"), at("2024-01-28")),
        ("44.444.444/0001-44", 57, at("2024-01-21 11:59:59"), at("2024-01-28")),
        (" 111.111.111-11", 58, at("2024-01-27"), at("2024-01-28")),
        ("555.555.555-55", 60, at("2024-01-27"), at("2024-01-28")),
    ],
}


def make_csv_line(document, name, *phones):
    return ";".join(
        [document, document, name, "A/B", *phones, *[""] * (20 - len(phones))]
    )


ANA_LINE = make_csv_line(
    "111.111.111-11", "Ana", "2130000002", "3120000000", "11900000001"
)


def read_files(directory):
    return {path.name: path.read_bytes().decode() for path in directory.iterdir()}


def read_data_records(directory):
    """Return a multiset of the CSV data rows in a directory, validating each file's header."""
    records = []
    for path in directory.iterdir():
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file, delimiter=";")
        assert ";".join(header) == HEADER
        records += rows
    return to_multiset(records)


def expected_records(source):
    _, rows = run_sql(source, CAMPAIGN_MAILING_SQL)
    return to_multiset([cell or "" for cell in row] for row in rows)


def test_campaign_file_matches_example(spark, source, out):
    mailing.campaign_mailing(spark, source(**EXAMPLE_TABLES), output_dir=out)
    delta_line = make_csv_line("44.444.444/0001-44", "Delta Ltda")
    eva_line = make_csv_line("555.555.555-55", "Eva", "21900000006")
    assert read_files(out / "mailings/campanhas") == {
        "Mailing A-B - 2024-01-28.csv": "\n".join(
            [HEADER, ANA_LINE, ANA_LINE, delta_line, eva_line, ""]
        )
    }
    assert [path.name for path in out.iterdir()] == ["mailings"]

    contacts_df = read_contacts(spark, str(out / "mailings/campanhas"))
    eva_contact = ("Eva", "555.555.555-55", None, "555.555.555-55", ("21900000006",))
    assert to_multiset(contacts_df)[eva_contact] == 1 and contacts_df.count() == 4


def test_negotiator_file_does_not_merge_aging_buckets(spark, source, out):
    mailing.negotiator_mailing(spark, source(**EXAMPLE_TABLES), output_dir=out)
    eva_lines = [
        make_csv_line("555.555.555-55", "Eva", phone)
        for phone in ("11900000005", "21900000006")
    ]
    assert read_files(out / "mailings/negociadores") == {
        "Mailing A-B - Rui - 2024-01-28.csv": "\n".join(
            [HEADER, ANA_LINE, ANA_LINE, *eva_lines, ""]
        )
    }


def test_files_do_not_depend_on_row_order(
    spark, odd, odd_source, source, tmp_path, configure
):
    mailing.negotiator_mailing(spark, odd_source, output_dir=tmp_path / "one")
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    reversed_source = source(**{name: rows[::-1] for name, rows in odd.items()})
    mailing.negotiator_mailing(spark, reversed_source, output_dir=tmp_path / "other")
    original_files, reversed_files = (
        read_files(tmp_path / run / "mailings/negociadores") for run in ("one", "other")
    )
    assert original_files == reversed_files and len(original_files) > 5


def test_backfill_merges_duplicate_debtors_once_both_are_overdue(spark, source, out):
    ledger = [
        (8, 5, 90, 1, 0, "C", at("2024-01-01")),
        (9, 6, 90, 1, 0, "C", at("2024-01-28")),
    ]
    tables = source(**EXAMPLE_TABLES | {"ledger": ledger})
    mailing_backfill(spark, tables, output_dir=out, first_day=at("2024-01-27").date())
    for day, phone in {"27": "11900000005", "28": "21900000006"}.items():
        history_df = StoredTable(spark, f"{out}/mailing_history/2024-01-{day}").read()
        assert to_multiset(
            history_df.select("telefone_1", "telefone_2")
        ) == to_multiset([(phone, "")])


def test_collectable_entries_applies_custom_rules(spark, source):
    rules = Rules(
        as_of=at("2024-07-01"),
        collectable_origins=("A", "I"),
        agreement_origin="Z",
        excluded_campaigns=(),
    )
    entries_df = collectable_entries(spark, source(**EXAMPLE_TABLES), rules)
    assert to_multiset(entries_df.select("entry_id", "days_overdue")) == to_multiset(
        [(2, 246), (4, 30)]
    )


def test_rerun_replaces_and_archives_only_same_day_files(spark, source, out):
    mailing_dir = out / "mailings/campanhas"
    mailing_dir.mkdir(parents=True)
    unrelated_files = {"Mailing A-B - 2024-01-27.csv": "yesterday", "notes.txt": "mine"}
    stale_files = {
        "Mailing A-B - 2024-01-28.csv": "old",
        "Mailing Gone - 2024-01-28.csv": "stale",
    }
    for name, text in (unrelated_files | stale_files).items():
        (mailing_dir / name).write_text(text)
    mailing.campaign_mailing_files(spark, source(**EXAMPLE_TABLES), output_dir=out)
    current_files = read_files(mailing_dir)
    assert current_files.pop("Mailing A-B - 2024-01-28.csv").startswith(HEADER)
    assert current_files == unrelated_files
    (archive_dir,) = (out / "_superseded/campanhas").iterdir()
    assert read_files(archive_dir) == stale_files


def test_truncated_file_names_are_logged_and_mapped_in_manifest(
    spark, source, out, caplog
):
    names = ["ção" * 100 + "1", "ção" * 100 + "2", "a\0b", "plain"]
    tables = source(
        persons=[(1, "Ana", "1")],
        campaigns=list(enumerate(names)),
        ledger=[(n, 1, 9, n, 0, "C", at("2024-01-01")) for n in range(len(names))],
    )
    manifest = mailing.campaign_mailing_files(spark, tables, output_dir=out).collect()
    stored_df = StoredTable(
        spark, f"{out}/mailings/manifests/campanhas/2024-01-28"
    ).read()
    files = read_files(out / "mailings/campanhas")
    assert to_multiset(stored_df) == to_multiset(manifest) and len(files) == len(names)
    for row in manifest:
        assert f";{row.campanha};" in files[row.stored_name] and not row.clash
        assert (repr(row.stored_name) in caplog.text) == (row.campanha != "plain")


def test_missing_source_column_raises(spark, source):
    tables = source(**EXAMPLE_TABLES)
    path = f"{tables}/interactions.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"result_id": "result"}), path)
    with pytest.raises(LookupError, match="result_id"):
        mailing.campaign_mailing(spark, tables)


def test_empty_input_writes_no_files(spark, source, out):
    assert mailing.campaign_csv_records(spark, source(), output_dir=out).count() == 0
    assert read_files(out / "mailings/campanhas") == {}


def test_large_lists_are_written_and_read_in_chunks(
    spark, odd_source, out, configure, caplog
):
    configure({ROWS_PER_TASK_SETTING: 5, "spark.sql.files.maxPartitionBytes": 700})
    result_df = mailing.campaign_csv_records(spark, odd_source, output_dir=out)
    assert_matches_sql(result_df, odd_source, CAMPAIGN_CSV_RECORDS_SQL)
    mailing_dir = out / "mailings/campanhas"
    assert read_data_records(mailing_dir) == expected_records(odd_source)
    assert len(read_files(mailing_dir)) == result_df.where("is_header").count()
    assert "Mailing Faixa 1-2 - 2024-01-28.csv" in caplog.text


@pytest.mark.parametrize("in_parts", [False, True])
def test_export_to_filesystem_without_native_concat(
    spark, odd_source, out, configure, monkeypatch, in_parts
):
    configure({ROWS_PER_TASK_SETTING: 30})
    monkeypatch.setattr(MountedFileSystem, "can_join", lambda *_: False)
    monkeypatch.setattr(
        MountedFileSystem, "join", Mock(side_effect=NotImplementedError)
    )
    concat_spy = create_autospec(
        FileSystem.concatenate, side_effect=FileSystem.concatenate
    )
    monkeypatch.setattr(FileSystem, "concatenate", concat_spy)
    manifest_df = mailing.campaign_mailing_files(
        spark, odd_source, output_dir=out, in_parts=in_parts
    )
    part_counts = [
        max(map(len, call.args[1].values())) for call in concat_spy.call_args_list
    ]
    max_rows = max(row.row_count for row in manifest_df.collect())
    assert max_rows > 60 and part_counts == (
        [] if in_parts else [math.ceil(max_rows / 30)]
    )
    mailing_dir = out / "mailings/campanhas"
    assert read_data_records(mailing_dir) == expected_records(odd_source)
    assert (len(read_files(mailing_dir)) > manifest_df.count()) == in_parts


def test_export_via_hadoop_filesystem_api(spark, source, out, configure, monkeypatch):
    hadoop_fs = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    )
    monkeypatch.setattr(
        FileSystem, "at", lambda *_: FileSystem(spark, hadoop_fs.getRawFileSystem())
    )
    configure({ROWS_PER_TASK_SETTING: 1})
    tables = source(**EXAMPLE_TABLES)
    for _run in range(2):
        result_df = mailing.campaign_csv_records(
            spark, tables, output_dir=f"file:{out}"
        )
    assert_matches_sql(result_df, tables, CAMPAIGN_CSV_RECORDS_SQL)
    assert read_data_records(out / "mailings/campanhas") == expected_records(tables)


def test_failed_export_preserves_existing_files(
    spark, source, out, configure, monkeypatch
):
    mailing_dir = out / "mailings/campanhas"
    mailing_dir.mkdir(parents=True)
    (mailing_dir / "Mailing A-B - 2024-01-28.csv").write_text("earlier")
    configure({ROWS_PER_TASK_SETTING: 1})
    monkeypatch.setattr(
        MountedFileSystem, "join", Mock(side_effect=OSError("disk full"))
    )
    with pytest.raises(OSError, match="disk full"):
        mailing.campaign_mailing_files(spark, source(**EXAMPLE_TABLES), output_dir=out)
    assert read_files(mailing_dir) == {"Mailing A-B - 2024-01-28.csv": "earlier"}
    assert [path.name for path in out.iterdir()] == ["mailings"]


def test_merges_duplicate_debtors_with_skewed_phone_counts(spark, source):
    rng = Random(5)
    phone_counts = {1: 400, 2: 300, 3: 30, 4: 2, 5: 0}
    tables = source(
        persons=[(n, "Twin", "1") for n in phone_counts]
        + [(n, f"C{n}", None) for n in range(10, 40)],
        ledger=[
            (
                n,
                rng.choice(list(phone_counts)),
                rng.randrange(10, 40),
                1,
                0,
                "C",
                at("2024-01-01"),
            )
            for n in range(70)
        ],
        phones=[
            (
                person_id,
                rng.choice(["11", "99", None]),
                f"9{rng.randrange(10**8):08d}",
                is_primary,
                0,
            )
            for person_id, count in phone_counts.items()
            for is_primary in rng.choices([0, 1], [30, 1], k=count)
        ],
        campaigns=[(1, "A")],
    )
    assert_matches_sql(
        mailing.campaign_mailing(spark, tables), tables, CAMPAIGN_MAILING_SQL
    )


def test_wide_table_omits_columns_for_empty_phone_class(spark, source, out):
    phones = [(1, "11", "2", 0, 0), (1, None, "1", None, 0)]
    result_df = phone_slots_wide(
        spark, source(**EXAMPLE_TABLES | {"phones": phones}), output_dir=out
    )
    stored_df = StoredTable(spark, f"{out}/phone_slots").read()
    assert stored_df.columns[4:] == [
        "telefone_nao_principal1",
        "telefone_nao_principal2",
    ]
    slots = to_multiset(result_df.select("primary_slots", "secondary_slots"))
    assert slots == {((), ("1", "112")): 2, ((), (None, None)): 3}


@pytest.mark.usefixtures("tight_broadcasts")
def test_wide_table_does_not_shuffle_phones_per_creditor(spark, source, monkeypatch):
    original_replace = StoredTable.replace
    # Checkpoint each table before writing it so that its shuffles are counted too.
    monkeypatch.setattr(
        StoredTable,
        "replace",
        lambda table, df: original_replace(table, materialize(df)),
    )
    # Tax IDs and phone numbers are synthetic.
    tables = source(
        persons=[(n, f"Person {n}", str(n)) for n in range(100)],
        ledger=[
            (n, n % 100, n // 100, 1, 0, "C", at("2024-01-01")) for n in range(2000)
        ],
        phones=[(n % 100, "11", f"9{n:08d}", 0, 0) for n in range(2000)],
    )
    result_df, shuffled_rows = measure_shuffled_rows(
        lambda: phone_slots_wide(spark, tables)
    )
    slot_count = sum(len(set(row.secondary_slots)) for row in result_df.collect())
    assert slot_count == 40_000 and shuffled_rows < slot_count / 3


@pytest.mark.parametrize(
    "settings", [{}, {ROWS_PER_TASK_SETTING: 9, BROADCAST_BYTES_SETTING: 40}]
)
def test_long_and_wide_tables_handle_nulls_and_duplicates(
    spark, source, out, configure, settings
):
    configure(settings)
    # Tax IDs and phone numbers are synthetic.
    persons = [(1, None, None), (2, None, None), (3, "Copy", "3"), (3, "Copy", "3")]
    persons += [(4, "One id", "4"), (4, "", None), (5, "No phone", "5")]
    persons += [(6, "Many phones", "6"), (7, "Many debts", "7")]
    debts = [(debtor_id, 1) for debtor_id in (None, *range(1, 9))] * 2 + [
        (7, n) for n in range(2, 6)
    ]
    phones = [
        (1, "1", 1),
        (2, "2", 1),
        (2, "3", 0),
        (3, "4", None),
        (None, "5", 1),
        (5, None, 1),
    ]
    phones += [
        (4, "7", 1),
        (4, "6", 1),
        (4, "8", 0),
        (4, "8", 0),
        *[(6, "9", 0)] * 3,
        (7, "0", 1),
    ]
    tables = source(
        persons=persons,
        campaigns=[(n, f"C{n}") for n in range(2, 6)],
        ledger=[
            (1, debtor_id, None, campaign_id, 0, "C", at("2024-01-01"))
            for debtor_id, campaign_id in debts
        ],
        phones=[
            (person_id, None, number, is_primary, None)
            for person_id, number, is_primary in phones
        ],
    )
    expected = {
        (None, None, None, None): ("2", "3"),
        (None, None, "3", "Copy"): ("", "4"),
        (None, None, "4", "One id"): ("67", "88"),
        (None, None, None, ""): ("67", "88"),
        (None, None, "5", "No phone"): ("", ""),
        (None, None, "6", "Many phones"): ("", "999"),
    } | {
        (name, None, "7", "Many debts"): ("0", "")
        for name in (None, "C2", "C3", "C4", "C5")
    }
    long_rows, wide_rows = [], []
    for key, phones_by_class in expected.items():
        slots = [
            (n, *slot)
            for n, numbers in enumerate(phones_by_class)
            for slot in enumerate(numbers, start=1)
        ]
        long_rows += [(*key, *slot) for slot in slots or [(None, None, None)]]
        wide_rows.append(
            (
                *key,
                *(
                    [*numbers, *[None] * n][:n]
                    for numbers, n in zip(phones_by_class, (2, 3))
                ),
            )
        )

    assert to_multiset(phone_slots_wide(spark, tables, output_dir=out)) == to_multiset(
        wide_rows
    )
    assert to_multiset(
        StoredTable(spark, f"{out}/phone_slots_long").read()
    ) == to_multiset(long_rows)
    flattened_rows = [
        (*key, *primary, *secondary) for *key, primary, secondary in wide_rows
    ]
    assert to_multiset(StoredTable(spark, f"{out}/phone_slots").read()) == to_multiset(
        flattened_rows
    )


def test_audit_sample_is_uniform_and_deterministic(spark, source):
    campaigns, members = range(100, 400), range(1, 7)
    debts = [(member, 1, campaign) for campaign in campaigns for member in members]
    debts += [(1, creditor, campaign) for campaign in campaigns for creditor in members]
    tables = {
        "persons": [(1, None, None), (2, "", None), (3, None, "")]
        + [(4, "a", "b"), (5, "ab", ""), (6, "c", "1")],
        "campaigns": [(campaign, f"L{campaign}") for campaign in campaigns],
    }
    ledger = [(n, *debt, 0, "C", at("2024-01-01")) for n, debt in enumerate(debts)]
    original_source = source(**tables, ledger=ledger)
    reversed_source = source(**tables, ledger=ledger[::-1])

    sample = audit_sample(spark, original_source, size=2).collect()
    assert Counter((row.sample_no, row.member_count) for row in sample) == {
        (1, 6): 300,
        (2, 6): 300,
    }
    sample_counts = Counter((row.document, row.debtor_name) for row in sample)
    assert len(sample_counts) == 6 and all(
        70 <= count <= 130 for count in sample_counts.values()
    )
    assert to_multiset(audit_sample(spark, reversed_source, size=2)) == to_multiset(
        sample
    )
    assert to_multiset(
        audit_sample(spark, original_source, size=2, seed=7)
    ) != to_multiset(sample)
    assert audit_sample(spark, original_source).count() == 1800
