"""Tests for contacts, CSV files and the catalog, using standard library parsers as a reference.

All edge-case and malformed files and JSON documents are synthetic.
"""

import csv
import io
import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from duecall import Tables
from duecall.operators.csv_contacts import DIALER_COLUMNS, ColumnMap
from duecall.plans import catalog, contacts
from duecall.sources.csv_files import read_contacts
from duecall.sources.stored import StoredTable
from tests.support import (
    to_multiset,
    extract_digits,
    expected_payload,
    read_table,
    collect_records,
    extract_tax_id,
)


@pytest.fixture(params=["odd_source", "medium_source"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def parse_contacts(file: dict) -> list[tuple]:
    """Parse a submitted mailing file into (name, document, email, external_id, phones) tuples."""
    buffer = io.StringIO((file["content"] or "").removeprefix("\ufeff"), newline="")
    header, *rows = [row for row in csv.reader(buffer, delimiter=";") if row] or [[]]
    colmap = file["colmap"] or vars(DIALER_COLUMNS)

    def get_cell(row, column):
        index = header.index(column) if column in header else len(row)
        return row[index] or None if index < len(row) else None

    return [
        (
            *(
                get_cell(row, colmap[name])
                for name in ("name", "document", "email", "external_id")
            ),
            [
                phone
                for column in colmap["phones"] or []
                if (phone := get_cell(row, column))
            ],
        )
        for row in rows
    ]


def test_contact_payloads_match_reference(spark, tables):
    expected = {
        contact["contact_id"]: (payload, sorted(payload), payload.get("phones"))
        for contact in read_table(tables, "contacts")
        if (payload := expected_payload(contact)) is not None
    }
    assert expected == {
        row.contact_id: (json.loads(row.payload), row.field_names, row.phones)
        for row in contacts.contact_payloads(spark, tables).collect()
    }


def test_duplicate_json_keys_use_last_value(spark, source):
    extras = [
        '{"phones":"x","phones":[1,{"a":[2]}],"name":1,"name":null}',
        '{"phones":[],"phones":1}',
    ]
    tables = source(
        contacts=[
            {"contact_id": contact_id, "mailing_id": 1, "name": "A", "extra": extra}
            for contact_id, extra in enumerate(extras)
        ]
    )
    (row,) = contacts.contact_payloads(spark, tables).collect()
    assert (row.contact_id, json.loads(row.payload)) == (
        0,
        {"phones": ["1", '{"a":[2]}']},
    )


def test_json_numbers_preserve_value_and_type(spark, source):
    numbers_json = f'{{"a":1e400,"b":{"123456" * 7},"c":[1.0],"id":1}}'
    tables = source(
        contacts=[{"contact_id": 1, "mailing_id": 1, "extra": numbers_json}],
        campaign_pages=[(1, None, f'{{"data":[7,{numbers_json}]}}')],
    )
    assert (
        contacts.contact_payloads(spark, tables).first().payload
        == '{"phones":[],' + numbers_json[1:]
    )
    assert catalog.campaign_catalog(spark, tables).first().item == numbers_json


def test_parses_csv_records_and_quarantines_missing_files(spark, tables, out):
    files = read_table(tables, "mailing_files")
    assert to_multiset(contacts.read_mailing_csv(spark, tables, out)) == to_multiset(
        (file["file_id"], record_number, file["mailing_id"], *contact)
        for file in files
        for record_number, contact in enumerate(parse_contacts(file), start=1)
    )
    missing_df = (
        StoredTable(spark, f"{out}/quarantine/missing_files").read().select("file_id")
    )
    assert to_multiset(missing_df) == to_multiset(
        [file["file_id"]] for file in files if file["content"] is None
    )


def test_reads_contacts_from_csv_on_disk(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_text(
        '\ufeffNo.;Nome;Fone\n007;" A;""B""\nC";0113\n#8;;\n', encoding="utf-8"
    )
    colmap = ColumnMap(name="Nome", external_id="No.", email="Absent", phones=["Fone"])
    assert to_multiset(read_contacts(spark, str(path), colmap)) == to_multiset(
        [(' A;"B"\nC', None, None, "007", ["0113"]), (None, None, None, "#8", [])]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_contacts(spark, str(tmp_path / "missing.csv"))


def test_detects_duplicate_mailing_files(spark, source):
    contents = [
        "h\na\nb\n",
        "\ufeffh\r\nb\r\n\r\na\r\nb",
        "h\nb\na",
        "a\nh\nb",
        'h\n"a\nb"',
    ]
    contents += ["h\n", "h\n", "", "", None, None]
    mailing_ids = {0: 1, 1: None, 2: None}
    received_days = {2: 1}
    files = [
        (
            file_id,
            mailing_ids.get(file_id),
            "f.csv",
            datetime(2024, 1, received_days.get(file_id, 2)),
            None,
            content,
        )
        for file_id, content in enumerate(contents)
    ]
    result_df = contacts.repeated_mailing_files(spark, source(mailing_files=files))
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 2, 2, False), (1, None, 3, 2, True)]
    )


def test_merges_contacts_by_mailing_and_tax_id(spark, tables):
    records_by_key = defaultdict(list)
    for row in read_table(tables, "contacts"):
        key = row["mailing_id"], extract_tax_id(row["document"])
        records_by_key[key].append((row["queued_ts"], row["name"], row["phones"] or []))
    for file in read_table(tables, "mailing_files"):
        for name, document, _, _, phones in parse_contacts(file):
            key = file["mailing_id"], extract_tax_id(document)
            records_by_key[key].append((file["received_ts"], name, phones))

    expected = []
    for key, records in records_by_key.items():
        names = [(ts, name) for ts, name, _ in records if name]
        phone_records = [
            (ts, extract_digits(phone)) for ts, _, phones in records for phone in phones
        ]
        last_seen = {
            number: ts for ts, number in sorted(phone_records) if len(number) >= 10
        }
        numbers = sorted(sorted(last_seen), key=last_seen.get, reverse=True)
        if None not in key:
            name = max(names)[1] if names else None
            expected.append((*key, len(records), name, len(numbers), numbers[:20]))
    assert to_multiset(contacts.merge_list_contacts(spark, tables)) == to_multiset(
        expected
    )


def test_cleared_contacts_are_readable_as_source_table(spark, odd, odd_source, out):
    blocked_df = contacts.scrub_queued_contacts(spark, odd_source, output_dir=out)
    blocked_ids = {row.contact_id for row in blocked_df.collect()}
    cleared_df = Tables(spark, {"contacts": out / "cleared_contacts"}).contacts
    expected = [
        contact
        for contact in odd["contacts"]
        if contact["contact_id"] not in blocked_ids
    ]
    assert collect_records(cleared_df.orderBy("contact_id")) == expected


def test_campaign_catalog_matches_reference(spark, tables):
    expected = {}
    for page in read_table(tables, "campaign_pages"):
        try:
            body = json.loads(page["body"] or "")
        except ValueError:
            continue
        candidates = (
            [body.get(key) for key in ("data", "campaigns")]
            if isinstance(body, dict)
            else []
        )
        items = next(
            (value for value in candidates if value and isinstance(value, list)), []
        )
        for position, item in enumerate(items, start=1):
            if isinstance(item, dict):
                raw_id, name = item.get("id"), item.get("name")
                expected[page["page_id"], position] = (
                    page["fetched_ts"],
                    raw_id if type(raw_id) is int and raw_id < 2**63 else None,
                    name if isinstance(name, str) else None,
                    bool(item.get("active", True)),
                    item,
                )
    rows = catalog.campaign_catalog(spark, tables).collect()
    assert {row[:2]: (*row[2:6], json.loads(row.item)) for row in rows} == expected


@pytest.mark.parametrize(
    ("text", "only_active", "ids"),
    [
        ("camp", True, [1]),
        ("", True, [1, 3]),
        ("", False, [1, 2, 3]),
        ("_%", False, [2]),
    ],
)
def test_search_filters_by_text_and_active_flag(spark, source, text, only_active, ids):
    body = '{"data":[{"id":1,"name":"Camp1"},{"id":2,"name":"Camp_%","active":false},{"id":3}]}'
    pages = source(campaign_pages=[{"page_id": 1, "body": body}])
    assert (
        catalog.search_campaigns(spark, pages, text, only_active).first().campaign_ids
        == ids
    )
