"""Unit tests for column expressions. All documents and numbers are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from duecall import Rules
from duecall.functions import csv_text, dates, json_values, phones, text
from duecall.operators.responses import created_list_id, error_message
from duecall.session import create_small_dataframe
from tests.support import at


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``body`` maps inputs to expected values."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        input_df = create_small_dataframe(
            spark, [(value,) for value in cases], f"body {data_type}"
        )
        assert dict(input_df.select("body", expression).collect()) == cases

    return assert_expression


def body() -> Column:
    return F.col("body")


def test_digits_only_and_document_key_differ_on_spaces_and_letters(check):
    check(
        text.digits_only(body()),
        {" a111.111/1-1": "11111111", "１2": "2", "": "", None: None},
    )
    check(text.document_key(body()), {" a111.111/1-1": " a11111111", None: None})


def test_tax_id_is_normalized_or_null_if_invalid(check):
    cases = {
        "doc 123.456.789-01\n": "12345678901",
        "12.345.678/0001-95": "12345678000195",
    }
    invalid_ids = ["000.000.000-00", "1" * 14, "1234567890", "123456789012", "", None]
    check(text.tax_id(body()), cases | dict.fromkeys(invalid_ids))


def test_name_normalization_and_tokenization(check):
    check(
        text.normalize_name(body()),
        {"  joão   da\tSilva ": "JOÃO DA\tSILVA", "ß": "SS", " ": ""},
    )
    decomposed = 'Joa\N{COMBINING TILDE}o "Zé"; 2'
    check(text.tokenize_name(body()), {decomposed: ["JOAO", "ZE", "2"], "-": []})


def test_clean_phone(check):
    cases = {"(11) 3000-0002": "1130000002", "+55 11 99999-9999": "5511999999999"}
    invalid_phones = [None, "N/A", "123456789", "１１３０００００００２"]
    check(phones.clean_phone(body()), cases | dict.fromkeys(invalid_phones, ""))


def test_national_number_keeps_area_code_55(check):
    cases = {"5511912345678": "11912345678", "01130000002": "1130000002"}
    check(
        phones.national_number(body()),
        cases | {"55912345678": "55912345678", "55": "55"},
    )


def test_days_overdue_counts_calendar_days(check):
    cases = {at("2024-01-27 23:59"): 1, at("2024-01-28 00:00"): 0, None: None}
    check(dates.days_overdue(body(), at("2024-01-28 00:01")), cases, "timestamp_ntz")


def test_aging_bounds_are_inclusive(check):
    buckets = {
        "1. Até 90 dias": (0, 90),
        "2. 91 a 180 dias": (91, 180),
        "3. 181 a 360 dias": (181, 360),
        "4. 361 a 720 dias": (361, 720),
        "5. Acima de 720 dias": (721, None),
    }
    cases = {days: label for label, bounds in buckets.items() for days in bounds}
    check(dates.aging_bucket(body(), Rules().aging_bounds), cases, "int")


def test_time_slots_handle_dst_and_pre_epoch_timestamps(check):
    hour = timedelta(hours=1)
    timestamps = [
        at("2018-11-04 00:30"),
        at("1969-12-31 23:59:59.999999"),
        at("2024-01-28 12:00"),
    ]
    cases = {ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps}
    check(
        dates.slot_start(dates.slot_number(body(), hour), hour), cases, "timestamp_ntz"
    )


def test_parse_json_requires_exactly_one_value(check):
    # The malformed JSON documents are synthetic.
    malformed = [
        '{"a":1} x',
        '{"a":1}]',
        "1,2",
        '{"a":1,}',
        "{'a':1}",
        "NaN",
        '"a',
        " ",
        "",
        None,
    ]
    malformed.append('{"a":1},"duecall: end of document"]')
    cases = {
        ' {"a":1,"a":{"b":1,"b":2}}\n': '{"a":{"b":2}}',
        "null": "null",
        "[]": "[]",
    }
    check(F.to_json(json_values.parse_json(body())), cases | dict.fromkeys(malformed))


def test_json_scalars_are_strictly_typed(check):
    value = json_values.parse_json(body())
    type_mismatches = dict.fromkeys(["1.0", "1e2", "true", "null", "[1]"])
    check(
        json_values.json_integer(value, "$"),
        type_mismatches | {"-7": -7, '"7"': None, str(2**63): None},
    )
    check(
        json_values.json_string(value, "$"),
        type_mismatches | {"7": None, '"\\u00e9"': "é"},
    )
    check(
        json_values.json_identifier(value, "$"),
        type_mismatches | {'"x"': "x", str(2**70): str(2**70)},
    )


def test_detects_falsy_json_values(check):
    falsy = ["null", "false", "0", "-0.00", "0e3", '""', "[ ]", "{}"]
    truthy = ["true", '"false"', '"0"', "0.1", "[0]", '{"a":null}', "broken"]
    cases = dict.fromkeys(falsy, True) | dict.fromkeys(truthy, False)
    check(json_values.is_falsy(json_values.parse_json(body()), "$"), cases)


def test_created_list_id_returns_first_valid_id(check):
    cases = {
        '{"data":{"id":"007"},"id":1}': 7,
        '{"data":{"mailing_id":99,"id":1}}': 99,
        '{"mailing_id":1.5,"id":2}': 2,
        '{"mailing_id":"99999999999999999999","id":-3}': -3,
        '{"id":1,"id":4}': 4,
    }
    invalid_bodies = [
        '{"id":"-3"}',
        '{"id":true}',
        '{"id":"7\\n"}',
        '{"id":""}',
        "[7]",
        None,
    ]
    check(created_list_id(), cases | dict.fromkeys(invalid_bodies))


def test_error_message_falls_back_to_body(check):
    cases = {
        '{"message":"","error":"e"}': "e",
        '{"message":5}': '{"message":5}',
        " x ": " x ",
    }
    check(error_message(), cases | {None: None})


def test_csv_cells_are_quoted_only_where_needed(check):
    cases = {
        "a;b": '"a;b"',
        'a"b': '"a""b"',
        "a\rb": '"a\rb"',
        "# a\\ ": "# a\\ ",
        None: "",
    }
    check(csv_text.format_cell(body()), cases)


def test_csv_splitting(check):
    content = '\ufeffa;"b\r\nc"\r\n\r\n#d\re\n5" disk;x\n '
    check(
        csv_text.split_records(body()),
        {content: ['a;"b\r\nc"', "#d\re", '5" disk;x', " "]},
    )
    cases = {
        '"a;""b""";;""': ['a;"b"', "", ""],
        "a\\;": ["a\\", ""],
        '5";"x': ['5"', '"x'],
    }
    check(csv_text.split_cells(body()), cases)


def test_large_csv_cell_is_parsed_without_truncation(check):
    record = '"' + 'x""\n' * 100_000 + '"'
    cell = csv_text.split_cells(csv_text.split_records(body())[0])[0]
    check(F.length(cell), {record: 300_000})


@pytest.mark.parametrize(
    "change",
    [{"as_of": at("2024-01-28T12:00Z")}, {"pause_days": 0}, {"aging_bounds": (9, 3)}],
)
def test_rejects_invalid_rules(change):
    with pytest.raises(ValueError):
        Rules(**change)
