"""Test reports against hand-computed results, without reference SQL. All data is synthetic."""

from datetime import date

import pytest

from duecall.plans import calls, debts, dialing, negotiators
from duecall.sources.stored import StoredTable
from tests.support import at, to_multiset

NOON = at("2024-01-28 12:00")
TAX_ID = "123.456.789-01"


def hour(number):
    return at(f"2024-01-28 {number:02d}:00")


def make_response(number, operation, status, body, sent_hour=1, **overrides):
    defaults = {"request_id": number, "path_no": 1, "attempt": 1, "mailing_id": 8}
    fields = {
        "response_id": number,
        "operation": operation,
        "status_code": status,
        "body": body,
    }
    return defaults | fields | {"sent_ts": hour(sent_hour)} | overrides


def make_set_weight_response(
    number, weight, sent_hour, status=200, body="{}", **overrides
):
    return make_response(
        number, "set_weight", status, body, sent_hour, weight=weight, **overrides
    )


def make_debt(debtor_id, due_ts, campaign=1, status=0, origin="C"):
    return debtor_id, 9, campaign, status, origin, due_ts and at(due_ts)


def add_row_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture
def cases(source):
    """Build a source where debtor 4 has an agreement, 3 is suppressed and only 1 and 3 have valid phones."""
    return source(
        persons=[(n, f"P{n}", f"0.{n}") for n in range(1, 6)],
        campaigns=[(1, "A"), (2, None)],
        ledger=add_row_ids(
            *(
                make_debt(1, "2024-01-18"),
                make_debt(1, "2024-01-27"),
                make_debt(2, "2024-01-25 23:59"),
            ),
            *(
                make_debt(3, "2024-01-08"),
                make_debt(4, "2024-01-01"),
                make_debt(5, "2024-01-28", campaign=2),
            ),
            *(
                make_debt(4, "2024-01-26", 12, origin="A"),
                make_debt(4, None, origin="A"),
            ),
            *(
                make_debt(1, "2024-01-28 12:00"),
                make_debt(1, None, status=None),
                make_debt(77, "2024-01-01"),
            ),
            make_debt(1, "2024-01-01", campaign=None),
        ),
        interactions=[
            ("03", 59, at("2024-01-21 12:00"), NOON),
            ("01", 56, at("2024-01-21"), NOON),
        ],
        phones=[(1, "11", "30000001"), (2, "11", "123"), (3, "11", "30000003")],
        assignments=[(1, 1, 6), (1, 1, 7), (2, 1, 6), (2, 1, 6), (3, 1, None)],
        negotiators=[(6, "Rui")],
    )


def test_reports_entry_exclusion_reasons(spark, cases):
    assert to_multiset(debts.exclusion_funnel(spark, cases)) == to_multiset(
        [(1, "listed", 3, 2), (1, "suppressed", 1, 1), (1, "open_agreement", 1, 1)]
        + [(1, "not_due", 2, 2), (1, "not_open", 1, 1), (1, "unknown_debtor", 1, 1)]
        + [(2, "unnamed_campaign", 1, 1), (12, "other_origin", 1, 1)]
        + [(None, "excluded_campaign", 1, 1)]
    )
    assert to_multiset(debts.overdue_agreements(spark, cases)) == to_multiset(
        [(4, 2, 1, 2, 1)]
    )
    assert to_multiset(calls.suppression_list(spark, cases)) == to_multiset(
        [("03", at("2024-01-21 12:00"), NOON)]
    )


def test_reports_case_owners_workloads_and_unrouted_cases(spark, cases):
    owners = [(1, 1, 6, "Rui", 2), (2, 1, 6, "Rui", 1)]
    owners += [(3, 1, None, None, 0), (5, 2, None, None, 0)]
    assert to_multiset(negotiators.case_owners(spark, cases)) == to_multiset(owners)
    workloads = [
        (1, 6, 2, 0, 1, 2 / 3, 6.5),
        (1, None, 1, 1, 0, 1 / 3, 20),
        (2, None, 1, 0, 0, 1, 0),
    ]
    assert to_multiset(negotiators.negotiator_workload(spark, cases)) == to_multiset(
        workloads
    )
    unrouted = [(3, 1, "no_owner", None, 1), (5, 2, "unnamed_campaign", None, 1)]
    assert to_multiset(
        negotiators.unrouted_cases(spark, cases).drop("oldest_due_ts")
    ) == to_multiset(unrouted)


def test_reports_calls_within_suppression_window(spark, source):
    times = ["01 10:00", "01 15:00", "02 09:00", "02 11:00", "08 10:00", "08 10:01"]
    rows = [
        (TAX_ID, 3 if n else 56, at(f"2024-01-{time}"), NOON)
        for n, time in enumerate(times)
    ]
    result = calls.calls_during_suppression(spark, source(interactions=2 * rows))
    violations = [(date(2024, 1, 2), 2), (date(2024, 1, 8), 1)]
    assert to_multiset(result) == to_multiset(
        ("12345678901", *day, at("2024-01-01 10:00")) for day in violations
    )


def test_phone_is_retired_after_invalid_outcomes_on_two_dates(spark, source, out):
    def make_call(number, time, outcome="invalid_number"):
        return at(f"2024-01-{time}"), 8, None, f"(11) 3000000{number}", outcome

    call_log = [
        make_call(1, "20 23:59"),
        make_call(1, "21 00:00"),
        make_call(2, "20 08:00"),
        make_call(2, "20 19:00"),
    ]
    call_log += [
        make_call(3, "20 08:00"),
        make_call(3, "20 08:00", "answered"),
        make_call(3, "21 08:00"),
    ]
    invalid_phone = (1, "11", "3000-0001", 1, None)
    other_phones = [(1, "11", "30000002", 0, 0), (1, "11", "30000003", 0, 0)]
    other_phones += [(1, "011", "30000001", 0, 0)]
    other_phones += [(2, "11", "30000001", 2, 0), (None, "11", "30000001", 1, 0)]
    source_dir = source(
        phones=[invalid_phone, invalid_phone, *other_phones],
        dialer_calls=2 * add_row_ids(*call_log),
    )
    result = dialing.retire_dead_numbers(spark, source_dir, out)
    assert to_multiset(result) == to_multiset(
        [(1, "1130000001", 2, 2, at("2024-01-21"), 3)]
    )
    assert to_multiset(StoredTable(spark, f"{out}/phones").read()) == to_multiset(
        [(*invalid_phone[:4], 1)] * 2 + other_phones
    )
