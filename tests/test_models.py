"""Evaluate models on held-out data. All names, tax IDs and phone numbers are synthetic."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from duecall.models import propensity, timing
from duecall.models.linkage import link_contacts_to_debtors
from duecall.models.numbers import best_phone_order
from duecall.models.segments import FEATURE_COLUMNS, Segmentation, debtor_segments
from duecall.plans.debts_sql import COLLECTABLE_ENTRIES_SQL
from duecall.plans.phones import repair_phone_numbers
from duecall.plans.phones_sql import RANKED_PHONES_SQL
from duecall.sources.stored import StoredTable
from tests.support import at, to_multiset, read_table, run_sql, extract_tax_id

REACHED_RESULT_IDS = (56, 57, 58, 59)


def read_distinct_calls(source_dir: str) -> list[tuple]:
    """Return (tax ID, timestamp, reached) for each distinct call that has a timestamp."""
    rows = {tuple(row.values())[:3] for row in read_table(source_dir, "interactions")}
    return [
        (extract_tax_id(doc), ts, result_id in REACHED_RESULT_IDS)
        for doc, result_id, ts in rows
        if ts
    ]


def collect_scores_by_id(df) -> dict:
    return {row[0]: row[2] for row in df.collect()}


@pytest.mark.parametrize(
    ("job", "least_auc", "most_bias"),
    [
        (propensity.reach_propensity, 0.6, 0.08),
        (propensity.agreement_propensity, 0.65, 0.03),
        (propensity.upload_rejection_risk, 0.72, 0.05),
    ],
)
def test_held_out_auc_and_calibration(
    spark, medium_source, out, job, least_auc, most_bias
):
    rows = job(spark, medium_source, output_dir=out).collect()
    assert all(0 <= row[2] <= 1 for row in rows)
    positives, negatives = (
        np.array([row[2] for row in rows if row[1] is label]) for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= least_auc
    metrics = StoredTable(spark, f"{out}/{job.__name__}/quality").read().first()
    assert metrics.roc_auc == pytest.approx(auc)
    assert metrics.positive_share == pytest.approx(
        len(positives) / (len(positives) + len(negatives))
    )
    assert metrics.mean_score == pytest.approx(metrics.positive_share, abs=most_bias)


def test_reach_scores_have_no_test_period_leakage(spark, odd, odd_source, source):
    start, end = at("2024-01-14"), at("2024-01-28")
    result = propensity.reach_propensity(spark, odd_source)
    labels = defaultdict(bool)
    for tax_id, ts, reached in read_distinct_calls(odd_source):
        if tax_id and start <= ts < end:
            labels[tax_id] |= reached
    assert dict(result.select("tax_id", "was_reached").collect()) == labels

    altered_calls = [
        row | {"result_id": 56} if row["event_ts"] and row["event_ts"] >= start else row
        for row in odd["interactions"]
    ]
    altered_result = propensity.reach_propensity(
        spark, source(**odd | {"interactions": altered_calls})
    )
    assert collect_scores_by_id(altered_result) == pytest.approx(
        collect_scores_by_id(result)
    )


def test_agreement_score_does_not_leak_own_label(spark, odd, odd_source, source):
    agreement = {"entry_id": 9000, "debtor_id": 1, "origin": "A", "creditor_id": 77}
    before, after = (
        propensity.agreement_propensity(spark, source_dir, folds=2)
        .where("debtor_id = 1")
        .first()
        for source_dir in (
            odd_source,
            source(**odd | {"ledger": [*odd["ledger"], agreement]}),
        )
    )
    assert (before.has_agreement, after.has_agreement) == (False, True)
    assert after.score == pytest.approx(before.score)


def test_rejection_risk_ignores_later_responses(spark, source):
    def make_response(response_id, sent_ts):
        body = '{"failed":[{"external_id":"old"},{"external_id":"new"}]}'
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

    contacts = [
        {
            "contact_id": n,
            "mailing_id": 1,
            "external_id": external_id,
            "queued_ts": at(queued_ts),
        }
        for n, (external_id, queued_ts) in enumerate(
            [("old", "2024-01-20"), ("new", "2024-01-24"), (None, "2024-01-25")]
        )
    ]
    source_dir = source(contacts=contacts, responses=[make_response(1, "2024-01-24")])
    result = propensity.upload_rejection_risk(spark, source_dir)
    assert to_multiset(result) == to_multiset([(1, True, 0.5), (2, None, 0.5)])


def test_best_call_period_has_higher_reach_rate(spark, medium_source):
    result = timing.best_call_period(spark, medium_source).collect()
    calls = [call for call in read_distinct_calls(medium_source) if call[0]]
    call_counts = Counter(tax_id for tax_id, ts, _ in calls if ts < at("2024-01-14"))
    assert {row.tax_id: row.call_count for row in result} == call_counts

    best_periods = {row.tax_id: row.best_period for row in result}
    outcomes = defaultdict(list)
    for tax_id, ts, reached in calls:
        if tax_id in best_periods and ts >= at("2024-01-14"):
            period = (
                "morning"
                if ts.hour < 12
                else "afternoon" if ts.hour < 16 else "evening"
            )
            outcomes[period == best_periods[tax_id]].append(reached)
    assert np.mean(outcomes[True]) >= 1.35 * np.mean(outcomes[False])


def test_forecast_error(spark, medium_source):
    rows = timing.interaction_forecast(spark, medium_source).collect()
    hours = [at("2024-01-21") + timedelta(hours=offset) for offset in range(168)]
    actual = Counter(
        at(f"{ts:%Y-%m-%d %H}:00") for _, ts, _ in read_distinct_calls(medium_source)
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (hour, actual[hour]) for hour in hours
    )
    absolute_error = sum(abs(row.forecast - row.actual_calls) for row in rows)
    assert absolute_error <= 0.45 * sum(row.actual_calls for row in rows)


def test_forecast_follows_weekly_seasonality_without_leakage(spark, source):
    mondays = [at("2024-01-15 09:30") - timedelta(weeks=offset) for offset in range(5)]
    timestamps = mondays * 10 + [at("2024-01-23 15:00")] * 500
    source_dir = source(
        interactions=[(str(n), 1, ts, ts) for n, ts in enumerate(timestamps)]
    )
    nonzero_df = timing.interaction_forecast(spark, source_dir).where("forecast > 0")
    assert to_multiset(nonzero_df) == to_multiset([(at("2024-01-22 09:00"), 0, 10.0)])


def test_segments_are_compact(spark, medium_source, out):
    result = debtor_segments(spark, medium_source, output_dir=out)
    rows = np.array(result.select(*FEATURE_COLUMNS, "segment").collect())
    features, labels = np.log1p(rows[:, :4]), rows[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(features)), labels].sum() <= 0.46 * (features**2).sum()
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.9
    loaded_model = Segmentation.load(StoredTable(spark, f"{out}/debtor_segments/model"))
    assert result.where(loaded_model.segment() != result.segment).isEmpty()


def test_segment_features_match_reference(spark, odd_source):
    entries = defaultdict(list)
    phones = defaultdict(set)
    for _, debtor, creditor, _, _, age in run_sql(odd_source, COLLECTABLE_ENTRIES_SQL)[
        1
    ]:
        entries[debtor].append((creditor, age))
    for person_id, *_, phone in run_sql(odd_source, RANKED_PHONES_SQL)[1]:
        phones[person_id].add(phone)
    assert to_multiset(
        debtor_segments(spark, odd_source).drop("segment")
    ) == to_multiset(
        (debtor, max(age for _, age in debts), len(debts))
        + (len(dict(debts).keys() - {None}), len(phones[debtor] - {""}))
        for debtor, debts in entries.items()
    )


def test_linkage_recovers_masked_tax_ids(spark, medium_source, source):
    tables = {
        name: read_table(medium_source, name)
        for name in ("contacts", "persons", "phones")
    }
    rng, ground_truth = Random(6), {}
    for contact in tables["contacts"]:
        # Inject synthetic typos.
        if contact["name"] and rng.random() < 0.5:
            position = rng.randrange(len(contact["name"]))
            contact["name"] = (
                contact["name"][:position] + "x" + contact["name"][position + 1 :]
            )
        if rng.random() < 0.3 and (tax_id := extract_tax_id(contact["document"])):
            ground_truth[contact["contact_id"]], contact["document"] = tax_id, None

    links = link_contacts_to_debtors(spark, source(**tables)).collect()
    assert len(links) == sum(
        extract_tax_id(row["document"]) is None for row in tables["contacts"]
    )
    held_out_links = [link for link in links if link.contact_id in ground_truth]
    is_correct = np.array(
        [link.tax_id == ground_truth[link.contact_id] for link in held_out_links]
    )
    confidence = np.array([link.confidence for link in held_out_links])
    assert is_correct.mean() >= 0.85
    assert is_correct[confidence >= 0.9].mean() >= 0.98
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.04)


def test_common_name_and_shared_phone_link_only_in_combination(spark, source):
    persons = [
        (n, "Ana Lima" if n <= 50 else "Rui Melo", f"{n:03d}45678901")
        for n in range(100)
    ]
    contacts = [
        ("ANA LIMA", None),
        (None, ["1130000002"]),
        ("Ana Lina", ["+55 11 3000-0002"]),
    ]
    source_dir = source(
        persons=persons,
        phones=[(n, "11", "30000002", 1, 0) for n in range(50, 100)],
        contacts=[
            {"contact_id": contact_id, "name": name, "phones": phones}
            for contact_id, (name, phones) in enumerate(contacts)
        ],
    )
    links_df = link_contacts_to_debtors(spark, source_dir).select(
        "contact_id", "person_id"
    )
    assert dict(links_df.collect()) == {0: None, 1: None, 2: 50}


def test_links_person_registered_with_and_without_tax_id(spark, source):
    source_dir = source(
        persons=[
            (1, "Ana Lima", None),
            (2, "Ana Lima", "12345678901"),
            (3, "Rui Melo", None),
        ],
        phones=[(n, "11", "30000002", 1, 0) for n in (1, 2)],
        contacts=[{"contact_id": 1, "name": "Ana Lima", "phones": ["1130000002"]}],
    )
    link = link_contacts_to_debtors(spark, source_dir).first()
    assert link[1:4] == (2, "12345678901", pytest.approx(0.5, abs=0.01))


def test_phones_are_ranked_using_training_period_calls_only(
    spark, medium_source, source, out
):
    rows = best_phone_order(spark, medium_source, output_dir=out).collect()
    expected_phones = {
        (row[0], row[4])
        for row in run_sql(medium_source, RANKED_PHONES_SQL)[1]
        if row[4]
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected_phones)
    rank_by_person = Counter()
    for row in sorted(rows, key=lambda row: (-row.score, row.phone)):
        rank_by_person[row.person_id] += 1
        assert row.dial_no == rank_by_person[row.person_id]

    scores = {row.phone: row.score for row in rows}
    calls = read_table(medium_source, "dialer_calls")
    held_out_calls = {
        c["call_id"]: c for c in calls if c["dialed_ts"] >= at("2024-01-24")
    }
    scored_calls = [call for call in held_out_calls.values() if call["phone"] in scores]
    answered = np.array([call["outcome"] == "answered" for call in scored_calls])
    predictions = np.array([scores[call["phone"]] for call in scored_calls])
    auc = (
        np.sign(predictions[answered][:, None] - predictions[~answered]).mean() + 1
    ) / 2
    assert StoredTable(
        spark, f"{out}/best_phone_order/quality"
    ).read().first().roc_auc == (pytest.approx(auc))
    assert auc >= 0.6 and predictions.mean() == pytest.approx(answered.mean(), abs=0.04)

    training_calls = [call for call in calls if call["call_id"] not in held_out_calls]
    training_source = source(
        phones=read_table(medium_source, "phones"), dialer_calls=training_calls
    )
    assert dict(
        best_phone_order(spark, training_source).select("phone", "score").collect()
    ) == (pytest.approx(scores, abs=1e-6))


# Synthetic data-entry variants of phone number {n} with area code {a}.
PHONE_TYPO_CASES = {
    ("{a}", "{n}"): ("intact", []),
    (None, "({a}) {n}"): ("intact", []),
    ("", "+55 {a} {n}"): ("corrected", ["country_prefix"]),
    ("(0{a})", "{n}"): ("corrected", ["trunk_prefix"]),
    (None, "0 15 {a} {n}"): ("corrected", ["trunk_prefix"]),
    ("{a}", "{a}{n}"): ("corrected", ["repeated_area_code"]),
    ("{a}", "{n} ramal 123"): ("corrected", ["extension"]),
    ("{a}", "ligar {n} após 18h"): ("corrected", []),
    (None, "{n}"): ("recovered", ["inferred_area_code"]),
    ("{a}", "{wide}"): ("recovered", ["full_width_digits"]),
}


def test_repairs_mistyped_phone_numbers(spark, source):
    rng, phones, expected = Random(7), [], []
    for person_id in range(200):
        area_code = rng.choice(["11", "55", "99", "20", "91"])
        number = rng.choice(["2", "5", "9", "90", "95"]) + f"{rng.randrange(10**7):07d}"
        full_width = number.translate(
            {48 + digit: 0xFF10 + digit for digit in range(10)}
        )
        for templates, outcome in PHONE_TYPO_CASES.items():
            raw_fields = [
                text and text.format(a=area_code, n=number, wide=full_width)
                for text in templates
            ]
            phones.append((person_id, *raw_fields))
            expected.append((person_id, *raw_fields, area_code + number, *outcome))
    result = repair_phone_numbers(spark, source(phones=phones))
    assert to_multiset(result.drop("part_no", "clean_phone")) == to_multiset(expected)


def test_repair_splits_fields_and_returns_null_when_unrecoverable(spark, source):
    phones = [(1, None, "(21) 3000-0001 / 3000-0002"), (1, "31", "3000-0003 3000-0004")]
    phones += [(1, None, "3000-0005"), (None, None, "3000-0006"), (2, "11", "123456")]
    phones += [
        (2, "11", "999999999"),
        (2, "11", "não tem"),
        (2, "11", "3000-0007", 0, 1),
    ]
    result = repair_phone_numbers(spark, source(phones=phones))
    split_phones = [
        (1, "2130000001"),
        (2, "2130000002"),
        (1, "3130000003"),
        (2, "3130000004"),
    ]
    assert to_multiset(result.select("part_no", "repaired_phone")) == to_multiset(
        split_phones + [(1, None)] * 5
    )
