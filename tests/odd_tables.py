"""Generate small source tables from edge-case values.

All data is synthetic, including the tax ids and the malformed JSON and CSV.
Values are sampled from short lists so that duplicates, ties and boundary cases occur naturally.
In skewed columns, the first value of the list is a hot key that fills a third of the rows.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

from duecall.sources.list_files import HEADERS
from duecall.sources.schemas import SCHEMAS

NOON = datetime(2024, 1, 28, 12)
ONE_MICROSECOND = timedelta(microseconds=1)

TAX_IDS = [f"123.456.7{number:02d}-09" for number in range(40)] + ["12.345.678/0001-95"]
DOCUMENTS = [
    *TAX_IDS,
    "12345670109",
    " 123.456.702-09",
    "doc 123.456.703-09",
    "123.456.704-09 ",
]
DOCUMENTS += [None, "", "ISENTO", "000.000.000-00", "123.456"]
NAMES = [
    "Ana Lima",
    "ANA  LIMA ",
    "Ana Lina",
    "Bia; Souza",
    'Caio "K"',
    "Dé\nDois\r\nTrês",
    "#Eva",
]
NAMES += ["Fá\\bio 😀", " Gil", "", None]
PHONE_NUMBERS = [f"9{number:02d}123456" for number in range(60)]
PHONE_NUMBERS += [
    "3000-0002",
    " 912345678",
    "12345",
    "N/A",
    "",
    "   ",
    "\t",
    None,
    "９１２３４５６７８",
]
PHONE_LISTS = [["11912345678"], ["(21) 3000-0002", None, "", "123"], [], None]
PHONE_LISTS += [
    [f"119000000{number:02d}" for number in range(size)] for size in (20, 21, 30)
]
EXTRAS = [
    None,
    "{}",
    '{"name":"B","Email":"b@example.test","email":null,"n":3}',
    "[1]",
    "null",
    "",
]
EXTRAS += [
    '{"phones":[11,null,"x",1.5,11912345678.0,true]}',
    '{"phones":null}',
    '{"phones":"1"}',
]
EXTRAS += ['{"Phones":1,"deep":{"x":null},"tags":[],"s":""}', '{"a.b":"é\\n"}']
EXTRAS += ['{"a":', '{"a":1} trailing']
LIST_RESPONSE_ITEMS = [
    f'{{"id":{number},"name":{name}{active}}}'
    for number in (1, 2, 3, '"4"', 1.5, "true", 2**63)
    for name in (
        '"Cobrança A"',
        '" cobrança a "',
        '"Faixa 1/2"',
        '"Cobranca"',
        '""',
        7,
        "null",
    )
    for active in (
        "",
        ',"active":false',
        ',"active":0',
        ',"active":"false"',
        ',"active":[]',
    )
] + ["5", "null", "[]"]
RESPONSE_BODIES = [
    '{"success":true}',
    '{"success":0,"message":"","error":"e"}',
    '{"message":5}',
    "[]",
    None,
]
RESPONSE_BODIES += [
    '{"data":{"id":"007"},"id":1}',
    '{"mailing_id":1.5,"id":-3}',
    '{"id":"-3"}',
    "",
    "oops",
]
RESPONSE_BODIES += [
    '{"data":[],"mailing_id":8}',
    '{"id":true}',
    '{"message":"a\\"b"}',
    '{"success":[',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def random_timestamp(step: timedelta, min_steps: int, max_steps: int) -> datetime:
        return (
            NOON
            + step * rng.randint(min_steps, max_steps)
            + ONE_MICROSECOND * choice([0, 0, 0, 1, -1])
        )

    def make_ledger_entry() -> tuple:
        days = choice([0, 1, 3, 90, 91, 180, 181, 360, 361, 720, 721, -5, 45_000])
        due_at = choice(
            [
                *[random_timestamp(timedelta(days=days), -1, -1)] * 12,
                datetime(2018, 11, 4),
                None,
            ]
        )
        debtor_id = skewed_choice(person_ids)
        origin = choice(
            [
                *"CI" * 9,
                "c",
                "",
                None,
                "A" if debtor_id in agreement_person_ids else "I",
            ]
        )
        status = choice([0, 0, 0, 0, 0, 0, 1, None])
        return (
            debtor_id,
            skewed_choice([2, 3, 4, 5, 999, None]),
            skewed_choice(campaign_ids),
            status,
            origin,
            due_at,
        )

    def make_interaction() -> tuple:
        event_time = choice(
            [
                random_timestamp(timedelta(minutes=30), -8, 3),
                *[random_timestamp(timedelta(1), -45, -5)] * 6,
            ]
        )
        logged_at = event_time + choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=25), 7 * day]
        )
        result = choice([56, 59, 55, 60, 3, 3, None])
        return (
            skewed_choice(DOCUMENTS[5:] + DOCUMENTS[1:5]),
            result,
            choice([event_time] * 20 + [None]),
            logged_at,
        )

    def make_contact() -> tuple:
        person = (
            choice(NAMES),
            skewed_choice(DOCUMENTS),
            choice(PHONE_LISTS),
            choice([None, "a@example.test"]),
        )
        return (
            skewed_choice(list_ids),
            *person,
            skewed_choice(external_ids),
            skewed_choice(EXTRAS),
            recent_timestamp(),
        )

    def make_campaign_page() -> str | None:
        items = ",".join(
            choice(LIST_RESPONSE_ITEMS[:105] + LIST_RESPONSE_ITEMS)
            for _ in range(rng.randint(0, 8))
        )
        envelopes = [
            '{"data":[%s]}',
            '{"campaigns":[%s]}',
            '{"data":[],"campaigns":[%s]}',
        ]
        envelopes += [
            '{"data":{},"campaigns":[%s]}',
            "[%s]",
            '{"data":[%s',
            '{"Data":[%s]}',
        ]
        return choice([skewed_choice(envelopes) % items] * 9 + [None])

    def make_response() -> tuple:
        ids = [
            '{"external_id":"a"}',
            '{"external_id":7}',
            '{"external_id":null}',
            '"b"',
        ]
        ids += [f'{{"external_id":"{name}"}}' for name in "bcdz"]
        accepted, rejected = (
            ",".join(rng.choices(ids, k=choice([0, 1, 2]))) for _ in range(2)
        )
        operation = choice(
            ["upload_json", "upload_array", "upload_csv", "create_list", "set_weight"]
        )
        upload_body = f'{{"success":[{accepted}],"failed":[{rejected}]}}'
        sent_at = recent_timestamp()
        statuses = [200, 200, 200, 201, 204, 400, 403, 404, 409, 429, 500, 503, None]
        return (
            *(
                skewed_choice(range(60)),
                operation,
                choice([1, 2]),
                choice([1, 2, 3]),
                sent_at,
            ),
            *(
                choice([1, 2, None]),
                skewed_choice(list_ids),
                choice([0, 50, 100, None]),
            ),
            skewed_choice(
                [503, None, 429, 200] if sent_at.hour in (23, 0) else statuses
            ),
            (
                skewed_choice([upload_body] * 20 + RESPONSE_BODIES)
                if operation.startswith("upload")
                else choice(RESPONSE_BODIES)
            ),
        )

    def recent_timestamp() -> datetime:
        return random_timestamp(timedelta(minutes=10), -90, -55)

    def make_dialer_call() -> tuple:
        dialed_at = choice(
            [recent_timestamp(), random_timestamp(timedelta(hours=6), -12, 1)]
        )
        phone = choice(["11", "21", "(11) ", "5511"]) + (
            skewed_choice(PHONE_NUMBERS[:20] + PHONE_NUMBERS[60:]) or ""
        )
        outcome = choice(
            ["invalid_number"] * 9 + ["no_answer"] * 4 + ["answered", "ANSWERED", None]
        )
        contact_key = skewed_choice([*list_ids, 7, 8]), choice(external_ids)
        return dialed_at, *contact_key, choice([phone] * 9 + [None]), outcome

    def make_capacity_row() -> tuple:
        shift = choice([random_timestamp(timedelta(hours=6), -8, 8)] * 9 + [None])
        return choice([1, 2, 3, None]), shift, choice([5, 40, 0, -3, None])

    def make_mailing_file() -> tuple:
        colmap = {
            "name": "Nome",
            "document": "Doc",
            "email": "Absent",
            "external_id": None,
        }
        colmap = choice(
            [None, colmap | {"phones": choice([["F2", "F1", "Absent", None], None])}]
        )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, delimiter=";", lineterminator=choice(["\n", "\r\n"])
        )
        writer.writerow(
            ["Id", "Doc", "Nome", "Nome", "F1", "F2"] if colmap else HEADERS
        )
        for _ in range(rng.randint(0, 8)):
            cells = [
                "#007",
                skewed_choice(DOCUMENTS),
                choice(NAMES),
                "x",
                *(choice(PHONE_LISTS) or []),
            ]
            writer.writerow(cells[: choice([0, 2, 99, 99, 99])])
        content = choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        return (
            skewed_choice(list_ids),
            "lote.csv",
            recent_timestamp(),
            colmap,
            choice([content] * 8 + ["", None]),
        )

    def make_rows_with_ids(count: int, row_factory) -> list[tuple]:
        return [(row_id, *row_factory()) for row_id in range(1, count + 1)]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def make_ledger_change() -> tuple:
        op = choice(["insert", "update", "update", "delete"])
        after = choice(
            [make_ledger_entry(), (choice(person_ids), 2, 1, 0, "A", NOON)]
            + [make_ledger_entry()] * 6
        )
        return (
            op,
            recent_timestamp(),
            skewed_choice(range(1, 1300, 3)),
            *([None] * 6 if op == "delete" else after),
        )

    day = timedelta(days=1)
    person_ids = [*range(1, 81), 999, None]
    agreement_person_ids = person_ids[1::4]
    campaign_ids = [1, 2, 3, 4, 5, 6, 7, 8, 12, 99, None]
    list_ids = [500, 501, 503, 505, 507, None]
    external_ids = ["a", "b", "c", "d", "e", "f", "7", None]
    campaign_names = ["Cobrança A", "Cobrança A", "Faixa 1/2", "Faixa 1:2", None, ""]
    campaign_names += ['50% "x"; [y]+{z}*', "Longa " + "ção" * 90]
    people = [(choice(NAMES), document) for document in DOCUMENTS] + [(None, None)] * 3
    people += [(NAMES[0], TAX_IDS[0])] * 26
    people = [people[-1], *rng.sample(people, len(people))]
    unnormalized_interactions = [
        (f"doc {tax_id} ", 57, NOON - day, NOON) for tax_id in TAX_IDS[::4]
    ]
    flags = [0, 0, 0, 1, None, 2]
    tables = {
        "persons": [
            (person_id, *person) for person_id, person in enumerate(people, start=1)
        ],
        "ledger": make_rows_with_ids(1200, make_ledger_entry),
        "ledger_changes": add_duplicates(make_rows_with_ids(200, make_ledger_change)),
        "phones": add_duplicates(
            [
                (
                    skewed_choice(person_ids),
                    choice(["11", "21", "011", "(31)", "", None]),
                    choice(PHONE_NUMBERS),
                )
                + (choice(flags), choice(flags))
                for _ in range(800)
            ]
        ),
        "assignments": add_duplicates(
            [
                (
                    skewed_choice(person_ids),
                    skewed_choice(campaign_ids),
                    choice([*range(1, 9), 77, None]),
                )
                for _ in range(500)
            ]
        ),
        "campaigns": [*enumerate(campaign_names, start=1), (12, "Excluded")],
        "negotiators": list(
            enumerate(["Rui", "Rui", "Sol/Lua", "", None, " Téo", "Ivo"], start=1)
        ),
        "interactions": add_duplicates(
            [make_interaction() for _ in range(400)] + unnormalized_interactions
        ),
        "contacts": make_rows_with_ids(400, make_contact),
        "mailing_files": make_rows_with_ids(40, make_mailing_file),
        "campaign_pages": make_rows_with_ids(
            80, lambda: (recent_timestamp(), make_campaign_page())
        ),
        "responses": add_duplicates(make_rows_with_ids(500, make_response)),
        "dialer_calls": add_duplicates(make_rows_with_ids(600, make_dialer_call)),
        "dialer_capacity": make_rows_with_ids(40, make_capacity_row),
    }
    return {
        name: [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        for name, rows in tables.items()
    }
