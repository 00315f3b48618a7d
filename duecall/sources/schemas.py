"""Source table schemas. Timestamps are in local time, without a time zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ENTRY_FIELDS = {
    "debtor_id": "bigint",
    "creditor_id": "bigint",
    "campaign_id": "bigint",
    "status": "int",
    "origin": "string",
    "due_ts": "timestamp_ntz",
}

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per instalment of a debt or payment agreement.
    "ledger": {"entry_id": "bigint", **_ENTRY_FIELDS},
    # Ledger change feed (CDC). Each row is a delete or the full entry after an insert or update.
    "ledger_changes": {
        "change_id": "bigint",
        "op": "string",
        "changed_ts": "timestamp_ntz",
        "entry_id": "bigint",
        **_ENTRY_FIELDS,
    },
    # One row per debtor or creditor registration.
    "persons": {"person_id": "bigint", "name": "string", "document": "string"},
    # One row per phone number of a person, as entered (not normalized).
    "phones": {
        "person_id": "bigint",
        "area_code": "string",
        "number": "string",
        "is_primary": "int",
        "is_inactive": "int",
    },
    # The negotiator who owns a person's case in a campaign.
    "assignments": {
        "person_id": "bigint",
        "campaign_id": "bigint",
        "owner_id": "bigint",
    },
    "campaigns": {"campaign_id": "bigint", "name": "string"},
    "negotiators": {"user_id": "bigint", "name": "string"},
    # One row per logged call; document is the only join key to persons.
    "interactions": {
        "document": "string",
        "result_id": "bigint",
        "event_ts": "timestamp_ntz",
        "logged_ts": "timestamp_ntz",
    },
    # A contact queued for upload to a dialer list; extra is a JSON object of additional fields.
    "contacts": {
        "contact_id": "bigint",
        "mailing_id": "bigint",
        "name": "string",
        "document": "string",
        "phones": "array<string>",
        "email": "string",
        "external_id": "string",
        "extra": "string",
        "queued_ts": "timestamp_ntz",
    },
    # A CSV call list submitted for upload; colmap maps each contact field to its CSV header.
    "mailing_files": {
        "file_id": "bigint",
        "mailing_id": "bigint",
        "file_name": "string",
        "received_ts": "timestamp_ntz",
        "colmap": "struct<name:string,document:string,email:string,"
        "external_id:string,phones:array<string>>",
        "content": "string",
    },
    # One row per stored response from the dialer's list-campaigns endpoint.
    "campaign_pages": {
        "page_id": "bigint",
        "fetched_ts": "timestamp_ntz",
        "body": "string",
    },
    # One row per dialer request attempt, with its response.
    "responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "operation": "string",
        "path_no": "int",
        "attempt": "int",
        "sent_ts": "timestamp_ntz",
        "dialer_campaign_id": "bigint",
        "mailing_id": "bigint",
        "weight": "int",
        "status_code": "int",
        "body": "string",
    },
    # The dialer's call log; rows with the same call_id are duplicates.
    "dialer_calls": {
        "call_id": "bigint",
        "dialed_ts": "timestamp_ntz",
        "mailing_id": "bigint",
        "external_id": "string",
        "phone": "string",
        "outcome": "string",
    },
    # One row per booking of dialer lines for a dialer campaign and shift.
    "dialer_capacity": {
        "booking_id": "bigint",
        "dialer_campaign_id": "bigint",
        "shift_ts": "timestamp_ntz",
        "calls": "int",
    },
    # The target dialing weight for each dialer list.
    "weights": {"mailing_id": "bigint", "weight": "int"},
}


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a source table as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their declared types."""
    columns = SCHEMAS[table].items()
    return df.select(*(F.col(name).cast(dtype).alias(name) for name, dtype in columns))
