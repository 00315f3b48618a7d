"""Parse and classify dialer responses. Failures are reported as column values, never raised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.arrays import evaluate_once, empty_if_null
from duecall.functions.json_values import (
    exceeds_parser_limits,
    is_falsy,
    json_array,
    json_identifier,
    json_integer,
    json_string,
    parse_json,
)
from duecall.functions.text import non_empty

# The dialer's HTTP statuses and their meaning; any status not listed here is unexpected.
SUCCESS_STATUSES = (200, 201)
REJECTION_STATUSES = {
    "invalid_input": (400, 422),
    "unauthorized": (401, 403),
    "not_found": (404,),
    "duplicate": (409,),
    "rate_limited": (429,),
}
FIRST_SERVER_ERROR = 500

# JSON paths that may hold a new list's id in the response body, in order of precedence.
LIST_ID_PATHS = ("$.data.mailing_id", "$.data.id", "$.mailing_id", "$.id")

# The columns that identify a contact in dialer responses.
CONTACT_KEY = ("mailing_id", "external_id")


def is_success() -> Column:
    """Return whether the status code indicates success."""
    return F.col("status_code").isin(*SUCCESS_STATUSES)


def is_unavailable() -> Column:
    """Return whether the request failed with a network or server error. Never null."""
    return F.col("status_code").isNull() | (F.col("status_code") >= FIRST_SERVER_ERROR)


def classify_outcome() -> Column:
    """Classify a response by its ``operation``, ``status_code`` and ``body``."""

    def classify_body(body: Column) -> Column:
        is_rejected = (F.col("operation") == "set_weight") & is_falsy(body, "$.success")
        parse_error = F.when(exceeds_parser_limits("body"), "oversized_body").otherwise(
            "invalid_body"
        )
        return (
            F.when(body.isNull(), parse_error)
            .when(is_rejected, "rejected")
            .otherwise("ok")
        )

    outcome = F.when(is_unavailable(), "unavailable")
    for name, statuses in REJECTION_STATUSES.items():
        outcome = outcome.when(F.col("status_code").isin(*statuses), name)
    return outcome.when(
        is_success(), evaluate_once(parse_json("body"), classify_body)
    ).otherwise("unexpected")


def error_message() -> Column:
    """Return the body's ``message``, falling back to its ``error`` and then to the raw body."""

    def extract_message(body: Column) -> Column:
        messages = (json_string(body, path) for path in ("$.message", "$.error"))
        return F.coalesce(*map(non_empty, messages))

    return F.coalesce(evaluate_once(parse_json("body"), extract_message), "body")


def created_list_id() -> Column:
    """Return the first integer or digit string at :data:`LIST_ID_PATHS` in the body, else null."""

    def extract_id(body: Column, path: str) -> Column:
        digits = F.regexp_extract(json_string(body, path), r"\A[0-9]+\z", 0)
        return F.coalesce(json_integer(body, path), digits.try_cast("long"))

    return evaluate_once(
        parse_json("body"),
        lambda body: F.coalesce(*(extract_id(body, path) for path in LIST_ID_PATHS)),
    )


def created_lists(responses_df: DataFrame) -> DataFrame:
    """Return the successful ``create_list`` responses that contain the new ``mailing_id``."""
    mailing_id = created_list_id().alias("mailing_id")
    successful_df = responses_df.where(
        (F.col("operation") == "create_list") & is_success()
    )
    return successful_df.select(
        "response_id", mailing_id, "dialer_campaign_id", "sent_ts"
    ).dropna(subset="mailing_id")


def latest_registrations(created_lists_df: DataFrame) -> DataFrame:
    """Return the dialer campaign from the latest response per list in :func:`created_lists`."""
    latest = F.max(F.struct("sent_ts", "response_id", "dialer_campaign_id"))
    return created_lists_df.groupBy("mailing_id").agg(
        latest["dialer_campaign_id"].alias("dialer_campaign_id"),
        F.max("sent_ts").alias("registered_ts"),
        F.count("*").alias("answer_count"),
    )


def weight_requests(responses_df: DataFrame) -> DataFrame:
    """Return the ``set_weight`` requests with a non-null ``mailing_id`` and ``weight``."""
    requests_df = responses_df.where(F.col("operation") == "set_weight")
    return requests_df.dropna(subset=["mailing_id", "weight"])


def weight_states(responses_df: DataFrame) -> DataFrame:
    """Return each list's latest ``accepted`` and latest overall (``wanted``) weight request."""
    update = F.struct("sent_ts", "response_id", "weight")
    latest_accepted = F.max(F.when(classify_outcome() == "ok", update)).alias(
        "accepted"
    )
    requests_by_list = weight_requests(responses_df).groupBy("mailing_id")
    return requests_by_list.agg(latest_accepted, F.max(update).alias("wanted"))


def explode_contact_results(
    responses_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Explode the ``success`` and ``failed`` arrays of upload responses into one row per element.

    Duplicate responses are not deduplicated. This avoids a shuffle for most callers, which take
    a minimum or a maximum and so are unaffected by duplicates.
    """

    def extract_result_arrays(body: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(name).alias("outcome"),
                    json_array(body, f"$.{name}").alias("items"),
                )
                for name in ("success", "failed")
            )
        )

    return (
        responses_df.where(
            F.col("operation").isin("upload_json", "upload_array") & is_success()
        )
        .select("*", F.inline(evaluate_once(parse_json("body"), extract_result_arrays)))
        .select("*", F.posexplode(empty_if_null("items")).alias("index", "item"))
        .select(
            "response_id",
            "outcome",
            (F.col("index") + 1).alias("item_no"),
            "mailing_id",
            "sent_ts",
            json_identifier(F.col("item"), "$.external_id").alias("external_id"),
            *passthrough_cols,
        )
    )


def latest_contact_results(responses_df: DataFrame) -> DataFrame:
    """Return the latest ``refused`` flag per :data:`CONTACT_KEY`; ties resolve to refused."""
    result = F.struct(
        "sent_ts", "response_id", (F.col("outcome") == "failed").alias("refused")
    )
    results_df = explode_contact_results(responses_df).dropna(subset=CONTACT_KEY)
    return results_df.groupBy(*CONTACT_KEY).agg(
        F.max(result)["refused"].alias("refused")
    )
