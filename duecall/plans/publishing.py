"""Jobs that publish data to the dialer.

Each job stores its requests and response log in its own directory under ``output_dir``. A rerun
with the same directory and ``run_id`` sends only new requests and those without a final response.
To resend data intentionally, such as the resend queue, pass a new ``run_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.delivery.lists import create_lists
from duecall.delivery.outbox import DEFAULT_RUN, Outbox
from duecall.delivery.payloads import (
    array_batches,
    contact_batches,
    file_uploads,
    json_batches,
)
from duecall.delivery.transport import Dialer
from duecall.delivery.weights import send_weights
from duecall.functions.json_values import json_array
from duecall.operators.call_lists import CAMPAIGN_ROW_KEY, campaign_lists
from duecall.operators.catalog import with_dialer_campaign
from duecall.operators.contacts import contact_object, require_valid, with_validation
from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.operators.responses import weight_states
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.list_files import BY_CAMPAIGN, list_title
from duecall.sources.scratch import scratch_tables
from duecall.sources.stored import KeyedTable, StoredTable
from duecall.sources.tables import Source, Tables


def publish_contacts_json(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN,
    strict: bool = False,
) -> DataFrame:
    """Validate queued contacts, upload the valid ones in batches, and return each one's outcome.

    Invalid contacts are marked ``rejected`` and quarantined with a reason. With ``strict``, any
    invalid contact fails the run before anything is sent.
    """
    outbox = Outbox(
        spark, f"{resolve_output_dir(spark, output_dir)}/json_uploads", run_id
    )
    validated = with_validation(
        outbox.unqueued(Tables(spark, source).contacts, "contact_id")
    )
    quarantine = StoredTable(spark, f"{outbox.folder}/quarantine")
    is_valid = F.col("reason").isNull()
    item = F.when(is_valid, contact_object()).alias("item")
    invalid_record = F.when(~is_valid, F.struct(*validated.columns)).alias("invalid")
    with scratch_tables(spark) as write_scratch:
        staged = write_scratch(
            validated.select("contact_id", "mailing_id", item, invalid_record)
        )
        rejected = quarantine.replace(
            staged.where("invalid IS NOT NULL").select("invalid.*")
        )
        if strict:
            require_valid(rejected)
        valid = staged.where("invalid.reason IS NULL")
        outbox.queue(
            contact_batches(valid, F.col("item"), "upload_json", dialer.batch_size)
        )
    outbox.send(dialer)
    sent = outbox.results().select(
        F.explode("item_ids").alias("contact_id"),
        "mailing_id",
        F.col("request_key").alias("batch_key"),
        "outcome",
        "attempts",
    )
    return sent.union(
        rejected.select(
            "contact_id", "mailing_id", F.lit(None), F.lit("rejected"), F.lit(0)
        )
    )


def publish_contacts_array(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN,
) -> DataFrame:
    """Upload contacts that have a ``mailing_id`` as positional rows, with no validation or cleaning.

    Returns each contact's row as it appears in the request payload.
    """
    outbox = Outbox(
        spark, f"{resolve_output_dir(spark, output_dir)}/array_uploads", run_id
    )
    contacts = outbox.unqueued(Tables(spark, source).contacts, "contact_id")
    contacts_with_list = contacts.dropna(subset="mailing_id")
    outbox.queue(array_batches(contacts_with_list, dialer.batch_size))
    outbox.send(dialer)
    return (
        outbox.results()
        .withColumn("row", F.explode(json_array(F.parse_json("payload"), "$.data")))
        .select(
            F.variant_get("row", "$[0]", "bigint").alias("contact_id"),
            "mailing_id",
            F.col("request_key").alias("batch_key"),
            F.to_json("row").alias("item"),
            F.array_size(json_array(F.col("row"))).alias("item_length"),
        )
    )


def publish_csv_files(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN,
) -> DataFrame:
    """Upload each submitted CSV file in full with its column mapping, and return its outcome.

    A file that is missing or has no ``mailing_id`` is rejected without blocking the others.
    ``byte_count`` and ``sha256`` are computed from the bytes passed to the transport.
    """
    outbox = Outbox(
        spark, f"{resolve_output_dir(spark, output_dir)}/file_uploads", run_id
    )
    rejection_reason = F.when(F.col("content").isNull(), "missing_file").when(
        F.col("mailing_id").isNull(), "no_list"
    )
    files = outbox.unqueued(Tables(spark, source).mailing_files, "file_id")
    outbox.queue(file_uploads(files.where(rejection_reason.isNull())))
    outbox.send(dialer)
    sent = outbox.results().select(
        F.explode("item_ids").alias("file_id"),
        "mailing_id",
        "outcome",
        "attempts",
        "byte_count",
        "sha256",
    )
    rejected = files.where(rejection_reason.isNotNull()).select(
        "file_id",
        "mailing_id",
        rejection_reason.alias("outcome"),
        F.lit(0).alias("attempts"),
    )
    return sent.unionByName(rejected, allowMissingColumns=True)


def publish_call_lists(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    weight: int = 100,
) -> DataFrame:
    """Build the campaign lists, create them in the dialer, upload contacts and set list weights.

    Each list is published to the active dialer campaign with the same name. Its weight is set only
    after all its contacts are accepted, so a partial list is never dialed. The day's rows are
    snapshotted first, so a restart resumes the same lists even if the sources have changed.

    ``outcome`` is ``published``, or the step at which the list failed: ``no_campaign``,
    ``create_failed``, ``upload_failed`` or ``weight_failed``.
    """
    tables = Tables(spark, source)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/published_lists"
    run_date = rules.as_of.date().isoformat()
    contacts = StoredTable(spark, f"{base_dir}/contacts/{run_date}").append_once(
        "built", lambda: _build_list_contacts(tables, rules)
    )
    lists = StoredTable(spark, f"{base_dir}/lists/{run_date}").append_once(
        "matched", lambda: _match_dialer_campaigns(contacts, tables, rules)
    )

    matched = lists.dropna(subset="dialer_campaign_id")
    created = create_lists(
        matched, Outbox(spark, f"{base_dir}/creations", run_date), dialer
    )
    created = created.dropna(subset="mailing_id").drop("list_id", "payload")
    KeyedTable(spark, f"{base_dir}/registry", ["mailing_id"]).upsert(created)
    list_ids = broadcast_if_small(created.select("campanha", "mailing_id"))
    contacts_with_list = lookup_join(contacts, list_ids, "campanha")
    uploaded = _upload_contacts(
        contacts_with_list, Outbox(spark, f"{base_dir}/uploads", run_date), dialer
    )
    complete_lists = uploaded.where("complete").withColumn("weight", F.lit(weight))
    responses = send_weights(
        complete_lists, Outbox(spark, f"{base_dir}/weights", run_date), dialer
    )
    weighted = responses.where(F.col("outcome") == "ok").select("mailing_id", "weight")
    return _build_publication_report(
        lists.join(list_ids, "campanha", "left"), uploaded, weighted
    )


def publish_pending_weights(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Retry each list's most recently requested weight if it was never applied.

    Each request is retried at most once per as-of date, and a newer request for a list supersedes
    an older one that is still pending. Returns each request's outcome.
    """
    pending = (
        weight_states(Tables(spark, source).responses)
        .where(~F.col("accepted.weight").eqNullSafe(F.col("wanted.weight")))
        .select(
            "mailing_id", "wanted.weight", F.col("wanted.response_id").alias("occasion")
        )
    )
    outbox_dir = f"{resolve_output_dir(spark, output_dir)}/pending_weights"
    return send_weights(
        pending, Outbox(spark, outbox_dir, rules.as_of.date().isoformat()), dialer
    )


def publish_weights(
    spark: SparkSession, source: Source, dialer: Dialer, output_dir: str | None = None
) -> DataFrame:
    """Set each dialer list's weight from the ``weights`` table and return the outcomes.

    A rerun with the same table sends only requests without a final response. Changing a list's
    weight, even back to a previous value, creates a new request that supersedes the older ones.
    """
    outbox = Outbox(spark, f"{resolve_output_dir(spark, output_dir)}/weights")
    return send_weights(Tables(spark, source).weights, outbox, dialer)


def _build_list_contacts(tables: Tables, rules: Rules) -> DataFrame:
    """Convert campaign list rows to contacts. ``contact_id`` is only used to assign batches."""
    null_string = F.lit(None).cast("string")
    return campaign_lists(tables, rules).select(
        "campanha",
        F.xxhash64(*CAMPAIGN_ROW_KEY).alias("contact_id"),
        F.col("debtor_name").alias("name"),
        "document",
        F.col("phone_list").alias("phones"),
        null_string.alias("email"),
        F.col("document").alias("external_id"),
        null_string.alias("extra"),
    )


def _match_dialer_campaigns(
    contacts: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    campaign_names = contacts.select("campanha").distinct()
    return with_dialer_campaign(
        campaign_names, "campanha", tables.campaign_pages
    ).select(
        F.xxhash64("campanha").alias("list_id"),
        "campanha",
        list_title(BY_CAMPAIGN, rules.as_of.date()).alias("title"),
        "dialer_campaign_id",
    )


def _upload_contacts(contacts: DataFrame, outbox: Outbox, dialer: Dialer) -> DataFrame:
    """Upload the contacts and return the sent counts and a ``complete`` flag for each list."""
    unqueued_contacts = contacts
    if outbox.requests.exists():
        queued_lists = outbox.requests.read().select("mailing_id").distinct()
        unqueued_contacts = lookup_join(
            contacts, queued_lists, "mailing_id", "left_anti"
        )
    require_valid(with_validation(unqueued_contacts))
    outbox.queue(json_batches(unqueued_contacts, dialer.batch_size))
    outbox.send(dialer)
    phones = F.from_json("payload", "data array<struct<phones:array<string>>>")["data"][
        "phones"
    ]
    return materialize(
        outbox.results()
        .groupBy("mailing_id")
        .agg(
            F.sum(F.array_size("item_ids")).alias("contacts_sent"),
            F.sum(F.array_size(F.flatten(phones))).alias("phones_sent"),
            F.bool_and(F.col("outcome") == "ok").alias("complete"),
        )
    )


def _build_publication_report(
    lists: DataFrame, uploaded: DataFrame, weighted: DataFrame
) -> DataFrame:
    outcome = (
        F.when(F.col("dialer_campaign_id").isNull(), "no_campaign")
        .when(F.col("mailing_id").isNull(), "create_failed")
        .when(~F.col("complete"), "upload_failed")
        .when(F.col("weight").isNull(), "weight_failed")
        .otherwise("published")
    )
    return (
        lists.join(uploaded, "mailing_id", "left")
        .join(weighted, "mailing_id", "left")
        .select(
            "campanha",
            outcome.alias("outcome"),
            "dialer_campaign_id",
            "mailing_id",
            F.coalesce("contacts_sent", F.lit(0)).alias("contacts_sent"),
            F.coalesce("phones_sent", F.lit(0)).alias("phones_sent"),
            "weight",
        )
    )
