"""Retries for contacts that the dialer refused, did not acknowledge or failed to reach."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.delivery.lists import create_lists
from duecall.delivery.outbox import DEFAULT_RUN, Outbox
from duecall.delivery.payloads import json_batches, object_batches
from duecall.delivery.transport import Dialer
from duecall.functions.json_values import json_array
from duecall.operators.contacts import with_validation
from duecall.operators.dialer_calls import is_answered
from duecall.operators.joins import lookup_join
from duecall.operators.queue import blocked_contacts, contacts_to_resend
from duecall.operators.responses import (
    CONTACT_KEY,
    explode_contact_results,
    created_lists,
    latest_registrations,
)
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import resolve_output_dir
from duecall.sources.stored import KeyedTable, StoredTable
from duecall.sources.tables import Source, Tables


def upload_resend_loop(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    output_dir: str | None = None,
    run_id: str = DEFAULT_RUN,
    resend_dialer: Dialer | None = None,
) -> DataFrame:
    """Upload valid contacts, then retry once for those that no response confirmed as accepted.

    Returns each contact's number of upload rounds (``round_count``, at most two), along with its
    ``first_verdict`` and ``final_verdict``: ``rejected`` (invalid), ``untraceable`` (no external
    id), ``accepted``, ``refused`` or ``unanswered``. Under ``resend_loop/<run_id>``,
    ``response_log`` stores all responses as a ``responses`` table, and ``outstanding`` stores the
    contacts that are still refused or unanswered.

    Contacts are snapshotted first, so a restart resumes the same upload. ``resend_dialer``
    overrides the settings for the retry, for example to use smaller batches.
    """
    base_dir = f"{resolve_output_dir(spark, output_dir)}/resend_loop"
    initial, retry = (
        Outbox(spark, base_dir, f"{run_id}/{name}") for name in ("first", "second")
    )

    def get_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{base_dir}/{run_id}/{name}")

    queued = Tables(spark, source).contacts
    contacts = get_table("contacts").append_once(
        "read", lambda: with_validation(queued)
    )
    valid = contacts.where(F.col("reason").isNull())
    if not initial.requests.exists():
        initial.queue(json_batches(valid, dialer.batch_size))
    initial.send(dialer)

    dialer = resend_dialer or dialer
    to_resend = get_table("resent").append_once(
        "picked", lambda: contacts_to_resend(valid, initial.responses())
    )
    if not retry.requests.exists():
        retry.queue(
            json_batches(
                valid.join(to_resend, "contact_id", "left_semi"), dialer.batch_size
            )
        )
    retry.send(dialer)

    logs = [
        outbox.responses().withColumn("is_first", F.lit(outbox is initial))
        for outbox in (initial, retry)
    ]
    results = _with_upload_results(
        contacts, get_table("response_log").replace(logs[0].union(logs[1]))
    )
    outstanding = results.where(F.col("final_verdict").isin("refused", "unanswered"))
    get_table("outstanding").replace(
        outstanding.select(*queued.columns, "final_verdict")
    )
    resent_rounds = to_resend.select("contact_id", F.lit(2).alias("round_count"))
    round_count = F.coalesce("round_count", F.col("reason").isNull().cast("int"))
    return (
        results.join(resent_rounds, "contact_id", "left")
        .withColumn("round_count", round_count)
        .select(
            "contact_id", "mailing_id", "round_count", "first_verdict", "final_verdict"
        )
    )


def recycle_unreached_contacts(
    spark: SparkSession,
    source: Source,
    dialer: Dialer,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    name: str = "Recycled {source}",
    meta: str = '{"source":{source}}',
) -> DataFrame:
    """Upload contacts who were dialed but never answered to follow-up lists.

    Each list with such contacts gets one follow-up list per day in the same dialer campaign. In
    ``name`` and in the JSON object ``meta``, which may be empty, ``{source}`` is replaced with the
    source list id. Contacts who are blocked by an agreement or were reached recently are excluded;
    the rest are sent as JSON objects of their columns, without validation. New lists are upserted
    into ``registry``.

    Returns each contact's ``outcome`` (``published``, ``create_failed`` or ``upload_failed``), its
    ``new_mailing_id``, and the ``list_request`` and ``item`` as they were sent.
    """
    tables = Tables(spark, source)
    run_date = rules.as_of.date().isoformat()
    base_dir = f"{resolve_output_dir(spark, output_dir)}/recycled_lists"
    contacts = StoredTable(spark, f"{base_dir}/contacts/{run_date}").append_once(
        "picked", lambda: _unreached_contacts(tables, rules)
    )
    lists = contacts.select("list_id", "dialer_campaign_id").distinct()
    list_specs = lists.withColumns(
        {"title": _render_template(name), "meta": _render_template(meta)}
    )
    created = create_lists(
        list_specs, Outbox(spark, f"{base_dir}/creations", run_date), dialer
    )
    KeyedTable(spark, f"{base_dir}/registry", ["mailing_id"]).upsert(
        created.dropna(subset="mailing_id").select(
            "mailing_id",
            "dialer_campaign_id",
            F.col("list_id").alias("source_mailing_id"),
        )
    )

    enriched = lookup_join(
        contacts, created.select("list_id", "mailing_id", "payload"), "list_id"
    )
    outbox = Outbox(spark, f"{base_dir}/uploads", run_date)
    unqueued = outbox.unqueued(enriched.dropna(subset="mailing_id"), "contact_id")
    outbox.queue(object_batches(unqueued, dialer.batch_size))
    outbox.send(dialer)
    outcome = (
        F.when(F.col("mailing_id").isNull(), "create_failed")
        .when(F.col("outcome") == "ok", "published")
        .otherwise("upload_failed")
    )
    return enriched.join(_extract_sent_items(outbox), "contact_id", "left").select(
        "contact_id",
        F.col("list_id").alias("source_mailing_id"),
        "dialer_campaign_id",
        outcome.alias("outcome"),
        F.col("mailing_id").alias("new_mailing_id"),
        F.col("payload").alias("list_request"),
        "item",
    )


def _with_upload_results(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    def classify_upload(accepted_col: str) -> Column:
        return (
            F.when(F.col("reason").isNotNull(), "rejected")
            .when(F.col("external_id").isNull(), "untraceable")
            .when(F.col(accepted_col), "accepted")
            .when(~F.col(accepted_col), "refused")
            .otherwise("unanswered")
        )

    success = F.col("outcome") == "success"
    contact_results = (
        explode_contact_results(responses, "is_first")
        .groupBy(*CONTACT_KEY)
        .agg(
            F.max(F.when(F.col("is_first"), success)).alias("early"),
            F.max(success).alias("ever"),
        )
    )
    status_cols = {
        "first_verdict": classify_upload("early"),
        "final_verdict": classify_upload("ever"),
    }
    return lookup_join(contacts, contact_results, CONTACT_KEY, "left").withColumns(
        status_cols
    )


def _unreached_contacts(tables: Tables, rules: Rules) -> DataFrame:
    """Return the contacts to recycle, with their source ``list_id`` and ``dialer_campaign_id``."""
    dialed = tables.dialer_calls.groupBy(*CONTACT_KEY).agg(
        F.bool_or(is_answered()).alias("spoke")
    )
    unreached = lookup_join(
        tables.contacts, dialed.where(~F.col("spoke")), CONTACT_KEY, "left_semi"
    )
    eligible = unreached.join(
        blocked_contacts(tables, rules), "contact_id", "left_anti"
    )
    campaigns = latest_registrations(created_lists(tables.responses)).dropna(
        subset="dialer_campaign_id"
    )
    enriched = lookup_join(
        eligible, campaigns.select("mailing_id", "dialer_campaign_id"), "mailing_id"
    )
    return enriched.drop("extra").withColumnRenamed("mailing_id", "list_id")


def _render_template(template: str) -> Column:
    return F.replace(
        F.lit(template), F.lit("{source}"), F.col("list_id").cast("string")
    )


def _extract_sent_items(outbox: Outbox) -> DataFrame:
    """Return each contact's ``item`` from its request payload, with the request's ``outcome``."""
    items = F.posexplode(json_array(F.parse_json("payload"), "$.data")).alias(
        "place", "item"
    )
    contact_id = F.col("item_ids")[F.col("place")].alias("contact_id")
    exploded = outbox.results().select("item_ids", "outcome", items)
    return exploded.select(contact_id, "outcome", F.to_json("item").alias("item"))
