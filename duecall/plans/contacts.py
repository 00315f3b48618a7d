"""Jobs that prepare queued contacts and submitted mailing files for upload."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.csv_text import split_records
from duecall.functions.phones import clean_phones
from duecall.functions.text import tax_id
from duecall.operators.contacts import (
    TEXT_FIELDS,
    contact_object,
    contact_phones,
    require_valid,
    with_validation,
)
from duecall.operators.csv_contacts import parse_file_contacts
from duecall.operators.joins import lookup_join
from duecall.operators.queue import blocked_contacts
from duecall.operators.ranking import collect_top_n
from duecall.rules import DEFAULT_RULES, MAX_PHONES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables

logger = logging.getLogger(__name__)


def validate_contacts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate queued contacts for upload, reporting a reason for each invalid one.

    Invalid contacts are written with all their columns to ``quarantine/contacts``. With
    ``strict``, the run then fails if there are any.
    """
    validated = with_validation(Tables(spark, source).contacts)
    quarantine = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/quarantine/contacts"
    )
    invalid = quarantine.replace(validated.dropna(subset="reason"))
    if strict:
        require_valid(invalid)
    is_valid = F.col("reason").isNull().alias("is_valid")
    return validated.select("contact_id", is_valid, "reason", "phone_count")


def contact_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each valid contact to dialer JSON, flattening extra fields and dropping nulls."""
    return (
        with_validation(Tables(spark, source).contacts)
        .where(F.col("reason").isNull())
        .withColumn("payload", contact_object())
        .select(
            "contact_id",
            "mailing_id",
            "payload",
            F.sort_array(F.json_object_keys("payload")).alias("field_names"),
            contact_phones().alias("phones"),
        )
    )


def read_mailing_csv(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse submitted CSV call lists into contacts, using each file's column mapping.

    Files with null content are recorded in ``quarantine/missing_files`` and do not fail the run.
    """
    files = Tables(spark, source).mailing_files
    quarantine = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/quarantine/missing_files"
    )
    missing_count = quarantine.replace(
        files.where(F.col("content").isNull()).drop("content")
    ).count()
    if missing_count:
        logger.warning(
            "%d handed-in files are missing; see %s", missing_count, quarantine.path
        )
    contacts = parse_file_contacts(files, "file_id", "mailing_id")
    return contacts.select("file_id", "record_no", "mailing_id", *TEXT_FIELDS, "phones")


def repeated_mailing_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find mailing files that duplicate an earlier file and would cause repeat calls.

    Files are duplicates if they have the same header and the same set of data records, ignoring
    record order, line endings and byte order marks. Files without data records are skipped. A
    hash of each file is shuffled instead of its content.
    """
    data_records = F.slice("records", 2, F.array_size("records"))
    canonical = F.struct(
        F.get("records", 0), F.sort_array(F.array_distinct(data_records))
    )
    has_data = F.array_size("records") > 1
    files = materialize(
        Tables(spark, source)
        .mailing_files.withColumn("records", split_records("content"))
        .select(
            "file_id",
            "mailing_id",
            "received_ts",
            (F.array_size("records") - 1).alias("record_count"),
            F.when(has_data, F.sha2(F.to_json(canonical), 256)).alias("fingerprint"),
        )
    )
    earliest_file = F.min(F.struct("received_ts", "file_id", "mailing_id"))
    originals = files.groupBy("fingerprint").agg(earliest_file.alias("original"))
    return (
        lookup_join(files, originals, "fingerprint")
        .where(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            "mailing_id",
            "record_count",
            F.col("original.file_id").alias("original_file_id"),
            F.col("mailing_id")
            .eqNullSafe(F.col("original.mailing_id"))
            .alias("same_list"),
        )
    )


def scrub_queued_contacts(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the queued contacts blocked by an open agreement or a recent successful call.

    All other contacts are written unchanged to ``cleared_contacts``, ready for upload.
    """
    tables = Tables(spark, source)
    blocked = materialize(blocked_contacts(tables, rules))
    StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/cleared_contacts"
    ).replace(tables.contacts.join(blocked, "contact_id", "left_anti"))
    return blocked


def merge_list_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Merge queued contacts and CSV records into one contact per dialer list and tax id.

    Each contact keeps the latest non-empty name and the 20 most recently submitted numbers.
    """
    tables = Tables(spark, source)
    contact_keys = ["mailing_id", "tax_id"]
    columns = ["mailing_id", "document", "name", "phones"]
    queued_contacts = tables.contacts.select(
        *columns, F.col("queued_ts").alias("given_ts")
    )
    file_contacts = parse_file_contacts(
        tables.mailing_files, "mailing_id", "received_ts"
    )
    all_contacts = materialize(
        queued_contacts.union(file_contacts.select(*columns, "received_ts")).select(
            "mailing_id",
            tax_id("document").alias("tax_id"),
            "given_ts",
            "name",
            clean_phones("phones").alias("numbers"),
        )
    ).dropna(subset=contact_keys)
    latest_named_record = F.max(
        F.when(F.col("name") != "", F.struct("given_ts", "name"))
    )
    merged_contacts = all_contacts.groupBy(*contact_keys).agg(
        F.count("*").alias("source_count"), latest_named_record["name"].alias("name")
    )
    numbers = materialize(
        all_contacts.withColumn("number", F.explode("numbers"))
        .groupBy(*contact_keys, "number")
        .agg(F.max("given_ts").alias("given_ts"))
    )
    order_by = [F.desc("given_ts"), "number"]
    phone_lists = collect_top_n(
        numbers, contact_keys, order_by, "number", MAX_PHONES, "phone_list"
    )
    return (
        merged_contacts.join(
            numbers.groupBy(*contact_keys).count(), contact_keys, "left"
        )
        .join(phone_lists, contact_keys, "left")
        .select(
            *merged_contacts.columns,
            F.coalesce("count", F.lit(0)).alias("number_count"),
            empty_if_null("phone_list").alias("phone_list"),
        )
    )
