"""Dialing order, data quality reports and repair jobs for stored phone numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null, pad_array
from duecall.functions.phones import clean_phone, clean_phones, full_phone
from duecall.functions.text import digits_only, non_empty, tax_id
from duecall.operators import phones
from duecall.operators.call_lists import debt_positions, split_slot_rows
from duecall.operators.debts import collectable_debts, eligible_debtors, overdue_entries
from duecall.operators.joins import fan_out_join, lookup_join
from duecall.operators.phone_repair import repair_phones
from duecall.rules import DEFAULT_RULES, MIN_PHONE_DIGITS, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables


def ranked_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Classify, rank and clean each person's usable phone numbers."""
    return phones.rank_phones(Tables(spark, source).phones).select(
        "person_id",
        phones.class_name().alias("phone_class"),
        F.col("slot").cast("int"),
        "raw_phone",
        clean_phone(F.col("raw_phone")).alias("clean_phone"),
    )


def person_phone_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's first 20 dialable numbers in order and their total dialable count."""
    tables = Tables(spark, source)
    phone_lists = phones.phone_lists(phones.rank_phones(tables.phones))
    return tables.persons.join(phone_lists, "person_id", "left").select(
        "person_id",
        empty_if_null("phone_list").alias("phone_list"),
        F.coalesce("dialable_count", F.lit(0)).alias("dialable_count"),
    )


def max_phone_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum primary and secondary phones per person, which size the wide table."""
    max_counts = phones.max_phones_per_class(Tables(spark, source).phones)
    return max_counts.select(phones.class_name().alias("phone_class"), "max_phones")


def phone_slots_wide(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write debtors in wide format, with one column for each phone slot present in the data.

    No suppression or cleaning is applied. The table is written to ``phone_slots``. The returned
    DataFrame has the same rows with one array per phone class, so its schema is fixed.

    A single person with many phones widens every row, so the slots are first written to
    ``phone_slots_long`` in long format (one row per slot), which scales to any number of slots.
    """
    tables = Tables(spark, source)
    base_dir = resolve_output_dir(spark, output_dir)
    ranked = materialize(phones.rank_phones(tables.phones))
    max_slot_by_class = dict(ranked.groupBy("class_no").agg(F.max("slot")).collect())
    widths = [
        max_slot_by_class.get(class_no, 0)
        for class_no in range(len(phones.PHONE_CLASSES))
    ]
    debtors = eligible_debtors(tables.persons, tables.ledger, rules)
    positions = debt_positions(tables, rules).drop("oldest_due_ts")
    long_table = StoredTable(spark, f"{base_dir}/phone_slots_long")
    array_rows, slots = split_slot_rows(positions, debtors, ranked)
    long_table.replace(phones.explode_slots(array_rows).unionByName(slots))
    collected_rows = materialize(
        phones.collect_slot_arrays(
            slots, slots.drop(*phones.SLOT_KEY, "raw_phone").columns
        )
    )
    rows = array_rows.unionByName(collected_rows)
    StoredTable(spark, f"{base_dir}/phone_slots").replace(
        phones.pivot_slots(rows, widths)
    )
    class_widths = zip(phones.PHONE_CLASSES, widths)
    padded_arrays = {
        f"{name}_slots": pad_array(name, width, None) for name, width in class_widths
    }
    return rows.withColumns(padded_arrays).drop(*phones.PHONE_CLASSES)


def phone_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the dialable phone count per area code, with the rest grouped by rejection reason."""
    quality_status = (
        F.when(phones.is_inactive(), "inactive")
        .when(phones.is_blank(), "blank")
        .when(phones.class_number().isNull(), "no_class")
        .when(F.length("digits") < MIN_PHONE_DIGITS, "too_short")
        .otherwise("dialable")
    )
    area_code = F.coalesce(F.ltrim(digits_only("area_code"), F.lit("0")), F.lit(""))
    area_row_count = F.sum("row_count").over(Window.partitionBy("area"))
    return (
        Tables(spark, source)
        .phones.withColumn("digits", digits_only(full_phone("area_code", "number")))
        .groupBy(area_code.alias("area"), quality_status.alias("verdict"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("person_id").alias("person_count"),
            F.count_distinct(non_empty(F.col("digits"))).alias("number_count"),
        )
        .withColumn("area_share", F.col("row_count") / area_row_count)
    )


def shared_phones(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find numbers shared by multiple persons, which the dialer would call repeatedly.

    ``debtor_count`` is the number of those persons in collection, and ``campaign_count`` is the
    number of distinct campaigns collecting from them.
    """
    tables = Tables(spark, source)
    person_phones = materialize(phones.distinct_person_phones(tables.phones))
    shared = materialize(
        person_phones.groupBy("phone")
        .agg(
            F.count("*").alias("person_count"),
            F.min("person_id").alias("first_person_id"),
        )
        .where(F.col("person_count") > 1)
    )
    debtor_campaigns = (
        overdue_entries(tables.ledger, rules)
        .groupBy("debtor_id")
        .agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
        .join(
            eligible_debtors(tables.persons, tables.ledger, rules),
            "debtor_id",
            "left_semi",
        )
    )
    phone_holders = lookup_join(person_phones, shared, "phone").withColumnRenamed(
        "person_id", "debtor_id"
    )
    # Explode campaigns only after the shuffle, to avoid skew from a person with many numbers.
    return (
        lookup_join(phone_holders, debtor_campaigns, "debtor_id", "left")
        .groupBy(*shared.columns, "campaigns")
        .count()
        .select("*", F.posexplode_outer("campaigns").alias("index", "campaign_id"))
        .groupBy(*shared.columns)
        .agg(
            F.sum(F.when(F.col("index") == 0, F.col("count")).otherwise(0)).alias(
                "debtor_count"
            ),
            F.count_distinct("campaign_id").alias("campaign_count"),
        )
    )


def debtors_without_phone(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List debtors with no dialable phone, along with candidate numbers matched by tax ID.

    ``candidates`` come from other records for the same person and from queued contacts.
    """
    tables = Tables(spark, source)
    dialable = phones.dialable_phones(tables.phones)
    debtors = collectable_debts(tables.ledger, tables.persons, rules).select(
        F.col("debtor_id").alias("person_id"), tax_id("document").alias("tax_id")
    )
    phone_counts = tables.phones.groupBy("person_id").agg(
        F.count("*").alias("stored_rows")
    )
    debtors = debtors.join(
        dialable.select("person_id").distinct(), "person_id", "left_anti"
    )
    debtors = materialize(debtors.join(phone_counts, "person_id", "left"))
    debtor_tax_ids = debtors.select("tax_id").distinct()

    def filter_by_debtor_tax_id(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.withColumn("tax_id", tax_id("document")),
            debtor_tax_ids,
            "tax_id",
            "left_semi",
        )

    person_phones = lookup_join(
        dialable, filter_by_debtor_tax_id(tables.persons), "person_id"
    )
    contact_phones = filter_by_debtor_tax_id(tables.contacts).select(
        "tax_id", F.explode(clean_phones("phones"))
    )
    candidates = materialize(
        person_phones.select("tax_id", "clean_phone")
        .union(contact_phones)
        .groupBy("tax_id")
        .agg(F.sort_array(F.collect_set("clean_phone")).alias("candidates"))
    )
    return fan_out_join(
        debtors, candidates, ["tax_id"], "left", F.array_size("candidates")
    ).select(
        F.col("person_id").alias("debtor_id"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        empty_if_null("candidates").alias("candidates"),
    )


def repair_phone_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Repair numbers that cleaning would drop or corrupt, and report the issue found in each.

    Handles missing area codes, country and trunk prefixes, extensions, full-width digits and
    multiple numbers in one field. Returns every usable phone, marking valid ones as ``intact``.
    """
    return repair_phones(Tables(spark, source).phones)
