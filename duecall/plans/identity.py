"""Entity resolution and household grouping for person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.text import normalize_name, tax_id
from duecall.operators.components import (
    connected_components,
    group_representatives,
    edges_to_representatives,
)
from duecall.operators.debts import agreement_debtors
from duecall.operators.joins import lookup_join, with_membership_flag
from duecall.operators.near_duplicates import find_near_duplicates
from duecall.operators.phones import distinct_person_phones
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize
from duecall.sources.tables import Source, Tables


def duplicate_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Map person records that share a tax id to their survivor record.

    The call lists merge two records only if document and name match exactly, as indicated by
    ``same_spelling``.
    """
    persons = Tables(spark, source).persons.withColumn("tax_id", tax_id("document"))
    duplicate_groups = (
        persons.groupBy("tax_id")
        .agg(
            F.min(F.struct("person_id", "document", "name")).alias("survivor"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") > 1)
    )
    same_document = F.col("document") == F.col("survivor.document")
    return lookup_join(persons, duplicate_groups, "tax_id").select(
        "person_id",
        "tax_id",
        F.col("survivor.person_id").alias("survivor_id"),
        "group_size",
        (same_document & F.col("name").eqNullSafe(F.col("survivor.name"))).alias(
            "same_spelling"
        ),
    )


def near_duplicate_persons(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate persons that suppression misses due to a mistyped tax id digit.

    Returns every pair whose tax ids differ in one position and whose names, ignoring case and
    spacing, have a Levenshtein distance of at most ``max_edits``.
    """
    identities = _normalize_identities(Tables(spark, source).persons)
    return find_near_duplicates(
        identities.dropna().where(F.col("name") != ""), max_edits
    )


def debtor_identity_clusters(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster the records of the same individual so that an open agreement can cover them all.

    Two records are linked if they share a tax id, or both a name and a phone number. Each cluster
    is a connected component of the resulting graph.
    """
    tables = Tables(spark, source)
    identities = _normalize_identities(tables.persons)
    phones_with_names = lookup_join(
        distinct_person_phones(tables.phones),
        identities.where(F.col("name") != ""),
        "person_id",
    )
    match_keys = materialize(
        identities.select("person_id", "tax_id")
        .dropna()
        .union(phones_with_names.select("person_id", F.concat_ws(" ", "phone", "name")))
        .toDF("person_id", "clue")
    )
    edges = edges_to_representatives(
        match_keys, group_representatives(match_keys, ["clue"]), ["clue"]
    )
    debtors_with_agreement = agreement_debtors(tables.ledger, rules).toDF("person_id")
    members = materialize(
        with_membership_flag(
            tables.persons, debtors_with_agreement, "person_id", "agreed"
        )
        .join(connected_components(edges), "person_id", "left")
        .select(
            "person_id",
            F.coalesce("component_id", "person_id").alias("cluster_id"),
            "agreed",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.bool_or("agreed").alias("has_open_agreement"),
    )
    return lookup_join(members.drop("agreed"), clusters, "cluster_id")


def phone_households(
    spark: SparkSession, source: Source, max_holders: int = 5
) -> DataFrame:
    """Group persons into households by shared private numbers, so each has a single negotiator.

    A number shared by more than ``max_holders`` persons is treated as a switchboard or placeholder
    and ignored, since it does not indicate a shared household.
    """
    tables = Tables(spark, source)
    known_phones = lookup_join(tables.phones, tables.persons, "person_id", "left_semi")
    person_phones = materialize(distinct_person_phones(known_phones))
    shared_phones = group_representatives(person_phones, ["phone"])
    private_phones = materialize(
        shared_phones.where(F.col("member_count") <= max_holders)
    )
    members = connected_components(
        edges_to_representatives(person_phones, private_phones, ["phone"])
    )
    members = members.withColumnRenamed("component_id", "household_id")
    phone_counts = private_phones.groupBy(F.col("leader_id").alias("person_id")).count()
    households = (
        members.join(phone_counts, "person_id", "left")
        .groupBy("household_id")
        .agg(F.count("*").alias("household_size"), F.sum("count").alias("link_count"))
    )
    return lookup_join(members, households, "household_id")


def _normalize_identities(persons: DataFrame) -> DataFrame:
    return persons.select(
        "person_id",
        tax_id("document").alias("tax_id"),
        normalize_name("name").alias("name"),
    )
