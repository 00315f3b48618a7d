"""Record linkage between debtors and contacts that have no valid tax id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.phones import clean_phones, national_number
from duecall.functions.text import tokenize_name, tax_id
from duecall.operators.joins import lookup_join
from duecall.operators.phones import distinct_person_phones
from duecall.session import materialize
from duecall.sources.tables import Source, Tables

_MATCH_PATTERN_COLUMNS = ("evidence", "contested", "shared")


def link_contacts_to_debtors(
    spark: SparkSession, source: Source, min_confidence: float = 0.1
) -> DataFrame:
    """Match contacts without a valid tax id to persons by name and phone number.

    Match keys are generated for both contacts and persons: the name, the name with any one token
    removed (to tolerate a typo or an extra or missing token), each phone number, and each number
    combined with the first, last or full name. Person records that share a tax id form one
    candidate, identified by the smallest ``person_id``. Each key is weighted by the inverse of its
    candidate count and maps only to its first candidate, preferring those with a tax id. A common
    name or a switchboard number therefore takes one row and causes no join fan-out, while their
    combination can still identify a person.

    Contacts with a tax id go through the same matching and serve as ground truth. ``confidence``
    is the precision observed on them for the same ``evidence``, with or without a competing
    candidate, adjusted for the key's weight. A contact whose best match is below
    ``min_confidence`` gets a null ``person_id`` and confidence 0.
    """
    tables = Tables(spark, source)
    contacts = tables.contacts.withColumn("own_tax_id", tax_id("document"))
    candidates = _find_match_candidates(contacts, _build_match_key_stats(tables))
    lacks_tax_id = F.col("own_tax_id").isNull()
    # Six match key types and two flags give at most 256 patterns, which is safe to broadcast.
    best_matches = (
        lookup_join(
            candidates.where(lacks_tax_id),
            F.broadcast(_estimate_pattern_reliability(candidates)),
            _MATCH_PATTERN_COLUMNS,
        )
        .withColumn(
            "confidence", F.least(F.col("reliability") / F.col("holders"), F.lit(1.0))
        )
        .where(F.col("confidence") >= min_confidence)
        .groupBy("contact_id")
        .agg(
            F.max(F.struct("confidence", "person_id", "tax_id", "evidence")).alias(
                "link"
            )
        )
    )
    return (
        contacts.where(lacks_tax_id)
        .join(best_matches, "contact_id", "left")
        .select(
            "contact_id",
            "link.person_id",
            "link.tax_id",
            F.coalesce("link.confidence", F.lit(0.0)).alias("confidence"),
            empty_if_null("link.evidence").alias("evidence"),
        )
    )


def _build_match_key_stats(tables: Tables) -> DataFrame:
    """Return each match key's candidate count (``holders``) and its first candidate's ids."""
    persons = _with_name_token_hashes(tables.persons).withColumn(
        "tax_id", tax_id("document")
    )
    canonical_ids = persons.groupBy("tax_id").agg(F.min("person_id").alias("first_id"))
    candidate_id = F.coalesce("first_id", "person_id").alias("candidate_id")
    candidates = lookup_join(persons, canonical_ids, "tax_id", "left")
    candidates = materialize(
        candidates.select("person_id", "tax_id", "words", candidate_id)
    )
    phones = lookup_join(distinct_person_phones(tables.phones), candidates, "person_id")
    precedence = F.struct(F.isnull("tax_id").alias("unknown"), "candidate_id", "tax_id")
    candidate_dfs = (
        df.withColumn("candidate", precedence) for df in (candidates, phones)
    )
    return (
        _linkage_features(*candidate_dfs, "candidate")
        .select("clue", "candidate")
        .distinct()
        .groupBy("clue")
        .agg(F.min("candidate").alias("first"), F.count("*").alias("holders"))
        .select(
            "clue",
            "holders",
            F.col("first.candidate_id").alias("person_id"),
            "first.tax_id",
        )
    )


def _find_match_candidates(contacts: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Return each contact's candidates, with the types of their rarest match keys as ``evidence``.

    A candidate is ``contested`` if another one matches on a key that is at least as rare.
    """
    names = _with_name_token_hashes(contacts)
    phones = names.withColumn("phone", F.explode(clean_phones("phones")))
    rarest_key_types = F.filter(
        "clues", lambda key: key["holders"] == F.col("holders")
    )["kind"]
    frequency_window = Window.partitionBy("contact_id").orderBy("holders")
    return materialize(
        lookup_join(_linkage_features(names, phones, "contact_id"), key_stats, "clue")
        .groupBy("contact_id", "person_id", "tax_id")
        .agg(F.collect_set(F.struct("holders", "kind")).alias("clues"))
        .withColumn("holders", F.array_min("clues.holders"))
        .withColumn("evidence", F.sort_array(rarest_key_types))
        .withColumn("shared", F.col("holders") > 1)
        .withColumn("contested", F.count("*").over(frequency_window) > 1)
        .drop("clues")
        .join(contacts.select("contact_id", "own_tax_id"), "contact_id")
    )


def _estimate_pattern_reliability(candidates: DataFrame) -> DataFrame:
    """Estimate ``reliability`` per pattern: correct matches over total weight of labelled pairs."""
    is_correct = F.col("tax_id") == F.col("own_tax_id")
    total_weight = F.sum(
        F.when(is_correct.isNotNull(), 1 / F.col("holders")).otherwise(0)
    )
    # Smooth towards a prior in which each type of evidence halves the error probability.
    prior = 1 - F.pow(F.lit(0.5), F.array_size("evidence"))
    reliability = (F.count_if(is_correct) + 2 * prior) / (total_weight + 2)
    return candidates.groupBy(*_MATCH_PATTERN_COLUMNS).agg(
        reliability.alias("reliability")
    )


def _with_name_token_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", F.transform(tokenize_name("name"), lambda token: F.xxhash64(token))
    )


def _linkage_features(names: DataFrame, phones: DataFrame, id_col: str) -> DataFrame:
    """Return match keys as rows of ``id_col``, key type (``kind``) and key hash (``clue``).

    ``phones`` must have one row per ``phone``.
    """
    match_keys = _name_features(names, id_col).union(_phone_features(phones, id_col))
    return match_keys.withColumn("clue", F.xxhash64("kind", "clue"))


def _name_features(df: DataFrame, id_col: str) -> DataFrame:
    tokens = F.array_distinct("words")
    # XOR makes the hash independent of token order and makes removing a token cheap.
    name_hash = F.aggregate(
        tokens, F.lit(0).cast("long"), lambda acc, token: acc.bitwiseXOR(token)
    )
    leave_one_out = F.transform(tokens, lambda token: F.col("whole").bitwiseXOR(token))
    fuzzy_keys = F.concat(
        F.array("whole"), empty_if_null(F.when(F.array_size(tokens) > 1, leave_one_out))
    )
    by_type = F.create_map(
        F.lit("name"), F.array("whole"), F.lit("similar_name"), fuzzy_keys
    )
    return (
        df.withColumn("whole", name_hash)
        .select(
            id_col,
            F.explode(F.when(F.array_size(tokens) > 0, by_type)).alias("kind", "clues"),
        )
        .select(id_col, "kind", F.explode("clues").alias("clue"))
    )


def _phone_features(df: DataFrame, id_col: str) -> DataFrame:
    def hash_with_token(index: int) -> Column:
        token = F.try_element_at("words", F.lit(index))
        return F.when(token.isNotNull(), F.xxhash64("phone", token))

    key_types = F.lit(
        ["phone", "phone_and_first_name", "phone_and_last_name", "phone_and_name"]
    )
    phone_name_hash = F.when(F.array_size("words") > 1, F.xxhash64("phone", "words"))
    keys = F.array(
        F.xxhash64("phone"), hash_with_token(1), hash_with_token(-1), phone_name_hash
    )
    by_type = F.map_from_arrays(key_types, keys)
    return (
        df.withColumn("phone", national_number("phone"))
        .select(id_col, F.explode(by_type).alias("kind", "clue"))
        .dropna(subset="clue")
    )
