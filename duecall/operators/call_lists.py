"""Build call lists of debtors and their phone numbers.

A list joins two narrow DataFrames: positions, which map debtor ids to lists, and callable debtors.
All person-level logic, from exclusions to phone ranking, is computed once per person before that
join.

List rows are keyed by names, not ids. Duplicate persons (records with the same document and name)
therefore share a row and have their phones merged slot by slot, while a debtor with two creditors
in one campaign gets two rows that look identical.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.functions.arrays import empty_if_null
from duecall.functions.phones import phones_to_columns
from duecall.functions.text import digits_only
from duecall.operators.calls import drop_suppressed
from duecall.operators.debts import (
    eligible_debtors,
    group_positions_by_name,
    overdue_debts,
    with_aging,
    with_campaign_name,
)
from duecall.operators.joins import (
    broadcast_if_small,
    anti_join,
    lookup_join,
    semi_join,
)
from duecall.operators.ownership import with_negotiator, with_owner
from duecall.operators.phones import (
    SLOT_KEY,
    merge_slots,
    phone_lists,
    rank_phones,
    collect_slot_arrays,
    explode_slots,
)
from duecall.operators.ranking import collect_top_n, find_skewed_keys, top_n_per_group
from duecall.rules import MAX_PHONES, Rules
from duecall.session import materialize, rows_per_task, shuffle_partitions
from duecall.sources.tables import Tables

IDENTITY_KEY = ("document", "debtor_name")
CAMPAIGN_ROW_KEY = ("campanha", "creditor_name", *IDENTITY_KEY)
PHONE_COLUMNS = tuple(f"telefone_{number}" for number in range(1, MAX_PHONES + 1))

# Up to about this many phones per person, merging all slots is cheaper than first pruning those
# that cannot affect the result.
_PHONE_SKEW_THRESHOLD = 500
_SLOTS_PER_CHUNK = 256


def callable_debtors(tables: Tables, rules: Rules) -> DataFrame:
    """Return persons with neither an open agreement nor a recent successful call."""
    unsuppressed = drop_suppressed(tables.persons, tables.interactions, rules)
    return eligible_debtors(unsuppressed, tables.ledger, rules)


def filter_routable_rows(df: DataFrame, name_col: str, list_key: str) -> DataFrame:
    """Drop rows with a null ``name_col`` and rename it to ``list_key``. Empty strings are kept."""
    return df.where(F.col(name_col).isNotNull()).withColumnRenamed(name_col, list_key)


def debt_positions(tables: Tables, rules: Rules) -> DataFrame:
    """Return ``oldest_due_ts`` per ``campaign_name``, ``creditor_name`` and ``debtor_id``."""
    return group_positions_by_name(
        *_debts_and_creditors(tables, rules), tables.campaigns
    )


def campaign_positions(tables: Tables, rules: Rules) -> DataFrame:
    """Return the :func:`debt_positions` that have a campaign name, renamed to ``campanha``."""
    return filter_routable_rows(
        debt_positions(tables, rules), "campaign_name", "campanha"
    )


def listed_cases(tables: Tables, rules: Rules) -> DataFrame:
    """Return the cases on the campaign lists, for jobs that need neither creditors nor phones."""
    cases = with_campaign_name(
        overdue_debts(tables.ledger, rules, "campaign_id"), tables.campaigns
    )
    routable_cases = filter_routable_rows(cases, "campaign_name", "campanha")
    return lookup_join(routable_cases, callable_debtors(tables, rules), "debtor_id")


def campaign_lists(tables: Tables, rules: Rules) -> DataFrame:
    """Build one row per :data:`CAMPAIGN_ROW_KEY`, with its ``phone_list``."""
    debts, creditors, debtors = _debts_creditors_and_debtors(tables, rules)
    named_positions = group_positions_by_name(debts, creditors, tables.campaigns)
    positions = filter_routable_rows(named_positions, "campaign_name", "campanha").drop(
        "oldest_due_ts"
    )
    return build_list_rows(positions, debtors, tables.phones)


def negotiator_lists(tables: Tables, rules: Rules) -> DataFrame:
    """Build rows like :func:`campaign_lists`, also keyed by ``negociador`` and ``aging_bucket``."""
    debts, creditors, debtors = _debts_creditors_and_debtors(tables, rules)
    debts = with_negotiator(with_owner(debts, tables.assignments), tables.negotiators)
    owned_debts = filter_routable_rows(debts, "negotiator_name", "negociador")
    named_positions = group_positions_by_name(
        owned_debts, creditors, tables.campaigns, "negociador"
    )
    positions = with_aging(
        filter_routable_rows(named_positions, "campaign_name", "campanha"), rules
    )
    return build_list_rows(
        positions.drop("oldest_due_ts", "days_overdue"), debtors, tables.phones
    )


def build_list_rows(
    positions: DataFrame,
    debtors: DataFrame,
    phones: DataFrame,
    duplicate_debtor_positions: DataFrame | None = None,
) -> DataFrame:
    """Join distinct ``positions`` to ``debtors`` to build list rows with a ``phone_list``.

    The row key is every column of both inputs except ``debtor_id``. Most debtors have no duplicate
    and use a precomputed phone list, so their phones are not repeated per campaign and creditor.
    If given, ``duplicate_debtor_positions`` replaces ``positions`` for duplicate debtors.
    """
    keys = _row_keys(positions, debtors)
    debtors = materialize(debtors)
    unique_debtors, duplicate_debtors = _split_by_shared_identity(debtors)
    skew_threshold = min(_PHONE_SKEW_THRESHOLD, rows_per_task(phones.sparkSession))
    has_skew = not find_skewed_keys(
        phones.dropna(subset="person_id"), ["person_id"], skew_threshold
    ).isEmpty()
    person_ids = debtors.select(F.col("debtor_id").alias("person_id"))
    # The ranking reuses the partitioning of this join.
    ranked_phones = rank_phones(
        phones.join(person_ids, "person_id", "left_semi"), probe=has_skew
    )
    debtor_phones = phone_lists(ranked_phones).withColumnRenamed(
        "person_id", "debtor_id"
    )
    unique_rows = lookup_join(
        positions, unique_debtors.join(debtor_phones, "debtor_id", "left"), "debtor_id"
    )

    slots = _join_debtor_slots(duplicate_debtors, ranked_phones)
    if has_skew:
        slots = materialize(_prune_slots(materialize(slots)).select(*slots.columns))
    row_slots = _join_slots_to_positions(
        positions if duplicate_debtor_positions is None else duplicate_debtor_positions,
        duplicate_debtors,
        slots,
    )
    merged_slots = merge_slots(row_slots, keys, "dialable")
    merged_slots = merged_slots.withColumn(
        "phone", F.when(F.col("dialable") == 1, digits_only("raw_phone"))
    )
    # Sort undialable slots last instead of dropping them, to preserve rows that have no phone.
    order_by = [F.col("phone").isNull(), *SLOT_KEY]
    merged_rows = collect_top_n(
        merged_slots, keys, order_by, "phone", MAX_PHONES, "phone_list"
    )
    return unique_rows.select(
        *keys, empty_if_null("phone_list").alias("phone_list")
    ).union(merged_rows.select(*keys, F.array_compact("phone_list")))


def build_slot_rows(
    positions: DataFrame, debtors: DataFrame, ranked_phones: DataFrame
) -> DataFrame:
    """Like :func:`build_list_rows`, but return one row per slot, or a null slot if none exist."""
    slots = _join_slots_to_positions(
        positions, debtors, ranked_phones.withColumnRenamed("person_id", "debtor_id")
    )
    return merge_slots(slots, _row_keys(positions, debtors))


def split_slot_rows(
    positions: DataFrame, debtors: DataFrame, ranked_phones: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`collect_slot_arrays` for regular debtors, :func:`build_slot_rows` for others.

    A regular debtor's arrays are built once and joined to their positions last, which avoids
    reshuffling phones per campaign and creditor. The others are duplicate debtors and those with
    too many positions or phones for one task. ``ranked_phones`` must already be materialized.
    Both results are materialized.
    """
    positions, debtors = materialize(positions), materialize(debtors)
    slots = ranked_phones.withColumnRenamed("person_id", "debtor_id")
    _, duplicate_debtors = _split_by_shared_identity(debtors)
    # A debtor's row count is positions times slots, so limit each to the square root.
    skew_threshold = isqrt(rows_per_task(ranked_phones.sparkSession))
    slow_path_ids = materialize(
        duplicate_debtors.select("debtor_id")
        .union(find_skewed_keys(positions, ["debtor_id"], skew_threshold))
        .union(slots.where(F.col("slot") == skew_threshold).select("debtor_id"))
    )
    slot_arrays = collect_slot_arrays(
        anti_join(slots, slow_path_ids, ["debtor_id"]), ["debtor_id"]
    )
    # With the skewed keys removed, plain joins can share one partitioning.
    regular_rows = materialize(
        anti_join(positions, slow_path_ids, ["debtor_id"])
        .join(debtors, "debtor_id")
        .join(slot_arrays, "debtor_id", "left")
        .drop("debtor_id")
    )
    slow_path_inputs = (
        semi_join(df, slow_path_ids, ["debtor_id"])
        for df in (positions, debtors, slots)
    )
    return regular_rows, materialize(build_slot_rows(*slow_path_inputs))


def to_dialer_layout(list_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Project list rows to the dialer's 24-column schema, followed by ``extra_cols``."""
    return list_rows.select(
        F.col("document").alias("cod"),
        F.col("document").alias("cpfcnpj_cliente"),
        F.col("debtor_name").alias("nome_razao_social"),
        "campanha",
        *(
            phone.alias(name)
            for phone, name in zip(phones_to_columns("phone_list"), PHONE_COLUMNS)
        ),
        *extra_cols,
    )


def _debts_and_creditors(tables: Tables, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return the overdue debts and their creditors.

    Creditors are few and heavily skewed, so they are extracted and broadcast if small enough.
    """
    debts = materialize(
        overdue_debts(tables.ledger, rules, "campaign_id", "creditor_id")
    )
    creditor_ids = debts.select(F.col("creditor_id").alias("person_id")).dropna()
    return debts, broadcast_if_small(
        semi_join(tables.persons.drop("document"), creditor_ids, ["person_id"])
    )


def _debts_creditors_and_debtors(
    tables: Tables, rules: Rules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return :func:`_debts_and_creditors` plus the :func:`callable_debtors` of those debts.

    This limits downstream duplicate detection and phone ranking to persons with an overdue debt.
    """
    debts, creditors = _debts_and_creditors(tables, rules)
    debtor_ids = debts.select("debtor_id").distinct()
    return (
        debts,
        creditors,
        callable_debtors(tables, rules).join(debtor_ids, "debtor_id", "left_semi"),
    )


def _row_keys(positions: DataFrame, debtors: DataFrame) -> list[str]:
    return [
        name for name in (*positions.columns, *debtors.columns) if name != "debtor_id"
    ]


def _split_by_shared_identity(debtors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``debtors`` into those with a unique identity and possible duplicates.

    Identities are compared by hash. A collision only routes two persons through the slow path.
    """
    hashed = debtors.withColumn("identity", F.xxhash64(*IDENTITY_KEY))
    duplicate_hashes = hashed.groupBy("identity").count().where(F.col("count") > 1)
    duplicates = materialize(semi_join(hashed, duplicate_hashes, ["identity"]))
    return anti_join(hashed, duplicates, ["identity"]).drop(
        "identity"
    ), duplicates.drop("identity")


def _join_debtor_slots(debtors: DataFrame, ranked_phones: DataFrame) -> DataFrame:
    # A plain join can reuse the partitioning from the ranking step.
    return ranked_phones.withColumnRenamed("person_id", "debtor_id").join(
        debtors, "debtor_id"
    )


def _join_slots_to_positions(
    positions: DataFrame, debtors: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each slot once per position of its debtor, with a null slot for debtors without any.

    Slots are joined in chunks and exploded only after repartitioning by position, so the fan-out
    for a debtor with many positions does not land in a single task.
    """
    slot_chunks = slots.groupBy(
        "debtor_id", F.floor(F.col("slot") / _SLOTS_PER_CHUNK)
    ).agg(F.collect_list(F.struct(*SLOT_KEY, "raw_phone", "dialable")).alias("slots"))
    debtors_with_slots = debtors.join(
        slot_chunks.select("debtor_id", "slots"), "debtor_id", "left"
    )
    return (
        lookup_join(positions, debtors_with_slots, "debtor_id")
        .repartition(shuffle_partitions(slots.sparkSession), *positions.columns)
        .select(*_row_keys(positions, debtors), F.inline_outer("slots"))
    )


def _prune_slots(slots: DataFrame) -> DataFrame:
    """Drop slots that cannot appear in any list row, before the join fans them out.

    Only persons with the same identity share rows. A slot that is dialable for none of them never
    yields a phone, and one that is dialable for all who have it always does. Once a person has
    ``MAX_PHONES`` always-dialable slots, their later slots cannot affect the result.
    """
    dialable = F.col("dialable") == 1
    slot_flags = slots.groupBy(*IDENTITY_KEY, *SLOT_KEY).agg(
        F.bool_or(dialable).alias("possible"), F.bool_and(dialable).alias("certain")
    )
    slots = lookup_join(
        slots,
        slot_flags.where("possible"),
        [*IDENTITY_KEY, *SLOT_KEY],
        match_nulls=True,
    )
    cutoff_slots = (
        top_n_per_group(
            slots.where("certain"), ["debtor_id"], SLOT_KEY, MAX_PHONES, "position"
        )
        .where(F.col("position") == MAX_PHONES)
        .select("debtor_id", F.struct(*SLOT_KEY).alias("full_at"))
    )
    return lookup_join(slots, cutoff_slots, "debtor_id", "left").where(
        F.col("full_at").isNull() | (F.struct(*SLOT_KEY) <= F.col("full_at"))
    )
