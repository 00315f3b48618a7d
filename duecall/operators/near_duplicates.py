"""An exact similarity join on tax ids and names that avoids an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.operators.joins import fan_out_join, lookup_join, semi_join
from duecall.session import materialize, shuffle_partitions

_TAX_PAIR_COLUMNS = ("tax_a", "tax_b", "digit_no")
# With this block size, at most a million tax ids can share the digits outside a block.
_BLOCK_DIGITS = 6


def find_similar_tax_ids(persons_df: DataFrame) -> DataFrame:
    """Return all pairs of tax ids ``tax_a`` < ``tax_b`` that differ only at ``digit_no``.

    Such ids are equal once that digit is masked. Ids with the same masked value are aggregated
    into a ten-bit bitmap, one bit per observed digit, which bounds the size of each group.
    """
    position = F.col("digit_no")
    digit = F.col("tax_id").substr(position, F.lit(1)).cast("int")
    # The masked id is cheaper to shuffle as a long; the leading 1 preserves leading zeros.
    masked_id = F.concat(F.lit("1"), F.overlay("tax_id", F.lit("0"), position)).cast(
        "long"
    )
    digits_seen = F.filter(
        F.sequence(F.lit(0), F.lit(9)), lambda d: F.getbit("seen", d) == 1
    )

    def restore_tax_id(digit_col: str) -> Column:
        masked_text = F.substr(F.col("blanked").cast("string"), F.lit(2))
        return F.overlay(masked_text, F.col(digit_col).cast("string"), position)

    return (
        _partition_by_blocking_key(persons_df)
        .withColumn("digit_no", F.explode("places"))
        .groupBy("outside", masked_id.alias("blanked"), "digit_no")
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), digit)).alias("seen"))
        .where(F.bit_count("seen") > 1)
        .withColumn("digit_a", F.explode(digits_seen))
        .withColumn(
            "digit_b", F.explode(F.filter(digits_seen, lambda d: d > F.col("digit_a")))
        )
        .select(
            restore_tax_id("digit_a").alias("tax_a"),
            restore_tax_id("digit_b").alias("tax_b"),
            "digit_no",
        )
    )


def find_near_duplicates(persons_df: DataFrame, max_edits: int) -> DataFrame:
    """Return all person pairs with tax ids one digit apart and names within ``max_edits`` edits.

    ``persons_df`` has non-null ``person_id``, ``tax_id`` and ``name``. Duplicate registrations
    are compared once. Names are matched with the pigeonhole filter of Li et al., "Pass-Join"
    (2011): if one name is split into ``max_edits + 1`` segments, at least one appears unchanged
    in the other, near its original position. So even for two skewed tax ids, only names that
    share a segment are compared.
    """
    persons_df = materialize(persons_df)
    tax_pairs_df = materialize(find_similar_tax_ids(persons_df))
    # Filter first, so that names are shuffled only for persons with a paired tax id.
    paired_ids_df = tax_pairs_df.select(
        F.explode(F.array("tax_a", "tax_b")).alias("tax_id")
    )
    persons_df = materialize(semi_join(persons_df, paired_ids_df, ["tax_id"]))
    persons_a_df = persons_df.toDF("id_a", "tax_a", "name_a")
    persons_b_df = persons_df.toDF("id_b", "tax_b", "name_b")
    names_a_df = (
        lookup_join(persons_a_df, tax_pairs_df, "tax_a")
        .select(*_TAX_PAIR_COLUMNS, "name_a")
        .distinct()
    )
    names_b_df = (
        lookup_join(persons_b_df, tax_pairs_df, "tax_b")
        .select(*_TAX_PAIR_COLUMNS, "name_b")
        .distinct()
    )

    base_positions = [(index, 0, 0) for index in range(max_edits + 1)]
    probe_positions = [
        (index, length_diff, shift)
        for index in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    candidates_df = lookup_join(
        _explode_name_segments(names_b_df, "name_b", max_edits + 1, probe_positions),
        _explode_name_segments(names_a_df, "name_a", max_edits + 1, base_positions),
        [*_TAX_PAIR_COLUMNS, "piece"],
    )
    matches_df = (
        candidates_df.withColumn(
            "name_distance", F.levenshtein("name_a", "name_b", max_edits)
        )
        .where(F.col("name_distance") >= 0)
        .drop("piece")
        .distinct()
    )
    matched_a_df = materialize(
        fan_out_join(persons_a_df, materialize(matches_df), ["tax_a", "name_a"])
    )
    pairs_df = fan_out_join(persons_b_df, matched_a_df, ["tax_b", "name_b"])
    return pairs_df.select(
        F.least("id_a", "id_b").alias("person_a"),
        F.greatest("id_a", "id_b").alias("person_b"),
        "digit_no",
        "name_distance",
    )


def _partition_by_blocking_key(persons_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``tax_id`` and digit block, partitioned by blocking key.

    ``places`` holds the block's digit positions, and the blocking key ``outside`` is a hash of the
    remaining digits. Ids that differ in one digit share the key for that digit's block, so they
    are co-located, and each id is shuffled once per block instead of once per digit.
    """
    tax_id = F.substr(F.col("number").cast("string"), F.lit(2))
    start = F.col("start")
    block_starts = F.sequence(F.lit(1), F.length(tax_id), F.lit(_BLOCK_DIGITS))
    blocking_key = F.hash(F.overlay(tax_id, F.lit(""), start, _BLOCK_DIGITS))
    positions = F.sequence(start, F.least(start + _BLOCK_DIGITS - 1, F.length(tax_id)))
    # A task holds both the partial and the final aggregation state, so halve its input.
    num_partitions = 2 * shuffle_partitions(persons_df.sparkSession)
    return (
        persons_df.select(F.concat(F.lit("1"), "tax_id").cast("long").alias("number"))
        .distinct()
        .withColumn("start", F.explode(block_starts))
        .repartition(num_partitions, blocking_key)
        .select(
            tax_id.alias("tax_id"),
            positions.alias("places"),
            blocking_key.alias("outside"),
        )
    )


def _explode_name_segments(
    df: DataFrame, name_col: str, num_segments: int, positions: list[tuple]
) -> DataFrame:
    """Explode to one row per position, with the hash of that ``name_col`` segment in ``piece``.

    A position ``(index, length_diff, shift)`` locates segment ``index`` in a name that is
    ``length_diff`` shorter and split into ``num_segments`` equal segments, offset by ``shift``.
    """
    index, length_diff, shift = (F.col("place")[i] for i in range(3))
    length = F.length(name_col) - length_diff
    start, end = (
        F.floor(length * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    segment_hash = F.xxhash64(
        length, index, F.col(name_col).substr(start + shift + 1, end - start)
    )
    exploded_positions = F.explode(F.lit([list(position) for position in positions]))
    return df.withColumn("place", exploded_positions).select(
        *df.columns, segment_hash.alias("piece")
    )
