"""Near-duplicate detection using SuperMinHash LSH, exact verification and union-find.

Candidate pairs are never materialized, since their number is quadratic in the size of a cluster.
Candidates are verified in bounded-size batches (tiles), each of which returns a spanning forest.

1. Deduplicate texts with identical shingle sets.
2. Compare texts that share the same minimum neighbour ID across their LSH buckets. Groups too
   large for one tile are hash-partitioned into tiles twice, independently, which connects even a
   huge cluster of near-duplicates at linear cost.
3. In buckets that still span multiple components, verify all pairs except those within the same
   large component. No candidate edge that could change the result is skipped.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.llm import superminhash
from duecall.llm.arrays import to_list_array
from duecall.llm.corpus import select_texts, with_block_count
from duecall.llm.links import union_find
from duecall.llm.tasks import Columns, map_groups, map_slices
from duecall.operators.components import connected_components
from duecall.operators.joins import lookup_join, semi_join
from duecall.session import materialize
from duecall.sources.scratch import Materializer, scratch_tables

# Shorter texts count as this many bytes, which bounds the number of documents per block.
_MIN_DOCUMENT_WEIGHT = 4096


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in
    the connected component) and ``kept`` (whether that is the document's own ID). Text is split on
    ASCII whitespace, and A to Z are lowercased. Every edge is verified on the full shingle sets.

    A text shorter than ``shingle_words`` forms a single shingle. A text that is null or has no
    words has no shingles and matches nothing. Rows with a null ID are dropped, and rows that share
    an ID are treated as one document.

    Args:
        miss_rate: Acceptable probability that a pair exactly at the threshold shares no LSH band.
        block_bytes: Target bytes of text per block; a task compares at most two blocks at once.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have words"
        )
    texts = select_texts(documents)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with scratch_tables(documents.sparkSession) as store:
        rows_per_band = superminhash.choose_rows_per_band(threshold, miss_rate)
        sketches = store(_compute_sketches(texts, shingle_words, rows_per_band))
        distinct_sketches = store(
            sketches.where("n_shingles > 0")
            .groupBy("set_low", "set_high", "buckets")
            .agg(F.min("doc_id").alias("doc_id"), F.max("weight").alias("weight"))
        )
        members = store(_find_shared_buckets(distinct_sketches))
        min_neighbours = store(
            members.groupBy("doc_id", "weight").agg(F.min("leader").alias("home"))
        )
        candidates = store(semi_join(texts, min_neighbours, ["doc_id"]))

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            return _spanning_links(
                lookup_join(tiles, candidates, "doc_id"), shingle_words, exact_threshold
            )

        components = _find_document_components(
            verify_tiles(_build_initial_tiles(min_neighbours, block_bytes))
        )
        unresolved = store(
            _find_unresolved_members(
                members, _with_component(min_neighbours, components)
            )
        )
        if not unresolved.isEmpty():
            extra_edges = verify_tiles(
                _build_remaining_tiles(unresolved, block_bytes, store)
            )
            components = _find_document_components(extra_edges.union(components))

        component_lookup = _with_component(distinct_sketches, components).select(
            "set_low", "set_high", "component_id"
        )
        return materialize(
            lookup_join(sketches, component_lookup, ["set_low", "set_high"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, rows_per_band: int
) -> DataFrame:
    """Compute each text's shingle count, set fingerprint, block ``weight`` and LSH ``buckets``."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = superminhash.build_shingle_sets(batch["text"], shingle_words)
        band_keys = superminhash.compute_band_keys(
            superminhash.compute_signatures(shingle_sets), rows_per_band
        )
        buckets = to_list_array(
            band_keys.ravel(), np.full(len(band_keys), band_keys.shape[1])
        )
        low, high = superminhash.compute_fingerprints(shingle_sets).T
        return [
            batch["doc_id"],
            batch["weight"],
            shingle_sets.sizes,
            low,
            high,
            buckets,
        ]

    return map_slices(
        texts.withColumn(
            "weight", F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_WEIGHT))
        ),
        sketch_batch,
        "doc_id long, weight long, n_shingles long, set_low long, set_high long, "
        "buckets array<long>",
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-document ``bucket``, with its minimum ID as ``leader``."""
    members = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    return lookup_join(members, bucket_stats.where("n > 1").drop("n"), "bucket")


def _build_initial_tiles(min_neighbours: DataFrame, block_bytes: int) -> DataFrame:
    """Assign one ``tile`` per ``home`` group, splitting large groups by two independent hashes."""
    return (
        with_block_count(min_neighbours, ["home"], block_bytes, F.col("weight"))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2)))))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "cut"), "blocks"))
        .select("doc_id", F.xxhash64("home", "cut", "block").alias("tile"))
    )


def _find_unresolved_members(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bucket's minimum ``home`` as ``pool``."""
    labelled_members = lookup_join(
        members.select("bucket", "doc_id"), documents, "doc_id"
    )
    buckets = labelled_members.groupBy("bucket").agg(
        F.min("home").alias("pool"),
        (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
    )
    return lookup_join(
        labelled_members, buckets.where("is_mixed").drop("is_mixed"), "bucket"
    )


def _build_remaining_tiles(
    members: DataFrame, block_bytes: int, store: Materializer
) -> DataFrame:
    """Build two-block tiles that cover every pair sharing a bucket but not a component.

    A large component gets dedicated blocks, which need not be compared with each other. Documents
    from neighbouring small components are pooled, so few blocks are compared with the large one.
    """
    documents = members.groupBy("doc_id", "component_id", "weight").agg(
        F.min("pool").alias("pool")
    )
    sized_documents = with_block_count(
        documents, ["component_id"], block_bytes // 2, F.col("weight")
    )
    keyed_documents = sized_documents.select(
        "doc_id",
        "weight",
        (F.col("blocks") > 1).alias("is_large"),
        F.when(F.col("blocks") > 1, F.col("component_id"))
        .otherwise(F.col("pool"))
        .alias("lane"),
    )
    blocks = store(
        with_block_count(
            keyed_documents, ["is_large", "lane"], block_bytes, F.col("weight")
        ).select(
            "doc_id",
            F.when(F.col("is_large"), F.col("lane")).alias("large_id"),
            F.xxhash64(
                "is_large", "lane", F.pmod(F.xxhash64("doc_id"), "blocks")
            ).alias("block"),
        )
    )
    bucket_blocks = (
        lookup_join(members, blocks, "doc_id")
        .select("bucket", "block", "large_id")
        .distinct()
    )
    return (
        _build_block_pairs(store(bucket_blocks))
        .join(blocks, "block")
        .select("doc_id", "tile")
    )


def _build_block_pairs(bucket_blocks: DataFrame) -> DataFrame:
    """Return (``tile``, ``block``) rows, with one tile per same-bucket block pair to compare."""
    largest_components = bucket_blocks.groupBy("bucket").agg(
        F.mode("large_id", True).alias("largest_id")
    )
    is_minor = F.coalesce(F.col("large_id") != F.col("largest_id"), F.lit(True))
    minor_blocks = lookup_join(bucket_blocks, largest_components, "bucket").where(
        is_minor
    )
    partner_blocks = bucket_blocks.toDF("bucket", "partner", "partner_large_id")
    return (
        minor_blocks.join(partner_blocks, "bucket")
        .where(F.coalesce(F.col("large_id") != F.col("partner_large_id"), F.lit(True)))
        .select(
            F.array_distinct(F.sort_array(F.array("block", "partner"))).alias("pair")
        )
        .distinct()
        .select(F.xxhash64("pair").alias("tile"), F.explode("pair").alias("block"))
    )


def _spanning_links(
    tiles: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Verify each tile and link each document to the minimum ID of its component in that tile."""

    def verify_tile(tile: pa.Table) -> Iterator[Columns]:
        tile = tile.sort_by("doc_id")
        shingle_sets = superminhash.build_shingle_sets(tile["text"], shingle_words)
        doc_ids = tile["doc_id"].to_numpy()
        roots = doc_ids[
            union_find(
                len(doc_ids), *superminhash.find_similar_pairs(shingle_sets, threshold)
            )
        ]
        yield [doc_ids[roots != doc_ids], roots[roots != doc_ids]]

    return map_groups(tiles, ["tile"], verify_tile, "doc_id long, root_id long")


def _find_document_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("doc_id", "component_id")


def _with_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(documents, components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
