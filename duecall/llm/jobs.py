"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

``source`` contains ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``, each as
``<name>.parquet``. Jobs that write files use ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.llm.corpus import read_table
from duecall.llm.decontamination import find_benchmark_matches
from duecall.llm.embedding_duplicates import find_embedding_duplicates
from duecall.llm.html_text import extract_text
from duecall.llm.language_model import score_texts
from duecall.llm.mixing import mix_sources
from duecall.llm.near_duplicates import group_near_duplicates
from duecall.llm.sharding import assign_hilbert_shards, write_shards
from duecall.llm.substrings import deduplicate_substrings
from duecall.llm.token_files import read_token_files, write_token_files
from duecall.llm.toxicity import score_toxicity
from duecall.llm.toxicity_density import fit_density_effect
from duecall.llm.toxicity_lexicon import fit_lexicon
from duecall.session import resolve_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.7


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the visible text of each page, returning ``page_id``, ``text`` and ``n_chars``."""
    return extract_text(read_table(spark, source, "pages")).withColumn(
        "n_chars", F.length("text")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and summarize each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (the hash of the remaining words
    joined by single spaces) and ``n_spans``.
    """
    deduplicated = deduplicate_substrings(
        read_table(spark, source, "documents"), window=20, keep_spacing=False
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        F.size("removed_spans").alias("n_spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at a cosine threshold of 0.93."""
    return find_embedding_duplicates(
        read_table(spark, source, "embeddings"), threshold=0.93
    )


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the closest item's ``item_id`` and
    ``edit_distance``, which are null for a clean document.
    """
    documents = read_table(spark, source, "documents")
    match_summary = (
        find_benchmark_matches(documents, read_table(spark, source, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("edit_distance", "item_id")).alias("closest"),
        )
    )
    return (
        documents.select("doc_id")
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.edit_distance",
        )
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity; see :func:`train_and_score_toxicity`."""
    documents, labels = (
        read_table(spark, source, name) for name in ("documents", "labels")
    )
    return train_and_score_toxicity(documents, labels)


def train_and_score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a lexicon and a density effect on two thirds of ``labels``, then score ``documents``.

    Returns ``doc_id``, ``held_out`` (its label, if any, was excluded from training), ``score``,
    ``predicted`` (1 if the score is at least 0.7) and ``n_clauses``.
    """
    is_held_out = _in_fold(1, of=3)
    training_labels = labels.where(~is_held_out)
    lexicon = fit_lexicon(documents, training_labels)
    density_effect = fit_density_effect(documents, training_labels, lexicon)
    return score_toxicity(documents, lexicon, density_effect).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a Jaccard threshold of 0.85."""
    return group_near_duplicates(read_table(spark, source, "documents"), threshold=0.85)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the documents."""
    return score_texts(
        read_table(spark, source, "documents"), training=~_in_fold(2, of=7)
    )


def tokenized_documents(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files under ``tokens`` and summarize each from those files."""
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    return export_tokens(read_table(spark, source, "documents"), tokens_dir)


def export_tokens(
    documents: DataFrame, tokens_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``documents`` as token files to a new ``tokens_dir`` and read them back to verify.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of the document's
    token ids as little-endian 32-bit integers. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, tokens_dir, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    return read_token_files(documents.sparkSession, tokens_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a stream position, capping source weights at the mean source size."""
    return mix_sources(read_table(spark, source, "documents"))


def sharded_documents(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents under ``shards`` so that files can be pruned by language, source or size.

    Returns, from the written files: ``doc_id``, ``size`` (the text's bytes plus 8 for the id),
    ``text_crc32``, ``shard``, ``slot`` and ``curve_index``. ``law`` is ``rows``, meaning shards are
    balanced by row count. Changing the shard count moves every boundary, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, source, "documents")
    with_size = documents.withColumn("size", F.octet_length(text).cast("long") + 8)
    sharded = assign_hilbert_shards(
        with_size, ["lang", "source", "size"], NUM_SHARDS, load=F.col("size")
    )
    return write_shards(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards"
    ).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds, reproducibly across tools."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
