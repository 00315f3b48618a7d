"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the source table directory. Every
stage except the last filters its input and preserves the schema. Rows with a null ``doc_id``
cannot be evaluated and are dropped; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.llm.corpus import read_table
from duecall.llm.decontamination import find_benchmark_matches
from duecall.llm.jobs import export_tokens, train_and_score_toxicity
from duecall.llm.mixing import mix_sources
from duecall.llm.near_duplicates import group_near_duplicates
from duecall.operators.joins import broadcast_if_small
from duecall.session import resolve_output_dir
from duecall.sources.scratch import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using terms learned from ``labels``."""
    scored = train_and_score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, scored.where("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the smallest id."""
    return _exclude_rejected(docs, group_near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return _exclude_rejected(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def level_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scheduled until a source is exhausted, capping weights at the average."""
    return _exclude_rejected(docs, mix_sources(docs).where("not in_mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new shared ``token_dir`` and return each document's location."""
    token_dir = resolve_output_dir(spark, None)
    return export_tokens(docs, token_dir).withColumn("token_dir", F.lit(token_dir))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", level_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    output_dir = resolve_output_dir(spark, None)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, broadcasting them if small to avoid shuffling the text."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    docs_with_id = docs.where(F.col("doc_id").isNotNull()).alias("docs")
    return docs_with_id.join(
        rejected_ids.alias("ids"), F.col("docs.doc_id") == F.col("ids.doc_id"), "anti"
    )
