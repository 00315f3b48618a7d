"""Data quality checks to run on the source tables before the daily jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.json_values import exceeds_parser_limits, parse_json
from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.session import materialize, resolve_output_dir
from duecall.sources.stored import StoredTable
from duecall.sources.tables import Source, Tables

# Maps each table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "ledger": {
        "debtor_id": "persons",
        "creditor_id": "persons",
        "campaign_id": "campaigns",
    },
    "phones": {"person_id": "persons"},
    "assignments": {
        "person_id": "persons",
        "campaign_id": "campaigns",
        "owner_id": "negotiators",
    },
}
PRIMARY_KEYS = {
    "persons": "person_id",
    "campaigns": "campaign_id",
    "negotiators": "user_id",
}

JSON_COLUMNS = {"contacts": "extra", "campaign_pages": "body", "responses": "body"}


def orphan_references(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count, per foreign key, the rows that reference a missing person, campaign or negotiator.

    Full orphan rows are written to ``quarantine/orphans/<table>``, with the violated foreign key
    in ``link``.
    """
    tables = Tables(spark, source)
    base_dir = resolve_output_dir(spark, output_dir)
    foreign_keys = [
        (name, column) for name, columns in FOREIGN_KEYS.items() for column in columns
    ]
    counts = materialize(
        reduce(DataFrame.union, (_count_references(tables, *fk) for fk in foreign_keys))
    )
    orphan_ids = broadcast_if_small(counts.select("link", "orphan_id").dropna())
    for name in FOREIGN_KEYS:
        quarantine = StoredTable(spark, f"{base_dir}/quarantine/orphans/{name}")
        quarantine.replace(_orphan_rows(getattr(tables, name), name, orphan_ids))

    fk_names = F.lit([f"{name}.{column}" for name, column in foreign_keys])
    all_foreign_keys = spark.range(1, numPartitions=1).select(
        F.explode(fk_names).alias("link")
    )
    row_count = F.coalesce("rows", F.lit(0))
    return (
        counts.unionByName(all_foreign_keys, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.col("is_null"), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.col("orphan_id").isNotNull(), row_count).otherwise(0)).alias(
                "orphan_count"
            ),
            F.count("orphan_id").alias("orphan_ids"),
        )
    )


def json_document_check(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count, per table, the JSON documents that are missing, valid, invalid or oversized.

    Oversized documents exceed Spark's parser limits, so no job can use their content. Those rows
    are written in full to ``quarantine/oversized/<table>``.
    """
    tables = Tables(spark, source)
    base_dir = resolve_output_dir(spark, output_dir)
    reports = []
    for name, column in JSON_COLUMNS.items():
        status = (
            F.when(F.isnull(column), "missing")
            .when(parse_json(column).isNotNull(), "valid")
            .when(exceeds_parser_limits(column), "oversized")
            .otherwise("invalid")
        )
        df = getattr(tables, name)
        quarantine = StoredTable(spark, f"{base_dir}/quarantine/oversized/{name}")
        quarantine.replace(df.where(status == "oversized"))
        grouped = df.groupBy(F.lit(name).alias("table_name"), status.alias("verdict"))
        max_bytes = F.max(F.octet_length(column)).alias("largest_bytes")
        reports.append(grouped.agg(F.count("*").alias("row_count"), max_bytes))
    return reduce(DataFrame.union, reports)


def _count_references(tables: Tables, table_name: str, column: str) -> DataFrame:
    """Return a foreign key's row counts: one per orphan id, one for nulls and one for matches."""
    parent_table = FOREIGN_KEYS[table_name][column]
    parent_keys = getattr(tables, parent_table).select(
        F.col(PRIMARY_KEYS[parent_table]).alias("known_id")
    )
    value_counts = (
        getattr(tables, table_name).groupBy(F.col(column).alias("value")).count()
    )
    return (
        value_counts.join(parent_keys, F.col("value") == F.col("known_id"), "left")
        .groupBy(
            F.lit(f"{table_name}.{column}").alias("link"),
            F.col("value").isNull().alias("is_null"),
            F.when(F.col("known_id").isNull(), F.col("value")).alias("orphan_id"),
        )
        .agg(F.sum("count").alias("rows"))
    )


def _orphan_rows(df: DataFrame, table_name: str, orphan_ids: DataFrame) -> DataFrame:
    """Return each row of ``df`` once per violated foreign key (``link``), in a single scan."""
    flagged = df
    for column in FOREIGN_KEYS[table_name]:
        ids = orphan_ids.where(F.col("link") == f"{table_name}.{column}").toDF(
            f"{column}_link", column
        )
        flagged = lookup_join(flagged, ids, column, "left")
    violation_cols = [f"{column}_link" for column in FOREIGN_KEYS[table_name]]
    violated_fk = F.explode(F.array_compact(F.array(*violation_cols))).alias("link")
    return flagged.dropna(how="all", subset=violation_cols).select(
        *df.columns, violated_fk
    )
