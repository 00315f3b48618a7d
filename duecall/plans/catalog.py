"""Jobs that parse, search and version the dialer's catalog and match it to internal campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.operators.catalog import (
    CAMPAIGN_ID,
    campaign_versions,
    filter_campaigns,
    explode_campaigns,
    parse_page_campaigns,
    campaign_snapshots,
    with_dialer_campaign,
)
from duecall.session import resolve_output_dir
from duecall.sources.stored import KeyedTable, StoredTable
from duecall.sources.tables import Source, Tables


def campaign_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Explode the dialer's stored campaign pages into rows, regardless of JSON envelope.

    Unparseable pages produce no rows; ``json_document_check`` reports them.
    """
    return explode_campaigns(Tables(spark, source).campaign_pages)


def search_campaigns(
    spark: SparkSession,
    source: Source,
    text: str = "COBRANÇA",
    only_active: bool = True,
) -> DataFrame:
    """Search each stored page for campaigns whose name contains ``text`` and collect their ids."""
    matches = F.col("matches")
    # The generator blocks predicate pushdown, which would make the filter parse the page again.
    matches_expr = F.explode(
        F.array(filter_campaigns(parse_page_campaigns(), text, only_active))
    )
    return (
        Tables(spark, source)
        .campaign_pages.select("page_id", matches_expr.alias("matches"))
        .where(F.array_size(matches) > 0)
        .select(
            "page_id",
            F.array_size(matches).cast("long").alias("match_count"),
            F.array_compact(matches[CAMPAIGN_ID]).alias("campaign_ids"),
            matches[0]["name"].alias("first_match"),
        )
    )


def catalog_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 table of each dialer campaign's name and active flag.

    New pages are appended to ``catalog_sightings``, and the affected campaigns' versions are
    recomputed in ``catalog_history``. Late-arriving and duplicate pages yield the same history.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    snapshot_log = StoredTable(
        spark, f"{base_dir}/catalog_sightings", clustered_by=CAMPAIGN_ID
    )
    snapshot_log.append(
        snapshot_log.unseen(
            campaign_snapshots(Tables(spark, source).campaign_pages),
            ["page_id", "item_no"],
        )
    )
    history = KeyedTable(spark, f"{base_dir}/catalog_history", [CAMPAIGN_ID])
    history.summarize(snapshot_log, campaign_versions)
    return history.read()


def catalog_name_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each campaign to an active dialer campaign by name, since they share no ids."""
    tables = Tables(spark, source)
    return with_dialer_campaign(tables.campaigns, "name", tables.campaign_pages)
