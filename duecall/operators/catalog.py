"""The dialer's campaign catalog, parsed from stored listing pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions import verbatim_json
from duecall.functions.arrays import evaluate_once
from duecall.functions.json_values import (
    is_falsy,
    is_object,
    json_array,
    json_at,
    json_integer,
    json_string,
    parse_json,
)
from duecall.functions.text import non_empty
from duecall.operators.joins import lookup_join
from duecall.operators.ranking import with_row_number
from duecall.session import materialize

CAMPAIGN_ID = "dialer_campaign_id"


def parse_page_campaigns() -> Column:
    """Parse a page's campaign objects into an array of ``item_no``, id, ``name`` and ``active``.

    An id or name of the wrong JSON type becomes null. Campaigns are active by default.
    """

    def parse_campaign(element: Column, index: Column) -> Column:
        fields = F.struct(
            (index + 1).alias("item_no"),
            json_integer(element, "$.id").alias(CAMPAIGN_ID),
            json_string(element, "$.name").alias("name"),
            (~is_falsy(element, "$.active")).alias("active"),
        )
        return F.when(is_object(element), fields)

    elements = _first_nonempty_array(parse_json("body"), "data", "campaigns")
    return F.array_compact(F.transform(elements, parse_campaign))


def explode_campaigns(pages: DataFrame) -> DataFrame:
    """Explode :func:`parse_page_campaigns` into rows, with each one's full JSON as ``item``."""
    keys = map(verbatim_json.key, ("data", "campaigns"))

    def with_item_json(elements: Column) -> Column:
        return F.transform(
            parse_page_campaigns(),
            lambda campaign: campaign.withField(
                "item", verbatim_json.to_json(elements[campaign["item_no"] - 1])
            ),
        )

    campaigns = F.inline(
        evaluate_once(
            _first_nonempty_array(verbatim_json.parse("body"), *keys), with_item_json
        )
    )
    return pages.select("page_id", "fetched_ts", campaigns).select(
        "page_id", "item_no", "fetched_ts", CAMPAIGN_ID, "name", "active", "item"
    )


def filter_campaigns(
    campaigns: Column, search_text: str = "", only_active: bool = True
) -> Column:
    """Keep campaigns whose name contains ``search_text``, ignoring case. Empty text matches all."""
    if only_active:
        campaigns = F.filter(campaigns, lambda campaign: campaign["active"])
    if search_text:
        search_lower = F.lower(F.lit(search_text))
        campaigns = F.filter(
            campaigns, lambda campaign: F.lower(campaign["name"]).contains(search_lower)
        )
    return campaigns


def campaign_snapshots(pages: DataFrame) -> DataFrame:
    """Return each page's campaigns that have both an id and a name, without their full JSON."""
    snapshots = pages.select("page_id", "fetched_ts", F.inline(parse_page_campaigns()))
    return snapshots.dropna(subset=[CAMPAIGN_ID, "name"])


def latest_campaign_states(seen: DataFrame, *keys: str) -> DataFrame:
    """Reduce :func:`campaign_snapshots` to the latest ``name`` and ``active`` per id and ``keys``."""
    state = F.struct("fetched_ts", "page_id", "item_no", "name", "active")
    latest = seen.groupBy(CAMPAIGN_ID, *keys).agg(F.max(state).alias("state"))
    return latest.select(CAMPAIGN_ID, *keys, "state.name", "state.active")


def campaign_versions(seen: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``name`` and ``active`` from :func:`campaign_snapshots`."""
    states = materialize(latest_campaign_states(seen, "fetched_ts"))
    state_keys = [CAMPAIGN_ID, "name", "active"]
    numbered = with_row_number(states, [CAMPAIGN_ID], ["fetched_ts"], "seen_no")
    numbered = with_row_number(numbered, state_keys, ["fetched_ts"], "seen_alike_no")
    # Gaps and islands: the row number difference is constant while the state is unchanged.
    islands = materialize(
        numbered.groupBy(
            *state_keys, (F.col("seen_no") - F.col("seen_alike_no")).alias("run")
        ).agg(
            F.min("fetched_ts").alias("valid_from"),
            F.min("seen_no").alias("first_no"),
            (F.max("seen_no") + 1).alias("next_no"),
            F.count("*").alias("sighting_count"),
        )
    )
    next_versions = islands.select(
        CAMPAIGN_ID,
        F.col("first_no").alias("next_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        with_row_number(islands, [CAMPAIGN_ID], ["valid_from"], "version_no")
        .join(next_versions, [CAMPAIGN_ID, "next_no"], "left")
        .select(
            CAMPAIGN_ID,
            F.col("version_no").cast("int"),
            "name",
            "active",
            "valid_from",
            "valid_to",
            "sighting_count",
        )
    )


def with_dialer_campaign(df: DataFrame, name_col: str, pages: DataFrame) -> DataFrame:
    """Match ``name_col`` against the current names of the dialer's campaigns.

    Adds the smallest active ``dialer_campaign_id``, ``active_matches`` and ``inactive_matches``.
    Names are trimmed and compared case-insensitively. A null or blank name matches nothing.
    """

    def build_join_key(column: str) -> Column:
        return non_empty(F.trim(F.lower(column))).alias("match_key")

    matches = (
        latest_campaign_states(campaign_snapshots(pages))
        .groupBy(build_join_key("name"))
        .agg(
            F.min(F.when(F.col("active"), F.col(CAMPAIGN_ID))).alias(CAMPAIGN_ID),
            F.count_if("active").alias("active_matches"),
            F.count_if(~F.col("active")).alias("inactive_matches"),
        )
    )
    joined = lookup_join(
        df.select("*", build_join_key(name_col)), matches, "match_key", "left"
    )
    return joined.drop("match_key").fillna(0, ["active_matches", "inactive_matches"])


def _first_nonempty_array(body: Column, first_key: str, second_key: str) -> Column:
    """Return the array at ``first_key`` if it is non-empty, otherwise the one at ``second_key``."""
    first_path = f"$['{first_key}']"
    second_path = f"$['{second_key}']"

    def select_array(parsed: Column) -> Column:
        has_first = json_at(parsed, f"{first_path}[0]").isNotNull()
        return F.when(has_first, json_array(parsed, first_path)).otherwise(
            json_array(parsed, second_path)
        )

    return evaluate_once(body, select_array)
