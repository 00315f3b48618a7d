"""Case assignment that balances the workload across a campaign's team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.operators.ranking import with_row_number

# Bin size for the range join between case numbers and the ranges assigned to team members.
_BLOCK_SIZE = 256


def assign_unowned_cases(unowned: DataFrame, owned: DataFrame) -> DataFrame:
    """Assign each ``unowned`` case a ``new_owner_id`` from its campaign's existing case owners.

    Quotas match a greedy assignment of each case to the least loaded member, with ties broken by
    smallest id. They can be computed from the loads alone, so the cases only need a row number,
    which is assigned in a deterministic pseudo-random order.
    """
    team_loads = owned.groupBy("campaign_id", "owner_id").agg(
        F.count("*").alias("load")
    )
    backlog = unowned.groupBy("campaign_id").agg(F.count("*").alias("backlog"))
    ranges = _case_ranges(team_loads.join(backlog, "campaign_id"))
    blocks = F.sequence(
        F.floor(F.col("first_no") / _BLOCK_SIZE),
        F.floor(F.col("last_no") / _BLOCK_SIZE),
    )
    ranges = ranges.withColumn("block", F.explode(blocks))

    order_by = [F.xxhash64("debtor_id"), "debtor_id"]
    numbered = with_row_number(unowned, ["campaign_id"], order_by, "case_no")
    numbered = numbered.withColumn("block", F.floor(F.col("case_no") / _BLOCK_SIZE))
    in_range = F.col("case_no").between(F.col("first_no"), F.col("last_no"))
    assigned = lookup_join(numbered, ranges, ["campaign_id", "block"], "left")
    assigned = assigned.where(F.col("new_owner_id").isNull() | in_range)
    team_sizes = broadcast_if_small(team_loads.groupBy("campaign_id").count())
    return lookup_join(assigned, team_sizes, "campaign_id", "left").select(
        "debtor_id",
        "campaign_id",
        "new_owner_id",
        F.coalesce("count", F.lit(0)).alias("team_size"),
    )


def _case_ranges(team_loads: DataFrame) -> DataFrame:
    """Compute the range of case numbers, ``first_no`` to ``last_no``, assigned to each member."""
    campaign_window = Window.partitionBy("campaign_id")
    load_window = campaign_window.orderBy("load", "owner_id")
    owner_window = campaign_window.orderBy("owner_id")
    # A member gets cases only if the backlog is large enough to raise all lower loads to theirs.
    load_deficit = F.col("load") * F.row_number().over(load_window) - F.sum(
        "load"
    ).over(load_window)
    assignees = team_loads.withColumn("lift", load_deficit).where(
        F.col("lift") <= F.col("backlog")
    )

    total_load = F.sum("load").over(campaign_window) + F.col("backlog")
    assignee_count = F.count("*").over(campaign_window)
    extra_case = (
        F.row_number().over(owner_window) <= total_load % assignee_count
    ).cast("long")
    return (
        assignees.withColumn(
            "quota", F.floor(total_load / assignee_count) + extra_case - F.col("load")
        )
        .withColumn("last_no", F.sum("quota").over(owner_window))
        .where(F.col("quota") > 0)
        .select(
            "campaign_id",
            F.col("owner_id").alias("new_owner_id"),
            (F.col("last_no") - F.col("quota") + 1).alias("first_no"),
            "last_no",
        )
    )
