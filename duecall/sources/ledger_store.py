"""A persisted ledger replica, updated incrementally from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.session import materialize
from duecall.sources.schemas import SCHEMAS
from duecall.sources.stored import KeyedTable

ENTRY_FIELDS = tuple(name for name in SCHEMAS["ledger"] if name != "entry_id")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest state of each entry by ``change_id``, regardless of input order."""
    is_delete = F.col("op") == "delete"
    change = F.struct(
        F.col("change_id").alias("last_change_id"),
        is_delete.alias("deleted"),
        *(F.when(~is_delete, F.col(name)).alias(name) for name in ENTRY_FIELDS),
    )
    latest_df = changes_df.groupBy("entry_id").agg(F.max(change).alias("change"))
    return latest_df.select("entry_id", "change.*")


class LedgerStore:
    """A ledger table that tracks the ``last_change_id`` applied to each entry.

    Deleted entries are kept as tombstones so that late-arriving older changes cannot restore them.
    """

    def __init__(
        self, spark: SparkSession, path: str, section: Column | None = None
    ) -> None:
        """Open the ledger at ``path``. Writes are clustered by the ``section`` expression."""
        self.table = KeyedTable(spark, path, ["entry_id"], section=section)

    def seed(self, ledger_df: DataFrame) -> None:
        """Write ``ledger_df`` as the initial snapshot, unless the store is already seeded."""
        null_id = F.lit(None).cast("long")
        defaults = {
            "last_change_id": null_id,
            "deleted": F.lit(False),
            "former_debtor_id": null_id,
        }
        self.table.upsert(ledger_df.withColumns(defaults), label="seed")

    def merge(self, changes_df: DataFrame, label: str = "") -> DataFrame:
        """Upsert the changes that are newer than the stored entries, in a single commit.

        Returns the upserted entries, each with its previous debtor in ``former_debtor_id``.
        """
        if not (label and self.table.exists(label)):
            latest_df = materialize(get_latest_changes(changes_df))
            stored_df = self.table.read(among=latest_df.select("entry_id")).select(
                "entry_id",
                F.col("last_change_id").alias("applied_id"),
                F.col("debtor_id").alias("former_debtor_id"),
            )
            is_newer = F.col("applied_id").isNull() | (
                F.col("last_change_id") > F.col("applied_id")
            )
            updates_df = (
                stored_df.join(latest_df, "entry_id", "right")
                .where(is_newer)
                .drop("applied_id")
            )
            self.table.upsert(updates_df, label=label)
        return self.table.versions.last_append(label)

    def entries(self) -> DataFrame:
        """Return the current entries, excluding tombstones."""
        current_df = self.table.read().where(~F.col("deleted"))
        return current_df.select("entry_id", *ENTRY_FIELDS, "last_change_id")
