"""Parse CSV call lists with varying layouts into contacts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.functions.arrays import evaluate_once, empty_if_null
from duecall.functions.csv_text import split_cells, split_records
from duecall.functions.text import non_empty
from duecall.operators.contacts import TEXT_FIELDS
from duecall.sources.list_files import PHONE_HEADERS


@dataclass(frozen=True)
class ColumnMap:
    """Mapping from contact fields to CSV headers. Unmapped fields are null."""

    name: str | None = None
    document: str | None = None
    email: str | None = None
    external_id: str | None = None
    phones: Sequence[str] = ()

    def column(self) -> Column:
        """Return the mapping as a struct literal for the ``colmap`` column of input files."""
        text_headers = (
            F.lit(getattr(self, name)).cast("string").alias(name)
            for name in TEXT_FIELDS
        )
        return F.struct(
            *text_headers,
            F.lit(list(self.phones)).cast("array<string>").alias("phones"),
        )


DIALER_COLUMNS = ColumnMap(
    name="NOME / RAZAO SOCIAL",
    document="CPFCNPJ CLIENTE",
    external_id="COD",
    phones=PHONE_HEADERS,
)


def parse_file_contacts(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each file's ``content`` into one contact per data record, keeping ``passthrough_cols``.

    Each file uses its own ``colmap``, or the dialer layout if that is null. A field is null if its
    header is missing, the record is too short or the cell is empty. ``record_no`` is 1-based
    within each file. No shuffle is needed, and headers are resolved once per file.
    """
    colmap = F.coalesce("colmap", DIALER_COLUMNS.column())

    def resolve_indices(header: Column) -> Column:
        def find_index(column_name: Column) -> Column:
            return (F.array_position(header, column_name) - 1).cast("int")

        return F.struct(
            *(find_index(colmap[name]).alias(name) for name in TEXT_FIELDS),
            F.transform(empty_if_null(colmap["phones"]), find_index).alias("phones"),
        )

    def get_cell(index: Column) -> Column:
        return non_empty(F.get("cells", index))

    data_records = F.slice("records", 2, F.array_size("records"))
    return (
        files.withColumn("records", split_records("content"))
        .withColumn(
            "places", evaluate_once(split_cells(F.get("records", 0)), resolve_indices)
        )
        .select(
            *passthrough_cols,
            "places",
            F.posexplode(data_records).alias("index", "record"),
        )
        .withColumn("cells", split_cells(F.col("record")))
        .select(
            *passthrough_cols,
            (F.col("index") + 1).alias("record_no"),
            *(get_cell(F.col("places")[name]).alias(name) for name in TEXT_FIELDS),
            F.array_compact(F.transform("places.phones", get_cell)).alias("phones"),
        )
    )
