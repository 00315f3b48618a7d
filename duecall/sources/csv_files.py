"""Readers for CSV call lists stored as files rather than in the ``mailing_files`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecall.functions.csv_text import BYTE_ORDER_MARK, SEPARATOR
from duecall.functions.text import non_empty
from duecall.operators.contacts import TEXT_FIELDS
from duecall.operators.csv_contacts import DIALER_COLUMNS, ColumnMap
from duecall.sources.filesystem import source_file_name
from duecall.sources.schemas import conform_to_schema


def read_contacts(
    spark: SparkSession, path: str, colmap: ColumnMap = DIALER_COLUMNS
) -> DataFrame:
    """Read contacts from CSV files with the same layout. Raises if ``path`` does not exist.

    Spark streams each file, so files can be any size. All values are read as strings.
    """
    raw_df = spark.read.csv(
        path,
        sep=SEPARATOR,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
    )
    headers = [header.removeprefix(BYTE_ORDER_MARK) for header in raw_df.columns]
    raw_df = raw_df.toDF(*(f"cell_{index}" for index in range(len(headers))))

    def get_column(header: str | None) -> Column:
        if header not in headers:
            return F.lit(None).cast("string")
        return non_empty(F.col(f"cell_{headers.index(header)}"))

    phones = F.array_compact(
        F.array(*map(get_column, colmap.phones)).cast("array<string>")
    )
    return raw_df.select(
        *(get_column(getattr(colmap, name)).alias(name) for name in TEXT_FIELDS),
        phones.alias("phones"),
    )


def read_mailing_files(
    spark: SparkSession, path: str, mailing_id: int, colmap: ColumnMap | None = None
) -> DataFrame:
    """Read the files at ``path`` as ``mailing_files`` rows for upload to one dialer list."""
    files_df = spark.read.format("binaryFile").load(path)
    mailing_files_df = files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.lit(mailing_id).alias("mailing_id"),
        source_file_name().alias("file_name"),
        F.col("modificationTime").alias("received_ts"),
        (colmap.column() if colmap else F.lit(None)).alias("colmap"),
        "content",
    )
    return conform_to_schema(mailing_files_df, "mailing_files")
