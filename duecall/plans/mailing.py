"""Build the daily call lists and write them to files."""

from pyspark.sql import DataFrame, SparkSession

from duecall.operators.call_lists import (
    campaign_lists,
    to_dialer_layout,
    negotiator_lists,
)
from duecall.rules import DEFAULT_RULES, Rules
from duecall.session import materialize, resolve_output_dir
from duecall.sources.list_files import (
    BY_CAMPAIGN,
    BY_NEGOTIATOR,
    ListFiles,
    ListPartitioning,
)
from duecall.sources.tables import Source, Tables


def campaign_mailing(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Write one call list per campaign and return the rows in the dialer's layout.

    A list contains the campaign's overdue debtors who have no open agreement and were not reached
    recently, once per creditor, with up to 20 phones. Files are written to ``mailings/campanhas``;
    ``in_parts`` allows a very large list to be split into numbered part files.
    """
    lists = materialize(campaign_lists(Tables(spark, source), rules))
    _files(spark, output_dir, BY_CAMPAIGN, rules).write(lists, in_parts)
    return to_dialer_layout(lists)


def negotiator_mailing(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Write one call list per negotiator and campaign and return the rows with ``negociador``.

    Includes the campaign list debtors whose case owner has a non-null name. Files are written to
    ``mailings/negociadores`` and omit the negotiator column.
    """
    lists = materialize(negotiator_lists(Tables(spark, source), rules))
    _files(spark, output_dir, BY_NEGOTIATOR, rules).write(lists, in_parts)
    return to_dialer_layout(lists, "negociador")


def campaign_mailing_files(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Write the campaign lists and return the manifest that maps lists to files."""
    lists = materialize(campaign_lists(Tables(spark, source), rules))
    return _files(spark, output_dir, BY_CAMPAIGN, rules).write(lists, in_parts)


def negotiator_mailing_files(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Write the negotiator lists and return the manifest that maps lists to files."""
    lists = materialize(negotiator_lists(Tables(spark, source), rules))
    return _files(spark, output_dir, BY_NEGOTIATOR, rules).write(lists, in_parts)


def campaign_csv_records(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the campaign lists and read back every record exactly as the dialer will receive it."""
    lists = materialize(campaign_lists(Tables(spark, source), rules))
    files = _files(spark, output_dir, BY_CAMPAIGN, rules)
    return files.read_records(files.write(lists))


def _files(
    spark: SparkSession,
    output_dir: str | None,
    partitioning: ListPartitioning,
    rules: Rules,
) -> ListFiles:
    return ListFiles(
        spark, resolve_output_dir(spark, output_dir), partitioning, rules.as_of.date()
    )
