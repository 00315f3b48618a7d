"""Read and write call lists as named CSV files in the dialer's import format."""

import logging
import re
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from duecall.functions.csv_text import (
    BYTE_ORDER_MARK,
    SEPARATOR,
    format_cell,
    join_cells,
    count_quotes,
)
from duecall.functions.phones import phones_to_columns
from duecall.operators.joins import broadcast_if_small, lookup_join
from duecall.operators.ranking import (
    with_row_number,
    with_running_sums,
    with_sliced_running_sums,
)
from duecall.rules import MAX_PHONES
from duecall.session import (
    materialize,
    rows_per_task,
    shuffle_partitions,
    create_small_dataframe,
)
from duecall.sources.filesystem import FileSystem, literal_path, source_file_name
from duecall.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# The column headers of the dialer's import layout.
PHONE_HEADERS = tuple(f"TELEFONE_{number}" for number in range(1, MAX_PHONES + 1))
HEADERS = ("COD", "CPFCNPJ CLIENTE", "NOME / RAZAO SOCIAL", "CAMPANHA", *PHONE_HEADERS)
HEADER_RECORD = BYTE_ORDER_MARK + SEPARATOR.join(HEADERS)

_MAX_NAME_BYTES = 255
# Truncated title length. Leaves room for the date and suffixes even at four bytes per character.
_SHORT_TITLE = 48
_PART_SUFFIX = " (part {}).csv"


@dataclass(frozen=True)
class ListPartitioning:
    """How rows are partitioned into files: the directory name and the key columns of a list."""

    folder: str
    keys: tuple[str, ...]


BY_CAMPAIGN = ListPartitioning("campanhas", ("campanha",))
BY_NEGOTIATOR = ListPartitioning("negociadores", ("negociador", "campanha"))


def list_title(kind: ListPartitioning, day: date) -> Column:
    """Build the list title: ``Mailing <campaign> - [<negotiator> - ]<day>``."""
    parts = F.concat_ws(" - ", *reversed(kind.keys), F.lit(day.isoformat()))
    return F.concat(F.lit("Mailing "), parts)


def build_list_manifest(
    lists_df: DataFrame, kind: ListPartitioning, day: date, reserved_bytes: int = 0
) -> DataFrame:
    """Build a manifest with one row per list, numbered in key order.

    The columns are the list keys, ``file_no``, ``file_name``, ``row_count``, ``clash`` (whether
    another list has the same file name) and ``stored_name``. The stored name is the file name,
    unless it collides, contains a NUL or exceeds 255 bytes minus ``reserved_bytes``. In those cases
    the list number is added after the date, where it cannot cause another collision.
    """
    counts_df = materialize(
        lists_df.groupBy(*kind.keys).agg(F.count("*").alias("row_count"))
    )
    title = F.translate(list_title(kind, day), "/\\:", "---")
    file_name = F.concat(title, F.lit(".csv"))
    has_collision = F.count("*").over(Window.partitionBy(file_name)) > 1
    safe_title = F.translate(title, "\0", "-")
    suffix = F.format_string(" (list %d).csv", "file_no")
    numbered_name = F.concat(safe_title, suffix)
    max_bytes = _MAX_NAME_BYTES - reserved_bytes
    stored_name = (
        F.when(
            ~has_collision
            & (safe_title == title)
            & (F.octet_length(file_name) <= max_bytes),
            file_name,
        )
        .when(F.octet_length(numbered_name) <= max_bytes, numbered_name)
        .otherwise(
            F.concat(
                F.left(safe_title, F.lit(_SHORT_TITLE)), F.lit(f" - {day}"), suffix
            )
        )
    )
    return with_row_number(counts_df, [], kind.keys, "file_no").select(
        *kind.keys,
        F.col("file_no").cast("int"),
        file_name.alias("file_name"),
        "row_count",
        has_collision.alias("clash"),
        stored_name.alias("stored_name"),
    )


class ListFiles:
    """Call-list files for one day and partitioning, in ``<output_dir>/mailings/<kind.folder>``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, kind: ListPartitioning, day: date
    ) -> None:
        self.spark = spark
        self.kind = kind
        self.day = day
        self.folder = f"{output_dir}/mailings/{kind.folder}"
        self.manifest = StoredTable(
            spark, f"{output_dir}/mailings/manifests/{kind.folder}/{day}"
        )
        self._output_dir = output_dir
        self._files = FileSystem.at(spark, output_dir)

    def write(self, lists_df: DataFrame, in_parts: bool = False) -> DataFrame:
        """Write one file per list, then save and return the :func:`build_list_manifest` result.

        Executors write to a staging directory, and only complete files are moved to their final
        paths. Files from an earlier run for the same day are archived under ``_superseded``; other
        days are unaffected. ``lists_df`` is read twice, so it should be materialized.

        On any storage, a large list is split into parts that are formatted and sorted in parallel,
        then concatenated as raw bytes. With ``in_parts``, the parts remain separate files, each
        with its own header and ``(part <n>)`` added to the stored name.
        """
        num_partitions = shuffle_partitions(self.spark)
        reserved_bytes = len(_PART_SUFFIX.format(num_partitions)) if in_parts else 0
        num_parts = F.least(
            F.ceil(F.col("row_count") / rows_per_task(self.spark)),
            F.lit(num_partitions),
        )
        manifest_df = build_list_manifest(lists_df, self.kind, self.day, reserved_bytes)
        manifest_df = materialize(
            manifest_df.withColumn("pieces", num_parts.cast("int"))
        )
        with self._files.staging_folder(self._output_dir) as staging_dir:
            self._files.require_shared(staging_dir)
            self._stage(lists_df, manifest_df, f"{staging_dir}/pieces", in_parts)
            entries = manifest_df.select(
                "file_no", "pieces", "file_name", "stored_name"
            ).collect()
            find_parts = partial(
                self._pieces_by_name, staged=f"{staging_dir}/pieces", in_parts=in_parts
            )
            staged = {}
            for entry, parts_by_name in zip(
                entries, self._files.each(find_parts, entries)
            ):
                staged |= parts_by_name
                if entry.stored_name != entry.file_name:
                    logger.warning(
                        "%r is stored as %r", entry.file_name, entry.stored_name
                    )
            merged_paths = self._joined(staged, staging_dir)
            self._set_earlier_files_aside()
            self._move_into(self.folder, merged_paths)
        return self.manifest.replace(manifest_df.drop("pieces"))

    def read_records(self, manifest_df: DataFrame) -> DataFrame:
        """Read each CSV ``record`` in the manifest's files verbatim, with an ``is_header`` flag.

        Files are read in splits, line by line, so no task has to hold a whole list in memory.
        """
        schema = manifest_df.select(*self.kind.keys).schema
        files = []
        for entry in manifest_df.toLocalIterator():
            name = entry.stored_name
            # The text reader strips the byte order mark, so check for it separately.
            has_bom = self._files.starts_with(
                f"{self.folder}/{name}", BYTE_ORDER_MARK.encode()
            )
            files.append((*(entry[key] for key in self.kind.keys), name, has_bom))
        if not files:
            schema = schema.add("is_header", "boolean").add("record", "string")
            return create_small_dataframe(self.spark, [], schema)
        paths = [literal_path(f"{self.folder}/{name}") for *_, name, _ in files]
        lines_df = self.spark.read.text(paths, lineSep="\n").select(
            source_file_name().alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        schema = schema.add("file", "string").add("marked", "boolean")
        files_df = create_small_dataframe(self.spark, files, schema)
        is_header = F.col("line_no") == 1
        bom = F.when(is_header & F.col("marked"), BYTE_ORDER_MARK)
        return lookup_join(
            _assemble_csv_records(materialize(lines_df)), files_df, "file"
        ).select(
            *self.kind.keys,
            is_header.alias("is_header"),
            F.concat_ws("", bom, "record").alias("record"),
        )

    def _stage(
        self,
        lists_df: DataFrame,
        manifest_df: DataFrame,
        parts_dir: str,
        in_parts: bool,
    ) -> None:
        """Write each part of each list, header first, to ``piece=<file_no>-<piece_no>``."""
        text_columns = [
            F.col(name) for name in ("document", "document", "debtor_name", "campanha")
        ]
        record = join_cells(
            [*map(format_cell, text_columns), *phones_to_columns("phone_list")]
        )
        records_df = lookup_join(
            lists_df, broadcast_if_small(manifest_df), self.kind.keys
        ).select(
            "file_no",
            F.pmod(F.xxhash64(*lists_df.columns), "pieces").alias("piece_no"),
            record.alias("record"),
        )
        last_header_part = F.col("pieces") - 1 if in_parts else F.lit(0)
        headers_df = manifest_df.select(
            "file_no",
            F.explode(F.sequence(F.lit(0), last_header_part)).alias("piece_no"),
            F.lit(HEADER_RECORD).alias("record"),
        )
        (
            records_df.unionByName(headers_df)
            .select(F.concat_ws("-", "file_no", "piece_no").alias("piece"), "record")
            .repartition(shuffle_partitions(self.spark), "piece")
            .sortWithinPartitions("piece", F.col("record") != HEADER_RECORD, "record")
            .write.partitionBy("piece")
            .option("maxRecordsPerFile", 0)
            .text(parts_dir, compression="none", lineSep="\n")
        )

    def _pieces_by_name(
        self, entry: Row, staged: str, in_parts: bool
    ) -> dict[str, list[str]]:
        """Return one list's staged part files, keyed by output file name."""
        part_dirs = (f"{staged}/piece={entry.file_no}-{i}" for i in range(entry.pieces))
        parts = [
            f"{part_dir}/{name}"
            for part_dir in part_dirs
            for name in self._files.names(part_dir)
            if name.startswith("part-")
        ]
        if len(parts) == 1 or not in_parts:
            return {entry.stored_name: parts}
        stem = entry.stored_name.removesuffix(".csv")
        return {
            stem + _PART_SUFFIX.format(i): [part]
            for i, part in enumerate(parts, start=1)
        }

    def _joined(self, staged: dict[str, list[str]], staging_dir: str) -> dict[str, str]:
        """Concatenate all multi-part files in one batch and return one path per output name."""
        paths = {
            name: f"{staging_dir}/{index}" if parts[1:] else parts[0]
            for index, (name, parts) in enumerate(staged.items())
        }
        if parts_by_target := {
            paths[name]: parts for name, parts in staged.items() if parts[1:]
        }:
            concat = (
                self._files.join
                if self._files.can_join(staging_dir)
                else self._files.concatenate
            )
            concat(parts_by_target)
        return paths

    def _set_earlier_files_aside(self) -> None:
        pattern = rf"(?s)Mailing .* - {self.day}( \((list|part) \d+\))*\.csv"
        superseded = [
            name
            for name in self._files.names(self.folder)
            if re.fullmatch(pattern, name)
        ]
        if not superseded:
            return
        archive_dir = f"{self._output_dir}/_superseded/{self.kind.folder}/{self.day}-{uuid.uuid4().hex}"
        self._move_into(
            archive_dir, {name: f"{self.folder}/{name}" for name in superseded}
        )

    def _move_into(self, target_dir: str, paths_by_name: dict[str, str]) -> None:
        self._files.make_folder(target_dir)
        targets = (f"{target_dir}/{name}" for name in paths_by_name)
        self._files.each(self._files.move, paths_by_name.values(), targets)


def _assemble_csv_records(lines_df: DataFrame) -> DataFrame:
    """Assemble each file's lines into CSV records, each with its starting ``line_no``.

    A line break is inside a quoted field if an odd number of quotes precedes it in the file.
    """
    quote_count = count_quotes(F.col("line"))
    increments = {"line_no": F.lit(1), "quotes": quote_count}
    lines_df = with_sliced_running_sums(
        lines_df, ["file"], "split", ["place"], increments
    )
    starts_record = (F.col("quotes") - quote_count) % 2 == 0
    is_single_line = starts_record & (F.col("quotes") % 2 == 0)
    fragments_df = with_running_sums(
        materialize(lines_df.where(~is_single_line)),
        ["file"],
        ["line_no"],
        {"record_no": starts_record.cast("int")},
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    multiline_df = fragments_df.groupBy("file", "record_no").agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("record"),
    )
    single_line_df = lines_df.where(is_single_line).select(
        "file", "line_no", F.col("line").alias("record")
    )
    return single_line_df.unionByName(multiline_df.drop("record_no"))
