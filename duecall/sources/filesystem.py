"""File and directory operations for any file system Spark is configured to access."""

import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cached_property
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duecall.session import is_single_machine
from duecall.sources.task_files import locate

_COPY_BUFFER_BYTES = 16 * 2**20
_MAX_CONCURRENT_REQUESTS = 16


class FileSystem:
    """A Hadoop file system, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, hadoop_fs: object) -> None:
        self._spark = spark
        self._fs = hadoop_fs
        self._path = spark._jvm.org.apache.hadoop.fs.Path

    @staticmethod
    def at(spark: SparkSession, location: str) -> "FileSystem":
        """Return the file system for ``location``."""
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        hadoop_fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        fs_class = (
            MountedFileSystem
            if hadoop_fs.getUri().getScheme() == "file"
            else FileSystem
        )
        return fs_class(spark, hadoop_fs)

    def address(self, path: str) -> str:
        """Return the fully qualified URI of ``path`` for use in executor tasks."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or ``[]`` if it is not a directory."""
        if not self._fs.isDirectory(self._path(directory)):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def each[T](self, func: Callable[..., T], *iterables: Iterable) -> list[T]:
        """Map ``func`` over ``iterables`` concurrently to hide remote storage latency."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(func, *iterables))

    def require_shared(self, directory: str) -> None:
        """Raise if executors cannot access the existing ``directory``. No-op on remote storage."""

    def write_note(self, path: str, text: str = "") -> None:
        """Write a small text file. Raises if the file already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file. Raises if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def read_note(self, path: str) -> str:
        """Read a text file written by :meth:`write_note`."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def starts_with(self, path: str, prefix: bytes) -> bool:
        """Return whether the file starts with the given bytes."""
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def can_join(self, directory: str) -> bool:
        """Return whether :meth:`join` is supported in ``directory``."""
        return self._fs.hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def join(self, parts_by_target: Mapping[str, Sequence[str]]) -> None:
        """Concatenate part files in order into each new target. HDFS only relinks their blocks."""
        for target, parts in parts_by_target.items():
            source_paths = self._spark.sparkContext._gateway.new_array(
                self._path, len(parts)
            )
            for index, part in enumerate(parts):
                # HDFS concat requires the sources to be in the same directory as the target.
                self.move(part, f"{target}.{index}")
                source_paths[index] = self._path(f"{target}.{index}")
            self.write_note(target)
            self._fs.concat(self._path(target), source_paths)

    def concatenate(self, parts_by_target: Mapping[str, Sequence[str]]) -> None:
        """Emulate :meth:`join` on any storage by streaming bytes in one job, one task per target."""
        copy_specs = [
            list(map(self.address, [dest, *parts]))
            for dest, parts in parts_by_target.items()
        ]

        def copy_parts(task: Row) -> None:
            (fs, target), *parts = map(locate, copy_specs[task.id])
            with fs.open_output_stream(target, compression=None) as sink:
                for _, part in parts:
                    with fs.open_input_stream(part, compression=None) as source:
                        shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)

        self._spark.range(len(copy_specs), numPartitions=len(copy_specs)).foreach(
            copy_parts
        )

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``parent`` and delete it on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)


class MountedFileSystem(FileSystem):
    """A local disk, or a network share mounted on every node.

    File names are handled in Python because a JVM started without a UTF-8 locale would silently
    replace accented characters in a list's name with question marks.
    """

    def names(self, directory: str) -> list[str]:
        return (
            sorted(os.listdir(self._local(directory)))
            if self._local(directory).is_dir()
            else []
        )

    def move(self, source: str, target: str) -> None:
        if self._local(target).exists():
            raise FileExistsError(target)
        self._local(source).rename(self._local(target))

    def require_shared(self, directory: str) -> None:
        if is_single_machine(self._spark):
            return
        path = self._local(directory)
        num_tasks = self._spark.sparkContext.defaultParallelism

        def check_mount(task: Row) -> None:
            if not path.is_dir():
                raise FileNotFoundError(f"{path} is not mounted on every executor")

        self._spark.range(num_tasks, numPartitions=num_tasks).foreach(check_mount)

    def starts_with(self, path: str, prefix: bytes) -> bool:
        with self._local(path).open("rb") as stream:
            return stream.read(len(prefix)) == prefix

    def can_join(self, directory: str) -> bool:
        return True

    def join(self, parts_by_target: Mapping[str, Sequence[str]]) -> None:
        """Concatenate part files in order, using a single job with one copy task per part."""
        copy_specs = []
        for target, parts in parts_by_target.items():
            sources, target_path = [self._local(part) for part in parts], self._local(
                target
            )
            offsets = accumulate(
                (source.stat().st_size for source in sources), initial=0
            )
            copy_specs += [
                (source, target_path, offset)
                for source, offset in zip(sources, offsets)
            ]
            target_path.touch(exist_ok=False)

        def copy_part(task: Row) -> None:
            part, target_path, offset = copy_specs[task.id]
            # Synchronous writes stop a network mount from overwriting adjacent parts with padding.
            with open(os.open(target_path, os.O_WRONLY | os.O_DSYNC), "wb") as sink:
                sink.seek(offset)
                with part.open("rb") as source:
                    shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)

        self._spark.range(len(copy_specs), numPartitions=len(copy_specs)).foreach(
            copy_part
        )

    def _local(self, path: str) -> Path:
        """Resolve ``path`` as Spark would. It may be relative or start with ``file:``."""
        return self._working_folder / re.sub("^file:(//)?", "", path)

    @cached_property
    def _working_folder(self) -> Path:
        return Path(self._fs.getWorkingDirectory().toUri().getPath())


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet_columns(table: DataFrame) -> Iterator[list[str]]:
    """Yield the column names of a Parquet scan's first and last files without a Spark job."""
    jvm = table.sparkSession._jvm
    hadoop_conf = table.sparkSession._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet.hadoop
    files = table._jdf.inputFiles()
    for uri in {files[0], files[len(files) - 1]} if len(files) else ():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        input_file = parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            schema = reader.getFileMetaData().getSchema()
            yield [
                schema.getFieldName(index) for index in range(schema.getFieldCount())
            ]


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
