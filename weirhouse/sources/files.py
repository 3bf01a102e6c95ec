"""File operations on DataFrames. Listing, writing and moving are distributed across executors."""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rlike, startswith, substr, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.errors import MissingInputError
from weirhouse.functions.text import file_name
from weirhouse.sources import storage
from weirhouse.sources.scratch import stage

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marker file that Spark writes once a folder of part files is complete.
SUCCESS_MARKER = "_SUCCESS"

_ENTRY_SCHEMA = "location string, path string, size_bytes bigint, modified_at timestamp, is_folder boolean"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROWS_PER_BATCH = 10_000


class _Entry(NamedTuple):
    location: str
    path: str = ""
    size_bytes: int | None = None
    modified_at: datetime | None = None
    is_folder: bool = True


def path_matches(pattern: str, path: Column | str = "path") -> Column:
    """Return whether a path matches a case-sensitive pattern in which '*' matches any characters except '/'."""
    literal_parts = [rf"\Q{part}\E" for part in pattern.split("*")]
    matches_regex = rlike(path, lit(rf"\A{'[^/]*'.join(literal_parts)}\z"))
    return startswith(path, lit(pattern.partition("*")[0])) & matches_regex


def read_files(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Read the relative ``path``, ``modified_at`` and ``content`` of every file matching ``name_pattern``.

    Spark's binaryFile source supports files of up to 2 GiB. It skips empty and hidden files, so those are
    found through a separate listing.
    """
    root_uri = _qualify_existing_folder(spark, root)
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    loaded_df = (
        reader.options(recursiveFileLookup=True, pathGlobFilter=name_pattern)
        .load(root_uri)
        .select(
            substr("path", lit(len(root_uri) + 2)).alias("path"),
            col("modificationTime").alias("modified_at"),
            "content",
        )
    )
    listing_df = list_files(spark, root).where(
        path_matches(name_pattern, file_name("path"))
    )
    skipped = stage(listing_df.join(loaded_df, "path", "left_anti"))
    return (
        loaded_df.unionByName(_with_content(skipped.table))
        if skipped.metrics["rows"]
        else loaded_df
    )


def stream_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream each file once as it arrives, with the same schema as ``read_files``. Files must appear atomically.

    Every trigger lists the folder on the executors, and paths are deduplicated using streaming state.
    """
    triggers_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    listing_df = _list_files_per_row(
        triggers_df, _qualify_existing_folder(spark, root), in_parts=False
    )
    return _with_content(listing_df.dropDuplicates(["path"]))


def list_files(spark: SparkSession, root: str, in_parts: bool = False) -> DataFrame:
    """List ``location``, relative ``path``, ``size_bytes`` and ``modified_at`` for all files, including hidden ones.

    With ``in_parts``, a completed folder of part files is listed as a single file with the parts' extension.
    """
    return _list_files_per_row(
        spark.range(0, 1, numPartitions=1),
        _qualify_existing_folder(spark, root),
        in_parts,
    )


def write_files(files_df: DataFrame, root: str) -> None:
    """Write each ``content`` to its ``path`` under ``root``. Idempotent: existing files are skipped."""
    root_uri = storage.qualify_path(files_df.sparkSession, root)
    _force_evaluation(
        _map_rows(
            files_df.select("path", "content"),
            lambda *file: write_new_file(root_uri, *file),
            "path string",
        )
    )


def move_files(moves_df: DataFrame) -> None:
    """Move each ``location`` to its ``target``, first moving any existing target to ``displaced`` to avoid data loss.

    A missing source file is assumed to have been moved by an earlier attempt of the same task and is skipped.
    """
    repartitioned_df = moves_df.select("location", "target", "displaced").repartition(
        moves_df.sparkSession.sparkContext.defaultParallelism, "location"
    )
    _force_evaluation(_map_rows(repartitioned_df, _move, "path string"))


def write_new_file(root: str, path: str, content: bytes) -> None:
    """Atomically write a file under a fully qualified root, unless it already exists. Runs on executors."""
    if ".." in path.split("/"):
        raise ValueError(f"'{path}' points outside {root}")
    fs, target = _resolve_filesystem(f"{root}/{path}")
    if not _exists(fs, target):
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        fs.move(temp_path, target)


def open_file(location: str) -> pa.NativeFile:
    """Open the file at a fully qualified location as a binary input stream. Runs on executors."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_stream(path, compression=None)


def _qualify_existing_folder(spark: SparkSession, folder: str) -> str:
    if not storage.exists(spark, folder):
        raise MissingInputError(f"folder {folder} is missing")
    return storage.qualify_path(spark, folder)


def _list_files_per_row(
    triggers_df: DataFrame, root_uri: str, in_parts: bool
) -> DataFrame:
    """List the files under ``root_uri`` once per input row, distributing the top two folder levels across tasks."""
    roots_df = triggers_df.select(lit(root_uri).alias("location"))
    entries_df = _map_rows(
        roots_df,
        lambda location: _walk_entry(_Entry(location), in_parts, levels=2),
        _ENTRY_SCHEMA,
    )
    repartitioned_df = entries_df.repartition(
        triggers_df.sparkSession.sparkContext.defaultParallelism, "location"
    )
    return _map_rows(
        repartitioned_df,
        lambda *entry: _walk_entry(_Entry(*entry), in_parts),
        _ENTRY_SCHEMA,
    ).drop("is_folder")


def _with_content(listing_df: DataFrame) -> DataFrame:
    """Load the ``content`` of each listed file.

    A non-Arrow UDF reads a hundred files per batch rather than thousands, and only those whose content a query uses.
    """

    @udf("binary", useArrow=False)
    def read_content(location: str) -> bytes:
        with open_file(location) as stream:
            return stream.read()

    return listing_df.select(
        "path", "modified_at", read_content("location").alias("content")
    )


def _map_rows(
    df: DataFrame, row_func: Callable[..., Iterable[tuple] | None], schema: str
) -> DataFrame:
    """Call ``row_func`` with each row's values on the executors and flatten the results into a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        results = (result for row in input_rows for result in row_func(*row) or ())
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    fs, base_path = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, posixpath.join(base_path, path)


def _exists(fs: arrow_fs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound


def _walk_entry(entry: _Entry, in_parts: bool, levels: int = -1) -> Iterator[_Entry]:
    if not entry.is_folder or levels == 0:
        yield entry
        return
    fs, folder = _resolve_filesystem(entry.location)
    children = fs.get_file_info(arrow_fs.FileSelector(folder))
    part_files = [
        child
        for child in children
        if child.is_file and child.base_name.startswith("part-")
    ]
    if (
        in_parts
        and entry.path
        and part_files
        and any(child.base_name == SUCCESS_MARKER for child in children)
    ):
        extension = (
            "." + posixpath.splitext(part_files[0].base_name.removesuffix(".gz"))[1][1:]
        )
        path = entry.path.removesuffix(extension) + extension
        size = sum(part.size for part in part_files)
        yield entry._replace(path=path, size_bytes=size, is_folder=False)
        return
    for child in children:
        location = f"{entry.location}/{child.base_name}"
        path = posixpath.join(entry.path, child.base_name)
        yield from _walk_entry(
            _Entry(location, path, child.size, child.mtime, not child.is_file),
            in_parts,
            levels - 1,
        )


def _move(location: str, target: str, displaced: str) -> None:
    fs, source = _resolve_filesystem(location)
    if not _exists(fs, source):
        return
    for origin, destination in ((target, displaced), (location, target)):
        origin = _resolve_filesystem(origin)[1]
        destination = _resolve_filesystem(destination)[1]
        if _exists(fs, origin):
            if _exists(fs, destination):
                raise FileExistsError(f"moving {origin} would overwrite {destination}")
            fs.create_dir(posixpath.dirname(destination))
            fs.move(origin, destination)
