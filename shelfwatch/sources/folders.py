"""Read a landing folder as a DataFrame of ``file_name``, ``landed_at`` and ``content``.

``file_name`` is the path relative to the folder, so names in different subfolders do not collide.
Only ``.json`` and ``.csv`` files are opened. Spark skips hidden files and folders (names starting
with "_" or "."), so those few files are first copied to non-hidden paths.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfwatch.storage import filesystem
from shelfwatch.storage.scratch import new_scratch_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EXTENSIONS = (".json", ".csv")
# Prefix added to each path segment when copying a hidden file.
_COPY_MARKER = "~"
# By default, Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the JSON and CSV files at ``path``. Raise if the path does not exist."""
    return _read_report_files(
        spark, spark.read, path, new_scratch_path(spark, "landing")
    )


def stream_folder(
    spark: SparkSession, path: str, copies: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same files as :func:`read_folder`, processing each file once.

    Hidden files are copied to the ``copies`` folder at call time, so any that land later are only
    picked up on restart. That folder must be the same across restarts and outside ``path``.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _read_report_files(spark, reader, path, str(copies))


def list_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the files from :func:`read_folder`, plus all other file names with empty content."""
    files = read_folder(spark, path)
    root = _get_root_prefix(spark, path)
    listed_uris = (
        _configure_binary_reader(spark.read)
        .load(filesystem.escape_glob(path))
        .inputFiles()
    )
    paths = {*map(filesystem.from_uri, listed_uris), *_list_hidden_files(spark, path)}
    file_names = spark.createDataFrame(
        [(file_path[len(root) :],) for file_path in paths], "file_name string"
    )
    other_files = file_names.subtract(files.select("file_name")).withColumn(
        "content", F.lit("")
    )
    return files.unionByName(other_files, allowMissingColumns=True)


def _read_report_files(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    copies: str,
) -> DataFrame:
    root = _get_root_prefix(spark, path)
    filesystem.make_folder(spark, copies)
    for hidden_path in _list_hidden_files(spark, path):
        prefixed_segments = (
            _COPY_MARKER + segment for segment in hidden_path[len(root) :].split("/")
        )
        copy_path = filesystem.join(copies, *prefixed_segments)
        if hidden_path.endswith(_EXTENSIONS) and not filesystem.exists(
            spark, copy_path
        ):
            filesystem.copy_file(spark, hidden_path, copy_path)

    def load_files(folder: str, file_name: Column) -> DataFrame:
        filtered_reader = _configure_binary_reader(reader).option(
            "pathGlobFilter", f"*{{{','.join(_EXTENSIONS)}}}"
        )
        return filtered_reader.load(filesystem.escape_glob(folder)).select(
            file_name.alias("file_name"),
            F.expr("convert_timezone('UTC', modificationTime) AS landed_at"),
            F.expr("make_valid_utf8(CAST(content AS string)) AS content"),
        )

    file_name = _relative_path(root)
    original_name = F.regexp_replace(
        _relative_path(_get_root_prefix(spark, copies)), f"(^|/){_COPY_MARKER}", "$1"
    )
    # Spark does list some hidden names, such as those with "="; exclude them to avoid duplicates.
    visible_files = load_files(path, file_name).filter(
        ~F.col("file_name").rlike("(^|/)[_.]")
    )
    return visible_files.unionByName(load_files(copies, original_name))


def _configure_binary_reader(
    reader: DataFrameReader | DataStreamReader,
) -> DataFrameReader | DataStreamReader:
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )


def _relative_path(root: str) -> Column:
    return F.substr("path", F.lit(len(root) + 1))


def _get_root_prefix(spark: SparkSession, path: str) -> str:
    """Return the prefix to strip from file paths at or under ``path`` to make them relative."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"landing path does not exist: {path}")
    full_path = filesystem.qualified_path(spark, path)
    folder = (
        full_path if filesystem.is_folder(spark, path) else full_path.rpartition("/")[0]
    )
    return filesystem.join(folder, "")


def _list_hidden_files(spark: SparkSession, path: str) -> set[str]:
    """List files that are hidden or inside a hidden subfolder."""
    full_path = filesystem.qualified_path(spark, path)
    if not filesystem.is_folder(spark, path):
        return (
            {full_path}
            if full_path.rpartition("/")[2].startswith(("_", "."))
            else set()
        )
    hidden_paths = set()
    escaped_root = filesystem.escape_glob(full_path)
    for depth in count(1):
        if not filesystem.find_last_match(
            spark, filesystem.join(escaped_root, *["*"] * depth)
        ):
            return hidden_paths
        for hidden_level in range(depth):
            glob_segments = (
                "[_.]*" if level == hidden_level else "*" for level in range(depth)
            )
            hidden_paths.update(
                filesystem.glob_files(
                    spark, filesystem.join(escaped_root, *glob_segments)
                )
            )
