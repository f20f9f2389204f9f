"""Utilities for the cluster's shared file system and for materializing intermediate tables."""

import tempfile
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Object stores report this capability; a file becomes visible only once it is fully written.
_ATOMIC_WRITE_CAPABILITY = "fs.capability.outputstream.abortable"

# Maximum number of paths to list sequentially. Above this, Spark lists them in parallel.
_MAX_LISTED_IN_TURN = 32

# Folders allocated by this process. Only these and their contents are ever deleted.
_own_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI for non-Spark readers."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as a single string to avoid one Py4J round trip per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list file sizes in bytes by relative path, skipping empty and hidden files."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    if len(statuses) > _MAX_LISTED_IN_TURN:
        files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        root = f"{file_system.makeQualified(hadoop_path).toString()}/"
        file_rows = files.select("path", "length").collect()
        return {path.removeprefix(root): size for path, size in file_rows}
    sizes = {}
    for status in statuses:
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if not status.isFile():
            sizes |= list_subfolder_file_sizes(spark, folder, [name])
        elif size := status.getLen():
            sizes[name] = size
    return sizes


def list_subfolder_file_sizes(
    spark: SparkSession, folder: str, parts: Collection[str]
) -> dict[str, int]:
    """Like :func:`list_file_sizes`, for the given subfolders. Small sets are listed individually."""
    if len(parts) > _MAX_LISTED_IN_TURN:
        all_sizes = list_file_sizes(spark, folder).items()
        selected_parts = {*parts}
        return {
            path: size
            for path, size in all_sizes
            if path.partition("/")[0] in selected_parts
        }
    sizes_by_part = (
        (part, list_file_sizes(spark, f"{folder}/{part}")) for part in parts
    )
    return {
        f"{part}/{path}": size
        for part, sizes in sizes_by_part
        for path, size in sizes.items()
    }


def _resolve_without_checksum(spark: SparkSession, path: str):
    """Resolve a path, bypassing Hadoop's local checksum file, which an atomic swap cannot include."""
    file_system, hadoop_path = _resolve_path(spark, path)
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, hadoop_path


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    if not exists(spark, path):
        return None
    file_system, hadoop_path = _resolve_without_checksum(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _atomic_replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename over the target with ``FileContext``, the only atomic way to overwrite on HDFS."""
    hadoop, (file_system, target_path) = spark._jvm.org.apache.hadoop.fs, _resolve_path(
        spark, target
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(hadoop.Path(source), target_path, options)


def swap_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers never see partial content."""
    file_system, hadoop_path = _resolve_without_checksum(spark, path)
    in_place = file_system.hasPathCapability(hadoop_path, _ATOMIC_WRITE_CAPABILITY)
    staging_path = (
        path if in_place else f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    _, staging_hadoop_path = _resolve_path(spark, staging_path)
    with closing(file_system.create(staging_hadoop_path, True)) as stream:
        stream.write(text.encode())
    if not in_place and not file_system.rename(staging_hadoop_path, hadoop_path):
        _atomic_replace(spark, staging_path, path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def set_sequential_mtimes(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> None:
    """Set modification times one second apart so file streams read the files in the given order."""
    now = int(time.time())
    for age_seconds, name in enumerate(reversed(names)):
        file_system, hadoop_path = _resolve_path(spark, f"{folder}/{name}")
        file_system.setTimes(hadoop_path, (now - age_seconds) * 1000, -1)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def allocate_folder(prefix: str) -> str:
    """Generate a unique folder path and register it as owned by this process."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def _is_owned_path(path: str) -> bool:
    while path and path not in _own_folders and not path.endswith("/.."):
        path = path.rpartition("/")[0]
    return path in _own_folders


def remove_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if it is, or is inside, one from :func:`allocate_folder` in this process."""
    if not _is_owned_path(folder):
        return False
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
    _own_folders.discard(folder)
    return True


def move_owned_path(spark: SparkSession, path: str, target: str) -> None:
    """Move a path owned by this process (see :func:`allocate_folder`). The target must not exist."""
    if not _is_owned_path(path):
        raise ValueError(f"{path} was not written by this process")
    file_system, target_path = _resolve_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_path(spark, path)[1], target_path
    ):
        raise OSError(f"{path} could not be moved to {target}")


def allocate_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir`` that is deleted on application exit.

    The returned path is fully qualified, so it resolves to the same location on every node.
    """
    file_system, root = _resolve_path(spark, _shared_root(spark))
    qualified_root = file_system.makeQualified(root).toString().rstrip("/")
    folder = allocate_folder(f"{qualified_root}/examtally-{purpose}")
    _, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The optimizer knows it is empty, so it launches no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def _round_trip_parquet(rows: DataFrame, folder: str, **options) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, purpose: str, **options) -> DataFrame:
    """Write a DataFrame to Parquet in a temporary folder and read it back.

    Unlike caching, this survives executor loss and truncates the lineage. Spark also gets accurate
    size statistics, so later joins broadcast the table exactly when it is small enough. Any
    ``options`` are passed to the Parquet writer.
    """
    return _round_trip_parquet(
        rows, allocate_temp_folder(rows.sparkSession, purpose), **options
    )


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block, e.g. for a streaming micro-batch."""
    folder = allocate_temp_folder(rows.sparkSession, purpose)
    try:
        yield _round_trip_parquet(rows, folder)
    finally:
        remove_owned_folder(rows.sparkSession, folder)
