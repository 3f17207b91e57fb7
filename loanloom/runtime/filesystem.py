"""Lightweight file operations for any file system accessible to the cluster's Hadoop client."""

from collections.abc import Sequence
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert ``path`` to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jpath = hadoop_path(spark, path)
    return (
        jpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jpath,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so that paths can be compared."""
    fs, jpath = get_filesystem_and_path(spark, path)
    return fs.makeQualified(jpath).toString()


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` through any mount table, such as ``viewfs:``, creating it if missing."""
    fs, jpath = get_filesystem_and_path(spark, folder)
    if not fs.exists(jpath):
        fs.mkdirs(jpath)
    return fs.resolvePath(jpath).toString()


def mounted(spark: SparkSession, path: str) -> Path | None:
    """Return the local OS path for ``path``, or ``None`` for remote storage such as HDFS or S3."""
    fs, jpath = get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, jpath = get_filesystem_and_path(spark, path)
    return fs.exists(jpath)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, jpath = get_filesystem_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def file_sizes(spark: SparkSession, folder: str, prefix: str) -> dict[str, int]:
    """Map path to size in bytes for each file in ``folder`` whose name starts with ``prefix``."""
    fs, jpath = get_filesystem_and_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen() for status in fs.listStatus(jpath)
    }
    return {
        f"{folder}/{name}": sizes[name]
        for name in sorted(sizes)
        if name.startswith(prefix)
    }


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` supports native concat, as HDFS does outside encryption zones."""
    fs, jpath = get_filesystem_and_path(spark, folder)
    supports_concat = fs.hasPathCapability(jpath, "fs.capability.paths.concat")
    return supports_concat and not fs.getFileStatus(jpath).isEncrypted()


def concatenate(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Natively concatenate non-empty files into a new sibling file. The sources may be deleted."""
    fs, jpath = get_filesystem_and_path(spark, target)
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for index, source in enumerate(sources):
        source_paths[index] = hadoop_path(spark, source)
    fs.create(jpath, False).close()
    fs.concat(jpath, source_paths)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to ``target``, creating the parent folder if needed."""
    fs, jpath = get_filesystem_and_path(spark, path)
    _, target_jpath = get_filesystem_and_path(spark, target)
    fs.mkdirs(target_jpath.getParent())
    if not fs.rename(jpath, target_jpath):
        raise OSError(f"could not move {path} to {target}")


def flatten_subpartitions(spark: SparkSession, folder: str) -> None:
    """Move newly written files in ``folder/*/NAME=VALUE`` up one level.

    The partition value is added to each file name so that files from the same task do not collide.
    """
    fs, jpath = get_filesystem_and_path(spark, folder)

    def list_subfolders(parent: JavaObject) -> list[JavaObject]:
        return [
            status.getPath() for status in fs.listStatus(parent) if status.isDirectory()
        ]

    for partition_dir in list_subfolders(jpath):
        for subpartition_dir in list_subfolders(partition_dir):
            value = subpartition_dir.getName().partition("=")[2]
            for file in (
                status.getPath() for status in fs.listStatus(subpartition_dir)
            ):
                name = file.getName().replace(".", f"-{value}.", 1)
                if not fs.rename(file, partition_dir.suffix(f"/{name}")):
                    raise OSError(f"could not move {file} to {partition_dir}")
            fs.delete(subpartition_dir, False)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, jpath = get_filesystem_and_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
