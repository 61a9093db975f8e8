"""File-system helpers over the Hadoop FileSystem API of the Spark session.

Using the session's Hadoop configuration means the same code works on local
disk, HDFS and object stores, with the cluster's credentials.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop FileSystem that holds `path`."""
    return _jvm_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """`path` with its scheme, as the paths of Spark's file listings are written."""
    return filesystem(spark, path).makeQualified(_jvm_path(spark, path)).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists."""
    return bool(filesystem(spark, path).exists(_jvm_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder, such as a file written in parts."""
    return bool(filesystem(spark, path).getFileStatus(_jvm_path(spark, path)).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename `src` to `dst`; raises OSError when the file system refuses."""
    fs = filesystem(spark, src)
    if not fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging path that this process created in the same run."""
    fs = filesystem(spark, path)
    p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create `path` and missing parents."""
    filesystem(spark, path).mkdirs(_jvm_path(spark, path))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Every file below folder, as (path relative to folder, modification millis).

    A listing is file metadata, bounded by the number of files, not by rows.
    Names starting with '_' or '.' are ignored, as Spark's readers do.
    """
    fs = filesystem(spark, folder)
    root = qualified(spark, folder)
    it = fs.listFiles(_jvm_path(spark, folder), True)
    out = []
    while it.hasNext():
        st = it.next()
        full = st.getPath().toString()
        rel = full[len(root) + 1 :] if full.startswith(root + "/") else st.getPath().getName()
        if any(part.startswith(("_", ".")) for part in rel.split("/")):
            continue
        out.append((rel, int(st.getModificationTime())))
    return sorted(out)


def file_marks(spark: SparkSession, folder: str) -> dict[str, str]:
    """Size and latest modification time of every file directly in folder, as one text by name.

    A folder in it counts as one file made of the files directly in it.
    """
    fs, marks = filesystem(spark, folder), {}
    for st in fs.listStatus(_jvm_path(spark, folder)):
        parts = [st] if st.isFile() else [part for part in fs.listStatus(st.getPath()) if part.isFile()]
        if parts:
            marks[st.getPath().getName()] = f"{sum(p.getLen() for p in parts)} {max(p.getModificationTime() for p in parts)}"
    return marks


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in `folder`, in name order."""
    found = filesystem(spark, folder).listStatus(_jvm_path(spark, folder))
    return sorted(st.getPath().getName() for st in found if st.isDirectory())


def part_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Data files directly in `folder` with the given suffix, in name order."""
    fs = filesystem(spark, folder)
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(_jvm_path(spark, folder))
        if st.getPath().getName().endswith(suffix) and not st.getPath().getName().startswith(("_", "."))
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: spark.checkpoint.dir.

    The cluster names that folder; it is only chosen here when the setting is
    absent and the session runs in local mode (tests, a laptop).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tripflow-")
        sc.setCheckpointDir(root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/tripflow/{purpose}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path
