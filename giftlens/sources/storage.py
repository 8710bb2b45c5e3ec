"""Result tables on shared storage.

``work_dir`` finds the shared folder the cluster designates for
intermediate data (``spark.checkpoint.dir``). ``TableStore`` keeps a table as
numbered, immutable Parquet versions with a commit marker per version, so a
reader never sees a half-written table and a job that stops mid-write can
simply run again: the unfinished version has no marker and is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_local(path: str) -> bool:
    """Whether ``path`` names a folder on the machine's own disk."""
    return path.startswith(("file:", "/"))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, the SQL warehouse folder. On a cluster that one must
    not be a local folder, as every executor would write to a disk of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if is_local(root) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/giftlens/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for folders that the same run has made with ``work_dir``."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fails if it already exists.

    It is filled under another name first, so nobody ever reads it half written.
    """
    p, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class TableStore:
    """A table stored as committed Parquet versions under ``root``.

    ``write`` adds version n+1 and commits it with a marker holding a
    caller-chosen tag (for example a stream batch id). ``read`` returns the
    newest committed version. Partial versions left by a stopped job carry no
    marker and are never read. Each attempt writes to a folder of its own,
    which the marker names, so two writers can't mix their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def versions(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, self._commits) if n.isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _marker(self, version: int) -> tuple[str, str]:
        """The folder and the tag of a committed version."""
        folder, _, tag = read_marker(self.spark, f"{self._commits}/{version:06d}").partition(" ")
        return f"{self.root}/{folder}", tag

    def tag(self, version: int | None = None) -> str | None:
        """The tag recorded with a committed version (the newest by default)."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self._marker(version)[1]

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        return self.spark.read.parquet(self._marker(v)[0])

    def write(self, df: DataFrame, tag: str = "", partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the version."""
        current = self.current_version()
        version = 1 if current is None else current + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        write_marker(self.spark, f"{self._commits}/{version:06d}", f"{folder} {tag}")
        return version


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Add ``df`` as the newest version of the table under ``root``, and return the table as written."""
    store = TableStore(df.sparkSession, root)
    store.write(df, partition_by=partition_by)
    return store.read()
