"""A versioned table store on any Hadoop file system.

Each write goes to a new folder; numbered pointer files name the versions that
readers see, and a publish adds the next pointer, so a reader sees all of a
multi-table load or none of it.  Nothing is ever deleted: superseded versions
and pointers stay until an operator expires them.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically (write a sibling, then rename over)."""
    fs, target = _jvm_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        # rename does not replace on every file system; keep the old file as history
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.old"))
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file only if it does not exist yet; False when it already does.

    The text is written to a temporary sibling first and renamed into place, so the
    file is never seen half-written.  One writer per folder is assumed.
    """
    fs, target = _jvm_fs(spark, path)
    if fs.exists(target):
        return False
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        return False
    return bool(fs.rename(tmp, target))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _jvm_fs(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _jvm_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _jvm_fs(spark, path)
    return bool(fs.exists(target))


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that must not exist yet."""
    fs, path = _jvm_fs(spark, target)
    if fs.exists(path):
        raise OSError(f"{target} exists")
    fs.mkdirs(path.getParent())
    if not fs.rename(_jvm_fs(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def new_version_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Named tables under ``root``; ``publish`` switches a set of them at once.

    Each publish creates the next numbered pointer file (``_pointers/<n>.json``,
    never overwritten); readers follow the highest number.  The file is renamed into
    place when it is whole, so a crash leaves either the old set of tables or the new
    one visible.  Only one load at a time may publish: of two, one could be lost.

    A publish can also set *marks*, short texts such as the last batch applied.  They
    change together with the tables, never without them.
    """

    POINTERS = "_pointers"
    MARK = "_mark:"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, dict]:
        names = list_names(self.spark, f"{self.root}/{self.POINTERS}")
        numbers = sorted((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), reverse=True)
        for n in numbers:
            try:
                return n, json.loads(read_text(self.spark, f"{self.root}/{self.POINTERS}/{n:012d}.json") or "")
            except ValueError:
                continue  # an unreadable pointer is skipped in favour of the one before it
        return (numbers[0] if numbers else 0), {}

    def _pointer(self) -> dict:
        return self._latest()[1]

    def stage(self, tables: dict[str, DataFrame], version: str | None = None, partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
        """Write each table to a new version folder; readers do not see them yet."""
        version = version or new_version_id()
        paths = {}
        for name, df in tables.items():
            path = f"{self.root}/{name}/v={version}"
            writer = df.write.mode("errorifexists")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(path)
            paths[name] = path
        return paths

    def publish(self, paths: dict[str, str | None], marks: dict[str, str] | None = None) -> None:
        """Make the staged folders current and set the marks in one pointer switch; None takes a table away."""
        while True:
            n, current = self._latest()
            current = {**current, **paths, **{f"{self.MARK}{name}": text for name, text in (marks or {}).items()}}
            if create_text(self.spark, f"{self.root}/{self.POINTERS}/{n + 1:012d}.json", json.dumps(current, sort_keys=True)):
                return

    def write(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
        paths = self.stage(tables, partition_by=partition_by)
        self.publish(paths)
        return paths

    def ensure(self, schemas: dict) -> None:
        """Create empty tables for the names that do not exist yet (existing ones are untouched)."""
        missing = {n: self.spark.createDataFrame([], sch) for n, sch in schemas.items() if self.location(n) is None}
        if missing:
            self.write(missing)

    def mark(self, name: str) -> str | None:
        return self._pointer().get(f"{self.MARK}{name}")

    def location(self, name: str) -> str | None:
        return self._pointer().get(name)

    def locations(self, prefix: str) -> dict[str, str]:
        """The current folders of all tables whose name starts with ``prefix``."""
        return {name: path for name, path in self._pointer().items() if path and name.startswith(prefix) and not name.startswith(self.MARK)}

    def superseded(self, name: str) -> list[str]:
        """Folders of earlier versions of a table, which no new reader uses."""
        folders = [f"{self.root}/{name}/{v}" for v in list_names(self.spark, f"{self.root}/{name}") if v.startswith("v=")]
        return [f for f in folders if f != self.location(name)]

    def read(self, name: str) -> DataFrame | None:
        path = self.location(name)
        return self.spark.read.parquet(path) if path else None


def source_tag(source_dir: str) -> str:
    """A short stable name for a source folder, so each source set keeps its own warehouse."""
    import hashlib

    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def workspace(spark: SparkSession, name: str) -> str:
    """A folder for this library's tables: ``bankmart.warehouse.dir`` if set,
    else the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("bankmart.warehouse.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set bankmart.warehouse.dir or spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/bankmart/{name}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    When the session names none but ``bankmart.warehouse.dir`` is set, a folder
    inside that shared warehouse is used; a machine-local folder never is.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        root = spark.conf.get("bankmart.warehouse.dir", None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir (or bankmart.warehouse.dir) to a shared folder")
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/_checkpoints")
    return df.checkpoint()
