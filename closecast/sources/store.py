"""A folder of Parquet layer tables with staged, restartable replacement.

Parquet has no MERGE or transactions, and Spark refuses (for tables) or
destroys (for paths) data when a plan overwrites what it is reading.  Every
replacement here therefore materializes the new contents under a staging
folder first, then publishes them as a new numbered version and moves a small
pointer file.  Readers always see a complete version; a job stopped half way
leaves the previous version current, and rerunning it gives the same tables.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closecast.sources.tables import SCHEMAS, empty_frame

#: Names the folder that one write adds to a partition.
VERSION_COLUMN = "table_version"


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, also registered for `checkpoint()`.

    It comes from `spark.checkpoint.dir`, which names storage every executor
    can reach.  Only a local session may leave it unset and gets a folder under
    the system's temporary one; on a cluster each executor would see another.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        base = os.path.join(tempfile.gettempdir(), "closecast-checkpoints")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared checkpoint folder."""
    return os.path.join(checkpoint_base(spark), "closecast", f"{name}-{uuid.uuid4().hex[:12]}")


class TableStore:
    """Versioned Parquet tables under one root folder.

    Each table lives in `<root>/<name>/v<N>/`, and the newest
    `<root>/<name>/_current.v<N>` names the live version.  A table may also be seeded with an outside path
    (for example a landed file) that serves as its first version and is never
    written to.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm_fs = None
        self._stages: dict[str, list[str]] = {}

    # -- pointer file handling -------------------------------------------------
    def _fs(self):
        if self._jvm_fs is None:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            path = jvm.org.apache.hadoop.fs.Path(self.root)
            self._jvm_fs = (jvm, path.getFileSystem(conf))
        return self._jvm_fs

    def _versions(self, path: str) -> list[int]:
        """Numbers of the written versions of a small file, in order."""
        jvm, fs = self._fs()
        target = jvm.org.apache.hadoop.fs.Path(path)
        if not fs.exists(target.getParent()):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(target.getParent())]
        head = target.getName() + ".v"
        return sorted(int(n[len(head):]) for n in names if n.startswith(head) and n[len(head):].isdigit())

    def _read_text(self, path: str) -> str | None:
        """The newest version of a small file."""
        versions = self._versions(path)
        if not versions:
            return None
        jvm, fs = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path}.v{versions[-1]}"))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        """Write a small file as a new version.

        It is renamed to its own number once it is complete, and no earlier one
        is touched, so a stop at any point leaves the old or the new text.
        """
        jvm, fs = self._fs()
        tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex[:8]}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        number = max(self._versions(path), default=0) + 1
        if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{path}.v{number}")):
            raise OSError(f"cannot write version {number} of {path}")

    def is_folder(self, path: str) -> bool:
        jvm, fs = self._fs()
        target = jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        statuses = fs.globStatus(target)
        return bool(statuses) and len(statuses) == 1 and statuses[0].isDirectory()

    def _delete_own(self, path: str) -> None:
        """Delete a folder this store created (staging data only)."""
        jvm, fs = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- versions ---------------------------------------------------------------
    def _pointer(self, name: str) -> dict | None:
        text = self._read_text(f"{self.root}/{name}/_current")
        return json.loads(text) if text else None

    def version(self, name: str) -> int:
        """Number of the live version, 0 for a seeded or missing table."""
        p = self._pointer(name)
        return int(p["version"]) if p else -1

    def location(self, name: str) -> str | None:
        p = self._pointer(name)
        return p["path"] if p else None

    def partitions(self, name: str) -> list[str]:
        """Partition columns of a table's live version (empty when flat)."""
        p = self._pointer(name)
        return list(p.get("partitions", [])) if p else []

    def exists(self, name: str) -> bool:
        return self._pointer(name) is not None

    def seed(self, name: str, path: str) -> None:
        """Make an existing Parquet path the first version of a table (read only)."""
        if not self.exists(name):
            self._write_text(f"{self.root}/{name}/_current", json.dumps({"version": 0, "path": path, "partitions": []}))

    def ensure(self, name: str, schema: T.StructType | None = None, partition_col: str | None = None) -> None:
        """Create an empty table with its declared schema when it is absent."""
        if self.exists(name):
            return
        empty = empty_frame(self.spark, schema or SCHEMAS[name])
        if partition_col:
            self.partition_table(name, empty, partition_col)
        else:
            self.replace(name, empty)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The live version of a table (an empty frame when it does not exist)."""
        p = self._pointer(name)
        schema = schema or SCHEMAS.get(name)
        if p is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist under {self.root}")
            return empty_frame(self.spark, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if "folders" not in p:
            return reader.parquet(p["path"], *p.get("added", []))
        if not p["folders"] and schema is not None:
            return empty_frame(self.spark, schema)
        live = reader.option("basePath", p["path"]).parquet(*(f"{p['path']}/{value}/{label}" for value, labels in p["folders"].items() for label in labels))
        return live.select(*schema.fieldNames()) if schema is not None else live.drop(VERSION_COLUMN)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result under the store and read it back.

        Staging cuts the lineage (a lost executor recomputes from the staged
        files, not from the landed sources) and lets one result feed several
        writes without being computed twice.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._stages.setdefault(name, []).append(path)
        return self.spark.read.parquet(path)

    def drop_stage(self, name: str) -> None:
        """Remove the staged copies of `name` made by this store object."""
        for path in self._stages.pop(name, []):
            self._delete_own(path)

    def replace(self, name: str, df: DataFrame) -> str:
        """Replace a table's contents through a staged copy and return the new path.

        The new rows are written to a fresh version folder; only when that
        write succeeded does the pointer move.  The old version stays on disk,
        so a plan still reading it is never broken.
        """
        version = self.version(name) + 1
        path = f"{self.root}/{name}/v{version}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._write_text(
            f"{self.root}/{name}/_current",
            json.dumps({"version": version, "path": path, "partitions": []}),
        )
        return path

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table in files of their own; the files it has are neither read nor touched.

        The pointer moves once they are complete, so a stop leaves the table
        with all of the new rows or with none.  `rows` has the table's columns,
        that of its partitions included.
        """
        p = self._pointer(name)
        if p is None:
            self.replace(name, rows)
        elif "folders" in p:
            self._write_partitions(name, rows, p["partitions"][0], p["folders"], beside=True)
        else:
            version = self.version(name) + 1
            path = f"{self.root}/{name}/v{version}-{uuid.uuid4().hex[:8]}"
            rows.write.mode("errorifexists").parquet(path)
            self._write_text(f"{self.root}/{name}/_current", json.dumps(p | {"version": version, "added": [*p.get("added", []), path]}))

    def partition_table(self, name: str, df: DataFrame, partition_col: str) -> str:
        """Replace a table's contents, keeping one folder for each value of a column."""
        return self._write_partitions(name, df, partition_col, {})

    def replace_partitions(self, name: str, rows: DataFrame, partition_col: str) -> str:
        """Replace only the partitions present in `rows`, which holds their complete new contents."""
        p = self._pointer(name)
        if p is None or "folders" not in p or p["partitions"] != [partition_col]:
            raise ValueError(f"table {name} is not stored by {partition_col}; call partition_table first")
        return self._write_partitions(name, rows, partition_col, p["folders"])

    def _write_partitions(self, name: str, rows: DataFrame, partition_col: str, kept: dict[str, list[str]], beside: bool = False) -> str:
        """Write `rows` beside the files of earlier versions, then name each partition's live folders.

        These are the new one alone or, with `beside`, the earlier ones too.

        No earlier file is touched, so the plan may read the table itself, and
        a stop at any point leaves the old or the new contents of all partitions.
        """
        version = self.version(name) + 1
        label = f"{VERSION_COLUMN}={version}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/partitioned"
        stamped = rows.withColumn(VERSION_COLUMN, F.lit(label.partition("=")[2]))
        stamped.write.mode("append").partitionBy(partition_col, VERSION_COLUMN).parquet(path)
        jvm, fs = self._fs()
        written = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*/{label}")) or []
        touched = [s.getPath().getParent().getName() for s in written]
        folders = kept | {value: [*(kept.get(value, []) if beside else []), label] for value in touched}
        self._write_text(
            f"{self.root}/{name}/_current",
            json.dumps({"version": version, "path": path, "partitions": [partition_col], "folders": folders}),
        )
        return path

    def marker(self, key: str) -> bool:
        """True when a step marker was recorded (for restartable jobs)."""
        return bool(self._versions(f"{self.root}/_markers/{key}"))

    def mark(self, key: str, payload: dict | None = None) -> None:
        self._write_text(f"{self.root}/_markers/{key}", json.dumps(payload or {}))

    def read_marker(self, key: str) -> dict | None:
        text = self._read_text(f"{self.root}/_markers/{key}")
        return json.loads(text) if text else None
