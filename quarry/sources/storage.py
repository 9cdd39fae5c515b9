"""File-system and catalog helpers for jobs that store tables.

Paths go through Hadoop's FileSystem API (the same one Spark's readers and writers use),
so they work on HDFS, object stores and local disks alike. Tables are published by
pointing a catalog entry at a fully written version folder, so readers never see a
half-written table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def content_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes of the data files (not Spark's marker or hidden files) below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    it = fs.listFiles(hpath, True)
    sizes = []
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            sizes.append(int(status.getLen()))
    return sizes


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; true on success."""
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    return bool(fs.rename(hsrc, hdst))


def append_state(spark: SparkSession, folder: str, payload: dict) -> None:
    """Record a new state entry as its own file in ``folder`` (written under a temporary
    name, then renamed, so a reader never sees a partial entry). Entries are never
    rewritten; the latest one wins."""
    jvm = spark.sparkContext._jvm
    name = f"state-{payload.get('sequence', 0):012d}-{uuid.uuid4().hex[:8]}.json"
    fs, final = _fs_and_path(spark, f"{folder.rstrip('/')}/{name}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not record state in {folder}")


def latest_state(spark: SparkSession, folder: str) -> dict | None:
    """The state entry with the highest ``sequence`` in ``folder``, or None."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (name.startswith("state-") and name.endswith(".json")):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
        lines, line = [], reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        entry = json.loads("\n".join(lines))
        if best is None or entry.get("sequence", 0) > best.get("sequence", 0):
            best = entry
    return best


def version_path(base: str) -> str:
    """A new, unique version folder below ``base``."""
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"


def publish_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Point catalog table ``name`` at the fully written folder ``path``.

    The first publish registers the table; later ones swap its location, a single
    metadata change, so readers see either the old or the new version.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")


def write_version(df: DataFrame, base: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` to a new version folder below ``base`` and return its path."""
    path = version_path(base)
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return path
