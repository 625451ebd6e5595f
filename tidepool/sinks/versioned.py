"""Versioned Parquet tables: write a new version, then switch to it.

Plain Parquet has no transactions and a path cannot be overwritten while a
job reads it.  A versioned table is a folder::

    <root>/versions/<version>/<table>/   one Parquet folder per table
    <root>/_log/<version>.json           commit record, written last

Writers put every table of a release under a new version folder and only
then create the commit record; readers resolve the newest commit record.
The record is written under a temporary name and renamed, so
readers never see a half-written release, and several tables published in
one commit appear together or not at all.  Old versions are left in place.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _new_version() -> str:
    # Sortable by time; the random suffix keeps concurrent writers apart.
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create one small file through the cluster's file system; it appears whole or not at all."""
    folder, _, name = path.rpartition("/")
    fs, temporary = _fs(spark, f"{folder}/_{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(temporary, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE if overwrite else rename.NONE
    target = fs.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(temporary), target, options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark._jvm
    stream = fs.open(jpath)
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


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The newest commit record of a versioned table folder, or None."""
    names = [n for n in list_names(spark, f"{root}/_log") if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text_file(spark, f"{root}/_log/{names[-1]}"))


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
                   compression: str = "zstd", partition_by: Mapping[str, list[str]] | None = None,
                   metadata: Mapping[str, object] | None = None) -> dict:
    """Write several tables as one new version, then commit them together.

    Each table is fully written (Spark's committer finishes it) before the
    commit record is created, so a failure at any point leaves readers on
    the previous version.
    """
    version = _new_version()
    paths = {}
    for name, df in tables.items():
        path = f"{root}/versions/{version}/{name}"
        writer = df.write.mode("errorifexists").option("compression", compression)
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        paths[name] = path
    record = {"version": version, "tables": paths,
              "committed_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())}
    if metadata:
        record["metadata"] = dict(metadata)
    write_text_file(spark, f"{root}/_log/{version}.json", json.dumps(record))
    return record


def write_snapshot(spark: SparkSession, root: str, name: str, df: DataFrame,
                   compression: str = "zstd", metadata: Mapping[str, object] | None = None) -> dict:
    """Replace one table as a whole snapshot (a new version, then the switch)."""
    return publish_tables(spark, root, {name: df}, compression=compression, metadata=metadata)


def read_current(spark: SparkSession, root: str, name: str,
                 schema: str | None = None) -> DataFrame | None:
    """Read table ``name`` of the current version, or None before the first commit."""
    record = current_version(spark, root)
    if record is None or name not in record["tables"]:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(record["tables"][name])


def mark_successful_run(spark: SparkSession, root: str, details: Mapping[str, object] | None = None) -> str:
    """Record ``last_successful_run`` after every table of a run is committed."""
    stamp = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    body = {"last_successful_run": stamp}
    body.update(details or {})
    path = f"{root}/_runs/{_new_version()}.json"
    write_text_file(spark, path, json.dumps(body))
    return path


def last_successful_run(spark: SparkSession, root: str) -> dict | None:
    names = [n for n in list_names(spark, f"{root}/_runs") if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text_file(spark, f"{root}/_runs/{names[-1]}"))
