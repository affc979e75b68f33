"""A versioned table store on any Hadoop-compatible file system.

Parquet files cannot be updated in place, and overwriting a path that the
same plan still reads deletes the input before it is read. So every write goes
to a new version folder, and a small manifest names the current version of
each table. Publishing writes the manifest last, as one new file, so readers
see either the previous set of tables or the new one, never a mix; a run that
stops before publishing leaves only unreferenced folders behind, and a rerun
starts again from the last published manifest.

Layout under the store root::

    <root>/<table>/<version>/part-*.parquet   table data (Spark's committer marks it complete)
    <root>/_manifests/<sequence>.json         {"sequence": n, "tables": {name: folder or [folders]},
                                               "marks": {...}}

A table may also be append-only: a list of part folders, each written once,
so appending costs only the new rows. Or it may be bucketed: rows are
hash-partitioned on a key into a fixed number of buckets, each bucket is its
own folder, and replacing the rows of some keys rewrites only their buckets. Or
it may be another table with the changes of a third one applied on reading, so
that many small changes to a large table never rewrite it. ``marks`` carry small progress values
(e.g. the last applied stream epoch) that must change together with the data.

One writer per store is assumed: the manifest sequence is not a lock.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from atelier.operators.upsert import upserted

_MANIFESTS = "_manifests"
_BUCKET = "_bucket"
_PART = "_part"


BY_HASH = "hash"
BY_REMAINDER = "remainder"


def bucket_of(key: str | Column, buckets: int, by: str = BY_HASH) -> Column:
    """The bucket of a key: its stable hash, or an integer key itself, modulo ``buckets``."""
    column = F.col(key) if isinstance(key, str) else key
    if by == BY_REMAINDER:
        return F.pmod(column, F.lit(buckets)).cast("int")
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self._conf)

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    # -- manifests -----------------------------------------------------------
    def _manifest_sequences(self) -> list[int]:
        folder = self._path(f"{self.root}/{_MANIFESTS}")
        if not self._fs.exists(folder):
            return []
        sequences = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                sequences.append(int(name[:-5]))
        return sorted(sequences)

    def manifest(self) -> dict:
        """The latest published manifest, or an empty one for a new store."""
        sequences = self._manifest_sequences()
        if not sequences:
            return {"sequence": 0, "tables": {}}
        return json.loads(self._read_text(f"{self.root}/{_MANIFESTS}/{sequences[-1]:012d}.json"))

    def tables(self) -> dict[str, str | list[str]]:
        return dict(self.manifest()["tables"])

    def marks(self) -> dict:
        return dict(self.manifest().get("marks", {}))

    def has(self, name: str) -> bool:
        return name in self.tables()

    # -- reading and writing -------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The published version of a table."""
        tables = self.tables()
        if name not in tables:
            raise KeyError(f"table {name!r} is not published in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        folders = tables[name]
        if isinstance(folders, dict) and "changes" in folders:
            stored = self.read(folders["stored"], schema)
            return upserted(stored, self.read(folders["changes"], stored.schema), folders["key"], folders["stamp"])
        if isinstance(folders, dict) and "parts" in folders:
            return self.read_bucket_parts(folders, schema)
        if isinstance(folders, dict):
            folders = list(folders["folders"].values())
            if not folders:
                if schema is None:
                    raise ValueError(f"bucketed table {name!r} is empty; pass its schema")
                return self.spark.createDataFrame([], schema)
            return reader.parquet(*folders)
        if isinstance(folders, list):
            if not folders:
                if schema is None:
                    raise ValueError(f"append-only table {name!r} is empty; pass its schema")
                return self.spark.createDataFrame([], schema)
            return reader.parquet(*folders)
        return reader.parquet(folders)

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, unpublished version folder of ``name`` and return it."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        folder = f"{self.root}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    @staticmethod
    def changed_table(stored: str, changes: str, key: str, stamp: str) -> dict:
        """The entry of a table that reads as table ``stored`` after an upsert of table ``changes``."""
        return {"stored": stored, "changes": changes, "key": key, "stamp": stamp}

    def append_part(self, name: str, df: DataFrame) -> list[str]:
        """Write ``df`` as a new part of an append-only table; return the parts to publish."""
        current = self.tables().get(name, [])
        if isinstance(current, str):
            current = [current]
        return [*current, self.write_version(name, df)]

    def _write_buckets(
        self, name: str, df: DataFrame, key: str, buckets: int, by: str = BY_HASH
    ) -> dict[str, str]:
        """Write ``df`` partitioned by bucket into a new version; return {bucket: folder}.

        The rebalance hint gathers each bucket's rows and lets adaptive
        execution split a bucket above the advisory partition size over
        several tasks, one file each.
        """
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        folder = f"{self.root}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        df.withColumn(_BUCKET, bucket_of(key, buckets, by)).hint("rebalance", _BUCKET).write.partitionBy(
            _BUCKET
        ).mode("errorifexists").parquet(folder)
        written = {}
        for status in self._fs.listStatus(self._path(folder)):
            part = status.getPath().getName()
            if status.isDirectory() and part.startswith(f"{_BUCKET}="):
                written[part.split("=", 1)[1]] = f"{folder}/{part}"
        return written

    def write_bucketed(self, name: str, df: DataFrame, key: str, buckets: int, by: str = BY_HASH) -> dict:
        """Write a whole bucketed table as a new, unpublished version.

        The number of buckets and their rule are kept with the table.
        """
        folders = self._write_buckets(name, df, key, buckets, by)
        return {"key": key, "buckets": buckets, "by": by, "folders": folders}

    def replace_keys(self, name: str, rows: DataFrame, keys: DataFrame, schema: StructType) -> dict:
        """Replace every row of ``keys`` with ``rows``, rewriting only the buckets they fall in.

        ``rows`` must hold only keys from ``keys``. Returns the table's new
        entry, to be published. The touched buckets are collected to the
        driver: at most one small integer per bucket.
        """
        entry = self.tables()[name]
        key, buckets, folders = entry["key"], entry["buckets"], dict(entry["folders"])
        by = entry.get("by", BY_HASH)
        touched = sorted(
            str(r[0]) for r in keys.select(bucket_of(key, buckets, by)).distinct().collect()
        )
        old = [folders[b] for b in touched if b in folders]
        kept = (
            self.spark.read.schema(schema).parquet(*old).join(keys.select(key), key, "left_anti")
            if old else self.spark.createDataFrame([], schema)
        )
        written = self._write_buckets(name, kept.unionByName(rows.select(*schema.fieldNames())), key, buckets, by)
        for b in touched:
            folders.pop(b, None)
        folders.update(written)
        return {**entry, "folders": folders}

    def read_buckets(self, name: str, buckets: list[int], schema: StructType) -> DataFrame:
        """Rows of some buckets of a published bucketed table; other folders are not read."""
        folders = self.tables()[name]["folders"]
        chosen = [folders[str(b)] for b in buckets if str(b) in folders]
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def append_bucketed_part(self, name: str, df: DataFrame, key: str, buckets: int) -> dict:
        """Append ``df`` as a new part partitioned by bucket; return the entry to publish.

        Each part is written once, folder per bucket, so a reader that needs a
        few keys lists and reads only their buckets in every part.
        """
        current = self.tables().get(name) or {"key": key, "buckets": buckets, "parts": []}
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        # parts share one base folder, so Spark discovers _part and _bucket as partition columns
        folder = f"{self.root}/{name}/{_PART}=p{stamp}{uuid.uuid4().hex[:8]}"
        df.withColumn(_BUCKET, bucket_of(key, buckets)).write.partitionBy(_BUCKET).mode(
            "errorifexists"
        ).parquet(folder)
        return {**current, "base": f"{self.root}/{name}", "parts": [*current["parts"], folder]}

    def read_bucket_parts(self, entry: dict, schema: StructType | None = None,
                          only_buckets: list[int] | None = None) -> DataFrame:
        """Rows of a bucketed append-only table, optionally of some buckets only.

        The bucket filter prunes partition folders, so unneeded files are not read.
        """
        if not entry["parts"]:
            if schema is None:
                raise ValueError("empty bucketed table; pass its schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", entry["base"])
        if schema is not None:
            reader = reader.schema(StructType([
                *[f for f in schema.fields if f.name not in (_PART, _BUCKET)],
                StructField(_PART, StringType(), True),
                StructField(_BUCKET, IntegerType(), True),
            ]))
        df = reader.parquet(*entry["parts"])
        if only_buckets is not None:
            df = df.where(F.col(_BUCKET).isin(only_buckets))
        return df.drop(_PART, _BUCKET)

    def buckets_of(self, keys: DataFrame, key: str, buckets: int) -> list[int]:
        """The distinct buckets of ``keys``: at most ``buckets`` small integers, collected."""
        return sorted(r[0] for r in keys.select(bucket_of(key, buckets)).distinct().collect())

    def publish(self, tables: dict[str, DataFrame | str | list[str] | dict], marks: dict | None = None) -> dict:
        """Write every DataFrame as a new version, then make all of them current at once.

        Values that are strings (or lists of strings) name folders written
        earlier with :meth:`write_version` or :meth:`append_part`. Tables not
        named keep their current version; ``marks`` update progress values.
        """
        current = self.manifest()
        folders = {
            name: value if isinstance(value, (str, list, dict)) else self.write_version(name, value)
            for name, value in tables.items()
        }
        sequence = current["sequence"] + 1
        manifest = {
            "sequence": sequence,
            "published_at": datetime.now(timezone.utc).isoformat(),
            "tables": {**current["tables"], **folders},
            "marks": {**current.get("marks", {}), **(marks or {})},
        }
        final = f"{self.root}/{_MANIFESTS}/{sequence:012d}.json"
        staging = f"{self.root}/{_MANIFESTS}/.{sequence:012d}-{uuid.uuid4().hex[:8]}.tmp"
        self._write_text(staging, json.dumps(manifest, sort_keys=True))
        if self._fs.exists(self._path(final)) or not self._fs.rename(self._path(staging), self._path(final)):
            self._fs.delete(self._path(staging), False)
            raise RuntimeError(f"another writer published sequence {sequence} in {self.root}")
        return manifest["tables"]
