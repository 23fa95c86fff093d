"""Atomically published tables on plain Parquet.

Parquet folders cannot be updated in place, and overwriting a table that is
being read loses data. A ``VersionedTable`` therefore never changes a data
folder once written. Its current state is the list of data folders named by
the newest manifest. A commit writes new data folders first and publishes a
new manifest last, by a rename; a job stopped at any point leaves the previous
state readable and unchanged, and its unfinished folders are never read.

Layout under ``root``::

    _manifests/00000001.json   {"version", "parts", "schema", "meta"}
    data/<uuid>/part-*.parquet

All file-system calls go through Hadoop's ``FileSystem``, so ``root`` may be
a local, HDFS or object-store path.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Hashed keys are long hexadecimal texts, which this codec halves and the default one doesn't.
CODEC = "zstd"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()  # data folders that this object has written

    # -- manifests ---------------------------------------------------------
    def _manifest_dir(self):
        return self._Path(self.root + "/_manifests")

    def _versions(self) -> list[int]:
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def manifest(self) -> dict | None:
        """The newest published manifest, or None before the first commit."""
        versions = self._versions()
        if not versions:
            return None
        path = self._Path(f"{self.root}/_manifests/{versions[-1]:08d}.json")
        stream = self._fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    @property
    def meta(self) -> dict:
        m = self.manifest()
        return {} if m is None else m.get("meta", {})

    def exists(self) -> bool:
        return self.manifest() is not None

    # -- data --------------------------------------------------------------
    def schema(self) -> StructType | None:
        m = self.manifest()
        return None if m is None else StructType.fromJson(json.loads(m["schema"]))

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The published table (or the named parts of it); None if never committed."""
        m = self.manifest()
        if m is None:
            return None
        schema = StructType.fromJson(json.loads(m["schema"]))
        names = m["parts"] if parts is None else parts
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._part_path(p) for p in names])

    def _part_path(self, part: str) -> str:
        """Parts are folders under ``data/``, or absolute paths of parts
        written beside another table (e.g. rejected rows of the same parse)."""
        if part.startswith("/") or "://" in part:
            return part
        return f"{self.root}/data/{part}"

    def parts(self) -> list[str]:
        m = self.manifest()
        return [] if m is None else list(m["parts"])

    def _new_folder(self) -> str:
        name = uuid.uuid4().hex
        self._made.add(name)
        return name

    def drop_superseded(self, parts: list[str]) -> list[str]:
        """Delete parts that are no longer published, if this object wrote them; returns the others.

        A part is deleted with its whole folder once no part of that folder is published.
        """
        used = {p.split("/")[0] for p in self.parts()}
        folders = {p.split("/")[0] for p in parts} - used
        for name in folders & self._made:
            self._fs.delete(self._Path(f"{self.root}/data/{name}"), True)
        return [p for p in parts if p.split("/")[0] not in folders & self._made]

    def write_part(self, df: DataFrame) -> str:
        """Write ``df`` to a new data folder; it is invisible until committed."""
        name = self._new_folder()
        df.write.mode("errorifexists").option("compression", CODEC).parquet(f"{self.root}/data/{name}")
        return name

    def list_files(self, folder: str) -> list[tuple[str, bool]]:
        """(name, is_file) of the entries directly inside ``folder``."""
        path = self._Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [(st.getPath().getName(), st.isFile()) for st in fs.listStatus(path)]

    def write_part_partitioned(self, df: DataFrame, column: str) -> str:
        """Write ``df`` once into a new folder split by ``column``'s values."""
        name = self._new_folder()
        # Rebalancing on the partition column lets AQE give each value a few
        # evenly sized files: large values are split, small ones packed.
        df.hint("rebalance", column).write.mode("errorifexists").option("compression", CODEC).partitionBy(column).parquet(f"{self.root}/data/{name}")
        return name

    def partition_values(self, name: str, column: str) -> list[str]:
        """Values of ``column`` written under part ``name``."""
        folder = self._Path(f"{self.root}/data/{name}")
        if not self._fs.exists(folder):
            return []
        prefix = column + "="
        return sorted(
            st.getPath().getName()[len(prefix):]
            for st in self._fs.listStatus(folder)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)
        )

    def read_paths(self, parts: list[str], schema: StructType) -> DataFrame:
        """Read named parts with an explicit schema (before they are committed)."""
        return self.spark.read.schema(schema).parquet(*[self._part_path(p) for p in parts])

    def write_split(self, df: DataFrame, flag: str) -> dict[bool, str]:
        """Write ``df`` once, split by the boolean column ``flag``.

        Returns the part name of each flag value that received rows (the flag
        column itself is not stored).
        """
        name = self._new_folder()
        df.write.mode("errorifexists").option("compression", CODEC).partitionBy(flag).parquet(f"{self.root}/data/{name}")
        out = {}
        for value in (True, False):
            sub = f"{name}/{flag}={str(value).lower()}"
            if self._fs.exists(self._Path(f"{self.root}/data/{sub}")):
                out[value] = sub
        return out

    def commit(self, parts: list[str], schema: StructType, meta: dict | None = None) -> int:
        """Publish ``parts`` as the table's new state; returns the version."""
        versions = self._versions()
        version = (versions[-1] + 1) if versions else 1
        body = json.dumps(
            {"version": version, "parts": parts, "schema": schema.json(), "meta": meta or {}}
        ).encode("utf-8")
        self._fs.mkdirs(self._manifest_dir())
        tmp = self._Path(f"{self.root}/_manifests/.{version:08d}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        final = self._Path(f"{self.root}/_manifests/{version:08d}.json")
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"another writer published version {version} of {self.root}")
        return version

    def overwrite(self, df: DataFrame, meta: dict | None = None) -> int:
        """Replace the whole table by ``df`` (written first, published last)."""
        part = self.write_part(df)
        return self.commit([part], df.schema, meta)
