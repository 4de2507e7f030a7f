"""A warehouse that lasts: tables whose contents switch together from one load to the next.

The folder of a warehouse holds data folders, which never change once written, and
numbered commit records. A record lists the data folders that make up each table and
the loads done so far. Readers follow the newest record. A load writes its rows to new
folders and then adds one record, so it takes effect for all tables at once. If it
fails before that, the warehouse stays as it was, and a later session carries on from it.

Tables with a key in ``KEYS`` take changed rows: of several rows with one key, the one
in the newest folder counts. The other tables only grow.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import schemas

KEYS = {"jobs": "id"}


class Warehouse:
    """The tables under ``root``, by default those that a load of offers and postings needs."""

    def __init__(self, spark: SparkSession, root: str, tables: tuple[str, ...] = ("offers", "jobs", "skills", "job_skills")):
        self.spark, self.root, self.names = spark, root.rstrip("/"), tables
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def version(self) -> int:
        """The number of the newest commit; 0 for a new warehouse."""
        folder = self._path(f"{self.root}/commits")
        if not self._fs.exists(folder):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def record(self, version: int | None = None) -> dict:
        """The folders of each table and the loads done, as of a version."""
        version = self.version() if version is None else version
        if not version:
            return {"tables": {name: [] for name in self.names}, "loads": []}
        text = self.spark.read.text(f"{self.root}/commits/{version:08d}.json", wholetext=True).first()[0]
        return json.loads(text)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of a version, by default the newest."""
        folders, schema = self.record(version)["tables"][name], schemas.WAREHOUSE_TABLES[name]
        if not folders:
            return self.spark.createDataFrame([], schema)
        if name not in KEYS or len(folders) == 1:
            return self.spark.read.schema(schema).parquet(*folders)
        # Only the changed rows are aggregated. The first folder, which holds most rows, just loses those replaced.
        key, changes = KEYS[name], None
        for number, folder in enumerate(folders[1:]):
            part = self.spark.read.schema(schema).parquet(folder).withColumn("_newer", F.lit(number))
            changes = part if changes is None else changes.unionByName(part)
        newest = changes.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*schema.names), "_newer").alias("row")).select("row.*")
        return self.spark.read.schema(schema).parquet(folders[0]).join(newest.select(key), key, "left_anti").select(*schema.names).unionByName(newest)

    def new_folder(self, load: str) -> str:
        """A folder for the rows of a load; one that a failed load left behind is not used again."""
        number = 0
        while self._fs.exists(self._path(path := f"{self.root}/data/{self.version() + 1:08d}-{number}-{load}")):
            number += 1
        self._fs.mkdirs(self._path(path))
        return path

    def commit(self, since: int, added: dict[str, str], load: str | None = None, replace: bool = False) -> int:
        """Adds data folders to tables, or makes them the whole table with ``replace``, and returns the new version.

        ``since`` is the version that the load started from. If another load has been
        committed after it, this one fails and changes nothing.
        """
        record = self.record(since)
        for name, folder in added.items():
            record["tables"][name] = [folder] if replace else [*record["tables"][name], folder]
        if load is not None:
            record["loads"] = [*record["loads"], load]
        target = self._path(f"{self.root}/commits/{since + 1:08d}.json")
        draft = self._path(f"{self.new_folder('commit')}/record.json")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(record, indent=1).encode()))
        finally:
            stream.close()
        self._fs.mkdirs(target.getParent())
        # Renaming without the overwrite option fails if the record is there already.
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri() if target.toUri().getScheme() else self._fs.getUri(),
                                                                          self.spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(draft, target, self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        return since + 1

    def compact(self, name: str, rows_per_file: int = 5_000_000) -> int:
        """Rewrites a table into one folder with few files; its rows stay the same.

        Tables with a key are clustered by it, so that reads of a key range skip the other files.
        """
        since = self.version()
        path = f"{self.new_folder('compact')}/{name}"
        table = self.read(name, since)
        files = max(1, -(-table.count() // rows_per_file))
        table = table.repartitionByRange(files, KEYS[name]).sortWithinPartitions(KEYS[name]) if name in KEYS else table.repartition(files)
        table.write.parquet(path)
        return self.commit(since, {name: path}, replace=True)
