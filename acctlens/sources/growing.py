"""Tables that grow by whole parts, listed together.

A table is a list of Parquet folders. New rows are written as a new part, which
nobody reads yet; then one small file lists the parts of all tables anew. Readers
take the newest list, so they see all tables of a batch or none of them, and they
can read on while a batch is written. Rows that were there before are not copied.

Each part is listed with the batch it came from. A batch that is listed has been
done: a rerun finds it and adds nothing, and a run that stopped before its list was
written left only parts that nobody reads. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acctlens.sources.files import folder_names, path_exists

LIST_SCHEMA = "name string, batch string, path string"


class GrowingTables:
    """Some tables below one folder that change at the same moments."""

    def __init__(self, spark: SparkSession, folder: str, **first_parts: str):
        """``first_parts`` are tables that already exist elsewhere, by name."""
        self.spark, self.folder = spark, folder.rstrip("/")
        self.first_parts = [(name, "", path) for name, path in first_parts.items()]

    def parts(self) -> list[tuple[str, str, str]]:
        """Name, batch and path of every part in force."""
        base = f"{self.folder}/lists"
        for name in sorted(folder_names(self.spark, base), reverse=True):
            if path_exists(self.spark, f"{base}/{name}/_SUCCESS"):
                return [tuple(row) for row in self.spark.read.schema(LIST_SCHEMA)
                        .parquet(f"{base}/{name}").collect()]
        return self.first_parts

    def done(self, batch: str) -> bool:
        return any(part[1] == batch for part in self.parts())

    def write(self, name: str, rows: DataFrame, partition: str | None = None) -> str:
        """Write a part that is not listed yet; returns its path."""
        path = f"{self.folder}/parts/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition)
        return path

    def publish(self, batch: str, added: dict[str, str] | None = None,
                replaced: dict[str, str] | None = None) -> None:
        """List new parts: some added to their tables, some in place of them."""
        replaced = replaced or {}
        kept = [part for part in self.parts() if part[0] not in replaced]
        new = [(name, batch, path) for name, path in {**(added or {}), **replaced}.items()]
        number = 1 + max((int(name.split("-")[0]) for name in
                          folder_names(self.spark, f"{self.folder}/lists")), default=0)
        (self.spark.createDataFrame(kept + new, LIST_SCHEMA).coalesce(1)
         .write.parquet(f"{self.folder}/lists/{number:012d}-{uuid.uuid4().hex}"))

    def read(self, name: str, schema: StructType | str, batch: str | None = None,
             partitioned: bool = False) -> DataFrame:
        """All rows of a table, or those that one batch added.

        Parts that are ``partitioned`` into folders are read one by one and put together,
        since Spark takes the folders of several parts for a single table's.
        """
        paths = [path for table, of, path in self.parts()
                 if table == name and batch in (None, of)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if partitioned:
            return reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)


class UpsertedTable:
    """A table with one row per key that small batches of changes keep up to date.

    Changes are added as parts. ``newest`` reduces all rows of a key to the one in
    force. Once there are ``most_parts`` the next batch writes the whole table anew,
    so reading it costs the same however many batches there were.
    """

    def __init__(self, tables: GrowingTables, name: str, schema: StructType | str,
                 newest: Callable[[DataFrame], DataFrame], most_parts: int = 10):
        self.tables, self.name, self.schema = tables, name, schema
        self.newest, self.most_parts = newest, most_parts

    def upsert(self, batch: int, changes: DataFrame) -> None:
        """Apply a batch of changes; a batch that is there already changes nothing."""
        parts = [part for part in self.tables.parts() if part[0] == self.name]
        if any(int(part[1]) >= batch for part in parts):
            return
        full = len(parts) >= self.most_parts
        if full:
            changes = self.newest(self.tables.read(self.name, self.schema).unionByName(changes))
        part = {self.name: self.tables.write(self.name, changes)}
        self.tables.publish(str(batch), **{"replaced" if full else "added": part})

    def read(self) -> DataFrame:
        return self.newest(self.tables.read(self.name, self.schema))
