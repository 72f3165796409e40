"""Stored tables that change all at once.

Files are written once, into new folders, and never changed. A small manifest per version says which
folders belong to which table. Publishing a version is one rename, so a reader sees all tables either
before or after a change, and a run that stops earlier has changed nothing. Earlier versions stay
readable for as long as their files are kept.

A table can be kept in parts, one for each value of a date column. A change then writes only the parts
that it touches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugekit.sources.sizing import partition_sizes, spread_by_partition
from gaugekit.sources.workspace import file_names, publish_text_file, read_text_file

_PART = "_part"


@dataclass(frozen=True)
class Part:
    """A folder of files, relative to the tables' root, and how many rows it holds."""

    folder: str
    rows: int


@dataclass(frozen=True)
class Version:
    """What the tables consist of: for each table, its parts by their text value ("" for a whole table)."""

    number: int = 0
    tables: dict[str, dict[str, Part]] = field(default_factory=dict)

    def rows(self, table: str) -> int:
        return sum(p.rows for p in self.tables.get(table, {}).values())


@dataclass(frozen=True)
class Change:
    """Written files that a later version can hold. Without ``replaced``, they are the whole table."""

    table: str
    parts: dict[str, Part]
    replaced: frozenset[str] | None = None


class VersionConflict(RuntimeError):
    """Another run has published a version in the meantime; start again from the current one."""


class StoredTables:
    """The tables of one deployment, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _manifest(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def current(self) -> Version:
        """The newest version; an empty one if nothing has been published yet."""
        numbers = [int(n[:-5]) for n in file_names(self.spark, f"{self.root}/versions") if n.endswith(".json") and n[:-5].isdigit()]
        return self.version(max(numbers)) if numbers else Version()

    def version(self, number: int) -> Version:
        text = read_text_file(self.spark, self._manifest(number))
        if text is None:
            raise ValueError(f"{self.root} has no version {number}")
        tables = json.loads(text)
        return Version(number, {t: {value: Part(*p) for value, p in parts.items()} for t, parts in tables.items()})

    def write(self, table: str, rows: DataFrame) -> Change:
        """Write a whole new content of a table. Nobody reads it before it is published."""
        folder = f"files/{table}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{folder}")
        return Change(table, {"": Part(folder, self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}").count())})

    def write_parts(self, table: str, rows: DataFrame, by: str, replaced: Iterable | None = None, sizes: dict | None = None) -> Change:
        """Write new parts of a table, one for each date in column ``by``.

        ``replaced`` names the dates that the change is about: those without rows lose their part, and
        rows of other dates are an error. None means that the whole table is replaced. ``sizes`` gives
        rows by date, as a bound for sizing the files; without it, rows are counted first.
        """
        folder = f"files/{table}-{uuid.uuid4().hex}"
        sizes = partition_sizes(rows, by) if sizes is None else sizes
        if sizes:
            salts = tuple(c for c in rows.columns if c != by)
            spread_by_partition(rows, by, sizes, salts).withColumn(_PART, F.col(by)).write.partitionBy(_PART).parquet(f"{self.root}/{folder}")
        written = {}
        if sizes and any(n.startswith(f"{_PART}=") for n in file_names(self.spark, f"{self.root}/{folder}")):
            stored = self.spark.read.schema(StructType().add(_PART, "date")).parquet(f"{self.root}/{folder}")
            written = {str(day): Part(f"{folder}/{_PART}={day}", n) for day, n in partition_sizes(stored, _PART).items()}
        if replaced is None:
            return Change(table, written)
        replaced = frozenset(map(str, replaced))
        if not set(written) <= replaced:
            raise ValueError(f"{table} has rows of dates that the change does not replace: {sorted(set(written) - replaced)[:5]}")
        return Change(table, written, replaced)

    def preview(self, *changes: Change, base: Version | None = None) -> Version:
        """The version that publishing these changes would give. It can be read, and checked, before that."""
        base = base or self.current()
        tables = dict(base.tables)
        for change in changes:
            kept = {} if change.replaced is None else {v: p for v, p in tables.get(change.table, {}).items() if v not in change.replaced}
            tables[change.table] = kept | change.parts
        return Version(base.number + 1, tables)

    def publish(self, *changes: Change, base: Version | None = None) -> Version:
        """Make changes of one or several tables visible together.

        ``base`` is the version that the changes were made from, by default the current one. If another
        run has published since then, nothing changes and VersionConflict is raised.
        """
        after = self.preview(*changes, base=base)
        text = json.dumps({t: {value: [p.folder, p.rows] for value, p in sorted(parts.items())} for t, parts in after.tables.items()})
        if not publish_text_file(self.spark, self._manifest(after.number), text):
            raise VersionConflict(f"version {after.number} of {self.root} exists already")
        return after

    def restore(self, number: int) -> Version:
        """Publish the content of an earlier version again, for all tables at once."""
        earlier = self.version(number)
        return self.publish(*(Change(t, earlier.tables.get(t, {})) for t in {*earlier.tables, *self.current().tables}))

    def read(self, table: str, schema: StructType, parts: Iterable | None = None, version: Version | None = None) -> DataFrame:
        """A table of the current or a given version, or only its parts of some dates. Without files it is empty."""
        stored = (version or self.current()).tables.get(table, {})
        wanted = stored if parts is None else {str(p) for p in parts}
        folders = [f"{self.root}/{p.folder}" for value, p in stored.items() if value in wanted]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def has(self, table: str) -> bool:
        return table in self.current().tables


