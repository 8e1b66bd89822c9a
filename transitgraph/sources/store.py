"""Parquet tables that are updated incrementally through atomic transactions, called steps.

A transaction writes new directories and never modifies live ones. It commits by publishing a small manifest with its
label and the live directories. If a job fails midway, the last manifest remains current, and a replayed transaction is
identified by its label. A store supports only one writer at a time.

A run deletes only the superseded directories that it wrote itself. Any other ``step=`` directory not referenced by the
two latest manifests is orphaned and can be deleted while no job is writing.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from transitgraph.sources.folders import Location
from transitgraph.sources.scratch import prepare_partitioned_write

# Table name -> day partition -> data directories. An unpartitioned table has the single partition key "".
_Folders = dict[str, dict[str, list[str]]]

# Compaction thresholds, in directories per partition. Above the first, compact once the deltas are at least as large
# as the base directory. Above the second, always compact.
_EARLIEST_COMPACTION = 8
_LATEST_COMPACTION = 256


@dataclass(frozen=True)
class StoredTable:
    """A table's name, schema and optional date partition column."""

    name: str
    schema: str
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition dates in ``df`` as ISO strings."""
        return [
            row[0]
            for row in df.selectExpr(f"string({self.day_column})").distinct().collect()
        ]


class TableStore:
    """A transactional store for the tables under one root directory."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._manifests = folder / "_manifests"
        manifest_names = self._published()
        manifest = self._manifest(manifest_names[-1]) if manifest_names else {}
        self.steps: int = manifest.get("step", 0)
        self.last_label: str | None = manifest.get("label")
        self._live: _Folders = manifest.get("folders", {})
        self._own_folders: set[str] = set()

    @property
    def applied(self) -> list[str]:
        """The labels of all committed transactions, in commit order. Reads every manifest."""
        return [self._manifest(name)["label"] for name in self._published()]

    def _published(self) -> list[str]:
        return [name for name in self._manifests.names() if name.endswith(".json")]

    def _manifest(self, name: str) -> dict:
        return json.loads((self._manifests / name).read_text())

    def days(self, table: StoredTable) -> list[str]:
        """Return the table's day partitions as of the latest commit."""
        return list(self._live.get(table.name, {}))

    def read(self, table: StoredTable, days: Iterable[str] | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally limited to the given day partitions."""
        paths_by_day = self._live.get(table.name, {})
        selected_days = paths_by_day if days is None else days
        return _read_folders(
            self.folder,
            table,
            [path for day in selected_days for path in paths_by_day.get(day, [])],
        )

    @contextmanager
    def step(self, label: str) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        txn = Transaction(self, copy.deepcopy(self._live))
        yield txn
        manifest = json.dumps(
            {"step": self.steps + 1, "label": label, "folders": txn.live}
        )
        (self._manifests / f"{self.steps + 1:010d}.json").publish_text(manifest)
        previous_snapshot, self._live, self.steps, self.last_label = (
            self._live,
            txn.live,
            self.steps + 1,
            label,
        )
        self._own_folders |= txn.written
        self._remove_superseded(previous_snapshot)

    def _remove_superseded(self, previous_snapshot: _Folders) -> None:
        """Delete directories written in this run that neither the current nor the previous snapshot references."""
        tables = [*previous_snapshot.values(), *self._live.values()]
        paths = (
            path
            for table in tables
            for partition_paths in table.values()
            for path in partition_paths
        )
        referenced_dirs = {"/".join(path.split("/")[:2]) for path in paths}
        for path in self._own_folders - referenced_dirs:
            (self.folder / path).remove()
        self._own_folders &= referenced_dirs


class Transaction:
    """Uncommitted changes that are not yet visible through ``store``."""

    def __init__(self, store: TableStore, live: _Folders):
        self.store = store
        self.live = live
        self.written: set[str] = set()

    def append(
        self, table: StoredTable, df: DataFrame, most_days: int | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Append ``df`` and return the written rows and their day partitions.

        ``most_days``, an upper bound on the number of partitions, can avoid a shuffle.
        """
        path_by_day = self._write(table, df, most_days)
        for day, path in path_by_day.items():
            self.live.setdefault(table.name, {}).setdefault(day, []).append(path)
        return _read_folders(
            self.store.folder, table, list(path_by_day.values())
        ), list(path_by_day)

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, or the whole table if it is unpartitioned."""
        path_by_day = self._write(table, df)
        self.live.setdefault(table.name, {}).update(
            {day: [path] for day, path in path_by_day.items()}
        )

    def accumulate(
        self,
        table: StoredTable,
        changes: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Aggregate ``changes`` and append them as a delta. Readers must apply ``aggregate`` too (merge-on-read).

        A partition, or an unpartitioned table, is compacted only when its deltas exceed the compaction thresholds,
        so the amortized cost of a transaction is proportional to its own changes.
        """
        _, days = self.append(table, aggregate(changes))
        self.compact(table, days, aggregate)

    def compact(
        self,
        table: StoredTable,
        days: Iterable[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Aggregate and rewrite the partitions in ``days`` that exceed the compaction thresholds."""
        paths = [
            path
            for day in days
            for path in self._if_outgrown(self.live[table.name][day])
        ]
        if paths:
            self.replace(
                table, aggregate(_read_folders(self.store.folder, table, paths))
            )

    def _if_outgrown(self, paths: list[str]) -> list[str]:
        sizes = (
            [(self.store.folder / path).size() for path in paths]
            if len(paths) > _EARLIEST_COMPACTION
            else []
        )
        return (
            paths
            if sizes and (sum(sizes[1:]) >= sizes[0] or len(sizes) > _LATEST_COMPACTION)
            else []
        )

    def _write(
        self, table: StoredTable, df: DataFrame, most_days: int | None = None
    ) -> dict[str, str]:
        path = f"{table.name}/step={uuid.uuid4()}"
        target = self.store.folder / path
        df = (
            prepare_partitioned_write(df, [table.day_column], most_days)
            if table.day_column
            else df
        )
        df.select(*table.columns).write.parquet(
            target.path, partitionBy=table.day_column
        )
        self.written.add(path)
        if table.day_column is None:
            return {"": path}
        prefix = f"{table.day_column}="
        return {
            name.removeprefix(prefix): f"{path}/{name}"
            for name in target.names()
            if name.startswith(prefix)
        }


def _read_folders(
    root: Location, table: StoredTable, paths: Sequence[str]
) -> DataFrame:
    reader = root.spark.read.schema(table.schema)
    if paths:
        reader = reader.option("basePath", (root / table.name).path)
    return reader.parquet(*[(root / path).path for path in paths]).select(
        *table.columns
    )
