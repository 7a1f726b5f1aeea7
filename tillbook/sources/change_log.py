"""A merge-on-read table to which each streaming micro-batch appends only its changes.

The folder holds parts named ``batches=<first>-<last>``. Readers merge rows by key across parts,
skipping any part whose batch range is contained in a wider one. Once the newer parts together are
as large as the preceding part, they are compacted with it. This keeps the part count low, and each
row is rewritten only a logarithmic number of times.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources import folders
from tillbook.sources.paths import list_entries, resolve_hadoop_path

Part = tuple[int, int]

_MIN_COMPACTED_PARTS = 4


class ChangeLog:
    """A merge-on-read table. ``merge`` must return one row per key and be order-independent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._written: set[Part] = set()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._parts())

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, one row per key, unless the batch is already committed."""
        folders.finish_publishing(self._spark, self._folder)
        if all(last < batch_id for _, last in self._parts()):
            self._write(changes, (batch_id, batch_id))
        self._compact(self._parts())

    def _name(self, part: Part) -> str:
        return "batches={}-{}".format(*part)

    def _path(self, part: Part) -> str:
        return f"{self._folder}/{self._name(part)}"

    def _parts(self) -> list[Part]:
        """Return the parts not superseded by compaction, oldest first."""
        names = (
            name
            for name in list_entries(self._spark, self._folder)
            if name.startswith("batches=")
        )
        batch_ranges = (
            tuple(map(int, name.removeprefix("batches=").split("-"))) for name in names
        )
        parts: list[Part] = []
        for first, last in sorted(batch_ranges, key=lambda part: (part[0], -part[1])):
            if not parts or last > parts[-1][1]:
                parts.append((first, last))
        return parts

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return folders.empty_table(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(*map(self._path, parts))
        return (self._merge(df) if len(parts) > 1 else df).select(*self._schema.names)

    def _write(self, df: DataFrame, part: Part) -> None:
        with folders.publishing(self._spark, self._folder) as staging:
            rebalanced = df.select(*self._schema.names).hint("rebalance")
            rebalanced.write.parquet(f"{staging}/{self._name(part)}")
        self._written.add(part)

    def _compact(self, parts: list[Part]) -> None:
        locations = [
            resolve_hadoop_path(self._spark, self._path(part)) for part in parts
        ]
        sizes = [
            file_system.getContentSummary(path).getLength()
            for file_system, path in locations
        ]
        candidate_starts = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_starts, len(parts))
        if len(parts) - start < _MIN_COMPACTED_PARTS:
            return
        self._write(self._merged(parts[start:]), (parts[start][0], parts[-1][1]))
        # Delete parts written by this run. Archive those of earlier runs like any replaced output.
        archive = f"{self._folder}/{folders.REPLACED_DIR}/{uuid.uuid4().hex}/old"
        for part, (file_system, path) in zip(parts[start:], locations[start:]):
            if part in self._written:
                self._written.remove(part)
                file_system.delete(path, True)
            else:
                folders.move(
                    self._spark, self._path(part), f"{archive}/{self._name(part)}"
                )
