"""Read-only arrays that are fetched once per executor and memory-mapped by all its workers."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillbook.sources.paths import resolve_hadoop_path
from tillbook.sources.scratch import new_scratch_path

_ALIGNMENT = 8


@dataclass(frozen=True)
class MappedArrays:
    """A handle to a shared file, with the dtype and byte range of each array in it."""

    file_name: str
    layout: tuple[tuple[str, int, int], ...]

    def open(self) -> list[np.ndarray]:
        """Return the arrays as views of the memory-mapped file. Data is loaded lazily."""
        buffer = np.asarray(np.memmap(SparkFiles.get(self.file_name), mode="r"))
        return [buffer[start:stop].view(dtype) for dtype, start, stop in self.layout]


def share_arrays(spark: SparkSession, arrays: Sequence[np.ndarray]) -> MappedArrays:
    """Distribute the arrays via shared storage, so executors that start later can fetch them."""
    content, layout = bytearray(), []
    for array in arrays:
        layout.append((array.dtype.str, len(content), len(content) + array.nbytes))
        content += array.tobytes() + bytes(-array.nbytes % _ALIGNMENT)
    scratch_dir = new_scratch_path(spark, "arrays")
    file_name = f"{uuid.uuid4().hex}.arrays"
    file_system, path = resolve_hadoop_path(spark, f"{scratch_dir}/{file_name}")
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(path.getParent())
    spark.sparkContext.addFile(file_system.makeQualified(path).toUri().toString())
    return MappedArrays(file_name, tuple(layout))
