"""Chunk exports that are brought up to date instead of being written anew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.chunks import DEFAULT_SIZE, with_chunks
from tremor.operators.files import ROUTE, partition_folder, write_chunks
from tremor.sources import fs
from tremor.sources.workspace import materialize

MANIFEST = "pid STRING, chunk BIGINT, n BIGINT, digest STRING"


def chunk_digests(chunked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(pid, chunk, n, digest): the digest tells whether two chunks hold the same rows with the same values.

    Null differs from NaN, and NaN equals NaN. Each row has two hashes of 64
    bits, and those of a chunk are combined in any order, so that only a few
    numbers of each chunk are shuffled, not its rows.
    """
    # A hash passes over nulls, so it also takes which values are null. Positions keep a chunk's rows apart.
    row = ["pos", *columns, *(F.isnull(c) for c in columns)]
    halves = [F.hex(F.bit_xor(F.xxhash64(F.lit(salt), *row))) for salt in (1, 2)]
    return chunked.groupBy("pid", "chunk").agg(F.count("*").alias("n"), F.concat_ws("-", *halves).alias("digest"))


class ChunkExport:
    """Readings as one CSV file per participant and chunk, with a stored manifest of what they hold.

    ``folder`` is new or was made by an earlier export. Its chunk files lie in
    ``files``, its manifests in ``manifests``, numbered from 0.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = DEFAULT_SIZE):
        self.spark, self.size = spark, size
        self.files, self.manifests = f"{folder}/files", f"{folder}/manifests"
        self.made_here = not fs.exists(spark, folder)

    def versions(self) -> list[int]:
        return sorted(int(name) for name in fs.list_names(self.spark, self.manifests) if name.isdigit())

    def manifest(self) -> DataFrame:
        """What the export holds now; nothing before the first update."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(f"{self.manifests}/{versions[-1]}")

    def update(self, readings: DataFrame, columns: Sequence[str] = ("time", "pid", "x", "y", "z")) -> DataFrame:
        """Make the export hold ``readings`` and return what changed: pid, chunk, ``status`` and ``n`` rows.

        New and changed chunks are written, files of chunks that no longer
        exist are deleted, and all others stay untouched. The new manifest is
        written last: an update that fails is simply repeated. Files that an
        earlier run made are never deleted. After such an update those of
        removed chunks are left for the folder's owner, and the result names them.
        """
        chunked = with_chunks(readings, "pid", "seq", self.size)
        now = materialize(chunk_digests(chunked, [*columns, "seq"]))
        before = self.manifest().select("pid", "chunk", F.col("digest").alias("old"))
        status = F.when(F.col("old").isNull(), "new").when(F.col("digest").isNull(), "removed").otherwise("changed")
        changes = materialize(
            now.join(before, ["pid", "chunk"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("old")))
            .select("pid", "chunk", status.alias("status"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
        )
        write_chunks(chunked.join(changes.where("n > 0"), ["pid", "chunk"], "left_semi"), self.files, columns, replace=True)
        if self.made_here:
            for row in changes.where("status = 'removed'").toLocalIterator():
                fs.remove(self.spark, f"{self.files}/{partition_folder(changes, [(ROUTE, row.pid), ('chunk', row.chunk)])}")
        now.write.parquet(f"{self.manifests}/{(self.versions() or [-1])[-1] + 1}")
        return changes
