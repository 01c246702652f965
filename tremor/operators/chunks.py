"""Fixed-size chunks of each key's series in file order.

A chunk is up to ``size`` consecutive rows of one key, numbered from 0.
Three policies decide what happens to the rows that do not fill a chunk:

* ``tail="keep"``: every row lands in a chunk; a key's last chunk may be short.
* ``tail="drop"``: each key keeps only its full chunks.
* ``align=True``: every requested key keeps as many full chunks as the
  requested key with the fewest full chunks has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators.ordered import DEFAULT_WIDTH, with_position

DEFAULT_SIZE = 500


def chunk_counts(df: DataFrame, key: str = "pid", size: int = DEFAULT_SIZE) -> DataFrame:
    """Per non-null key: n rows, n_full whole chunks, n_tail rows left for a short chunk."""
    n = F.count(F.lit(1))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(n.alias("n"))
        .select(
            key,
            "n",
            F.floor(F.col("n") / size).cast("bigint").alias("n_full"),
            (F.col("n") - F.floor(F.col("n") / size) * size).cast("bigint").alias("n_tail"),
        )
    )


def with_chunks(
    df: DataFrame,
    key: str = "pid",
    order: str = "seq",
    size: int = DEFAULT_SIZE,
    tail: str = "keep",
    align: bool = False,
    keys: Sequence[str] | None = None,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``pos`` (0-based rank by ``order`` within ``key``) and ``chunk = pos div size``.

    Rows with a null key are left out. With ``keys``, only those key values
    are kept (exact text match). ``tail`` and ``align`` select the policy;
    with ``align=True`` a requested key that has no rows gives zero chunks
    and so an empty result.
    """
    if tail not in ("keep", "drop"):
        raise ValueError(f"tail must be 'keep' or 'drop', not {tail!r}")
    if size < 1:
        raise ValueError("chunk size must be positive")
    if align and not keys:
        raise ValueError("align=True needs the requested keys")
    src = df.where(F.col(key).isNotNull())
    if keys is not None:
        src = src.where(F.col(key).isin(list(keys)))
    ranked = with_position(src, key, order, "pos", width=width).withColumn(
        "chunk", F.floor(F.col("pos") / size).cast("bigint")
    )
    if align:
        spark = df.sparkSession
        wanted = spark.createDataFrame([(k,) for k in keys], f"{key} string")
        per_key = wanted.join(chunk_counts(src, key, size), key, "left")
        # A scalar subquery: Spark computes the one value once and ships it to every task.
        limit = per_key.agg(F.min(F.coalesce(F.col("n_full"), F.lit(0)))).scalar()
        return ranked.where(F.col("chunk") < limit)
    if tail == "drop":
        full = chunk_counts(src, key, size).select(key, "n_full")
        kept = ranked.join(full, key).where(F.col("chunk") < F.col("n_full"))
        return kept.select(*ranked.columns)
    return ranked


def select_keys(df: DataFrame, values: Sequence[str], key: str = "pid") -> DataFrame:
    """Rows whose key equals one of ``values`` exactly (case, spaces and Unicode count); null never matches."""
    return df.where(F.col(key).isin(list(values)))


def slice_rows(
    df: DataFrame,
    start: int,
    stop: int | None = None,
    key: str = "pid",
    order: str = "seq",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Positions ``start`` (kept) to ``stop`` (excluded, or the end when None) of every key's series.

    Adds ``pos``; a key with at most ``start`` rows gives no rows.
    """
    return with_position(df.where(F.col(key).isNotNull()), key, order, "pos", width, start, stop)


def chunk_manifest(chunked: DataFrame, key: str = "pid", order: str = "seq") -> DataFrame:
    """One row per (key, chunk) holding rows: n, first/last pos and first/last order value."""
    return chunked.groupBy(key, "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
    )


# Chunks generated per task when a key's chunk rows are spelled out.
BOUNDS_BLOCK = 1 << 16


def chunk_bounds(counts: DataFrame, key: str = "pid", size: int = DEFAULT_SIZE) -> DataFrame:
    """Every chunk of every key from its row count: start_pos and stop_pos (stop excluded).

    Works on the per-key count table alone, so it never touches the rows.
    A key's chunks are first cut into blocks of ``BOUNDS_BLOCK`` chunks and
    the blocks spread over the session's tasks, so a key with billions of
    rows does not have all its chunk rows generated by one task.
    """
    n_chunks = F.ceil(F.col("n") / size).cast("bigint")
    block = F.lit(BOUNDS_BLOCK).cast("bigint")
    blocks = counts.where(F.col("n") > 0).select(
        key,
        "n",
        n_chunks.alias("__chunks"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1, block)).alias("__first"),
    )
    spread = blocks.repartition(counts.sparkSession.sparkContext.defaultParallelism)
    last = F.least(F.col("__first") + block, F.col("__chunks")) - 1
    return spread.select(key, "n", F.explode(F.sequence(F.col("__first"), last)).alias("chunk")).select(
        key,
        "chunk",
        (F.col("chunk") * size).alias("start_pos"),
        F.least((F.col("chunk") + 1) * size, F.col("n")).alias("stop_pos"),
    )


def chunk_label(key: str = "pid", chunk: str = "chunk") -> F.Column:
    """File label of a chunk: key as stored, '_', unpadded chunk number, '.csv'."""
    return F.concat(F.col(key), F.lit("_"), F.col(chunk).cast("string"), F.lit(".csv"))
