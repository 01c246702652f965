"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

A text is a bag of five-word shingles, each weighing its number of
occurrences times the rarity of its words. Improved consistent weighted
sampling draws the same shingle from two texts with a probability equal to
their weighted Jaccard similarity; samples are banded into buckets, and the
texts that meet there and look alike form groups. Within a group, the
weighted Jaccard similarity of every pair is then computed from the whole
texts, and only pairs at or above the threshold are linked.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.groups import components, local_components, runs, split_groups
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

SHINGLE = 5
BANDS, ROWS = 12, 4
SAMPLES = BANDS * ROWS

# A word found in fewer than one of so many texts counts as rare. The table of
# the others holds at most so many times the mean number of different words of
# a text, however many texts there are.
RARE = 1000

# Sampled similarity from which two texts of a bucket belong to one group, and
# from which a text needs no further comparison in the bucket. Weighted
# Jaccard distance obeys the triangle inequality: if a text is within 0.4 of a
# compared one, everything within 0.2 of it is within 0.6 of that one.
ALIKE, CLOSE = 0.4, 0.6

# So many different texts of a bucket are compared with each other in one go.
BLOCK = 4096

# Characters (and 2,000 more for each text) compared at once within a group.
CELL_CHARS = 6_000_000

# Texts of a cell that are compared with the others at once.
PIECE = 256

_CACHED_WORDS = 400_000


def _word_hash(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _trimmed(word: str) -> str:
    """A word without the punctuation around it."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end]


class Vocabulary(dict):
    """Maps words as they stand in a text to numbers that index ``hashes`` and ``weights``; 0 is no word.

    Weights run from 1, for a word that all texts hold, to 2 for a rare one,
    so that no edit of a few rare words outweighs the text around it.
    """

    def __init__(self, common: dict[int, float]):
        super().__init__()
        self.common = common
        self.hashes, self.weights = np.zeros(1024, np.uint64), np.zeros(1024)
        self.used = 1

    def __missing__(self, word: str) -> int:
        bare = _trimmed(word)
        if not bare:
            self[word] = 0
            return 0
        if bare != word:
            self[word] = n = self[bare]
            return n
        if self.used == len(self.hashes):
            self.hashes, self.weights = np.resize(self.hashes, 2 * self.used), np.resize(self.weights, 2 * self.used)
        n, h = self.used, _word_hash(word)
        self.hashes[n], self.weights[n] = h, self.common.get(h, 2.0)
        self[word] = n
        self.used += 1
        return n

    def words(self, text: str | None) -> np.ndarray:
        """The numbers of a text's lower-cased words, valid until the next call."""
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.used = 1
        split = text.lower().split() if text else ()
        found = np.fromiter(map(self.__getitem__, split), np.int64, len(split))
        return found[found > 0]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of a text: hash, number of occurrences and rarity. A shorter text is one shingle."""
    h, w = vocabulary.hashes[words], vocabulary.weights[words]
    n = min(SHINGLE, len(words))
    if not n:
        return h, np.zeros(0), w
    total, weight = np.zeros(len(words) - n + 1, np.uint64), np.zeros(len(words) - n + 1)
    for k in range(n):
        total = _mixed(total + h[k : len(words) - n + 1 + k])
        weight += w[k : len(words) - n + 1 + k]
    found, first, times = np.unique(total, return_index=True, return_counts=True)
    return found, times.astype(np.float64), weight[first] / n


def _variates() -> tuple[np.ndarray, ...]:
    """Multipliers for each sample, and quantile tables of the variates that a shingle's hash picks from."""
    rng = np.random.default_rng(11)
    grid = np.linspace(0, 30, 600_000)
    gamma = 1 - np.exp(-grid) * (1 + grid)
    r = np.interp((np.arange(4096) + 0.5) / 4096, gamma, grid)
    c = np.interp((np.arange(65536) + 0.5) / 65536, gamma, grid)
    return (
        rng.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
        r.astype(np.float32),
        (1 / r).astype(np.float32),
        np.log(c).astype(np.float32),
        ((np.arange(4096) + 0.5) / 4096).astype(np.float32),
    )


_MULTIPLIERS, _R, _INVERSE_R, _LOG_C, _BETA = _variates()


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Consistent weighted samples, 32 bits each: one row for each text, whose shingles begin at ``starts``."""
    log_w = np.log(weights).astype(np.float32)
    low = hashes.astype(np.uint32)
    out = np.empty((len(starts), SAMPLES), np.uint32)
    for k, m in enumerate(_MULTIPLIERS):
        z = hashes * m
        pick = (z >> np.uint64(52)).astype(np.int32)
        r = _R[pick]
        beta = _BETA[(z >> np.uint64(40)).astype(np.int32) & 4095]
        t = np.floor(log_w * _INVERSE_R[pick] + beta)
        a = _LOG_C[(z >> np.uint64(24)).astype(np.int32) & 65535] - r * (t - beta + 1)
        name = low ^ (t.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B))
        rank = (a + np.float32(100)).view(np.uint32).astype(np.uint64)
        out[:, k] = np.minimum.reduceat((rank << np.uint64(32)) | name, starts).astype(np.uint32)
    return out


def common_words(texts: DataFrame) -> dict[int, float]:
    """The weight, from 1 to 2, of every word that at least one in ``RARE`` texts holds, by the word's hash.

    ``texts`` has one column. The counts cover every text; only words above
    that share reach the driver, which bounds their number.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, texts_with, n = Vocabulary({}), Counter(), 0

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": list(texts_with), "n": list(texts_with.values())})

        for f in frames:
            for text in f.iloc[:, 0]:
                words = vocabulary.words(text)
                if len(words):
                    n += 1
                    texts_with.update(np.unique(vocabulary.hashes[words]).view(np.int64).tolist())
                if len(texts_with) > _CACHED_WORDS:
                    yield counted()
                    texts_with = Counter()
        yield counted()
        yield pd.DataFrame({"word": [None], "n": [n]})

    counts = materialize(texts.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.where("word is null").first()
    if total is None or not total.n:
        return {}
    often = counts.where(F.col("word").isNotNull() & (F.col("n") * RARE >= total.n)).toPandas()
    rarity = np.log(total.n / often.n.clip(upper=total.n)) / math.log(RARE)
    return dict(zip(often.word.to_numpy(np.int64).view(np.uint64).tolist(), (1 + rarity.clip(0, 1)).tolist(), strict=True))


def _sketches(common: dict[int, float]):
    """A function over batches of (id, text): id, digest of the words, bucket of each band, and a byte for each sample."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(common)
        band = np.arange(BANDS, dtype=np.uint64)

        def sampled(ids: list, digests: list, bags: list) -> pd.DataFrame:
            sizes = np.array([len(h) for h, _ in bags])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            samples = weighted_samples(*(np.concatenate(x) for x in zip(*bags, strict=True)), starts)
            parts = samples.astype(np.uint64).reshape(len(ids), BANDS, ROWS)
            buckets = np.zeros((len(ids), BANDS), np.uint64) + band
            for k in range(ROWS):
                buckets = _mixed(buckets + parts[:, :, k] + np.uint64(k))
            return pd.DataFrame(
                {
                    "id": ids,
                    "digest": digests,
                    "buckets": list(buckets.view(np.int64)),
                    "sample": [x.tobytes() for x in _mixed(samples.astype(np.uint64)).astype(np.uint8)],
                }
            )

        for f in frames:
            ids, digests, bags, held = [], [], [], 0
            for key, text in zip(f["id"], f["text"], strict=True):
                words = vocabulary.words(text)
                if not len(words):
                    continue
                found, times, rarity = shingles(words, vocabulary)
                ids.append(key)
                digests.append(hashlib.blake2b(vocabulary.hashes[words].tobytes(), digest_size=16).digest())
                bags.append((found, times * rarity))
                held += len(found)
                if held > 50_000:
                    yield sampled(ids, digests, bags)
                    ids, digests, bags, held = [], [], [], 0
            if ids:
                yield sampled(ids, digests, bags)

    return run


def _meetings(frames: Iterable[pd.DataFrame], most: float) -> Iterator[pd.DataFrame]:
    """Links between the texts of each bucket that look alike, over rows sorted by bucket and id.

    The first text of a bucket is compared with all others; those that are
    close to it are done, the rest are compared with the next text, and so
    on. Only texts that were compared this way are kept for the next batch.
    Once there are more than ``most``, they are returned and the bucket begins
    anew. What is kept of such a bucket is returned as well, and so is that of
    the first and last bucket, which may go on in another task.
    """
    held, first_bucket, cut = None, None, None
    for f in frames:
        if f.empty:
            continue
        f = f if held is None else pd.concat([held, f])
        bucket, ids = f["bucket"].to_numpy(), f["id"].to_numpy()
        sample = np.frombuffer(b"".join(f["sample"]), np.uint8).reshape(len(f), -1)
        if first_bucket is None:
            first_bucket = cut = bucket[0]
        led = np.zeros(len(f), bool)
        left = np.arange(len(f))
        while len(left):
            begins = np.concatenate([[True], bucket[left][1:] != bucket[left][:-1]])
            leader = left[np.maximum.accumulate(np.where(begins, np.arange(len(left)), 0))]
            same = (sample[left] == sample[leader]).mean(1)
            led[left[begins]] = True
            alike = (same >= ALIKE) & (ids[left] != ids[leader])
            yield pd.DataFrame({"id": ids[left[alike]], "to": ids[leader[alike]]})
            left = left[(same < CLOSE) & ~begins]
        last = led & (bucket == bucket[-1])
        returned = led & ~last & ((bucket == first_bucket) | (bucket == cut))
        held = f[last]
        if len(held) > most:
            returned, held, cut = returned | last, None, bucket[-1]
        yield f[returned][["id", "bucket", "sample"]]
    if held is not None:
        yield held[["id", "bucket", "sample"]]


def candidate_links(sketches: DataFrame, most: int = BLOCK) -> DataFrame:
    """(id, to): links between texts that share a bucket and look alike by their samples.

    Buckets are dealt out by ranges of (bucket, id), so that a bucket with
    very many texts spreads over several tasks; what each of them compared
    the others with meets once more afterwards. Where that is more than
    ``most`` texts, they meet in pairs of blocks, each a small piece of work.
    """
    schema = "id long, to long, bucket long, sample binary"
    columns = ("id", "to", "bucket", "sample")

    def met(most: float):
        def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for out in _meetings(frames, most):
                if len(out):
                    yield out.reindex(columns=columns).astype({"id": "Int64", "to": "Int64", "bucket": "Int64"})

        return run

    rows = materialize(sketches.select("id", F.explode("buckets").alias("bucket"), "sample"))
    near = materialize(
        rows.repartitionByRange("bucket", "id").sortWithinPartitions("bucket", "id").mapInPandas(met(most), schema)
    )
    again = near.where("to is null").select("id", "bucket", "sample")
    rest = (
        split_groups(again, "bucket", F.xxhash64("id"), F.lit(1), most)
        .select("id", F.xxhash64("bucket", "cell_a", "cell_b").alias("bucket"), "sample")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInPandas(met(math.inf), schema)
    )
    return near.where("to is not null").select("id", "to").union(rest.where("to is not null").select("id", "to"))


def _similar(common: dict[int, float], threshold: float):
    """A function over sorted cells of (cell, id, text): links each text to the smallest id it reaches in its cell."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(common)
        for cell in runs(frames, ["group", "cell_a", "cell_b"]):
            if len(cell) < 2:
                continue
            cell = cell.sort_values("id")
            bags = [shingles(vocabulary.words(text), vocabulary) for text in cell["text"]]
            ids = cell["id"].to_numpy()
            linked, to = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for i, j in similar_pairs(bags, threshold):
                # At most one link for each text is carried on, however many there are.
                least = local_components(len(ids), np.concatenate([linked, i]), np.concatenate([to, j]))
                linked = np.flatnonzero(least != np.arange(len(ids)))
                to = least[linked]
            if len(linked):
                yield pd.DataFrame({"id": ids[linked], "to": ids[to]})

    return run


def similar_pairs(
    bags: list[tuple[np.ndarray, np.ndarray, np.ndarray]], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of bags (hash, occurrences, rarity) whose weighted Jaccard similarity reaches ``threshold``.

    They come in pieces, each with the pairs of ``PIECE`` bags and those after them.

    An occurrence is an element of its own (the second "of" of a text is
    found in every text with two), so the weight two texts share is a sum
    over common elements, and one matrix product gives it for all pairs.
    """
    keys, weights, rows = [], [], []
    for row, (found, times, rarity) in enumerate(bags):
        again = np.repeat(np.arange(len(found)), times.astype(np.int64))
        nth = np.arange(len(again)) - np.repeat(np.cumsum(times) - times, times.astype(np.int64)).astype(np.int64)
        keys.append(_mixed(found[again] + nth.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)))
        weights.append(rarity[again])
        rows.append(np.full(len(again), row))
    key, weight, row = np.concatenate(keys), np.concatenate(weights), np.concatenate(rows)
    total = np.bincount(row, weight, len(bags))
    _, place, counts = np.unique(key, return_inverse=True, return_counts=True)
    common = counts[place] > 1
    if not common.any():
        return
    _, column = np.unique(place[common], return_inverse=True)
    row, root = row[common], np.sqrt(weight[common])
    order = np.argsort(column, kind="stable")
    column, row, root = column[order], row[order], root[order]
    shared = np.zeros((len(bags), len(bags)))
    for start in range(0, column[-1] + 1, 2048):
        at = slice(*np.searchsorted(column, [start, start + 2048]))
        part = np.zeros((len(bags), min(2048, column[-1] + 1 - start)))
        part[row[at], column[at] - start] = root[at]
        for top in range(0, len(bags), PIECE):
            shared[top : top + PIECE, top:] += part[top : top + PIECE] @ part[top:].T
    for top in range(0, len(bags), PIECE):
        i, j = np.nonzero(np.triu(shared[top : top + PIECE, top:], 1))
        i, j = i + top, j + top
        joint = shared[i, j]
        alike = joint >= threshold * (total[i] + total[j] - joint) - 1e-9
        yield i[alike], j[alike]


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``kept``.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``threshold``; ``class_id`` is the smallest
    id reached over links and ``kept`` marks the document that bears it.
    Words are what stands between white space, in lower case and without the
    punctuation around them; a text of one to four words is one shingle.

    A document without words (null, empty, punctuation only) is a class of
    its own, and so is one without an id, whose class is null and which is
    kept. Documents with the same words are compared once. Rows that share an
    id share their links. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    common = common_words(texts.select("text"))
    schema = "id long, digest binary, buckets array<long>, sample binary"
    sketches = materialize(texts.mapInPandas(_sketches(common), schema))
    first = sketches.groupBy("digest").agg(F.min("id").alias("first"))
    same = sketches.select("id", "digest").join(first, "digest").where("id != first").select("id", F.col("first").alias("to"))
    distinct = sketches.join(first.select(F.col("first").alias("id"), "digest"), ["id", "digest"], "left_semi")

    grouped = materialize(components(candidate_links(distinct)))
    members = grouped.select("id", F.col("component").alias("group")).union(
        grouped.select(F.col("component").alias("id"), F.col("component").alias("group")).distinct()
    )
    sized = members.join(texts.select("id", F.length("text").alias("chars")), "id")
    cells = split_groups(sized, "group", F.xxhash64("id"), F.col("chars") + 2000, CELL_CHARS)
    where = ["group", "cell_a", "cell_b"]
    linked = (
        cells.select("id", *where)
        .join(texts, "id")
        .repartition(*where)
        .sortWithinPartitions(*where)
        .mapInPandas(_similar(common, threshold), "id long, to long")
    )
    classes = components(linked.union(same))
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(classes, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("component", "id").alias("class_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def near_duplicates_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all rows of the ``documents`` table."""
    return near_duplicates(load_table(spark, folder, "documents"))
