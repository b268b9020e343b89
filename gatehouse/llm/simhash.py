"""Near-duplicate documents by SimHash and an unequal pigeonhole search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatehouse.llm.blocks import block_starts, chunk_of, sorted_blocks, whole_blocks
from gatehouse.llm.components import connected_components, local_labels
from gatehouse.llm.store import stored

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints from which bit correlations and candidate counts are estimated.
SAMPLE = 4096
#: Rows of one block; larger buckets are cut into pairs of chunks.
BLOCK_ROWS = 4096
#: Shingles hashed at a time, so a very long text needs no more memory than this many.
HASHES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 for a text without words.

    Letters A to Z are lowered and words split at ASCII white space. Every shingle
    counts as often as it occurs; a bit is set if more than half the hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        part = words[start:start + n + width - 1]
        shingles = map(b" ".join, zip(*(part[k:k + n] for k in range(width)), strict=True))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` if there is one, and ``fp`` (64 bits as a long) of every document; a null text counts as empty."""
    kept = {"doc_id": "long"} | ({"key": "string"} if "key" in docs.columns else {})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.record_batch([*map(batch.column, kept), pa.array(fps, pa.int64())], [*kept, "fp"])

    return (docs.select(*(F.col(c).cast(t) for c, t in kept.items()), F.col("text").cast("binary"))
            .mapInArrow(run, ", ".join(f"{c} {t}" for c, t in [*kept.items(), ("fp", "long")])))


def popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Bit positions in ``parts`` groups of near-equal size, correlated bits together.

    Each group starts at the lowest free position and takes the free bits that
    correlate most with those it has.
    """
    centred = bits - bits.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    likeness = np.abs(centred.T @ centred / scale / scale[:, None])
    free, groups = list(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [free.pop(0)]
        while len(group) < size:
            nearest = max(free, key=lambda b: (likeness[b, group].mean(), -b))
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def probe_plan(sample: np.ndarray, total: int, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and the distance up to which each one is probed.

    By the pigeonhole principle, two fingerprints at most ``max_bits`` apart agree
    within r bits on some part, whenever the values r + 1 of all parts add up to
    ``max_bits`` + 1; a part with r = -1 is never probed. Dynamic programming over
    the parts picks the r that give the fewest expected candidate pairs and probe
    keys for ``total`` fingerprints, and the cheapest number of parts wins. More
    fingerprints lead to fewer, wider parts, so buckets stay small as data grow.
    """
    bits = np.unpackbits(sample.view(np.uint8), bitorder="little").reshape(-1, 64).astype(np.float64)
    half = len(sample) // 2
    apart = np.abs(bits[:half] - bits[half:2 * half])
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for parts in range(2, max_bits + 2):
        groups = correlated_parts(bits, parts)
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            distance = apart[:, group].sum(axis=1)
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, radii) in table.items():
                for radius in range(-1, max_bits - spent + 1):
                    price = 0.0
                    if radius >= 0:
                        keys = comb(len(group), radius)
                        by_chance = sum(comb(len(group), i) for i in range(radius + 1)) / 2 ** len(group)
                        share = max((distance <= radius).mean() if half else 0.0, by_chance)
                        price = 40.0 * total * keys + share * total * total / 2 * max(1, radius)
                    entry = (cost + price, [*radii, radius])
                    if spent + radius + 1 not in step or entry < step[spent + radius + 1]:
                        step[spent + radius + 1] = entry
            table = step
        cost, radii = table[max_bits + 1]
        if best is None or cost < best[0]:
            best = (cost, [(g, r) for g, r in zip(groups, radii, strict=True) if r >= 0])
    assert best is not None
    return best[1]


def probe_keys(fps: np.ndarray, plan: list[tuple[list[int], int]]) -> np.ndarray:
    """A row of bucket keys for each fingerprint.

    Values within r bits of each other are equal once the right r bits are masked,
    so each choice of r masked bits of a part makes one key.
    """
    keys = []
    for part, (group, radius) in enumerate(plan):
        for number, hidden in enumerate(combinations(group, radius)):
            mask = sum(1 << b for b in group if b not in hidden)
            salt = ((part << 32) + number + 1) * 0x9E3779B97F4A7C15 % 2 ** 64
            value = (fps.view(np.uint64) & np.uint64(mask)) + np.uint64(salt)
            value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            keys.append((value ^ (value >> np.uint64(29))).view(np.int64))
    return np.stack(keys, axis=1)


def links_in_block(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of pairs at most ``max_bits`` apart, a few rows against all others at a time."""
    left, right = [], []
    step = max(1, (1 << 20) // len(fps))
    for start in range(0, len(fps), step):
        near = popcount(fps[start:start + step, None] ^ fps[None, :]) <= max_bits
        a, b = np.nonzero(near)
        forward = b > a + start
        if forward.any():
            a, b = a[forward] + start, b[forward]
            label = local_labels(a, b, len(fps))
            moved = np.flatnonzero(label != np.arange(len(fps)))
            left.append(moved)
            right.append(label[moved])
    none = np.empty(0, np.int64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, sample_rows: int = SAMPLE,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row for each fingerprint, in column ``fp``. The links span the same
    components as all near pairs do, without listing the pairs: each block returns
    at most one link for each of its rows and slices.
    """
    total = distinct.count()
    drawn = distinct.orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).toPandas()["fp"].to_numpy(np.int64)
    if total < 2:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    plan = probe_plan(drawn, total, max_bits)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy()
            if len(fps):
                keys = probe_keys(fps, plan)
                yield pa.record_batch([pa.array(keys.ravel()), pa.array(np.repeat(fps, keys.shape[1]))], ["key", "fp"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, "key", "low", "high"):
            fps = table.column("fp").to_numpy()
            starts = block_starts(table, "key", "low", "high")
            sizes = np.diff(np.append(starts, len(fps)))
            a, b = [], []
            for size in np.unique(sizes[(sizes > 1) & (sizes <= 16)]):
                rows = starts[sizes == size]
                for i, j in combinations(range(size), 2):
                    x, y = fps[rows + i], fps[rows + j]
                    near = popcount(x ^ y) <= max_bits
                    a.append(x[near])
                    b.append(y[near])
            for start, size in zip(starts[sizes > 16], sizes[sizes > 16], strict=True):
                own = fps[start:start + size]
                left, right = links_in_block(own, max_bits)
                a.append(own[left])
                b.append(own[right])
            if a:
                yield pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    probes = stored(distinct.select("fp").mapInArrow(probe, "key long, fp long"), "simhash-probes")
    busy = (probes.groupBy("key").count().where(F.col("count") > block_rows)
            .select("key", F.ceil(F.col("count") / (block_rows / 2)).cast("int").alias("chunks")))
    # At most one busy key for every block_rows probes.
    cut = (probes.join(F.broadcast(busy), "key", "left")
           .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
           .withColumn("own", chunk_of(F.col("fp"), F.col("chunks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .select("key", "fp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return sorted_blocks(cut, "key", "low", "high").mapInArrow(compare, "a long, b long")


def with_components(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``distinct``, one row for each fingerprint in ``fp``, with the ``component`` that links connect it to."""
    labels = connected_components(near_links(distinct, max_bits))
    return (distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
            .withColumn("component", F.coalesce("component", "fp")))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the document itself
    included. Documents of one fingerprint are represented by a single row while
    searching, so copies cost nothing. Rows with a null doc_id take part, but a null
    never names a component unless no row of it has an id. Texts without words share
    fingerprint 0 and so link with each other. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    named = with_components(distinct, max_bits)
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(lowest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by doc_id and text together, so a null or repeated doc_id takes
    no other text with it. A null doc_id is larger than all others here; of rows that
    share the smallest doc_id, the digest of id and text decides.
    """
    key = F.sha2(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))), 256)
    rows = stored(fingerprints(docs.select("doc_id", "text", key.alias("key")), shingle_words), "simhash-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    distinct = stored(rows.groupBy("fp").agg(first), "simhash-distinct")
    kept = with_components(distinct, max_bits).groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.key").alias("key_"))
    return (docs.select(F.struct("*").alias("row"), key.alias("key_")).join(kept, "key_", "left_semi")
            .dropDuplicates(["key_"]).select("row.*"))
