"""Ranked lexical search: the best documents for each item of a query set, by MaxScore with pair bounds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.store import stored

#: Items that are searched in one pass over the documents, and documents in one part of the index.
ITEM_BLOCK, PART = 1_000, 4_096
NO_ID = -2 ** 63

#: Letters A-Z become small; every other ASCII character but letters and digits ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

INDEX = "doc_id array<long>, size array<int>, term array<int>, first array<int>, place array<int>, n array<int>"
BOUNDED = "doc_id array<long>, term array<int>, first array<int>, place array<int>, strength array<int>, pair_most array<long>"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8: stretches of letters, digits and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


class Query(NamedTuple):
    """Items of one block, as term numbers in order of rising weight, and the pairs that hold joint bounds."""

    items: dict[int | None, list[int]]
    weights: np.ndarray
    pairs: dict[tuple[int, int], int]


def pairs_of(item: list[int]) -> list[tuple[int, int]]:
    """Neighbours in order of weight, two by two; an odd term out is the heaviest."""
    return list(zip(item[::2], item[1::2], strict=False))


def numbers(column: pa.ChunkedArray | pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy()


def posting(first: np.ndarray, at: int) -> slice:
    return slice(int(first[at]), int(first[at + 1]))


def search_part(query: Query, docs: np.ndarray, term: np.ndarray, first: np.ndarray, place: np.ndarray, impact: np.ndarray,
                pair_most: np.ndarray, item: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the documents of one index part that may score ``least`` or more for an item.

    Terms are taken in pairs. A pair's bound is the most that one document gets from both
    together. The lightest pairs, whose bounds add up to less than ``least``, cannot lift a
    document over it alone, so only documents with a term of the other pairs are candidates;
    and these leave as soon as what they have and the bounds still open stay below ``least``.
    """
    where = {int(t): i for i, t in enumerate(term)}
    groups = [(int(pair_most[query.pairs[pair]]), pair) for pair in pairs_of(item)]
    if len(item) % 2:
        last = where.get(item[-1])
        groups.append((int(impact[posting(first, last)].max()) if last is not None else 0, (item[-1],)))
    groups = sorted(g for g in groups if g[0] > 0)
    bounds = np.cumsum([0, *(most for most, _ in groups)])
    light = max(0, int(np.searchsorted(bounds, least, "left")) - 1)
    score = np.zeros(len(docs), np.int64)
    for _, group in groups[light:]:
        for t in group:
            if t in where:
                own = posting(first, where[t])
                score[place[own]] += impact[own]
    found = np.flatnonzero(score)
    for i in range(light - 1, -1, -1):
        found = found[score[found] + bounds[i + 1] >= least]
        if not len(found):
            break
        for t in groups[i][1]:
            if t in where:
                own = posting(first, where[t])
                held = place[own]
                at = np.minimum(np.searchsorted(held, found), len(held) - 1)
                score[found] += np.where(held[at] == found, impact[own][at], 0)
    found = found[score[found] >= least]
    return score[found], docs[found]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def ranked(docs: DataFrame, items: DataFrame, k: int = 50, item_block: int = ITEM_BLOCK) -> DataFrame:
    """The ``k`` best documents for every item: item_id, rank, doc_id and score.

    ``items`` has item_id and text; rows that share an item_id are one item with the terms of
    all. Documents with score 0 are left out. Equal scores rank by doc_id; a null doc_id comes
    first, and rows that repeat a doc_id are documents of their own. A null text has no terms.
    Without items or documents the result is empty; other columns are ignored.

    The score of a document is a sum over the item's terms of a weight for rare terms times a
    share that grows with the occurrences in the document and shrinks with its length, all in
    whole numbers (BM25 with k1 = 1 and b = 0.5).

    Items are searched in blocks of bounded size. For each block, a scan of all documents makes
    an index of the block's terms in parts of bounded size. For each part, the documents that
    hold both terms of a pair are listed and their highest joint score is stored with the part.
    The search then skips what these bounds rule out, and every task reports ``k`` documents.
    """
    words = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, ceil(items.select("item_id").distinct().count() / item_block))
    results = [searched(docs, words.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def searched(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``ranked`` for one block of items."""
    held: dict[int | None, set[bytes]] = {}
    for row in items.collect():
        held.setdefault(row["item_id"], set()).update(terms(row["text"].encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*held.values())))}

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PART) for b in batches for at in range(0, b.num_rows, PART)):
            sizes, known = [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                sizes.append(len(found))
                own = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int64, len(found))
                known.append(own[own >= 0] * PART + len(known))
            key, n = np.unique(np.concatenate(known), return_counts=True)
            term, first = np.unique(key // PART, return_index=True)
            columns = (batch.column("doc_id").to_numpy(), sizes, term, np.append(first, len(key)), key % PART, n)
            yield pa.record_batch([pa.array([c], pa.list_(t)) for c, t in zip(columns, (pa.int64(), *[pa.int32()] * 5), strict=True)],
                                  ["doc_id", "size", "term", "first", "place", "n"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = stored(texts.mapInArrow(index, INDEX), "ranking-index")
    filled = F.filter("size", lambda n: n > 0)
    count, total = parts.agg(F.sum(F.size(filled)), F.sum(F.aggregate("size", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    count, total = count or 0, max(1, total or 0)
    held_by = F.transform("term", lambda t, i: F.struct(t.alias("term"), (F.get("first", i + 1) - F.get("first", i)).alias("df")))
    frequency = parts.select(F.explode(held_by).alias("t")).groupBy("t.term").agg(F.sum("t.df").alias("df")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in frequency:
        weights[row["term"]] = floor(1000 * log((2 * count + 2) / (2 * row["df"] + 1)))
    ordered = {item: sorted((vocabulary[t] for t in found), key=lambda t: (weights[t], t)) for item, found in held.items()}
    pairs = {pair: i for i, pair in enumerate(sorted({pair for item in ordered.values() for pair in pairs_of(item)}))}
    query = Query(ordered, weights, pairs)

    def bounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, size, term, first, place, n = (numbers(batch.column(c), row) for c in ("doc_id", "size", "term", "first", "place", "n"))
                length = 50 + 50 * size.astype(np.int64) * count // total
                many = n.astype(np.int64)
                strength = 1_000_000_000 * many // (1000 * many + 20 * length[place])
                where = {int(t): i for i, t in enumerate(term)}
                most = np.zeros(len(pairs), np.int64)
                joint = np.zeros(len(docs), np.int64)
                for (a, b), i in pairs.items():
                    lists = [posting(first, where[t]) for t in (a, b) if t in where]
                    for t, own in zip([t for t in (a, b) if t in where], lists, strict=True):
                        joint[place[own]] += weights[t] * strength[own]
                    most[i] = max((int(joint[place[own]].max()) for own in lists), default=0)
                    for own in lists:
                        joint[place[own]] = 0
                columns = (docs, term, first, place, strength, most)
                types = (pa.int64(), *[pa.int32()] * 4, pa.int64())
                yield pa.record_batch([pa.array([c], pa.list_(t)) for c, t in zip(columns, types, strict=True)],
                                      ["doc_id", "term", "first", "place", "strength", "pair_most"])

    ready = stored(parts.mapInArrow(bounded, BOUNDED), "ranking-bounds")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in query.items}
        for batch in batches:
            for row in range(batch.num_rows):
                docs, term, first, place, strength, most = (numbers(batch.column(c), row) for c in
                                                            ("doc_id", "term", "first", "place", "strength", "pair_most"))
                impact = np.repeat(query.weights[term], np.diff(first)) * strength
                for item, own in query.items.items():
                    scores, ids = top[item]
                    least = int(scores[-1]) if len(scores) == k else 1
                    more, places = search_part(query, docs, term, first, place, impact, most, own, least)
                    if len(more):
                        top[item] = best(np.append(scores, more), np.append(ids, places), k)
        for item, (scores, ids) in top.items():
            yield pa.record_batch([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (ready.mapInArrow(search, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
