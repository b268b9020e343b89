"""Removal of passages that repeat across or within documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gatehouse.llm.store import stored

#: Words of a passage that must repeat, and words of the phrases that lead to it.
WINDOW, PHRASE = 20, 8
#: Bytes of text for which one automaton is built.
SHARD_BYTES = 8 << 20
#: Kinds of marks that go to a shard beside its documents.
PHRASE_MARK, COPY_MARK, START_MARK = 0, 1, 2

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    runs = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length if len(runs) else 0):
        runs = (runs ^ (runs >> np.uint64(32))) * FACTOR + hashes[k:k + len(runs)]
    return (runs ^ (runs >> np.uint64(29))) * FACTOR


def leading_phrases(phrases: np.ndarray, window: int = WINDOW, phrase: int = PHRASE) -> np.ndarray:
    """Marks the phrases that have the smallest hash of some window.

    Equal windows have the same smallest phrase, so a passage that repeats has a
    marked phrase that repeats. About one phrase in seven is marked.
    """
    inside = window - phrase + 1
    marked = np.zeros(len(phrases), bool)
    windows = len(phrases) - inside + 1
    if windows > 0:
        least = phrases[:windows].copy()
        for k in range(1, inside):
            np.minimum(least, phrases[k:k + windows], out=least)
        for k in range(inside):
            marked[k:k + windows] |= phrases[k:k + windows] == least
    return marked


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Marks the places from each start on, ``length`` of them."""
    change = np.zeros(total + length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return change.cumsum()[:total] > 0


def occurrences(texts: list[list[bytes]], phrases: set[int]) -> Iterator[np.ndarray]:
    """Word positions in each text where one of the recurring ``phrases`` (given by hash) begins.

    The phrases are compiled into one Aho-Corasick automaton, and every text is streamed through it.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words in texts:
        hashes = run_hashes(word_hashes(words), PHRASE)
        leading = np.flatnonzero(leading_phrases(hashes))
        for p, value in zip(leading.tolist(), hashes[leading].tolist(), strict=True):
            if value in phrases:
                automaton.add_word((b" %b " % b" ".join(words[p:p + PHRASE])).decode("latin-1"))
    automaton.make_automaton()
    for words in texts:
        if not len(automaton) or len(words) < WINDOW:
            yield np.empty(0, np.int64)
            continue
        line = (b" %b " % b" ".join(words)).decode("latin-1")
        ends = np.fromiter((end for end, _ in automaton.iter(line)), np.int64)
        after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        yield np.searchsorted(after, ends) - PHRASE + 1


def repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the ``kept`` words joined by spaces.

    Words stand between ASCII white space. A word goes if a run of 20 words around it
    also begins earlier: in a document with a smaller doc_id, or further up in the same one.

    Recurring phrases are confirmed first, from the one phrase in seven that leads a
    window. Documents are dealt into shards of bounded size; each compiles the
    recurring phrases it holds into an automaton, which finds every place where a
    repeated passage can be. Only runs around these places are compared over all
    documents, by a 64-bit hash of their words. Copies of a whole text are settled
    beforehand and take no part. A phrase is counted, and the earliest place of a run
    found, within each shard first, so a line that a third of all documents share
    meets as one row for each shard.

    A null text has no words; a null doc_id is smaller than all others. Rows that
    repeat doc_id and text are one document that is returned as often as it is there.
    """
    lowest = F.lit(-2 ** 63)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("id"), text.alias("text")).withColumn("tie", F.xxhash64("text"))
    sizes = stored(rows.select("id", "tie", F.unhex(F.md5("text")).alias("digest"), F.octet_length("text").alias("size")), "passage-texts")
    shards = max(1, ceil((sizes.agg(F.sum("size")).first()[0] or 0) / shard_bytes))
    rows = rows.withColumn("shard", shard(shards))

    # Stored, so that the join can be split where a third of all documents are copies of one text.
    first = stored(sizes.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "passage-copied")
    copies = (sizes.join(first, "digest").where("id > first")
              .select(shard(shards).alias("shard"), F.lit(COPY_MARK).alias("kind"), F.lit(0).cast("long").alias("value"), "id", "tie").distinct())

    def lead(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, hashes = [np.empty(0, np.int32)], [np.empty(0, np.uint64)]
            for number, words in zip(batch.column("shard").to_pylist(), map(bytes.split, batch.column("text").to_pylist()), strict=True):
                own = run_hashes(word_hashes(words), PHRASE)
                hashes.append(own[leading_phrases(own)])
                places.append(np.full(len(hashes[-1]), number, np.int32))
            found = np.rec.fromarrays([np.concatenate(hashes), np.concatenate(places)], names="value,shard")
            found, n = np.unique(found, return_counts=True)
            yield pa.record_batch([pa.array(found.value.view(np.int64)), pa.array(found.shard), pa.array(n.astype(np.int32))], ["value", "shard", "n"])

    leads = rows.select("shard", "text").mapInArrow(lead, "value long, shard int, n int")
    recurring = (leads.withColumn("all", F.sum("n").over(Window.partitionBy("value"))).where(F.col("all") > 1)
                 .select("shard", F.lit(PHRASE_MARK).alias("kind"), "value", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("tie")))
    marks = stored(recurring.unionByName(copies), "passage-marks")

    def candidates(own: pa.Table, marks: pa.Table) -> pa.Table:
        phrases, copied, _ = by_kind(marks)
        ids, ties = own.column("id").to_pylist(), own.column("tie").to_pylist()
        # Rows that repeat id and text are compared as one, or the second would lose its text to the first.
        one = {key: i for i, key in enumerate(zip(ids, ties, strict=True)) if key not in copied}
        chosen = [one[key] for key in sorted(one)]
        texts = [own.column("text")[i].as_py().split() for i in chosen]
        columns: list[list[np.ndarray]] = [[np.empty(0, t)] for t in (np.int64, np.int64, np.int64, np.int32)]
        for i, words, places in zip(chosen, texts, occurrences(texts, phrases), strict=True):
            if len(places):
                windows = run_hashes(word_hashes(words), WINDOW)
                before = WINDOW - PHRASE
                starts = np.flatnonzero(covered(places, before + 1, len(windows) + before)[before:])
                for column, value in zip(columns, (windows[starts].view(np.int64), np.full(len(starts), ids[i]),
                                                   np.full(len(starts), ties[i]), starts.astype(np.int32)), strict=True):
                    column.append(value)
        runs, *rest = (np.concatenate(c) for c in columns)
        earliest = np.zeros(len(runs), bool)
        earliest[np.unique(runs, return_index=True)[1]] = True
        return pa.table([pa.array(c) for c in (runs, *rest, earliest)], ["run", "id", "tie", "start", "earliest"])

    runs = stored(rows.groupBy("shard").cogroup(marks.groupBy("shard"))
                  .applyInArrow(candidates, "run long, id long, tie long, start int, earliest boolean"), "passage-runs")
    # Of each run, every shard has named its earliest place; only these are compared.
    place = F.row_number().over(Window.partitionBy("run").orderBy("id", "tie", "start"))
    later = (runs.where("earliest").withColumn("place", place).where("place > 1").drop("place").unionByName(runs.where("not earliest"))
             .select(shard(shards).alias("shard"), F.lit(START_MARK).alias("kind"), F.col("start").cast("long").alias("value"), "id", "tie"))
    removals = stored(later.unionByName(marks.where(F.col("kind") == COPY_MARK)), "passage-removals")

    def cut(own: pa.Table, marks: pa.Table) -> pa.Table:
        _, copied, starts = by_kind(marks)
        out = []
        for doc_id, tie, body in zip(own.column("id").to_pylist(), own.column("tie").to_pylist(), own.column("text"), strict=True):
            words = body.as_py().split()
            gone = np.zeros(len(words), bool)
            if (doc_id, tie) in copied:
                gone[:] = len(words) >= WINDOW
            elif (doc_id, tie) in starts:
                gone = covered(starts[doc_id, tie], WINDOW, len(words))
            kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if gone.any() else b" ".join(words)
            out.append((None if doc_id == -2 ** 63 else doc_id, len(words), int(gone.sum()), kept))
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        ["doc_id", "n_words", "n_removed", "kept"])

    return (rows.groupBy("shard").cogroup(removals.groupBy("shard"))
            .applyInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary"))


def shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("id", "tie"), F.lit(shards)).cast("int")


def by_kind(marks: pa.Table) -> tuple[set[int], set[tuple[int, int]], dict[tuple[int, int], np.ndarray]]:
    """Hashes of recurring phrases, keys of copied documents, and starts of repeated runs by document."""
    kind, value, ids, ties = (marks.column(c).to_numpy() for c in ("kind", "value", "id", "tie"))
    phrases = set(value[kind == PHRASE_MARK].view(np.uint64).tolist())
    copied = set(zip(ids[kind == COPY_MARK].tolist(), ties[kind == COPY_MARK].tolist(), strict=True))
    rows = np.flatnonzero(kind == START_MARK)
    rows = rows[np.lexsort((ties[rows], ids[rows]))]
    new = np.flatnonzero(np.append(True, (np.diff(ids[rows]) != 0) | (np.diff(ties[rows]) != 0))) if len(rows) else rows
    starts = {(int(ids[part[0]]), int(ties[part[0]])): value[part] for part in np.split(rows, new[1:]) if len(part)}
    return phrases, copied, starts
