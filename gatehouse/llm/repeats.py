"""Removal of every byte string that stands more than once in a corpus, by prefix-free parsing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.rolling import Rolling
from gatehouse.llm.store import stored

#: Bytes of a string that must repeat, and bytes that the rolling hash of a trigger covers.
WINDOW, TRIGGER = 200, 128
#: Bytes of text in one shard, and bytes that are parsed at once.
SHARD_BYTES, PIECE = 8 << 20, 1 << 19
#: Kinds of marks that go to a shard beside its texts.
REPEATED, OPEN, AGAIN = 0, 1, 2
NO_ID = -2 ** 63

#: A random-looking number for each byte value.
BYTE = np.random.default_rng(200).integers(0, 1 << 64, 256, np.uint64)


class Phrases(NamedTuple):
    """Phrases of a piece of text: where their windows start, how many these are, and the hashes of trigger and phrase."""

    start: np.ndarray
    count: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray


def parsed(data: np.ndarray, begins: np.ndarray) -> tuple[Phrases, np.ndarray]:
    """Phrases of ``data``, and a hash of the window at every place; ``begins`` marks where a window may start.

    Each window has as its trigger the place in it with the smallest rolling hash. Neighbouring
    windows with one trigger make a phrase, which runs to the end of the last of them. So equal
    texts are cut alike, no phrase begins with another one, and every window lies in one phrase.
    """
    hashes = Rolling(BYTE[data])
    grams, windows = hashes.every(TRIGGER), hashes.every(WINDOW)
    begins = begins[:len(windows)]
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64((1 << PIECE.bit_length()) - 1)
    least, width, inside = (grams ^ (grams >> np.uint64(32))) & ~low | places, 1, WINDOW - TRIGGER + 1
    while width < inside:
        step = min(width, inside - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    trigger = (least & low).astype(np.int64)
    new = begins.copy()
    new[1:] &= (trigger[1:] != trigger[:-1]) | ~begins[:-1]
    start = np.flatnonzero(new)
    stop = np.zeros(len(begins) + 1, bool)
    stop[1:] = begins
    stop[1:-1] &= ~begins[1:] | new[1:]
    count = np.flatnonzero(stop) - start
    return Phrases(start, count, grams[trigger[start]], hashes.at(start, count + WINDOW - 1) + count.astype(np.uint64)), windows


def pieces(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts end to end in pieces of bounded size: place, bytes, and where windows inside one text start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = sizes.cumsum()
    change = np.zeros(len(data) + 1, np.int32)
    long = sizes >= WINDOW
    np.add.at(change, (ends - sizes)[long], 1)
    np.add.at(change, ends[long] - WINDOW + 1, -1)
    begins = change.cumsum(dtype=np.int32)[:-1] > 0
    for place in range(0, len(data), PIECE):
        if begins[place:place + PIECE].any():
            yield place, data[place:place + PIECE + WINDOW - 1], begins[place:place + PIECE]


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Every place from each ``start`` on, ``count`` of them."""
    skipped = np.repeat(start - np.append(0, count.cumsum()[:-1]), count) if len(start) else start
    return skipped + np.arange(len(skipped))


def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigger and hash of every phrase of the texts, with their shard, and how often it follows itself."""
    for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
        texts, shards = batch.column("text").to_pylist(), batch.column("shard").to_numpy()
        ends = np.cumsum([len(t) for t in texts])
        for place, data, begins in pieces(texts):
            found, _ = parsed(data, begins)
            own = shards[np.searchsorted(ends, place + found.start, "right")]
            # A text that repeats itself gives the same phrase again and again.
            new = np.flatnonzero(np.append(True, (found.phrase[1:] != found.phrase[:-1]) | (own[1:] != own[:-1])))
            columns = own[new], found.trigger[new].view(np.int64), found.phrase[new].view(np.int64), np.diff(new, append=len(own)).astype(np.int32)
            yield pa.record_batch([pa.array(c) for c in columns], ["shard", "trigger", "phrase", "n"])


def of_kind(marks: pa.Table, kind: int) -> np.ndarray:
    """The sorted values of one kind of marks."""
    return np.sort(marks.column("value").to_numpy()[marks.column("kind").to_numpy() == kind])


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def open_windows(own: pa.Table, marks: pa.Table) -> pa.Table:
    """Hashes of the windows in phrases that this shard has to open, and how often they are there.

    ``asked`` says that the phrase stands once in the corpus, so its windows need an answer.
    """
    repeated, opened = of_kind(marks, REPEATED), of_kind(marks, OPEN)
    done = np.empty(0, np.int64)
    out = [np.empty(0, np.int64)], [np.empty(0, bool)]
    for _, data, begins in pieces(own.column("text").to_pylist()):
        found, windows = parsed(data, begins)
        phrase = found.phrase.view(np.int64)
        first = np.zeros(len(phrase), bool)
        first[np.unique(phrase, return_index=True)[1]] = True
        chosen = np.flatnonzero(first & among(phrase, opened) & ~among(phrase, done))
        done = np.union1d(done, phrase[chosen])
        out[0].append(windows.view(np.int64)[spread(found.start[chosen], found.count[chosen])])
        out[1].append(np.repeat(~among(phrase[chosen], repeated), found.count[chosen]))
    values, asked = map(np.concatenate, out)
    order = np.lexsort((asked, values))
    values, asked = values[order], asked[order]
    last = np.append(values[1:] != values[:-1], True) if len(values) else asked
    total = np.cumsum(np.where(asked, 1, 2))[last]
    shard = own.column("shard")[0].as_py() if own.num_rows else 0
    return pa.table([pa.array(np.full(last.sum(), shard, np.int32)), pa.array(values[last]), pa.array(asked[last]),
                     pa.array(np.minimum(np.diff(total, prepend=0), 2).astype(np.int8))], ["shard", "window", "asked", "n"])


def cut(own: pa.Table, marks: pa.Table) -> pa.Table:
    """Every text of a shard without the windows that are marked."""
    texts = own.column("text").to_pylist()
    repeated, opened, again = (of_kind(marks, kind) for kind in (REPEATED, OPEN, AGAIN))
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = sizes.cumsum()
    change = np.zeros((ends[-1] if len(ends) else 0) + 1, np.int32)
    for place, data, begins in pieces(texts):
        found, windows = parsed(data, begins)
        phrase = found.phrase.view(np.int64)
        whole = among(phrase, repeated)
        np.add.at(change, place + found.start[whole], 1)
        np.add.at(change, place + (found.start + found.count)[whole] + WINDOW - 1, -1)
        part = among(phrase, opened) & ~whole
        single = spread(found.start[part], found.count[part])
        single = place + single[among(windows.view(np.int64)[single], again)]
        np.add.at(change, single, 1)
        np.add.at(change, single + WINDOW, -1)
    gone = change.cumsum(dtype=np.int32)[:-1] > 0
    kept, spans, removed = [], [], []
    for text, end, size in zip(texts, ends.tolist(), sizes.tolist(), strict=True):
        own_gone = gone[end - size:end]
        removed.append(int(own_gone.sum()))
        spans.append(int(own_gone[:1].sum() + (own_gone[1:] & ~own_gone[:-1]).sum()))
        kept.append(np.frombuffer(text, np.uint8)[~own_gone].tobytes() if removed[-1] else text)
    return pa.table([own.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of its text in UTF-8.

    A byte goes if a string of 200 bytes around it also starts at any other place, in the same
    document or another one; all of its copies go. ``n_spans`` counts the removed stretches.

    Texts are parsed into phrases that end where a rolling hash is smallest, so copies are cut
    alike wherever they stand. The dictionary of distinct phrases settles most of the corpus
    without looking inside: a trigger that stands once rules out repeats, a phrase that stands
    twice is repeated as a whole. Only the other phrases, and one copy of each repeated phrase
    they may share a string with, are opened and compared window by window.

    Documents are dealt into shards of bounded size, whatever they hold, and counts are summed
    before anything is joined to them. Hashes have 64 bits. A null text is empty, and a null
    doc_id is a value like any other; rows that repeat doc_id and text are copies of each other.
    Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, ceil(size / shard_bytes)))).cast("int")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("shard", shard)

    phrases = stored(rows.select("shard", "text").mapInArrow(listed, "shard int, trigger long, phrase long, n int"), "repeats-phrases")
    triggers = stored(phrases.groupBy("trigger").agg(F.sum("n").alias("n")).where("n > 1").select("trigger"), "repeats-triggers")
    held = stored(phrases.join(triggers, "trigger", "left_semi").groupBy("shard", "trigger", "phrase").agg(F.sum("n").alias("n")), "repeats-held")
    # One shard opens a phrase for all: the one whose hash with it is smallest.
    draw = F.xxhash64("shard", "phrase")
    dictionary = stored(held.groupBy("trigger", "phrase").agg(F.sum("n").alias("total"), F.min(draw).alias("opener")), "repeats-dictionary")
    # Equal windows have equal triggers, so only phrases that share one with a single phrase are opened.
    single = dictionary.groupBy("trigger").agg(F.min("total").alias("least")).where("least = 1").select("trigger", F.lit(True).alias("single"))
    shared = stored(dictionary.join(single, "trigger", "left").select("phrase", "total", "opener", "single"), "repeats-shared")
    kinds = F.array(F.when(F.col("total") > 1, F.lit(REPEATED)), F.when(F.col("single") & (draw == F.col("opener")), F.lit(OPEN)))
    marks = stored(held.select("shard", "phrase").join(shared, "phrase")
                   .select("shard", F.col("phrase").alias("value"), F.explode(F.array_compact(kinds)).alias("kind")), "repeats-marks")

    windows = stored(rows.select("shard", "text").groupBy("shard").cogroup(marks.groupBy("shard"))
                     .applyInArrow(open_windows, "shard int, window long, asked boolean, n byte"), "repeats-windows")
    again = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    answers = windows.where("asked").join(again, "window", "left_semi").select("shard", F.col("window").alias("value"), F.lit(AGAIN).alias("kind"))
    removals = stored(marks.unionByName(answers), "repeats-removals")
    return (rows.groupBy("shard").cogroup(removals.groupBy("shard"))
            .applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
