"""Periodic runs, repeated byte strings and ranked search against brute-force versions, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gatehouse.llm import ranking, repeats
from gatehouse.llm.periods import periodic_runs
from gatehouse.llm.queries import ranked_documents, repeated_byte_removal, run_digests
from gatehouse.llm.ranking import ranked
from gatehouse.llm.repeats import without_repeated_bytes

SCHEMA = "doc_id long, text string"


def runs_of(words):
    """Start, length and period of every run, by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_periodic_runs(spark):
    draw, table = random.Random(1), []
    for k in range(200):
        words = []
        for _ in range(draw.randrange(8)):
            period = [draw.choice("abc") for _ in range(draw.randrange(1, draw.choice([3, 9, 40])))]
            words += (period * draw.randrange(1, 9))[:draw.randrange(1, 400)] + draw.choices("abcd", k=draw.randrange(5))
        table.append((k, " ".join(words)))
    table += [(None, "a " * 50), (None, "b"), (7, None), (8, ""), (9, "x\t" * 5000), table[3], table[3]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in table], SCHEMA + ", runs int, id int")
    found = periodic_runs(docs).collect()
    want = []
    for doc_id, text in table:
        words = (text or "").split()
        runs = runs_of(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((str(doc_id), runs, " ".join(w for i, w in enumerate(words) if i not in gone).encode()))
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], bytes(r.kept)) for r in found) == sorted(want)
    again = spark.createDataFrame(found, periodic_runs(docs).schema)
    for row, own in zip(run_digests(again).collect(), found, strict=True):
        runs = [tuple(x) for x in own.runs]
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [1 << 12, repeats.PIECE])
def test_repeated_bytes(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE", piece)
    draw = random.Random(2)

    def text(size):
        return "".join(draw.choices("abcdefghé ", k=size))

    shared = [text(draw.randrange(100, 900)) for _ in range(12)]
    table = []
    for k in range(100):
        parts = []
        for _ in range(draw.randrange(5)):
            source = draw.choice(shared)
            start = draw.randrange(len(source))
            parts += [source[start:start + draw.randrange(50, 700)], text(draw.randrange(90))]
        table.append((k, "".join(parts)))
    table += [(None, table[5][1]), (7, None), (8, ""), (9, "x" * 5000), table[3], table[3], (10, "ab" * 400), (11, text(230)),
              (12, "y" * 201), (13, "z" * 200), (14, text(9000))]
    bodies = [(doc_id, (body or "").encode()) for doc_id, body in table]
    times = Counter(b[i:i + 200] for _, b in bodies for i in range(len(b) - 199))
    want = []
    for doc_id, body in bodies:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 199):
            if times[body[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = len(re.findall(b"\1+", gone.tobytes()))
        want.append((str(doc_id), len(body), int(gone.sum()), spans, np.frombuffer(body, np.uint8)[~gone].tobytes()))
    docs = spark.createDataFrame([(*row, 1) for row in table], SCHEMA + ", shard int")
    found = without_repeated_bytes(docs, shard_bytes=20_000).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(want)
    assert without_repeated_bytes(docs.limit(0)).count() == 0


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(ranking, "PART", 37)
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeÉ9", k=draw.randrange(1, 4))) for _ in range(150)]

    def text(size):
        picked = [words[min(int(draw.expovariate(0.03)), 149)] for _ in range(size)]
        return "".join((w.upper() + draw.choice([" ", ", ", "_", "-\n"])) if draw.random() < 0.1 else w + " " for w in picked)

    table = [(i, text(draw.randrange(200))) for i in range(500)]
    table += [(None, text(50)), (801, None), (802, ""), (803, text(9000)), *((900 + i, table[4][1]) for i in range(60))]
    items = [(i, text(draw.randrange(30))) for i in range(20)] + [(50, None), (51, table[4][1]), (52, "zzz"), (None, "a b")]

    def terms(body):
        found = re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", body or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    docs = [(-1 if doc_id is None else doc_id, Counter(terms(body))) for doc_id, body in table]
    n, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    want = []
    for item, body in items:
        scores = []
        for doc_id, c in docs:
            length = 100 - 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in set(terms(body)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        want += [(str(item), i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:50])]
    tables = [spark.createDataFrame([(*row, 1) for row in rows], schema + ", n int") for rows, schema in ((table, SCHEMA), (items, "item_id long, text string"))]
    for block in (1000, 7):
        found = ranked(*tables, item_block=block).collect()
        assert sorted((str(r.item_id), r.rank, -1 if r.doc_id is None else r.doc_id, r.score) for r in found) == sorted(want)
    assert ranked(tables[0].limit(0), tables[1]).count() == ranked(tables[0], tables[1].limit(0)).count() == 0


def test_queries_cover_every_row(spark, root):
    folder = f"{root}/sf0.001"
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    removed = repeated_byte_removal(spark, folder)
    assert removed.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] and removed.count() == n
    found = ranked_documents(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.groupBy("item_id").count().where("count > 50").count() == 0
