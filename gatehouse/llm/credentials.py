"""Credentials in texts: known patterns, and formats inferred from the credentials these find."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.store import stored

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Unbroken runs of credential characters; only such runs are candidates.
LEAST_CANDIDATE = 20
RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % LEAST_CANDIDATE)

#: Distinct credentials, about, from which each format is inferred, and characters of each that shape its states.
SAMPLE, LEARNED_CHARS = 2_000, 128
#: Characters that tell formats apart, and the fewest credentials of a format that is inferred by itself.
MARKS = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[g-zG-Z]", "[+/_.=-]")))
LEAST_KNOWN = 5
#: With fewer credentials than this, all of them are held out in turn instead of every fifth.
FEW = 500
#: Confidence with which two states must differ to be kept apart.
ALPHA = 0.05
#: Share of known credentials that the calibrated limit may miss.
MISSED = 0.01


def known_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of all pattern matches: leftmost, not overlapping within a kind."""
    found = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in RUN.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, run.start() + m.start(), run.start() + m.end(), m[0]) for m in pattern.finditer(run[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def symbol(character: str) -> str:
    """Character class: digits, hexadecimal letters, other letters by case, and each sign by itself."""
    if character.isdigit():
        return "0"
    if character.isalpha():
        return ("a" if character <= "f" else "g") if character.islower() else ("A" if character <= "F" else "G")
    return character


class Automaton:
    """A probabilistic automaton over character classes, inferred by merging states.

    The credentials first form a prefix tree with counts. Going outwards from the root,
    a state is merged into an earlier one if the next symbols, and all that follows
    them, are equally frequent within Hoeffding's bound; otherwise it stays. The tree
    holds the first ``LEARNED_CHARS`` characters; the frequencies are then counted anew
    on whole credentials.
    """

    def __init__(self, words: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for word in words:
            state = 0
            for s in map(symbol, word[:LEARNED_CHARS]):
                self.count[state][s] = self.count[state].get(s, 0) + 1
                if s not in self.next[state]:
                    self.next[state][s] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][s]
            if len(word) <= LEARNED_CHARS:
                self.count[state][""] = self.count[state].get("", 0) + 1
        self._merge()
        self.count = [{} for _ in self.next]
        for word in words:
            state = 0
            for s in [*map(symbol, word), ""]:
                self.count[state][s] = self.count[state].get(s, 0) + 1
                state = self.next[state].get(s, state)

    def _alike(self, a: int, b: int) -> bool:
        waiting, seen = [(a, b)], set()
        while waiting:
            pair = waiting.pop()
            if pair in seen:
                continue
            seen.add(pair)
            a, b = pair
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = sqrt(log(2 / ALPHA) / 2) * (1 / sqrt(n) + 1 / sqrt(m))
            if any(abs(self.count[a].get(s, 0) / n - self.count[b].get(s, 0) / m) > bound for s in self.count[a].keys() | self.count[b].keys()):
                return False
            waiting += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            for s, n in self.count[b].items():
                self.count[a][s] = self.count[a].get(s, 0) + n
            for s, child in self.next[b].items():
                if s in self.next[a]:
                    waiting.append((self.next[a][s], child))
                else:
                    self.next[a][s] = child

    def _merge(self) -> None:
        kept = [0]
        while True:
            edge = [(-sum(self.count[child].values()), parent, s, child) for parent in kept
                    for s, child in self.next[parent].items() if child not in kept]
            if not edge:
                break
            _, parent, s, child = min(edge)
            match = next((k for k in kept if self._alike(k, child)), None)
            if match is None:
                kept.append(child)
            else:
                self.next[parent][s] = match
                self._fold(match, child)
        self.size = len(kept)
        number = {state: i for i, state in enumerate(kept)}
        self.next = [{s: number[child] for s, child in self.next[state].items()} for state in kept]
        self.count = [self.count[state] for state in kept]

    def likelihood(self, word: str) -> float:
        """Mean log-probability of the symbols of ``word`` and its end; unseen ones count as half an occurrence."""
        state, total, length = 0, 0.0, 1
        for s in [*map(symbol, word), ""]:
            seen = self.count[state]
            total += log((seen.get(s, 0) or 0.5) / (sum(seen.values()) + 1))
            state = self.next[state].get(s, state)
            length += 1
        return total / (length - 1)


def calibrated(words: list[str]) -> tuple[Automaton, float]:
    """The automaton of ``words`` and the least likelihood of a credential, found on words held out."""
    if len(words) < 5:
        automaton = Automaton(words)
        return automaton, min(map(automaton.likelihood, words))
    tried: list[float] = []
    for fold in reversed(range(5 if len(words) < FEW else 1)):
        automaton = Automaton([w for i, w in enumerate(words) if i % 5 != fold])
        tried += map(automaton.likelihood, words[fold::5])
    return automaton, sorted(tried)[int(MISSED * len(tried))]


def format_of(value: str) -> str:
    """Which of ``MARKS`` a value has; empty without digits, as it can then be a plain word."""
    return "".join("01"[m.search(value) is not None] for m in MARKS) if re.search("[0-9]", value) else ""


def accepted(value: str, formats: dict[str, tuple[Automaton, float]]) -> bool:
    """Whether ``value`` is as likely as a credential of its own format, or among all credentials."""
    return any(automaton.likelihood(value) >= limit for name, (automaton, limit) in formats.items() if name in ("", format_of(value)))


def inferred_formats(values: DataFrame, sample: int = SAMPLE) -> dict[str, tuple[Automaton, float]]:
    """An automaton and its limit for each format among the distinct ``values``, and under "" for all together.

    There are at most 16 formats, and a frequent one takes no place from a rare one.
    Values without digits, and formats with too few values, count only among all
    together. A format judges only values of its own kind: to one of many letters and
    digits, a plain word is as likely as a credential.
    """
    mark = F.concat(*(F.col("value").rlike(m.pattern).cast("int").cast("string") for m in MARKS))
    values = stored(values.select("value", F.when(F.col("value").rlike("[0-9]"), mark).otherwise("").alias("format"),
                                  F.xxhash64("value").alias("draw")), "secret-values")
    sizes = {r["format"]: r["count"] for r in values.groupBy("format").count().collect()}
    if not sizes:
        return {}
    steps = 1 << 30
    ends = {f: steps * sample // n for f, n in sizes.items() if f and n >= LEAST_KNOWN}
    end = steps * sample // sum(sizes.values())
    place = F.pmod("draw", F.lit(steps))
    wanted = place < end
    for name, own in ends.items():
        wanted |= (F.col("format") == name) & (place < own)
    drawn = sorted((r["draw"], r["value"], r["format"]) for r in values.where(wanted).collect())
    groups = {"": [v for d, v, _ in drawn if d % steps < end]} | {name: [v for d, v, f in drawn if f == name and d % steps < ends[name]] for name in ends}
    return {name: calibrated(words) for name, words in groups.items() if words}


def secrets(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; code points, end exclusive) of the credentials in every document.

    The texts are read once: pattern matches and candidate runs are stored, the formats
    are inferred from about ``sample`` distinct matches each, and every run not wholly
    inside a match whose likelihood reaches that of known credentials, of its format or of all, becomes a
    span of kind ``format``. A null text counts as empty and has no spans. Without any match there is
    no format to learn, so only the (empty) pattern results remain.
    """
    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                known = known_spans(text)
                free = [m for m in RUN.finditer(text) if not any(a <= m.start() and m.end() <= b for _, a, b, _ in known)]
                rows.append((doc_id, [dict(zip(("kind", "start", "end", "value"), k, strict=True)) for k in known],
                             [{"kind": "format", "start": m.start(), "end": m.end(), "value": m[0]} for m in free]))
            yield pd.DataFrame({"doc_id": pd.array([r[0] for r in rows], "Int64"), "known": [r[1] for r in rows], "free": [r[2] for r in rows]})

    span = "array<struct<kind string, start int, end int, value string>>"
    found = stored(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                   .mapInPandas(scan, f"doc_id long, known {span}, free {span}"), "secret-spans")
    values = found.select(F.explode("known.value").alias("value")).where(F.length("value") >= LEAST_CANDIDATE).distinct()
    formats = inferred_formats(values, sample)

    @F.pandas_udf("array<boolean>")
    def likely(values: pd.Series) -> pd.Series:
        return values.map(lambda words: [accepted(w, formats) for w in words])

    rows = found.withColumn("likely", likely("free.value")).withColumn("extra", F.filter("free", lambda _, i: F.get("likely", i)))
    kind = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    ordered = F.array_sort(F.transform(F.concat("known", "extra"),
                                       lambda s: F.struct(s["start"].alias("start"), kind[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return rows.select("doc_id", F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
