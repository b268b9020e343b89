"""Byte-level BPE encoding and decoding by a tokenization automaton.

The automaton reads tokens. It accepts a token sequence exactly when that sequence
is what applying the merges in order would produce, so the encoding of a word is
the one path whose labels spell the word.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

#: The word pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", regex.V1)
#: White space before a space: there, a word can hold the space and what comes before it.
SPACES = regex.compile(r"\s ", regex.V1)
#: Strings whose encoding a worker remembers, of words and of text between spaces, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 250_000, 40
#: Table entries an automaton keeps before it starts afresh.
KNOWN_ARCS = 300_000
#: Rows whose tokens a worker holds at a time.
ROWS_AT_ONCE = 512


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class TokenAutomaton:
    """A deterministic automaton over tokens, built from an ordered list of merges.

    It starts as a single state with a loop for every byte. Merge number k of u and v
    into w adds a gadget: w leads to a copy of the state v leads to, the state reached
    by u loses its arc v, and every state with an arc u gets an arc w. There is thus
    one state for each last token, and ``follows`` says whether it has an arc.

    Written out, the arcs of a 50,000-token vocabulary number in the billions. They are
    derived on demand instead, by undoing the gadgets from the latest one back, and
    each answer goes into the transition table.
    """

    def __init__(self, labels: dict[bytes, int], merges: list[tuple[int, int, int]]) -> None:
        """``merges``: the ids of left part, right part and result, in order."""
        self.number = {(u, v): k for k, (u, v, _) in enumerate(merges)}
        self.made = {w: (k, u, v) for k, (u, v, w) in enumerate(merges)}
        if len(self.made) < len(merges):
            raise ValueError("two merges make the same token")
        self.arcs: dict[tuple[int, int], bool] = {}
        unused = set()
        for k, (u, v, w) in enumerate(merges):
            if u in unused or v in unused or not self._derive(u, v, k):
                unused.add(w)  # its parts never meet, so the gadget adds no arc
        self.labels = {label: token for label, token in labels.items() if token not in unused}
        #: For each beginning of a label, the length of the longest label it begins with.
        self.inside: dict[bytes, int] = {}
        for label in sorted(self.labels):
            for k in range(1, len(label) + 1):
                start = label[:k]
                if start not in self.inside:
                    self.inside[start] = k if start in self.labels else self.inside[start[:-1]]

    def follows(self, state: int, token: int) -> bool:
        """Whether ``token`` can come right after the token ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= KNOWN_ARCS:
                self.arcs.clear()
            known = self.arcs[state, token] = self._derive(state, token, len(self.made))
        return known

    def _derive(self, state: int, token: int, gadgets: int) -> bool:
        """Whether the arc exists after the first ``gadgets`` gadgets."""
        none = (-1, -1, -1)
        while True:
            if self.number.get((state, token), gadgets) < gadgets:
                return False
            born, _, right = self.made.get(state, none)
            added, first, second = self.made.get(token, none)
            if born < 0 and added < 0:
                return True
            if born > added:
                state, gadgets = right, born
            elif born == added:
                state, token, gadgets = right, first, born
            elif state == first == second:
                return False  # the pair of equal parts has just lost this arc
            else:
                token, gadgets = first, added

    def path(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``.

        Longer labels are tried first. A position is reached by one path at most, so
        one that leads nowhere is never entered again and the work stays linear in the word.
        """
        labels, inside, end = self.labels, self.inside, len(word)
        tokens: list[int] = []
        ends, closed = [0], set()
        stop = 0
        while (start := ends[-1]) < end:
            if not stop:  # the longest label from here on
                reach = start + 1
                while reach <= end and (length := inside.get(word[start:reach])):
                    stop, reach = start + length, reach + 1
            token = labels[word[start:stop]]
            if stop not in closed and (not tokens or self.follows(tokens[-1], token)):
                tokens.append(token)
                ends.append(stop)
                stop = 0
                continue
            while stop - start == 1:  # no label fits: go back to where there is a shorter one
                closed.add(start)
                stop = ends.pop()
                start = ends[-1]
                tokens.pop()
            stop = start + inside[word[start:stop - 1]]
        return tokens


class Known(dict[str, tuple[int, ...]]):
    """Token ids of strings, worked out by ``find`` when first asked for and remembered up to a limit."""

    def __init__(self, find: Callable[[str], Iterable[int]]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> tuple[int, ...]:
        tokens = tuple(self.find(key))
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = tokens
        return tokens


class Vocabulary:
    """A byte-level BPE vocabulary file, with its automaton."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {bytes(byte[c] for c in t): i for t, i in ids.items() if t not in self.added}
        self.parts = labels, [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.label_of = {i: label for label, i in labels.items()} | {i: t.encode() for t, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None

    @cached_property
    def pieces(self) -> tuple[Known, Known]:
        """Encodings of text between spaces, at the start of a part and after a space; only encoding needs the automaton."""
        automaton = TokenAutomaton(*self.parts)
        words = Known(lambda word: automaton.path(word.encode()))

        def split(text: str) -> Iterator[int]:
            return chain.from_iterable(map(words.__getitem__, WORDS.findall(text)))

        return Known(split), Known(lambda piece: split(" " + piece))

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; strings of added tokens become these tokens."""
        tokens: list[int] = []
        at_start, after_space = self.pieces
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.added:
                tokens.append(self.added[part])
            else:
                # A word never goes on past a space that follows a letter or sign.
                first, *later = [part] if SPACES.search(part) else part.split(" ")
                tokens.extend(at_start[first])
                tokens.extend(chain.from_iterable(map(after_space.__getitem__, later)))
        return tokens

    def decode(self, tokens: Iterable[int]) -> str:
        """The arc labels of ``tokens`` in a row; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.label_of.__getitem__, tokens)).decode("utf-8", "replace")


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(content: str) -> Vocabulary:
    """The vocabulary of a file's content, built once for each Python worker."""
    name = hashlib.sha256(content.encode()).hexdigest()
    if name not in _LOADED:
        _LOADED[name] = Vocabulary(content)
    return _LOADED[name]


def shipped(spark: SparkSession, path: str) -> Broadcast[str]:
    """A vocabulary file, sent once to each executor; only the driver needs to see ``path``."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def verified(docs: DataFrame, path: str, into: str = "token_ids", exact: str = "exact") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``into``, and in ``exact`` whether they decode to it again.

    Encodes and decodes in one pass, so only one Python worker for each core holds the vocabulary.
    """
    content = shipped(docs.sparkSession, path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(content.value)
        for batch in small(batches):
            texts = [(t.as_py() or b"").decode("utf-8", "replace") for t in batch.column("text_")]
            ids = [coder.encode(t) for t in texts]
            same = pa.array([coder.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())
            for part in with_column(batch, "text_", into, pa.array(ids, pa.list_(pa.int32()))):
                yield pa.record_batch([*part.columns, same], [*part.schema.names, exact])

    rest = docs.drop(into, exact)
    rows = docs.select(*[F.col(f"`{c}`") for c in rest.columns], F.col("text").cast("binary").alias("text_"))
    return rows.mapInArrow(run, StructType([*rest.schema.fields, StructField(into, ArrayType(IntegerType())),
                                            StructField(exact, BooleanType())]))


def encoded(docs: DataFrame, path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the column ``text`` in a new array column ``into``.

    A null text counts as empty and gives an empty array. ``into`` replaces a column
    of that name; all other columns stay as they are.
    """
    content = shipped(docs.sparkSession, path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(content.value)
        for batch in small(batches):
            ids = [coder.encode((t.as_py() or b"").decode("utf-8", "replace")) for t in batch.column("text_")]
            yield from with_column(batch, "text_", into, pa.array(ids, pa.list_(pa.int32())))

    rest = docs.drop(into)
    rows = docs.select(*[F.col(f"`{c}`") for c in rest.columns], F.col(f"`{text}`").cast("binary").alias("text_"))
    return rows.mapInArrow(run, StructType([*rest.schema.fields, StructField(into, ArrayType(IntegerType()))]))


def decoded(rows: DataFrame, path: str, tokens: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the text that the ids in ``tokens`` stand for in a new column ``into``; null ids give null."""
    content = shipped(rows.sparkSession, path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(content.value)
        for batch in small(batches):
            column = batch.column("tokens_")
            ids, ends = column.flatten().to_numpy(), pc.fill_null(pc.list_value_length(column), 0).to_numpy().cumsum()
            texts = [coder.decode(ids[a:b].tolist()) for a, b in pairwise([0, *ends.tolist()])]
            texts = pc.if_else(column.is_valid(), pa.array(texts, pa.string()), None)
            yield from with_column(batch, "tokens_", into, texts)

    rest = rows.drop(into)
    source = rows.select(*[F.col(f"`{c}`") for c in rest.columns], F.col(f"`{tokens}`").alias("tokens_"))
    return source.mapInArrow(run, StructType([*rest.schema.fields, StructField(into, StringType())]))


def small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def with_column(batch: pa.RecordBatch, source: str, name: str, values: pa.Array) -> Iterator[pa.RecordBatch]:
    """``batch`` with ``values`` as its last column in place of ``source``."""
    kept = [n for n in batch.schema.names if n != source]
    yield pa.record_batch([*(batch.column(n) for n in kept), values], [*kept, name])
