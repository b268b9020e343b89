"""Toxicity scores from a classifier that treats identity terms alike."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.store import stored

#: Most labelled documents that the classifier is fitted on, and most features it has.
SAMPLE, FEATURES = 12_000, 3_000
#: Documents that a feature must occur in to be considered.
LEAST_DOCUMENTS = 5
#: Weight of the penalty on score changes when an identity term is swapped.
FAIRNESS = 5.0

#: Terms for groups of people, by language. Each is swapped for the next in its line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "citizens", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "citoyens"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "ciudadanos"),
)
SWAP = {term: line[(i + 1) % len(line)] for line in IDENTITY_TERMS for i, term in enumerate(line)}

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 7 letters, which inflected and compounded forms share."""
    return ["=" + word, *("^" + word[:k] for k in range(4, min(8, len(word))))]


def strength(count: int, words: int) -> float:
    """How strongly a feature that occurs ``count`` times shows in a text of ``words`` words."""
    return log1p(100 * count / max(words, 50))


def features(text: str, swap: bool = False) -> tuple[Counter[str], int]:
    """Counts of all features of a text and its number of words; ``swap``: with other identity terms."""
    words = Counter(LETTERS.findall(text.lower()))
    if swap:
        words = sum((Counter({SWAP.get(w, w): n}) for w, n in words.items() if w in SWAP),
                    Counter({w: n for w, n in words.items() if w not in SWAP}))
    found: Counter[str] = Counter()
    for word, n in words.items():
        for name in word_features(word):
            found[name] += n
    return found, sum(words.values())


class Classifier:
    """Logistic regression on feature strengths."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str) -> float:
        """Probability that ``text`` is toxic."""
        words = Counter(LETTERS.findall(text.lower()))
        found: Counter[str] = Counter()
        known, weights = self.known, self.weights
        for word, n in words.items():
            names = known.get(word)
            if names is None:
                if len(known) >= 200_000:
                    known.clear()
                names = known[word] = tuple(f for f in word_features(word) if f in weights)
            for name in names:
                found[name] += n
        total = sum(words.values())
        logit = self.bias + sum(weights[name] * strength(n, total) for name, n in sorted(found.items()))
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def mean_square(rows: np.ndarray) -> float:
    """Mean squared length of the rows, without a second matrix of their squares."""
    return float(np.einsum("ij,ij->i", rows, rows).mean())


def fit(rows: np.ndarray, labels: np.ndarray, changes: np.ndarray, fairness: float = FAIRNESS,
        decay: float = 1e-4, steps: int = 800) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by accelerated gradient descent.

    ``changes`` has, for each labelled text with identity terms, how its features move when
    the terms are swapped. The squared change of the logit is penalised, so the weights
    cannot tell one group from another.
    """
    size = mean_square(rows) / 4 + (fairness * mean_square(changes) if len(changes) else 0.0)
    rate = np.float32(1 / max(size, 0.25))
    weights = np.zeros(rows.shape[1], np.float32)
    ahead, bias, bias_ahead = weights.copy(), 0.0, 0.0
    for step in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(rows @ ahead + bias_ahead, -50, 50))) - labels
        slope = rows.T @ miss.astype(np.float32) / len(rows) + decay * ahead
        if len(changes):
            slope += fairness * changes.T @ (changes @ ahead) / len(changes)
        new, new_bias = ahead - rate * slope, bias_ahead - float(rate) * float(miss.mean())
        pull = step / (step + 3)
        ahead, bias_ahead = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def held_out() -> F.Column:
    """Whether a document is kept from training: a fifth of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, most_features: int = FEATURES,
            fairness: float = FAIRNESS) -> Classifier:
    """A classifier fitted on at most ``sample`` labelled documents that are not held out.

    Features are chosen by how unevenly they fall on the two labels. A document with
    several labels counts as toxic if one of them says so. Without documents of both
    labels, every text gets the score of the share of toxic ones, 0 if there are no labels.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").where(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select(F.col("toxic").cast("int"), F.coalesce("text", F.lit("")).alias("text")), "toxicity-sample")
    counts = {bool(r["toxic"]): r["count"] for r in texts.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    bad, good = counts.get(True, 0), counts.get(False, 0)
    if not bad or not good:
        share = bad / max(1, bad + good)
        return Classifier({}, float(np.log((share + 1e-9) / (1 - share + 1e-9))))

    def seen(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                found: dict[bool, Counter[str]] = {False: Counter(), True: Counter()}
                for toxic, text in zip(batch["toxic"][start:start + 256], batch["text"][start:start + 256], strict=True):
                    found[toxic > 0].update(features(text)[0].keys())
                for toxic, names in found.items():
                    if not names:  # pandas has no text type for an empty column
                        continue
                    yield pd.DataFrame({"name": list(names), "bad": [n * toxic for n in names.values()], "n": list(names.values())})

    uneven = F.pow(F.col("b") * good - (F.col("n") - F.col("b")) * bad, F.lit(2.0)) / (F.col("n") * (bad + good - F.col("n") + 1))
    names = (texts.mapInPandas(seen, "name string, bad int, n int").groupBy("name").agg(F.sum("bad").alias("b"), F.sum("n").alias("n"))
             .where(F.col("n") >= LEAST_DOCUMENTS).orderBy(uneven.desc(), "name").limit(most_features))
    place = {r["name"]: i for i, r in enumerate(names.select("name").collect())}

    def sparse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def cells(text: str, swap: bool) -> tuple[list[int], list[float]]:
            found, words = features(text, swap)
            kept = sorted((place[name], strength(n, words)) for name, n in found.items() if name in place)
            return [i for i, _ in kept], [x for _, x in kept]

        for batch in batches:
            out = []
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                named = not SWAP.keys().isdisjoint(LETTERS.findall(text.lower()))
                out.append((int(toxic > 0), *cells(text, False), *(cells(text, True) if named else (None, None))))
            yield pd.DataFrame(out, columns=["toxic", "at", "is", "at_swapped", "is_swapped"])

    table = texts.mapInPandas(sparse, "toxic int, at array<int>, is array<float>, at_swapped array<int>, is_swapped array<float>").toArrow()
    row, _, values = filled(table, "at", "is")
    total = np.bincount(row, values, table.num_rows)
    table = table.take(pa.array(np.lexsort((total, table.column("toxic").to_numpy()))))
    swapped = table.filter(table.column("at_swapped").is_valid())
    rows = np.zeros((table.num_rows, len(place)), np.float32)
    changes = np.zeros((swapped.num_rows, len(place)), np.float32)
    # Both are filled in place: a matrix can hold sample x most_features numbers, and the driver has room for few of them.
    for matrix, source, at, values, sign in ((rows, table, "at", "is", 1), (changes, swapped, "at_swapped", "is_swapped", 1),
                                             (changes, swapped, "at", "is", -1)):
        row, column, strengths = filled(source, at, values)
        matrix[row, column] += sign * strengths
    weights, bias = fit(rows, table.column("toxic").to_numpy(), changes, fairness)
    return Classifier({name: float(weights[i]) for name, i in place.items() if weights[i]}, bias)


def filled(table: pa.Table, at: str, values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every matrix cell that the list columns ``at`` and ``values`` fill."""
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
    columns = table.column(at).combine_chunks()
    row = np.repeat(np.arange(table.num_rows), np.diff(columns.offsets.to_numpy()))
    return row, columns.flatten().to_numpy(), table.column(values).combine_chunks().flatten().to_numpy()


def scored(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a double column ``toxicity`` from 0 to 1; a null text counts as empty. It replaces a column of that name."""
    weights, bias = classifier.weights, classifier.bias

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Classifier(weights, bias)
        for batch in texts:
            yield pd.Series([own.score(t or "") for t in batch], dtype="float64")

    return docs.withColumn("toxicity", score("text"))
