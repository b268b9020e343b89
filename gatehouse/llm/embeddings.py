"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.blocks import block_starts, chunk_of, sorted_blocks, whole_blocks
from gatehouse.llm.components import connected_components, local_labels
from gatehouse.llm.store import stored

MIN_COSINE = 0.9
#: Vectors on which the cell centres are fitted, and the most centres there can be.
SAMPLE, MOST_CELLS = 16_384, 2_048
#: About so many blocks hold all vectors once. One side of a block has at most so many vectors, and numbers in them.
SIDES, MOST_ROWS, MOST_NUMBERS = 8, 65_536, 1 << 22
#: Vectors of one side of a block that are compared at a time.
TILE_ROWS = 1_024


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, passes: int = 8) -> np.ndarray:
    """Unit centres for unit ``vectors``; the first centres are rows spread evenly over the sample."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts)
        length = np.linalg.norm(sums, axis=1)
        centres[used[length > 0]] = sums[length > 0] / length[length > 0, None]
    return centres


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cleaned(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, null where it has no direction.

    Single-precision input stays so, at half the size; products are in double precision all the same.
    """
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType())
    precision = "float" if single else "double"
    number = F.transform("embedding", lambda x: x.cast(precision))
    sound = (F.col("vec_id").isNotNull()
             & ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists(number, lambda x: x != 0))
    unsigned_zero = F.transform(number, lambda x: (x + F.lit(0.0)).cast(precision))
    return vectors.select(F.col("vec_id").cast("long"), F.when(sound, unsigned_zero).alias("embedding"))


def widths(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).to_numpy(zero_copy_only=False)


class Cells:
    """Cell centres for vectors of each length, fitted on a sample, with cell numbers that differ between lengths.

    Vectors of a length that the sample lacks share one cell, numbered by that length.
    """

    def __init__(self, sample: pa.ChunkedArray, total: int, most_cells: int, cell_rows: int) -> None:
        self.centres: dict[int, np.ndarray] = {}
        self.first: dict[int, int] = {}
        width, free = widths(sample), 0
        for w in np.unique(width).tolist():
            known = unit_rows(matrix(sample.filter(pa.array(width == w))))
            wanted = ceil(total * len(known) / len(sample) / cell_rows)
            self.centres[w] = spherical_kmeans(known, min(most_cells, len(known), wanted))
            self.first[w], free = free, free + len(self.centres[w])

    def of(self, width: int) -> tuple[np.ndarray, int]:
        """Centres for vectors of ``width`` numbers, and the number of the first one's cell."""
        return (self.centres[width], self.first[width]) if width in self.centres else (np.zeros((1, width)), -width)


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float) -> np.ndarray:
    """Whether the cosine of each row of ``a`` with each row of ``b`` is at least ``min_cosine``, in double precision.

    Products in single precision decide, unless one is too near to the limit for that.
    """
    rough = a.astype(np.float32) @ b.astype(np.float32).T
    error = 1e-6 * (a.shape[1] + 8)
    near = rough >= min_cosine + error
    if np.count_nonzero(rough >= min_cosine - error) > np.count_nonzero(near):
        near = a @ b.T >= min_cosine
    return near


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, border: float | None = None,
                 sample_rows: int = SAMPLE, most_cells: int = MOST_CELLS, block_rows: int | None = None) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``vectors`` needs vec_id and embedding. Two vectors are linked if their cosine, in
    double precision, is at least ``min_cosine``; kept marks the smallest vec_id of those
    that links connect. Equal vectors are compared as one. The centres are fitted on a
    bounded sample, every vector is indexed. A vector is also compared in every cell
    whose border is at most ``border`` away. The default is half the largest distance of
    linked vectors: of two on either side of a border, one is at least that near to it,
    so no link is missed. A link that only one of them can find counts for both.

    In many dimensions most borders are near, so a vector is copied to a large share of all
    cells. The cells are therefore as large as a block, ``block_rows``, which keeps them few.

    Vectors of different lengths are not compared. Null, zero and non-finite vectors and
    rows without an id link with nothing. Rows that repeat an id and a vector count as links of each other;
    different vectors of one id are one node, not linked to itself.
    """
    if border is None:
        border = sqrt(2 - 2 * min_cosine) / 2 + 1e-6
    rows = stored(cleaned(vectors), "vector-rows")
    distinct = stored(rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-distinct")
    total = distinct.count()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    drawn = distinct.select("id", "embedding").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    if block_rows is None:
        most_rows = min(MOST_ROWS, MOST_NUMBERS // int(widths(drawn.column("embedding")).max()))
        block_rows = max(TILE_ROWS, min(most_rows, ceil(total / SIDES)))
    index = Cells(drawn.column("embedding"), total, most_cells, block_rows)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart: dict[int, np.ndarray] = {}
        for batch in batches:
            width = widths(batch.column("embedding"))
            for w in np.unique(width).tolist():
                centres, first = index.of(w)
                if w not in apart:
                    apart[w] = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
                same = batch.filter(pa.array(width == w))
                for start in range(0, same.num_rows, 2048):
                    yield placed(same.slice(start, 2048), centres, apart[w], first)

    def placed(part: pa.RecordBatch, centres: np.ndarray, apart: np.ndarray, first: int) -> pa.RecordBatch:
        likeness = unit_rows(matrix(part.column("embedding"))) @ centres.T
        home = likeness.argmax(axis=1)
        margin = (likeness.max(axis=1)[:, None] - likeness) / apart[home]
        row, cell = np.nonzero((margin <= border) | (np.arange(len(centres)) == home[:, None]))
        taken = part.take(pa.array(row))
        cell, home = (cell + first).astype(np.int32), (home + first).astype(np.int32)
        # Each vector lists all its cells once, in the row of its own cell.
        listed = np.where(cell == home[row], np.bincount(row, minlength=part.num_rows)[row], 0)
        cells = pa.ListArray.from_arrays(pa.array(np.append(0, listed.cumsum()).astype(np.int32)), pa.array(cell))
        return pa.record_batch([pa.array(cell), pa.array(home[row]), cells, taken.column("id"),
                               taken.column("copies"), taken.column("embedding")],
                              ["cell", "home", "cells", "id", "copies", "embedding"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, "cell", "low", "high"):
            starts = [*block_starts(table, "cell", "low", "high"), table.num_rows]
            for start, end in zip(starts, starts[1:], strict=False):
                block = table.slice(start, end - start)
                asks = block.column("asks").to_numpy()
                own, other = block.filter(pa.array(asks)), block.filter(pa.array(~asks))
                for i in range(0, own.num_rows, TILE_ROWS):
                    for j in range(0, other.num_rows, TILE_ROWS):
                        yield linked(own.slice(i, TILE_ROWS), other.slice(j, TILE_ROWS))

    def linked(own: pa.Table, other: pa.Table) -> pa.RecordBatch:
        a, b = own.column("id").to_numpy(), other.column("id").to_numpy()
        left, right = (unit_rows(matrix(side.column("embedding"))) for side in (own, other))
        i, j = np.nonzero(close_pairs(left, right, min_cosine))
        i, j = i[a[i] != b[j]], j[a[i] != b[j]]
        links = np.bincount(i, other.column("copies").to_numpy()[j], len(a))
        centres, first = index.of(left.shape[1])
        cells = own.column("cells").combine_chunks()
        found_in = np.zeros((len(a), len(centres)), bool)
        found_in[np.repeat(np.arange(len(a)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy() - first] = True
        one_sided = ~found_in[i, other.column("home").to_numpy()[j] - first]
        back = np.bincount(j[one_sided], own.column("copies").to_numpy()[i[one_sided]], len(b))
        answered = np.flatnonzero(back)
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = local_labels(place[i], place[len(a) + j], len(nodes))
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        count = np.flatnonzero(links)
        none = np.zeros(len(moved), np.int64)
        return pa.record_batch([pa.array(np.concatenate([a[count], b[answered], nodes[moved]])),
                                pa.array(np.concatenate([links[count].astype(np.int64), back[answered].astype(np.int64), none])),
                                pa.array(np.concatenate([a[count], b[answered], nodes[label[moved]]]))], ["id", "links", "joined"])

    vector = distinct.schema["embedding"].dataType.simpleString()
    cells = stored(distinct.mapInArrow(assign, f"cell int, home int, cells array<int>, id long, copies long, embedding {vector}"), "vector-cells")
    # One row for each cell: no more than the sample has vectors, and one for each length that it lacks.
    sizes = cells.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if(F.col("home") == F.col("cell")) / block_rows), F.lit(1)).cast("int").alias("rows"),
        F.ceil(F.count("*") / block_rows).cast("int").alias("columns"))
    cells = cells.join(F.broadcast(sizes), "cell")
    row, column = chunk_of(F.col("id"), F.col("rows")), chunk_of(F.col("id"), F.col("columns"))
    kept = ["cell", "home", "id", "copies", "embedding"]
    asking = cells.where("home = cell").select(*kept, "cells", F.lit(True).alias("asks"), row.alias("low"),
                                        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("high"))
    asked = cells.select(*kept, F.lit(None).cast("array<int>").alias("cells"), F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("low"),
                         column.alias("high"))
    found = stored(sorted_blocks(asking.unionByName(asked), "cell", "low", "high")
                   .mapInArrow(compare, "id long, links long, joined long"), "vector-links")
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("joined").alias("b"))).withColumnRenamed("node", "id")
    named = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(labels, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
