"""Link vectors of one label whose cosine reaches a threshold, by spherical-cap filters.

A filter direction is made of one code word for each half of the space, so a
thousand words a half give a million directions. A vector lies in a filter's cap if it points its
way closely enough. All such filters are listed from the scores of the halves,
without trying each direction. Near vectors share caps; those that do are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.components import connected_components
from exposure_engine.session import materialize

MIN_COSINE = 0.93
CODE_WORDS = 1024
CAPS_PER_VECTOR = 40
LEAST_SCORE = 0.72
LEAST_SIZE = 64
CELL_ROWS = 1000
ROWS_AT_ONCE = 1000


@cache
def codes(size: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation, and the code words of both halves.

    Short vectors are filled up to ``LEAST_SIZE`` numbers; the rotation spreads each over both halves.
    """
    width = max(LEAST_SIZE, size + size % 2)
    random = np.random.default_rng(width)
    rotation = np.linalg.qr(random.normal(size=(width, width)))[0][:size]
    words = random.normal(size=(2, CODE_WORDS, width // 2))
    return rotation, words / np.linalg.norm(words, axis=2, keepdims=True)


def caps(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of all caps that each unit vector lies in.

    A cap reaches as far from its direction as it takes for the vector to lie in ``CAPS_PER_VECTOR`` of
    them, but at least to ``LEAST_SCORE``, so that vectors in thinly covered places are found as well.
    """
    rotation, words = codes(units.shape[1])
    turned = units @ rotation
    half = turned.shape[1] // 2
    first, second = turned[:, :half] @ words[0].T, turned[:, half:] @ words[1].T
    best = [np.partition(x, -CAPS_PER_VECTOR, axis=1)[:, -CAPS_PER_VECTOR:] for x in (first, second)]
    sums = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(units), -1)
    least = np.minimum(np.partition(sums, -CAPS_PER_VECTOR, axis=1)[:, -CAPS_PER_VECTOR], LEAST_SCORE)[:, None]
    # Only code words that could reach the score with the best word of the other half are combined.
    row, word = np.nonzero(first + second.max(axis=1, keepdims=True) >= least)
    place, other = np.nonzero(second[row] + first[row, word][:, None] >= least[row])
    return row[place], word[place] * CODE_WORDS + other


def unit_vectors(rows: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, unit vectors in double precision) of arrays of finite numbers, by length."""
    size = rows.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        values = rows.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(at), length)
        largest = np.abs(values).max(axis=1, keepdims=True)
        values = values / largest
        yield at, values / np.linalg.norm(values, axis=1, keepdims=True)


def list_caps(vectors: DataFrame) -> DataFrame:
    """``vectors`` (unit, label, copies, embedding) with ``caps``, the sorted filters of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(start, ROWS_AT_ONCE)
                for at, units in unit_vectors(piece.column("embedding")):
                    row, found = caps(units)
                    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(at)))]).astype(np.int32)
                    found = found[np.lexsort((found, row))].astype(np.int32)
                    part = piece.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, found)], [*part.schema.names, "caps"])

    return vectors.mapInArrow(run, "unit long, label string, copies long, embedding array<double>, caps array<int>")


def group_roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected to."""
    root = np.arange(len(near))
    while True:
        least = np.where(near, root[None, :], len(near)).min(axis=1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare_cell(unit: np.ndarray, copies: np.ndarray, side: np.ndarray, units: np.ndarray, caps_of: list[np.ndarray], cap: int, min_cosine: float) -> Iterator[tuple[int, int, int]]:
    """(unit, other, links) for the vectors of one cap or a part of it.

    ``other`` is connected to the unit. ``links`` counts the vectors, copies included, linked to the unit by pairs that share no earlier cap.
    """
    near = units @ units.T >= min_cosine
    np.fill_diagonal(near, False)
    if side.any() and not side.all():
        near &= side[:, None] != side[None, :]
    linked = np.flatnonzero(near.any(axis=1))
    if not len(linked):
        return
    near = near[np.ix_(linked, linked)]
    earlier = [caps_of[i][: np.searchsorted(caps_of[i], cap)] for i in linked]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    member = np.zeros((len(linked), len(names)), np.float32)
    member[np.repeat(np.arange(len(linked)), [len(x) for x in earlier]), column] = 1
    links = ((near & (member @ member.T == 0)) * copies[linked][None, :]).sum(axis=1)
    yield from zip(unit[linked].tolist(), unit[linked][group_roots(near)].tolist(), links.tolist())


def compare_caps(listed: DataFrame, min_cosine: float) -> DataFrame:
    """(unit, other, links) over all caps with two vectors or more.

    Crowded caps are cut into parts, and each two parts are compared in a task of their own.
    """
    spread = listed.select("unit", "label", F.size("embedding").alias("size"), F.explode("caps").alias("cap"))
    key = ["label", "size", "cap"]
    crowded = spread.groupBy(*key).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    part = F.pmod(F.xxhash64("unit", "cap"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, F.col("part")).alias("low"), F.greatest(x, F.col("part")).alias("high")))
    placed = spread.join(crowded, key).withColumn("part", part).select(*key, "unit", "part", F.explode(cells).alias("cell"))
    rows = placed.select("unit", "cap", "label", "size", "cell.*", (F.col("part") != F.col("cell.low")).alias("side")).join(listed.select("unit", "copies", "embedding", "caps"), "unit")
    cell = ["label", "size", "cap", "low", "high"]
    rows = rows.withColumn("cell", F.xxhash64(*cell)).repartition("cell").sortWithinPartitions("cell", *cell)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(table: pa.Table) -> pa.RecordBatch:
            batch = table.combine_chunks()
            column = lambda name: batch[name].to_numpy()
            same = np.ones(len(batch), bool)
            for name in ("cell", "cap", "size"):
                same[1:] &= column(name)[1:] == column(name)[:-1]
            same[0] = False
            starts = np.append(np.flatnonzero(~same), len(batch))
            unit, copies, side, cap = (column(x) for x in ("unit", "copies", "side", "cap"))
            lists = batch["caps"].combine_chunks()
            ends, filters = lists.offsets.to_numpy(), lists.values.to_numpy()
            found: list[tuple[int, int, int]] = []
            embedding = batch["embedding"].combine_chunks()
            units: list[np.ndarray] = [np.zeros(0)] * len(batch)
            for at, values in unit_vectors(embedding):
                for i, value in zip(at.tolist(), values):
                    units[i] = value
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if b - a > 1:
                    found += compare_cell(unit[a:b], copies[a:b], side[a:b], np.array(units[a:b]), [filters[ends[i] : ends[i + 1]] for i in range(a, b)], cap[a], min_cosine)
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["unit", "other", "links"])

        # A cell can go on in the next batch: its rows wait until another one begins.
        waiting: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            cells = waiting["cell"].to_numpy()
            cut = int(np.searchsorted(cells, cells[-1]))
            if cut:
                yield finish(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None:
            yield finish(waiting)

    return rows.select("cell", "cap", "size", "side", "unit", "copies", "embedding", "caps").mapInArrow(run, "unit long, other long, links long")


def link_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row (vec_id, embedding, label).

    Vectors link if their labels are equal and not null and their cosine is at least ``min_cosine``. Null and zero
    vectors and those with null or non-finite numbers have no links. Equal vectors are compared once and counted each,
    repeated rows as well. Without links a vector is its own component.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), numbers.alias("embedding"))
    named = rows.select("vec_id", "label", "embedding", usable.alias("usable"), F.xxhash64("label", "embedding").alias("unit"))
    whole = named.where("usable").groupBy("unit").agg(F.first("label").alias("label"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"))
    listed = materialize(list_caps(whole.select("unit", "label", "copies", "embedding")), "caps")
    found = materialize(compare_caps(listed, min_cosine), "links")
    links = found.groupBy("unit").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("unit").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "unit")
    placed = materialize(whole.select("unit", "copies", "first_id").join(links, "unit", "left").join(roots, "unit", "left").withColumn("root", F.coalesce("root", "unit")), "placed")
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    units = placed.join(first, "root").select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    alone = named.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    together = named.where("usable").select("vec_id", "unit").join(units, "unit").select("vec_id", "n_links", "component_id")
    return together.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
