"""Cluster vectors around centroids, comparing each block of vectors only with the centroids that can be nearest.

Vectors are sorted along a Hilbert curve, so that a block of neighbours fills a small box. Each
block is stored with its box and its sums. The box alone rules out centroids that are farther than another one
from every point inside. If one centroid is left, the sums say all that a round needs to know of the block.
Components are whole numbers, which makes every distance, tie and mean exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.packing import hilbert_key
from exposure_engine.llm.numbering import range_parts
from exposure_engine.session import materialize

COMPONENTS = 64
SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
SEED = 3
# Distances between components up to this one fit into a long.
LARGEST = 1 << 27
# Sums of products up to this component are exact in double precision, which is faster.
EXACT_DOUBLE = 1 << 22
# The curve follows the principal axes of so many vectors; every vector is clustered.
SAMPLE = 1000
AXES = 6
LEVELS = 8
BLOCK_ROWS = 128


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, numbers) of the rows whose embedding has ``components`` finite numbers, each scaled and rounded down."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST)
    kept = embeddings.where((F.size("embedding") == components) & F.forall("embedding", usable))
    return kept.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("numbers"))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width).astype(np.int64)


def make_blocks(vectors: DataFrame, sample: np.ndarray) -> DataFrame:
    """``vectors`` in blocks of neighbours: (vec_ids, numbers, low, high, sums, squares) for each block."""
    width = sample.shape[1]
    axes = np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False)[2][:AXES].T
    steps = np.quantile(sample @ axes, np.arange(1, 1 << LEVELS) / (1 << LEVELS), axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            along = matrix(batch.column("numbers"), width) @ axes
            points = np.stack([np.searchsorted(steps[:, i], along[:, i]) for i in range(along.shape[1])], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_key(points, LEVELS))], [*batch.schema.names, "curve"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = matrix(batch.column("numbers"), width)
            starts = np.arange(0, len(numbers), BLOCK_ROWS)
            ends = np.append(starts, len(numbers)).astype(np.int32)
            lists = lambda values, size: pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * size, values.ravel())
            columns = {
                "vec_ids": pa.ListArray.from_arrays(ends, batch.column("vec_id")),
                "numbers": pa.ListArray.from_arrays(ends * width, numbers.astype(np.int32).ravel()),
                "low": lists(np.minimum.reduceat(numbers, starts), width),
                "high": lists(np.maximum.reduceat(numbers, starts), width),
                "sums": lists(np.add.reduceat(numbers, starts), width),
                "squares": pa.array(np.add.reduceat((numbers * numbers).sum(axis=1), starts)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    placed = materialize(vectors.mapInArrow(place, "vec_id long, numbers array<int>, curve long"), "curve")
    # Equal vectors share a key: the hash spreads them where they fill more than a partition.
    spread = placed.withColumn("spread", F.xxhash64("vec_id"))
    ordered = spread.repartitionByRange(range_parts(placed), "curve", "spread").sortWithinPartitions("curve", "spread").select("vec_id", "numbers")
    return materialize(ordered.mapInArrow(block, "vec_ids array<long>, numbers array<int>, low array<long>, high array<long>, sums array<long>, squares long"), "blocks")


def possible(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box, which centroids are nearest to some point that it could hold.

    Compared with the centroid nearest to the middle, another one's squared distance exceeds
    by an amount that is linear in the point, so its least value in the box stands at a corner.
    """
    squares = (centroids * centroids).sum(axis=1)
    middle = (low + high) // 2
    best = (squares - 2 * middle @ centroids.T).argmin(axis=1)
    least = np.empty((len(low), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        apart = centroid - centroids[best]
        least[:, i] = squares[i] - squares[best] - 2 * np.maximum(apart * low, apart * high).sum(axis=1)
    later = np.arange(len(centroids)) > best[:, None]
    return (least < 0) | ((least == 0) & ~later)


def nearest(numbers: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) of each row, exactly; of equally near ones the first."""
    small = max(np.abs(numbers).max(), np.abs(centroids).max()) < EXACT_DOUBLE
    x, c = numbers.astype(float if small else np.int64), centroids[among].astype(float if small else np.int64)
    distance = (x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1)
    return among[distance.argmin(axis=1)], distance.min(axis=1).astype(np.int64)


def block_rows(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position, numbers, possible centroids) of each block."""
    width = centroids.shape[1]
    found = possible(matrix(batch.column("low"), width), matrix(batch.column("high"), width), centroids)
    lists = batch.column("numbers")
    ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    for i in range(len(batch)):
        yield i, values[ends[i] : ends[i + 1]].reshape(-1, width), np.flatnonzero(found[i])


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid the sum of its vectors, followed by their number and the sum of their squared distances."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, width + 2), np.int64)
        for batch in batches:
            squares = batch.column("squares").to_numpy()
            sums = matrix(batch.column("sums"), width)
            for i, numbers, among in block_rows(batch, centroids):
                if len(among) == 1:
                    centroid = centroids[among[0]]
                    distance = squares[i] - 2 * sums[i] @ centroid + len(numbers) * (centroid @ centroid)
                    totals[among[0]] += np.concatenate([sums[i], [len(numbers), distance]])
                    continue
                cluster, distance = nearest(numbers, centroids, among)
                for c in np.unique(cluster):
                    mine = cluster == c
                    totals[c] += np.concatenate([numbers[mine].sum(axis=0, dtype=np.int64), [mine.sum(), distance[mine].sum()]])
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(totals[cluster, place])], ["cluster", "place", "total"])

    parts = blocks.mapInArrow(run, "cluster long, place long, total long")
    totals = np.zeros((count, width + 2), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        totals[cluster, place] = total
    return totals


def cluster_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable row (vec_id, embedding).

    Rows whose embedding is null, has another length or holds a null, non-finite or huge number (``LARGEST``
    after scaling) are left out. The first centroids are the vectors whose ids have the smallest hashes, null ids
    last; there are fewer if the table has fewer vectors. Repeated rows count each.
    """
    vectors = whole_vectors(embeddings, components, scale)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    sample = np.array([r[0] for r in vectors.orderBy(by_hash, "numbers").select("numbers").limit(max(SAMPLE, centroids)).collect()], np.int64).reshape(-1, components)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(sample):
        return embeddings.sparkSession.createDataFrame([], schema)
    blocks = make_blocks(vectors, sample)
    centres = sample[:centroids].copy()
    for _ in range(rounds):
        totals = cluster_totals(blocks, centres)
        held = totals[:, components] > 0
        centres[held] = totals[held, :components] // totals[held, components, None]
    inertia = cluster_totals(blocks, centres)[:, -1]
    digests = np.array([sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(numbers, centres, among) for _, numbers, among in block_rows(batch, centres)]
            if not found:
                continue
            cluster, distance = (np.concatenate(x) for x in zip(*found))
            columns = [batch.column("vec_ids").flatten(), cluster.astype(np.int32), distance, inertia[cluster], np.full(len(cluster), inertia.sum()), digests[cluster]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in schema.split(", ")])

    return blocks.select("vec_ids", "numbers", "low", "high").mapInArrow(run, schema)
