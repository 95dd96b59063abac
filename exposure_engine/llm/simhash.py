"""SimHash fingerprints of texts, and groups of near copies linked by them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from exposure_engine.llm.components import connected_components
from exposure_engine.llm.words import slices
from exposure_engine.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK_BITS = 16
REFERENCES = 16
# Each shingle takes some hundred bytes of memory while its text is at hand.
SLICE_BYTES = 1 << 20


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text over its shingles of lower-cased words, repeats included.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    words = lists.flatten()
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    words, row, size = words.filter(pa.array(size > 0)), row[size > 0], size[size > 0]
    result = np.zeros(len(texts), np.uint64)
    if not len(row):
        return result
    # One string of all words: a shingle is a piece of it.
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_buffer().to_pybytes()
    start = np.cumsum(size + 1) - size - 1
    end = start + size
    count = np.bincount(row, minlength=len(texts))
    first = np.cumsum(count) - count
    shingles = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
    filled = np.flatnonzero(shingles)
    begin = np.cumsum(shingles) - shingles
    at = np.repeat(first - begin, shingles) + np.arange(shingles.sum())
    last = np.minimum(at + shingle_words, np.repeat(first + count, shingles)) - 1
    hashed = np.fromiter((xxh64_intdigest(whole[a:b], HASH_SEED) for a, b in zip(start[at].tolist(), end[last].tolist())), np.uint64, len(at))
    bits = np.unpackbits(hashed.astype(">u8").view(np.uint8)).reshape(-1, 64)
    votes = np.add.reduceat(bits, begin[filled], axis=0, dtype=np.int32)
    result[filled] = np.packbits(2 * votes > shingles[filled, None], axis=1).view(">u8")[:, 0]
    return result


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fingerprint(documents: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the fingerprint of their text as a signed 64-bit column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, limit=SLICE_BYTES):
            own = pa.array(fingerprints(piece.column("text"), shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([*piece.columns, own], [*piece.schema.names, name])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(name, LongType())]))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of the distinct values ``fingerprint`` that differ in at most ``max_bits`` (up to 2) bits.

    Each fingerprint carries its distances to a table of reference fingerprints.
    By the triangle inequality two fingerprints within ``max_bits`` of each other are so in every distance too: pairs
    with a larger difference anywhere are discarded, survivors are compared bit by bit.

    Only pairs that agree in two of four 16-bit blocks are looked at. Two
    differing bits touch at most two blocks, so no pair is lost, and a block pair has
    four billion values, so that few fingerprints meet in one.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    references = np.random.default_rng(5).integers(-(2**63), 2**63, REFERENCES, dtype=np.int64).tolist()
    own = F.col("fingerprint")
    distances = F.array(*[F.bit_count(own.bitwiseXOR(F.lit(r))).cast("byte") for r in references])
    block = [F.shiftrightunsigned(own, BLOCK_BITS * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = F.array(*[F.struct(F.lit(4 * i + j).alias("blocks"), (block[i] * 65536 + block[j]).alias("value")) for i in range(4) for j in range(i)])
    table = prints.select("fingerprint", distances.alias("distance"), F.explode(keys).alias("key")).select("fingerprint", "distance", "key.*")
    left, right = table.alias("x"), table.alias("y")
    near = (F.col("x.blocks") == F.col("y.blocks")) & (F.col("x.value") == F.col("y.value")) & (F.col("x.fingerprint") < F.col("y.fingerprint"))
    for i in range(REFERENCES):
        near &= F.abs(F.col("x.distance")[i] - F.col("y.distance")[i]) <= max_bits
    near &= F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    return left.join(right, near).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def fingerprint_groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component_id, keeper) for each fingerprint of the rows (doc_id, fingerprint).

    ``component_id`` is the smallest id of its group; ``keeper`` the fingerprint of the document with that id.
    A group without any id has a null ``component_id``.
    """
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    roots = connected_components(near_pairs(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    placed = materialize(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "placed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "fingerprint"))
    groups = placed.groupBy("root").agg(first.alias("first"))
    return placed.join(groups, "root").select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.fingerprint").alias("keeper"))


def link_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row, grouped over chains of near fingerprints.

    Null and empty texts have fingerprint zero and are linked like any others.
    Repeated rows are returned each; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = materialize(with_fingerprint(texts, "fingerprint", shingle_words).select("doc_id", "fingerprint"), "marked")
    groups = fingerprint_groups(marked, max_bits).select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies, that with the smallest id, with all its columns."""
    name = free_name(documents, "fingerprint")
    marked = materialize(with_fingerprint(documents, name, shingle_words), "marked")
    groups = fingerprint_groups(marked.select("doc_id", F.col(name).alias("fingerprint")), max_bits)
    keepers = groups.where("fingerprint = keeper").select(F.col("component_id").alias("keeper_id"), "keeper")
    kept = marked.join(keepers, (marked[name] == keepers["keeper"]) & marked["doc_id"].eqNullSafe(keepers["keeper_id"]), "left_semi")
    # A repeated row, or texts without ids and with one fingerprint, can match the keeper more than once.
    order = free_name(marked, "place")
    place = F.row_number().over(Window.partitionBy(name, "doc_id").orderBy(F.xxhash64("text")))
    return kept.withColumn(order, place).where(F.col(order) == 1).select(*documents.columns)
