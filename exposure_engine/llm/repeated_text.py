"""Remove passages that occur more than once, byte for byte, across all documents.

A passage counts as repeated if a string of ``length`` bytes of it also starts
anywhere else. Comparing all such strings would shuffle the corpus many
times over. Instead every string names its anchor: the short run of bytes in it
with the least hash. Equal strings have equal anchors, so only strings around an
anchor that occurs twice are looked at:

1. All strings with one anchor in a text form one extent. Equal extents are repeated as a whole.
2. Extents that share an anchor but differ are sorted column by column: each round adds one symbol of every
   extent and updates their Burrows-Wheeler transform and common prefixes. Neighbours with a
   common prefix of ``length`` bytes hold a repeated string. Extents are short, so the rounds are few, however long the texts.
   Where too many extents share an anchor, they are first divided by more of the bytes around it.
3. The repeated bytes are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposure_engine.llm.words import slices
from exposure_engine.session import materialize

LENGTH = 200
ANCHOR = 64
# Extents that are compared in one go.
GROUP_SIZE = 1024
# A byte that UTF-8 never uses.
NO_SYMBOL = 255

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_BITS = np.uint64(30)
PLACE_MASK = np.uint64((1 << 30) - 1)


class RunHashes:
    """Hashes of any run of bytes, from running sums."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.up) < len(data) + 1:
            steps = np.full(len(data) + 1, BASE)
            steps[0] = 1
            RunHashes.up = np.cumprod(steps)
            steps[1:] = INVERSE
            RunHashes.down = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def of_all(self, length: int) -> np.ndarray:
        """The runs of ``length`` bytes from every start."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.down[: len(self.sums) - length])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings, and where each text starts and the last ends."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)), offsets - offsets[0]


def extents(hashes: RunHashes, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(row, place, first, last, anchor hash, extent hash): each anchor with the starts of all strings it stands for."""
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), np.maximum(size - length + 1, 0))
    if not len(row):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    # The least hash with its place; of equal ones the first.
    own = hashes.of_all(anchor)
    least = (own & ~PLACE_MASK) | np.arange(len(own), dtype=np.uint64)
    reach, span = 1, length - anchor + 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    first_start = np.repeat(offsets[:-1] - (np.cumsum(np.maximum(size - length + 1, 0)) - np.maximum(size - length + 1, 0)), np.maximum(size - length + 1, 0))
    start = first_start + np.arange(len(row))
    place = (least[start] & PLACE_MASK).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])]))
    ends = np.append(begins[1:], len(row)) - 1
    return row[begins], place[begins], start[begins], start[ends], own[place[begins]], hashes.of(start[begins], start[ends] + length)


def merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of the intervals of each row; ``start`` and ``end`` must not cross from one row to the next."""
    if not len(row):
        return row, start, end
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    furthest = np.maximum.accumulate(end)
    fresh = np.concatenate([[True], (start[1:] > furthest[:-1]) | (row[1:] != row[:-1])])
    return row[fresh], start[fresh], furthest[np.append(np.flatnonzero(fresh)[1:], len(row)) - 1]


FOUND = "seen boolean, known boolean, anchor long, extent long, text_key long, place int, first int, last int"


def find_extents(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Extents to compare, and those known to be repeated since their slice of texts has them twice.

    One of each kind of extent in a slice goes on, ``seen`` if the slice has several. The others need
    no comparison and are merged to rows that are ``known``, spread by a key of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, offsets = text_bytes(piece.column("text"))
            row, place, first, last, anchors, whole = extents(RunHashes(data), offsets, length, anchor)
            if not len(row):
                continue
            key = piece.column("text_key").to_numpy()
            _, one, group, count = np.unique(anchors * BASE + whole, return_index=True, return_inverse=True, return_counts=True)
            again = count[group] > 1
            again_row, again_first, again_end = merged(row[again], first[again], last[again] + length)
            base, again_base = offsets[row[one]], offsets[again_row]
            columns = [
                np.concatenate([again[one], np.ones(len(again_row), bool)]),
                np.repeat([False, True], [len(one), len(again_row)]),
                np.concatenate([anchors[one].view(np.int64), key[again_row] + again_first]),
                np.concatenate([whole[one].view(np.int64), np.zeros(len(again_row), np.int64)]),
                np.concatenate([key[row[one]], key[again_row]]),
                np.concatenate([place[one] - base, again_first - again_base]).astype(np.int32),
                np.concatenate([first[one] - base, again_first - again_base]).astype(np.int32),
                np.concatenate([last[one] - base, again_end - length - again_base]).astype(np.int32),
            ]
            names = ["seen", "known", "anchor", "extent", "text_key", "place", "first", "last"]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    return texts.mapInArrow(run, FOUND)


def compare_extents(found: DataFrame) -> DataFrame:
    """Which extents are ``repeated`` as a whole, and which are a ``part`` to compare: one of each that shares its anchor with others.

    Only the few figures of each anchor meet in one task, so that an anchor may stand in any number of texts.
    """
    fresh = found.where("NOT known")
    figures = fresh.groupBy("anchor").agg(F.count("*").alias("n"), F.min("extent").alias("least"), F.max("extent").alias("greatest"))
    shared = figures.where("n > 1").select("anchor", (F.col("least") != F.col("greatest")).alias("several"))
    same = Window.partitionBy("anchor", "extent")
    # Without the repartitioning Spark would keep all extents of an anchor together.
    judged = fresh.join(shared, "anchor").repartition("anchor", "extent").select(
        "anchor", "text_key", "place", "first", "last",
        (~F.col("seen") & (F.count("*").over(same) > 1)).alias("repeated"),
        (F.col("several") & (F.row_number().over(same.orderBy("text_key", "place")) == 1)).alias("part"),
    )
    known = found.where("known").select("anchor", "text_key", "place", "first", "last", F.lit(True).alias("repeated"), F.lit(False).alias("part"))
    return judged.where("repeated OR part").unionByName(known)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut ordered batches anew so that the rows of a key stay together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (waiting and waiting[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def insert_columns(symbols: np.ndarray, group: np.ndarray, length: int, starts: int) -> np.ndarray:
    """Which strings of ``length`` symbols occur twice in one column of a group.

    ``symbols`` has a row for each column and a place for each piece, ``NO_SYMBOL`` where a piece has
    none; pieces are ordered by ``group``. From the last column to the first, each round puts one symbol in front of every piece.
    Sorting these symbols in the order of the round before (the transform of this column) gives the
    order of the longer suffixes. What two neighbours have in common is one symbol more than the least
    common prefix between them a round ago. The result covers the first ``starts`` columns.
    """
    order = np.arange(len(group))
    common = np.zeros(len(group), np.int32)
    twice = np.zeros((starts, len(group)), bool)
    group = group.astype(np.int64) << 8
    for column in range(len(symbols) - 1, -1, -1):
        transform = group | symbols[column, order]
        moved = np.argsort(transform, kind="stable")
        order, transform = order[moved], transform[moved]
        common = np.minimum.reduceat(common, moved) + 1
        common[:-1][transform[1:] != transform[:-1]] = 0
        common[-1] = 0
        common[transform & 255 == NO_SYMBOL] = 0
        if column < starts:
            with_next = common >= length
            twice[column, order] = with_next | np.concatenate([[False], with_next[:-1]])
    return twice


def divide_groups(pieces: DataFrame, crowded: DataFrame, length: int, anchor: int, group_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Groups of at most ``group_size`` pieces, in which any two pieces with a common string meet; and pieces that share one string.

    ``pieces`` are grouped by anchor, and ``crowded`` lists the groups that are too large. A string reaches beyond the bytes that its group
    has in common by a known number in all, so by half of it at least on the left or on the right. A piece of a crowded group
    therefore goes on to two groups, of the pieces with the same bytes up to there on the one and on the other side.
    That halves what is left to divide by, until the common bytes are a whole string.
    """
    low = F.col("place") - F.col("first")
    rows = pieces.withColumns({"low": low, "high": low + anchor})
    ready = [rows.join(crowded, "group", "left_anti")]
    rows, rest = rows.join(crowded, "group", "left_semi"), length - anchor
    while rest:
        half = -(-rest // 2)
        rest -= half
        left = F.when(F.col("low") >= half, F.struct(F.lit("left").alias("side"), (F.col("low") - half).alias("low"), F.col("high").alias("high")))
        right = F.when(F.col("high") + half <= F.length("piece"), F.struct(F.lit("right").alias("side"), F.col("low").alias("low"), (F.col("high") + half).alias("high")))
        wider = rows.withColumn("core", F.explode(F.array_compact(F.array(left, right))))
        common = F.substring("piece", F.col("core.low") + 1, F.col("core.high") - F.col("core.low"))
        wider = wider.withColumns({"group": F.xxhash64("group", "core.side", common), "low": F.col("core.low"), "high": F.col("core.high")}).drop("core")
        wider = materialize(wider, "pieces")
        sizes = materialize(wider.groupBy("group").agg(F.count("*").alias("size")).where("size > 1"), "group-sizes")
        ready.append(wider.join(sizes.where(F.col("size") <= group_size), "group", "left_semi"))
        crowded = sizes.where(F.col("size") > group_size)
        rows = wider.join(crowded, "group", "left_semi")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, ready), None
    return reduce(DataFrame.unionByName, ready), rows


def compare_strings(parts: DataFrame, texts: DataFrame, length: int, anchor: int, group_size: int) -> DataFrame:
    """(text_key, first, last) of the strings that differing extents of one anchor share.

    The pieces of a group are laid one below the other with their anchors in one column, where equal strings then stand too.
    """
    wanted = parts.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "place", "first", "last")).alias("wanted"))
    # Equal rows share a key; one of them will do.
    chosen = texts.join(wanted, "text_key").select("text_key", F.encode("text", "utf-8").alias("bytes"), F.explode("wanted").alias("part"))
    piece = F.substring("bytes", F.col("part.first") + 1, F.col("part.last") - F.col("part.first") + length)
    cut = chosen.select("text_key", "part.place", "part.first", "part.last", F.col("part.anchor").alias("group"), piece.alias("piece"))
    crowded = parts.groupBy(F.col("anchor").alias("group")).agg(F.count("*").alias("size")).where(F.col("size") > group_size)
    same = None
    if not crowded.isEmpty():
        cut, same = divide_groups(cut, crowded, length, anchor, group_size)
    starts = length - anchor + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            if not len(table):
                continue
            data, offsets = text_bytes(table["piece"].combine_chunks())
            key, groups, place, first = (table[x].to_numpy() for x in ("text_key", "group", "place", "first"))
            # Column of the first byte of each piece: the anchor is at column starts - 1 in all of them.
            left = starts - 1 - (place - first)
            row = np.repeat(np.arange(len(table)), np.diff(offsets))
            symbols = np.full((starts - 1 + length, len(table)), NO_SYMBOL, np.uint8)
            symbols[np.arange(len(data)) - offsets[row] + left[row], row] = data
            twice = insert_columns(symbols, np.cumsum(np.concatenate([[0], groups[1:] != groups[:-1]])), length, starts)
            edge = np.diff(np.pad(twice.T.astype(np.int8), ((0, 0), (1, 1))))
            row, begin = np.nonzero(edge == 1)
            end = np.nonzero(edge == -1)[1] - 1
            spans = (first[row] + begin - left[row], first[row] + end - left[row])
            yield pa.RecordBatch.from_arrays([pa.array(key[row]), *(pa.array(x.astype(np.int32)) for x in spans)], ["text_key", "first", "last"])

    ordered = cut.select("group", "text_key", "place", "first", "piece").repartition("group").sortWithinPartitions("group")
    compared = ordered.mapInArrow(run, "text_key long, first int, last int")
    if same is None:
        return compared
    start = (F.col("first") + F.col("low")).cast("int")
    return compared.unionByName(same.select("text_key", start.alias("first"), start.alias("last")))


def remove_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, group_size: int = GROUP_SIZE) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row.

    ``kept`` holds the bytes of the text that no repeated string covers, joined. Null texts are
    empty; texts shorter than ``length`` bytes are left alone. Of a repeated row every copy is cut.
    """
    if not 0 < anchor <= length:
        raise ValueError("anchor must be from 1 to length")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64("doc_id", text).alias("text_key"))
    found = materialize(find_extents(texts.select("text_key", "text"), length, anchor), "extents")
    judged = materialize(compare_extents(found), "shared-extents")
    shared = compare_strings(judged.where("part"), texts.select("text_key", "text"), length, anchor, group_size)
    spans = judged.where("repeated").select("text_key", "first", "last").unionByName(shared)
    by_text = spans.groupBy("text_key").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches):
            data, offsets = text_bytes(piece.column("text"))
            first, last = (piece.column(x).fill_null([]) for x in ("first", "last"))
            row = np.repeat(np.arange(len(piece)), first.value_lengths().to_numpy())
            row, start, end = merged(row, first.flatten().to_numpy() + offsets[row], last.flatten().to_numpy() + offsets[row] + length)
            edge = np.zeros(len(data) + 1, np.int8)
            edge[start] += 1
            np.subtract.at(edge, end, 1)
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
            n_removed = np.bincount(row, end - start, len(piece)).astype(np.int64)
            n_bytes = np.diff(offsets)
            ends = np.concatenate([[0], np.cumsum(n_bytes - n_removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer(ends), pa.py_buffer(data[keep])])
            counts = (n_bytes, n_removed, np.bincount(row, minlength=len(piece)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, counts), kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(by_text, "text_key", "left").select("doc_id", "text", "first", "last")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
