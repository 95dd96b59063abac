"""Pack tokenised documents into training sequences, neighbours in content together.

Each document's tokens are hashed into a few random directions. Its place in that
space gives a key along a Hilbert curve, which passes near points one after
another. Documents are range-sorted by key and fill sequences in that order.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.words import slices, split_words
from exposure_engine.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
DIMENSIONS = 4
LEVELS = 8
CACHED_WORDS = 400_000
# Larger slices repeat more of their rare words, each of which is tokenised once a slice.
SLICE_BYTES = 8 << 20


class WordTokenizer:
    """Token ids of texts, from a tokenizer that treats words between white space apart.

    Distinct words are tokenised once for each slice of texts, and frequent ones once for each process.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        # For words below U+0100 Unicode normalisation changes nothing but case.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        # Special tokens are found before normalisation: their upper-case spellings are plain text, unless they are lower-cased here.
        names = [t.content.lower() for t in self.full.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        # What they all begin with is faster to look for.
        self.mark = os.path.commonprefix(names)
        self.known: dict[str, bytes] = {}

    def word_ids(self, vocabulary: pa.Array) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit numbers."""
        words = vocabulary.to_pylist()
        found = list(map(self.known.get, words))
        new = [i for i, x in enumerate(found) if x is None]
        latin, lower, other = [], [], []
        for i in new:
            word = words[i]
            if word.isascii() or max(word) < "Ā":
                word = word.lower()
                if self.mark not in word or not self.special.search(word):
                    latin.append(i)
                    lower.append(word)
                    continue
            other.append(i)
        for tokenizer, at, texts in ((self.plain, latin, lower), (self.full, other, [words[i] for i in other])):
            for i, encoded in zip(at, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                found[i] = np.array(encoded.ids, "<u4").tobytes()
        if len(self.known) < CACHED_WORDS:
            self.known.update((words[i], found[i]) for i in new)
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text closed by ``end_id``, and the number of ids of each text."""
        words = split_words(texts)
        by_word = self.word_ids(words.vocabulary)
        size = np.fromiter(map(len, by_word), np.int64, len(by_word)) // 4
        flat = np.frombuffer(b"".join(by_word), "<u4")
        many = size[words.code]
        start = (np.cumsum(size) - size)[words.code]
        row_ids = np.bincount(words.row, many, len(texts)).astype(np.int64)
        ids = np.empty(row_ids.sum() + len(texts), np.uint32)
        # A word's ids move right by one for each text that ended before.
        begin = np.cumsum(many) - many
        target = np.arange(many.sum()) + np.repeat(words.row, many)
        ids[target] = flat[np.repeat(start - begin, many) + np.arange(many.sum())]
        ids[np.cumsum(row_ids + 1) - 1] = end_id
        return ids, row_ids + 1


TOKENIZERS: dict[str, WordTokenizer] = {}


def hilbert_key(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Distance along the Hilbert curve of integer points with ``levels`` bits a coordinate (J. Skilling, 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(levels - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(levels - 1, 0, -1):
        turn = np.where((x[n - 1] >> bit) & 1 == 1, turn ^ ((1 << bit) - 1), turn)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(levels - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hilbert key of each document: the mean direction of its tokens, each hashed to a few signed numbers."""
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    row_start = np.cumsum(sizes) - sizes
    points = np.empty((len(sizes), DIMENSIONS), np.int64)
    for i in range(DIMENSIONS):
        direction = ((mixed >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.float32) / 32768 - 1
        mean = np.add.reduceat(direction, row_start, dtype=np.float64) / sizes
        points[:, i] = np.clip((mean * 2 + 0.5) * (1 << LEVELS), 0, (1 << LEVELS) - 1)
    return hilbert_key(points)


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, curve, ids) for each row; ids are packed little-endian unsigned 16- or 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TOKENIZERS.setdefault(tokenizer_path, None) or WordTokenizer(tokenizer_path)
        TOKENIZERS[tokenizer_path] = tokenizer
        width = 2 if tokenizer.full.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for piece in slices(batches, limit=SLICE_BYTES):
            ids, sizes = tokenizer.encode(piece.column("text"), end_id)
            ends = np.concatenate([[0], np.cumsum(sizes)]) * width
            packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype(f"<u{width}"))])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(curve_keys(ids, sizes)), pa.array(np.full(len(sizes), width)), packed], ["doc_id", "curve", "width", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, curve long, width long, ids binary")


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"


class Packer:
    """Fill sequences with the documents of one sorted partition."""

    def __init__(self, first_sequence: int, limit: int):
        self.sequence, self.limit = first_sequence, limit
        self.waiting: list[tuple] = []
        self.filled = 0

    def close(self, pieces: list[tuple]) -> list[tuple]:
        """One sequence of these (doc_id, start, ids, doc_tokens)."""
        total, offset, out = sum(len(p[2]) for p in pieces), 0, []
        for doc_id, start, ids, tokens in pieces:
            out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, self.sequence, offset, total))
            offset += len(ids)
        self.sequence += 1
        return out

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.limit - self.filled]
            self.waiting.append((doc_id, start, part, len(ids)))
            start += len(part)
            self.filled += len(part)
            if self.filled == self.limit:
                yield from self.close(self.waiting)
                self.waiting, self.filled = [], 0

    def finish(self) -> Iterator[tuple]:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        rest, self.waiting = self.waiting, []
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            self.filled -= room
            now = []
            while room:
                doc_id, start, ids, tokens = rest.pop(0)
                now.append((doc_id, start, ids[:room], tokens))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], tokens))
                room -= len(now[-1][2])
            yield from self.close(now)


def pack_documents(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Null and empty texts consist of the end id alone. A repeated row is packed again. Each
    sorted partition fills its own sequences; its last tokens go into shorter ones.
    """
    tokens = materialize(tokenize(documents, tokenizer_path, end_id), "tokens")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Copies share a key: the hash spreads them where one key fills more than a partition.
    spread = F.xxhash64("doc_id", "ids")
    ordered = tokens.withColumn("spread", spread).repartitionByRange(parts, "curve", "spread").sortWithinPartitions("curve", "spread")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, sequence_tokens)
        names = [x.split()[0] for x in PIECES.split(", ")]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)
        for batch in batches:
            rows = []
            for doc_id, width, ids in zip(batch.column("doc_id").to_pylist(), batch.column("width").to_pylist(), batch.column("ids")):
                rows += packer.add(doc_id, np.frombuffer(ids.as_buffer(), f"<u{width}"))
            if rows:
                yield table(rows)
        if rows := list(packer.finish()):
            yield table(rows)

    return ordered.select("doc_id", "width", "ids").mapInArrow(run, PIECES)
