"""Deal records to weighted shards by rendezvous hashing.

For each record, every shard draws a score from a hash of the record's key and
the shard's number, and the best score wins. A shard that is added can only win records for
itself; one that is removed gives its own records to the others. No other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.numbering import number_rows
from exposure_engine.session import materialize

SHARDS = 40
# What a record takes in a shard beside its text.
RECORD_BYTES = 16


def best_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins ``key``. Each wins a share of the keys in proportion to its weight.

    The text form of the key decides, so that the type of its column doesn't matter. All null keys go to one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("there must be a shard, and weights must be positive")
    text = F.coalesce(key.cast("string"), F.lit(""))

    def score(weight: Column, shard: Column) -> Column:
        # A number between 0 and 1 from 53 bits of the hash; its logarithm over the weight is least for the winner.
        uniform = (F.shiftrightunsigned(F.xxhash64(text, shard), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("score"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*(F.lit(float(w)) for w in weights)), score))["shard"]


def shard_documents(documents: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, grown_by: float = 1.0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for each row of the documents.

    ``slot`` numbers the records of a shard from 0, by id. ``grown_shard`` is where the record belongs
    once another shard of weight ``grown_by`` exists. A null text has no bytes; repeated rows share a shard and have a slot each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    records = documents.select(
        key.cast("long"), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        best_shard(key, weights).alias("shard"), best_shard(key, [*weights, grown_by]).alias("grown_shard"), F.monotonically_increasing_id().alias("row"),
    )
    # The row's number keeps apart what is equal otherwise, so that copies spread over the sorted parts.
    placed = number_rows(materialize(records, "records"), "shard", ["doc_id", "text_crc32", "size", "row"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
