"""Mix sources to target weights, by taking documents several times, once or not at all.

All documents of a source should be taken equally often, say 1.3 times. The
whole part is certain. The rest is a probability, and pivotal rounding settles
it: two documents exchange probability, word for word, until one of them is
certain to be taken or left; the other goes on to the next. The words taken
stay equal to the target throughout, and each document's chance is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.numbering import number_rows
from exposure_engine.llm.simhash import free_name
from exposure_engine.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2.0
GROUP_ROWS = 4096
WORD = r"[^ \t\n\x0B\f\r]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE_OF_ALL, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and split ``share`` of all
    sizes. No target exceeds ``most`` times its source's size: what is above goes to the others by weight.
    There may be as many sources as the web has hosts.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(sources.select("source", "source_size", F.col("source").isNull().alias("unnamed"), F.lit(0).alias("all")), "sources")
    turn = (F.col("turn") % len(weights) + 1).cast("int")
    weighed = number_rows(sources, "all", ["unnamed", "source"], "turn").withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    weighed = materialize(weighed.select("source", "source_size", "weight", (F.col("source_size") * most).alias("limit")), "weights")
    amount = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    return weighed.select("source", "source_size", F.least("limit", F.lit(fill_level(weighed, amount)) * F.col("weight")).alias("target"))


def fill_level(sources: DataFrame, amount: float) -> float:
    """Target per weight of the sources (weight, limit) that stay below their limit when ``amount`` is shared out.

    Sources above their limit are filled, and the others share the rest, until no more are above.
    """
    level, filled = 0.0, -1
    while True:
        full = F.col("limit") < level * F.col("weight")
        row = sources.agg(F.count_if(full), F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if row[2] is None:
            return float("inf")
        if row[0] == filled:
            return level
        # Levels only rise; rounding must not empty a source again.
        filled, level = row[0], max(level, (amount - (row[1] or 0.0)) / row[2])


def exchange(size: np.ndarray, chance: np.ndarray, random: np.random.Generator) -> int:
    """Round ``chance`` to 0 and 1 in place but for one document, whose position is returned (-1: none).

    Two documents pass chance in proportion to their sizes, so that the expected
    words of both together stay the same.
    """
    held = -1
    draws = random.random(len(size))
    for i in range(len(size)):
        if not 0 < chance[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = size[held] * chance[held], size[i] * chance[i]
        up, down = min(size[held] - a, b), min(a, size[i] - b)
        change = up if draws[i] * (up + down) < down else -down
        for at, words in ((held, a + change), (i, b - change)):
            share = words / size[at]
            chance[at] = 0.0 if share < 1e-9 else 1.0 if share > 1 - 1e-9 else share
        held = held if 0 < chance[held] < 1 else i if 0 < chance[i] < 1 else -1
    return held


def round_group(group: pd.DataFrame) -> pd.DataFrame:
    """Settle the chances of a group but for one at most. The draws depend on the rows only."""
    group = group.sort_values(["place", "doc_id", "text_key"], ignore_index=True)
    chance = group["chance"].to_numpy(float, copy=True)
    seed = int(np.bitwise_xor.reduce(group["place"].to_numpy(np.int64))) & (2**63 - 1)
    exchange(group["size"].to_numpy(float), chance, np.random.default_rng(seed))
    return group.assign(chance=chance)


def choose_copies(units: DataFrame, most_rows: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Settle ``chance`` to 0 or 1 for the rows (source, doc_id, text_key, rows, size, place, chance).

    Documents are rounded in groups of about ``group_rows`` of one source. The one that
    each group leaves open goes to a next, smaller round, down to one
    document a source, which is rounded to the nearer side. ``most_rows`` bounds the rows of a source.
    """
    settled = []
    while True:
        groups = -(-most_rows // group_rows)
        keyed = units.withColumn("group", F.pmod(F.xxhash64("place", F.lit(len(settled))), F.lit(groups)))
        done = materialize(keyed.groupBy("source", "group").applyInPandas(round_group, keyed.schema).drop("group"), "copies")
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~open_))
        units = done.where(open_)
        if groups <= 1:
            settled.append(units.withColumn("chance", F.round("chance")))
            break
        most_rows = groups
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result


def mix(documents: DataFrame) -> DataFrame:
    """How often each text is taken: (source, doc_id, text_key, rows, size, source_size, target, copies).

    ``size`` is the number of words, 0 for null. Rows alike in source, id and text are one unit of several
    ``rows``, which are all taken equally often. A null source is a source of its own.
    """
    text_key = F.xxhash64("text")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    narrow = documents.select(F.col("source").cast("string"), F.col("doc_id").cast("long"), text_key.alias("text_key"), size.alias("size"))
    units = materialize(narrow.groupBy("source", "doc_id", "text_key", "size").agg(F.count("*").alias("rows")), "sizes")
    targets = materialize(source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size"))), "targets")
    most_rows = units.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shared = units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    shared = shared.withColumns({"whole": F.floor(ratio + 1e-12), "place": F.xxhash64("doc_id", "text_key", F.lit("mix"))})
    shared = shared.withColumn("chance", F.when(F.col("size") > 0, F.greatest(ratio - F.col("whole"), F.lit(0.0))).otherwise(F.lit(0.0)))
    weighed = shared.withColumns({"unit_size": F.col("size"), "size": F.col("size") * F.col("rows")})
    chosen = choose_copies(weighed, most_rows)
    return chosen.select("source", "doc_id", "text_key", "rows", F.col("unit_size").alias("size"), "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def mixed_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source, copies) for each row of the documents; ``taken`` counts repeats."""
    each = mix(documents).withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def take_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, with all its columns.

    Texts without words are taken once: they weigh nothing.
    """
    source, doc_id, text, copies = (free_name(documents, f"mix_{x}") for x in ("source", "id", "text", "copies"))
    chosen = mix(documents).select(
        F.col("source").alias(source), F.col("doc_id").alias(doc_id), F.col("text_key").alias(text), F.when(F.col("size") > 0, F.col("copies")).otherwise(F.lit(1)).cast("int").alias(copies))
    same = F.col("source").eqNullSafe(F.col(source)) & F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(text))
    joined = documents.join(chosen.where(F.col(copies) > 0), same)
    repeated = joined.select(*[F.col(f"`{c}`") for c in documents.columns], F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copies))
    return repeated.drop(copies)
