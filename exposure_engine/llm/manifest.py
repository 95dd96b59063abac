"""Fingerprint a dataset as a tree of hashes, and check single documents against its root.

The documents of a source, and then the sources, are hashed three by three until one hash is left.
Each parent keeps copies of its hash state from before each child. To see what root a
document leads to, its hash and those to its right are added to the state kept for its place, on each
level up to the root; whatever stands to its left is in the state already.

Trees are cut into chunks, subtrees of seven levels. A task builds a chunk with the states
of its parents, and all documents of the chunk share the way from there to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.numbering import number_rows
from exposure_engine.session import materialize

CHILDREN = 3
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars")
WAY = "tree string, chunk long, left array<string>, right array<string>, subroot string, root string"
FOLDED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


@dataclass
class Slot:
    """A child's place in its parent: the hash state before it, the hashes to its left and right."""

    state: Any
    left: bytes
    right: bytes

    def parent(self, child: bytes) -> bytes:
        state = self.state.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


def build(nodes: list[bytes], levels: int | None) -> tuple[list[list[Slot]], bytes]:
    """The slots of each level above ``nodes`` and the node at the top, after so many levels or once one is left."""
    found: list[list[Slot]] = []
    while len(found) < levels if levels else len(nodes) > 1:
        slots, parents = [], []
        for start in range(0, len(nodes), CHILDREN):
            run = nodes[start : start + CHILDREN]
            state = sha256()
            for i, node in enumerate(run):
                slots.append(Slot(state.copy(), b"".join(run[:i]), b"".join(run[i + 1 :])))
                state.update(node)
            parents.append(state.hexdigest().encode())
        found.append(slots)
        nodes = parents
    return found, nodes[0]


def way_up(levels: list[list[Slot]], place: int) -> list[Slot]:
    """The slots from a node of the chunk to its top."""
    return [slots[place // CHILDREN**i] for i, slots in enumerate(levels)]


class Trees:
    """Trees with chunks of ``levels`` levels. A tree's nodes are rows (tree, place, place_count, node, below_tree, below_chunk, subroot)."""

    def __init__(self, levels: int = LEVELS):
        self.levels, self.size = levels, CHILDREN**levels

    def chunk(self, table: pa.Table) -> tuple[pa.Table, list[list[Slot]], bytes]:
        """The sorted nodes of a chunk, the slots above them, and its top. A tree of one chunk ends where one node is left."""
        table = table.sort_by("place")
        whole = table["place_count"][0].as_py() <= self.size
        return table, *build([x.encode() for x in table["node"].to_pylist()], None if whole else self.levels)

    def chunked(self, nodes: DataFrame):
        return nodes.withColumn("chunk", F.floor(F.col("place") / self.size)).groupBy("tree", "chunk")

    def tops(self, nodes: DataFrame) -> DataFrame:
        """(tree, chunk, place_count, node): the top of each chunk."""

        def run(table: pa.Table) -> pa.Table:
            first = table.slice(0, 1)
            return pa.table({"tree": first["tree"], "chunk": first["chunk"], "place_count": first["place_count"], "node": [self.chunk(table)[2].decode()]})

        return materialize(self.chunked(nodes.select("tree", "place", "place_count", "node")).applyInArrow(run, "tree string, chunk long, place_count long, node string"), "tops")

    def rise(self, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """The nodes from which each layer of chunks rises, and the roots of the trees."""
        layers = [nodes]
        most = nodes.agg(F.max("place_count")).first()[0] or 0
        tops = self.tops(nodes)
        while most > self.size:
            most = -(-most // self.size)
            count = F.ceil(F.col("place_count") / self.size)
            # Trees that have come to an end wait as single nodes, on which no further level is built.
            layers.append(tops.select("tree", F.col("chunk").alias("place"), count.alias("place_count"), "node", F.col("tree").alias("below_tree"), F.col("chunk").alias("below_chunk"), F.lit(None).cast("string").alias("subroot")))
            tops = self.tops(layers[-1])
        return layers, tops

    def ways(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """The way to the root from what lies below each node, given the ways ``above`` their chunks (none at the top)."""

        def run(mine: pa.Table, up: pa.Table) -> pa.Table:
            table, levels, top = self.chunk(mine)
            way = up.to_pylist()[0] if up.num_rows else {"left": [], "right": [], "subroot": None, "root": top.decode()}
            rows = []
            for i, node in enumerate(table.to_pylist()):
                slots = way_up(levels, i)
                left, right = [x.left.decode() for x in slots] + way["left"], [x.right.decode() for x in slots] + way["right"]
                rows.append((node["below_tree"], node["below_chunk"], left, right, node["subroot"] or way["subroot"], way["root"]))
            kinds = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string(), pa.string()]
            return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], [x.split()[0] for x in WAY.split(", ")])

        return materialize(self.chunked(nodes).cogroup(above.groupBy("tree", "chunk")).applyInArrow(run, WAY), "ways")

    def fold(self, leaves: DataFrame, above: DataFrame) -> DataFrame:
        """What each leaf's ``received`` hash leads to at the root, with a digest of all hashes beside its way."""

        def run(mine: pa.Table, up: pa.Table) -> pa.Table:
            table, levels, _ = self.chunk(mine)
            way = up.to_pylist()[0]
            shared = [Slot(sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(way["left"], way["right"])]
            proofs, folded = [], []
            for i, node in enumerate(table["received"].to_pylist()):
                node, proof = node.encode(), sha256()
                for slot in way_up(levels, i) + shared:
                    node = slot.parent(node)
                    proof.update(slot.left + slot.right)
                proofs.append(proof.hexdigest())
                folded.append(node.decode())
            same = lambda name: [way[name]] * len(folded)
            columns = [table["doc_id"], table["node"], same("subroot"), same("root"), proofs, folded]
            return pa.table(columns, [x.split()[0] for x in FOLDED.split(", ")])

        return self.chunked(leaves).cogroup(above.groupBy("tree", "chunk")).applyInArrow(run, FOLDED)


def leaf(text: Column) -> Column:
    """Hash of a document with this text: each field as its number of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    values = [*(F.col(c).cast("string") for c in FIELDS), text]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def check_documents(documents: DataFrame, received: Column, levels: int = LEVELS) -> DataFrame:
    """Check the text that was ``received`` of each document against the manifest of the documents as they are.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row. ``leaf``, ``subroot`` and ``root``
    are the hashes of the document, its source and the dataset, ``folded_root`` the root that the received text leads to.
    Sources stand in code-point order, null first; their documents by id, null first. Repeated rows are leaves of their own.
    """
    trees = Trees(levels)
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    hashed = documents.select(source.alias("tree"), F.col("doc_id").cast("long"), leaf(F.col("text")).alias("node"), leaf(received).alias("received"), F.monotonically_increasing_id().alias("row"))
    leaves = materialize(number_rows(materialize(hashed, "leaves"), "tree", ["doc_id", "node", "received", "row"], "place"), "places")
    layers, subroots = trees.rise(leaves)
    named = subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("below_tree"), F.lit(0).cast("long").alias("below_chunk"), F.col("node").alias("subroot"))
    more, _ = trees.rise(materialize(number_rows(named, "tree", ["below_tree"], "place"), "sources"))
    ways = documents.sparkSession.createDataFrame([], WAY)
    for nodes in reversed(layers[1:] + more):
        ways = trees.ways(nodes, ways)
    return trees.fold(leaves, ways).withColumn("verified", F.col("folded_root") == F.col("root"))
