"""Clusters, manifests and shards against plain loops over small tables."""

from collections import Counter
from hashlib import sha256
from math import floor
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposure_engine.llm import centroid_clusters, manifest, numbering, sharding


def plain_clusters(rows, centroids, rounds):
    """Each vector's (cluster, distance) and the centroids, by comparing all with all."""
    vectors = {i: [floor(1024 * x) for x in v] for i, v in rows}
    first = sorted(vectors, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())[:centroids]
    centres = [vectors[i] for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        held = {i: near(v)[1] for i, v in vectors.items()}
        for k in range(len(centres)):
            mine = [vectors[i] for i in held if held[i] == k]
            centres[k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centres[k]
    return {i: near(v)[::-1] for i, v in vectors.items()}, centres


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_a_comparison_of_all(spark, spread):
    pick = np.random.default_rng(5)
    heaps = pick.normal(size=(5, 6))
    rows = [(i, (heaps[i % 5] + pick.normal(size=6) * spread).tolist()) for i in range(400)] + [(i, [0.5] * 6) for i in range(400, 700)]
    odd = [(800, None), (801, []), (802, [1.0] * 5), (803, [None] * 6), (804, [float("nan")] * 6), (805, [float("inf")] * 6), (806, [1e300] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = {r["vec_id"]: r for r in centroid_clusters.cluster_vectors(table, 6, centroids=7, rounds=4).collect()}
    expected, centres = plain_clusters(rows, 7, 4)
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == expected
    inertia = Counter()
    for cluster, distance in expected.values():
        inertia[cluster] += distance
    for r in found.values():
        digest = sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()
        assert (r["cluster_inertia"], r["inertia"], r["centroid_sha256"]) == (inertia[r["cluster"]], sum(inertia.values()), digest)


def test_boxes_rule_out_centroids_of_other_heaps():
    pick = np.random.default_rng(3)
    centres = pick.integers(-1000, 1000, (20, 64))
    low, high = centres - 50, centres + 50
    assert (centroid_clusters.possible(low, high, centres) == np.eye(20, dtype=bool)).all()
    # Of equal centroids the first one gets all.
    assert (centroid_clusters.possible(low, high, np.concatenate([centres, centres])) == np.eye(20, 40, dtype=bool)).all()


def test_fewer_vectors_than_centroids(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroid_clusters.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    two = spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [-2.0, 0.0])], schema)
    found = centroid_clusters.cluster_vectors(two, 2).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]


def plain_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node the hashes beside its way up."""
    beside = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, held = [], []
        for s in range(0, len(nodes), 3):
            run = nodes[s : s + 3]
            for j, leaves in enumerate(under[s : s + 3]):
                for i in leaves:
                    beside[i] += run[:j] + run[j + 1 :]
            parents.append(plain_hash(*run))
            held.append(sum(under[s : s + 3], []))
        nodes, under = parents, held
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    sources = [None, "", "a", "b", "Ω", *(f"s{i}" for i in range(9))]
    rows = [(i * 7 % 101, f"text {i}\nend" if i % 3 else "Ä" * i, "en" if i % 4 else None, sources[min(i % 29, 13)], i) for i in range(101)] + [(500, None, None, None, None), (501, "", "", "lone", 0)]
    table = spark.createDataFrame([(*r, "y") for r in rows], "doc_id long, text string, lang string, source string, n_chars int, root string")
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = {r["doc_id"]: r for r in manifest.check_documents(table, received, levels).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: plain_hash(*(field(r[k]) for k in (0, 3, 2, 4, 1)))
    ordered = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in ordered]
    trees = [plain_tree([leaf(r) for r in g]) for g in groups]
    root, above = plain_tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for group, (subroot, beside), up in zip(groups, trees, above):
        for r, own in zip(group, beside):
            got = found[r[0]]
            assert (got["leaf"], got["subroot"], got["root"], got["proof_sha256"]) == (leaf(r), subroot, root, plain_hash(*own, *up))
            same = r[0] % 2 == 1 or r[1] is None or "\n" not in r[1]
            assert got["verified"] == same and (got["folded_root"] == root) == same
    changed = found[next(r[0] for r in rows if not found[r[0]]["verified"])]["doc_id"]
    replaced = [tuple(x.replace("\n", "") if r[0] == changed and isinstance(x, str) else x for x in r) for r in rows]
    again = plain_tree([plain_tree([leaf(r) for r in sorted((r for r in replaced if r[3] == s), key=lambda r: r[0])])[0] for s in ordered])[0]
    assert found[changed]["folded_root"] == again


def test_manifest_of_one_document_and_of_none(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    only = manifest.check_documents(spark.createDataFrame([(1, "x", None, None, 1)], schema), F.col("text")).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"] and only["proof_sha256"] == plain_hash()
    assert manifest.check_documents(spark.createDataFrame([], schema), F.col("text")).count() == 0


def test_numbers_have_no_gaps_in_any_group(spark):
    rows = spark.createDataFrame([("a", i // 3) for i in range(900)] + [("b", 1)] + [("c", -i) for i in range(50)], "kind string, value long")
    found = numbering.number_rows(rows.repartition(7), "kind", ["value"], "place").collect()
    for kind, count in (("a", 900), ("b", 1), ("c", 50)):
        mine = sorted((r["place"], r["value"]) for r in found if r["kind"] == kind)
        assert [p for p, _ in mine] == list(range(count)) and [v for _, v in mine] == sorted(v for _, v in mine)
        assert {r["place_count"] for r in found if r["kind"] == kind} == {count}


def test_shards_by_key_and_weight(spark):
    texts = [(i, None if i % 50 == 0 else "é" * (i % 9), "z") for i in range(6000)] + [(7, "é" * 7, "z")] * 300 + [(None, "a", "z")]
    table = spark.createDataFrame(texts, "doc_id long, text string, shard string")
    found = sharding.shard_documents(table, [1.0, 1.0, 4.0], 2.0).collect()
    assert len(found) == len(texts)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((i, 16 + len((t or "").encode()), crc32((t or "").encode())) for i, t, _ in texts)
    shard = {r["doc_id"]: r["shard"] for r in found}
    assert all(r["shard"] == shard[r["doc_id"]] and r["grown_shard"] in (r["shard"], 3) for r in found)
    for number in range(3):
        assert sorted(r["slot"] for r in found if r["shard"] == number) == list(range(sum(r["shard"] == number for r in found)))
    share = Counter(shard.values())
    assert abs(share[2] / len(shard) - 4 / 6) < 0.03 and abs(share[0] / len(shard) - 1 / 6) < 0.03
    assert abs(sum(r["grown_shard"] == 3 for r in found if r["doc_id"] != 7) / 6000 - 2 / 8) < 0.03
    as_text = table.select(F.col("doc_id").cast("string"), sharding.best_shard(F.col("doc_id").cast("string"), [1.0, 1.0, 4.0]).alias("s"))
    assert all(r["s"] == shard[None if r["doc_id"] is None else int(r["doc_id"])] for r in as_text.collect())
    assert sharding.shard_documents(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        sharding.best_shard(F.col("doc_id"), [1.0, 0.0])
