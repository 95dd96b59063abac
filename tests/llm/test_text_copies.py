"""Repeated passages, near copies and near vectors against comparisons of everything with everything."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from exposure_engine.llm import components, repeated_text, simhash, vector_links


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklmnorst") for _ in range(pick.randint(1, 8))) for _ in range(n))


def roots(nodes, pairs):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in nodes}


def test_components_of_chains_stars_and_lone_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(70, 71), (71, 70), (80, 80)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({x for p in links for x in p} - {80}, links[:-1])
    assert set(found) == set(expected)
    assert {frozenset(x for x in found if found[x] == r) for r in found.values()} == {frozenset(x for x in expected if expected[x] == r) for r in expected.values()}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("group_size", [repeated_text.GROUP_SIZE, 4, 1])
def test_repeated_bytes_are_removed_exactly(spark, group_size):
    passage, other = words(1, 60), words(2, 30)
    texts = [
        words(3, 40) + passage + words(4, 20), passage[20:] + words(5, 30), "é" + passage[:150], other, other, "ab " * 150,
        words(6, 20) + other + "\n" + other, "", None, passage[:90] + "X" + passage[91:], words(7, 5),
        *(words(20 + i, 9) + passage[i:120] + words(40 + i // 3, 9) for i in range(12)),
    ]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(1, texts[1], 2)], "doc_id long, text string, kept int")
    length = 60
    rows = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeated_text.remove_repeats(table, length, 16, group_size).collect()]
    data = [(i, (t or "").encode()) for i, t in enumerate(texts)] + [(1, texts[1].encode())]
    seen: dict[bytes, int] = {}
    for _, b in data:
        for o in range(len(b) - length + 1):
            seen[b[o : o + length]] = seen.get(b[o : o + length], 0) + 1
    expected = []
    for i, b in data:
        cut = np.zeros(len(b) + 1, bool)
        for o in range(len(b) - length + 1):
            if seen[b[o : o + length]] > 1:
                cut[o : o + length] = True
        expected.append((i, len(b), int(cut.sum()), int((cut[1:] < cut[:-1]).sum()), bytes(np.frombuffer(b, np.uint8)[~cut[:-1]])))
    assert sorted(rows) == sorted(expected)


def plain_fingerprint(text: str) -> int:
    found = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split()]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_a_comparison_of_all(spark):
    long = words(1, 1500)
    texts = [long, long + " End", "x " + long, long, words(2, 30), "One TWO", "one two", "", None, "Ä b", words(2, 30)]
    table = spark.createDataFrame([(i + 5, t, "y") for i, t in enumerate(texts)] + [(None, words(3, 9), "z"), (6, texts[1], "y")], "doc_id long, text string, fingerprint string")
    found = simhash.link_near_copies(table).collect()
    prints = {i + 5: plain_fingerprint(t or "") for i, t in enumerate(texts)}
    expected = roots(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found if r["doc_id"]} == prints
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"]} == expected
    assert len(found) == 13
    kept = simhash.drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted({0, *expected.values()})


def test_fingerprints_two_bits_apart_are_all_found(spark):
    pick = random.Random(4)
    base = [pick.getrandbits(64) for _ in range(60)]
    values = {b ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for b in base for _ in range(4)} | set(base)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    pairs = simhash.near_pairs(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")).distinct().collect()
    expected = {frozenset((signed(a), signed(b))) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2}
    assert {frozenset(p) for p in pairs} == expected


def test_vector_links_equal_a_comparison_of_all(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(6, 24))
    vectors = [(c + pick.normal(size=24) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.25, 0.3, 0.35)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 24, 1), (102, [None, 1.0], 1), (103, [float("nan"), 1.0], 1), (104, vectors[0], None), (105, [], 0), (106, [1.0], 0), (107, [2.0], 0)]
    found = {r["vec_id"]: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [(a, b) for a, b in combinations(range(len(rows)), 2) if a % 2 == b % 2 and units[a] @ units[b] >= 0.93] + [(106, 107)]
    expected = roots(found, pairs)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in p for p in pairs) for i in found}
    assert all(r["kept"] == (i == expected[i]) for i, r in found.items())


def test_caps_find_nearly_all_pairs_at_the_threshold():
    pick = np.random.default_rng(1)
    x, y = pick.normal(size=(2, 1000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    shared = set(zip(*(a.tolist() for a in vector_links.caps(x)))) & set(zip(*(a.tolist() for a in vector_links.caps(y))))
    assert len({row for row, _ in shared}) >= 995
