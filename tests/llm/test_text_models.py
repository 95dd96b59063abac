"""Learned scores on texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from exposure_engine.llm import quality_classifier, quality_rules, toxicity
from exposure_engine.llm.words import split_words

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa") for b in ("do", "fe", "gi", "ho", "ju", "vy", "")]
SCHEMA = "doc_id long, text string"


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)) + "."


def junk(seed: int) -> str:
    return " | ".join(prose(seed).split()) if seed % 2 else " ".join([WORDS[seed % 40]] * 60)


@pytest.fixture(scope="module")
def judged(spark):
    """Even ids are prose, odd ids junk; an id with a null label and one that has no text are among them."""
    documents = spark.createDataFrame([(i, junk(i // 2) if i % 2 else prose(i)) for i in range(240)] + [(900, None)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(160)] + [(161, None), (None, 1), (900, 1)], "doc_id long, quality int")
    return documents, labels


@pytest.mark.parametrize("train, score", [
    (quality_classifier.train_quality_model, quality_classifier.score_quality),
    (quality_rules.train_rule_model, quality_rules.apply_quality_rules),
])
def test_held_out_junk_scores_below_prose(judged, train, score):
    documents, labels = judged
    rows = {r["doc_id"]: r["score"] for r in score(documents, train(documents, labels)).collect()}
    assert len(rows) == 241 and all(0 <= x <= 1 for x in rows.values())
    held = range(160, 240)
    assert np.mean([(rows[i] >= 0.3) == (i % 2 == 0) for i in held]) > 0.95


def test_one_label_or_none_gives_all_texts_one_score(spark, judged):
    documents, _ = judged
    for labels in ([], [(1, 1), (2, 1)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int")
        model = quality_classifier.train_quality_model(documents, table)
        assert quality_classifier.score_quality(documents, model).select("score").distinct().count() == 1


def brute_counts(text: str) -> tuple[int, ...]:
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_counting():
    texts = ["", " \n\t ", "one", "a b c d e f g h " * 3, "x\ny\nx\n \n \nx", prose(1, 30) + "\n" + prose(1, 30), "é ü <b>#1</b>\x1cz", " ".join("ab" * 9), None]
    model = quality_rules.RuleModel(np.zeros(quality_rules.BUCKETS * 3), 0.0)
    found = quality_rules.judge(pa.array(texts, pa.string()), model)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(found[n].tolist() for n in names))) == [brute_counts(t or "") for t in texts]
    assert found["kept"].tolist() == [not f for f in found["base_failed"].tolist()]


def test_kept_documents_have_all_their_columns(spark, judged):
    documents, labels = judged
    more = documents.selectExpr("*", "doc_id AS score", "'x' AS kept")
    kept = quality_rules.keep_good_documents(more, quality_rules.train_rule_model(documents, labels))
    assert kept.columns == more.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & set(range(0, 240, 2))) > 110 and len(ids & set(range(1, 240, 2))) < 6 and 900 not in ids


# Mild words stand in for offensive ones in these made-up texts.
RUDE = ["blockhead", "nitwit", "dimwit"]


def test_toxicity_finds_rude_texts_and_their_evidence(spark):
    # Joined words make a large vocabulary, so that different texts don't look like copies.
    long_words = lambda i: " ".join(a + b for a, b in zip(prose(i).split(), prose(i + 1000).split()))
    texts = [(i, long_words(i) + (" " + " ".join(RUDE[(i + k) % 3] for k in range(2)) if i % 4 == 0 else "")) for i in range(200)]
    documents = spark.createDataFrame([*texts, (500, None), (501, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    index = toxicity.train_toxicity_index(documents, labels)
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, index).collect()}
    assert all((rows[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(120, 200))
    assert all(x % 4 == 0 for x in rows[160]["evidence"]) and rows[160]["evidence"]
    assert rows[500]["score"] == rows[501]["score"] < 0.3
    nobody = toxicity.train_toxicity_index(documents, labels.limit(0))
    assert toxicity.score_toxicity(documents, nobody).count() == 202


def test_copies_of_toxic_texts_without_a_common_word_are_found(spark):
    # One toxic text with wording of its own; no word marks toxic examples in general.
    texts = [(i, prose(i)) for i in range(100)] + [(i, "zab zeb zib zob " + prose(7777)) for i in range(100, 110)]
    documents = spark.createDataFrame(texts, SCHEMA)
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in range(20, 105)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(documents, toxicity.train_toxicity_index(documents, labels)).collect()}
    assert all((rows[i]["score"] >= 0.3) == (i >= 100) for i in [*range(20), *range(105, 110)])
    assert set(rows[109]["evidence"]) <= set(range(100, 105)) and all(rows[i]["evidence"] for i in range(20))


def test_index_of_all_stems_equals_a_full_comparison(spark):
    texts = [prose(i, 5 + i % 60) for i in range(150)] + ["", None, "unknown words"]
    rarity = toxicity.count_stems(spark.createDataFrame(enumerate(texts), SCHEMA), pa.array(texts[:100]))
    index = toxicity.StemIndex.of(rarity, np.arange(100), pa.array(texts[:100]), np.zeros(100, int), columns=9)
    cosine, place = index.nearest(pa.array(texts), 5)
    row, stem, weight = rarity.vectorise(pa.array(texts))
    every = np.zeros((len(texts), len(np.unique(stem))))
    every[row, np.unique(stem, return_inverse=True)[1]] = weight
    assert np.allclose(cosine, -np.sort(-(every @ every[:100].T), axis=1)[:, :5])
    assert (index.example_id[place[:100, 0]] == np.arange(100)).all() and (place[150:] == -1).all()
    assert rarity.total == 153 and rarity.documents.max() == max(sum(w in (t or "").lower().replace(".", "").split() for t in texts) for w in {x[:5] for x in WORDS})


def test_calibrated_toxicity_scores_beat_plain_votes(spark):
    # Harmless neighbours have a say in every vote, so that votes on rude texts are too low.
    pick = random.Random(5)
    toxic = np.array([int(pick.random() < 0.25) for _ in range(900)])
    texts = [f"{prose(i, 10 + i % 40)} " + " ".join(pick.choice(RUDE) for _ in range(2 * t)) for i, t in enumerate(toxic)]
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(600)], "doc_id long, toxic int")
    index = toxicity.train_toxicity_index(spark.createDataFrame(list(enumerate(texts)), SCHEMA), labels)
    loss = lambda p: -np.log(np.where(toxic[600:] == 1, p, 1 - p)).mean()
    score, votes = index.score(pa.array(texts[600:]))[0], index.votes(pa.array(texts[600:]))[0]
    assert loss(score) < loss(votes) / 2
    assert abs(score.mean() - toxic[600:].mean()) < 0.03


def test_nearest_examples_equal_a_full_comparison():
    random_ = np.random.default_rng(0)
    vectors = random_.random((150, 9)) * (random_.random((150, 9)) < 0.4)
    vectors = vectors[vectors.any(axis=1)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    highest = np.array([vectors[i : i + toxicity.BLOCK].max(axis=0) for i in range(0, len(vectors), toxicity.BLOCK)])
    index = toxicity.ToxicityIndex(pa.array([]), np.zeros(0), vectors, np.zeros(len(vectors)), np.arange(len(vectors)), highest, 0.0)
    queries = vectors[::3] * 0.5 + vectors[1::3][: len(vectors[::3])].mean(axis=0)
    cosine, place = index.nearest(queries, 5)
    every = np.round(queries @ vectors.T, 12)
    assert (place == np.lexsort((np.broadcast_to(np.arange(every.shape[1]), every.shape), -every), axis=1)[:, :5]).all()


def test_words_split_at_ascii_space_only():
    words = split_words(pa.array([" a\x0bb c ", None, "a"]))
    assert [words.vocabulary[i].as_py() for i in words.code] == ["a", "b c", "a"] and words.row.tolist() == [0, 0, 2]
