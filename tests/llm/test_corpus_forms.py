"""Packing, mixing, personal data and page texts on small made-up rows."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exposure_engine.llm import html_text, mixing, packing, personal_data
from exposure_engine.llm.jobs import tokenizer_path


def test_pieces_give_back_every_token(spark):
    texts = ["", None, "Hello, World's 12 ÄÖ ΑΣ İx éa <|startoftext|>", "word " * 700, "a b c " * 90, "one two three"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9, "one two three")], "doc_id long, text string")
    pieces = packing.pack_documents(table, tokenizer_path(), sequence_tokens=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for i, text in [*enumerate(texts), (9, "one two three")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p["start"], p["length"], p["ids_crc32"], p["doc_tokens"]) for p in pieces if p["doc_id"] == i)
        at = 0
        for start, length, crc, tokens in own:
            assert start == at and tokens == len(ids) and crc == zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())
            at += length
        assert at == len(ids)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1].item().bit_count() == 1 and ends[-1] <= 256
    assert packing.pack_documents(table.limit(0), tokenizer_path()).count() == 0


def test_hilbert_neighbours_touch():
    points = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_key(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), "abcd"[min(i % 7, 3)]) for i in range(900)] + [(i, None, None) for i in (1000, None)] + [(5, "w " * 36, "d")] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixed_sizes(table).collect()
    again = mixing.mixed_sizes(table.repartition(7)).collect()
    key = lambda r: (r["doc_id"] or -1, r["size"], r["taken"])
    assert sorted(map(key, found)) == sorted(map(key, again)) and len(found) == len(rows)
    total = sum(r["size"] for r in found)
    targets = {r["source"]: (r["source_size"], r["target"]) for r in found}
    assert abs(sum(t for _, t in targets.values()) - 1.5 * total) < 1e-6
    for source, (size, target) in targets.items():
        assert target <= 2 * size + 1e-9
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 50
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    level = {s: t / w for (s, (n, t)), w in zip(sorted((x for x in targets.items() if x[0]), key=lambda x: x[0]), (3, 1, 2, 3)) if t < 2 * n - 1e-6}
    assert max(level.values()) - min(level.values()) < 1e-6
    assert mixing.take_mix(table).columns == table.columns


def test_targets_of_many_sources_equal_a_plain_loop(spark):
    sizes = {f"host{i:03}": (i * i * 37) % 1009 for i in range(200)} | {None: 300, "": 5, "Z": 0}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
    ordered = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        left = sum(max(target[s] - 2 * sizes[s], 0) for s in open_)
        target = {s: min(t, 2 * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < 2 * sizes[s]}
    assert {r["source"]: round(r["target"], 5) for r in found.collect()} == {s: round(t, 5) for s, t in target.items()}


def luhn(number: str) -> bool:
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (c > "4") for i, c in enumerate(reversed(number))) % 10 == 0


PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
)


def test_base_spans_equal_plain_patterns_and_more_are_added(spark):
    # Addresses and numbers are made up; the card numbers are the networks' published test numbers.
    texts = [
        "write a@b.c_d@e.f or x@y_z@a.b", "call +1 (017) 555-7713 97.51.17.173", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4", "card 4111 1111 1111 1111-",
        "é😀 me@x.org 4111111111111111 5500005555555559", "", "@@@a@b", "a" * 5000 + "@", "1" * 5000, "1 " * 3000, "a.b@c.d " * 300, "+" + "1-" * 2000, None,
    ] + [f"mail u{i}@host.com, card 4111111111111111, ip 10.0.0.{i}, phone +1 (212) 555-01{i}" for i in range(10, 40)]
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    weights = personal_data.train_span_classifier(table)
    for row in personal_data.find_personal_data(table, weights).collect():
        text = texts[row["doc_id"]] or ""
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(PLAIN) for m in re.finditer(pattern, text) if valid(m[0]))
        assert [tuple(x) for x in row["base"]] == expected
        assert set(map(tuple, row["spans"])) >= set(expected)
    masked = {r["doc_id"]: r for r in personal_data.mask_personal_data(table, weights).collect()}
    assert masked[1]["text"] == "call <phone> <ip>" and masked[1]["n_chars"] == 17
    assert masked[4]["text"] == "é😀 <email> <card> <card>" and masked[12]["text"] is None
    assert personal_data.find_personal_data(table.limit(0), {}).count() == 0


def test_long_lists_of_addresses_are_found_and_masked(spark):
    # Made-up addresses in one line, enough for several levels of blocks.
    text = "log " + ", ".join(f"10.{i // 250}.{i % 250}.7 u{i}@host.org" for i in range(6000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(table, {}).first()
    expected = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(PLAIN) for m in re.finditer(pattern, text) if valid(m[0]))
    assert [tuple(x) for x in row["base"]] == expected and len(expected) == 12000
    assert personal_data.mask_personal_data(table, {}).first()["text"] == "log " + ", ".join(["<ip> <email>"] * 6000)


def test_spans_without_overlaps_equal_a_comparison_of_all(spark):
    pick = np.random.default_rng(3)
    def spans(n, longest):
        cuts = np.cumsum(pick.integers(0, 30, n))
        return [(int(a), int(min(a + pick.integers(1, longest), b)), "m") for a, b in zip(cuts, [*cuts[1:], cuts[-1] + 9]) if b > a] if n else []
    rows = [(i, spans(a, 9), spans(b, 25)) for i, (a, b) in enumerate([(0, 5), (5, 0), (300, 200), (40, 400), (9000, 3000)])]
    kind = "array<struct<start:int,end:int,match:string>>"
    table = spark.createDataFrame(rows, f"i int, a {kind}, b {kind}")
    for row in table.select("i", personal_data.without_overlaps(F.col("a"), F.col("b")).alias("left")).collect():
        _, a, b = rows[row["i"]]
        covered = np.zeros(400_000, bool)
        for start, end, _ in b:
            covered[start:end] = True
        assert [tuple(x) for x in row["left"]] == sorted((x for x in a if not covered[x[0] : x[1]].any()), key=lambda x: x[1])


PAGE = '<html><head><title>{0}</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">menu</a></li></ul></nav><div class="ad">Buy {0}.</div><article><h1>{0}</h1><p><b>First &amp; {0}.<br><p>Second   {0} text.</p></article><footer>&copy; {0}</footer>'


def test_article_text_of_held_out_and_odd_pages(spark):
    names = [f"topic{i} of the day" for i in range(60)]
    odd = [None, "", "no markup", "<p>cut <a href='x", "<article></article>", "<!-- <p>hidden</p>"]
    pages = spark.createDataFrame([(i, "u", PAGE.format(n)) for i, n in enumerate(names)] + [(100 + i, None, p) for i, p in enumerate(odd)], "page_id long, url string, html string")
    model = html_text.train_page_model(pages.where("page_id < 40"))
    found = {r["page_id"]: r for r in html_text.extract_text(pages, model).collect()}
    for i in range(40, 60):
        assert found[i]["text"] == f"{names[i]}\n\nFirst & {names[i]}.\n\nSecond {names[i]} text."
        assert found[i]["n_chars"] == len(found[i]["text"])
    assert len(found) == 66 and found[100]["text"] == found[101]["text"] == found[104]["text"] == found[105]["text"] == ""


def test_articles_are_found_though_no_page_marks_one(spark):
    pages = spark.createDataFrame([(i, "u", PAGE.format(f"topic{i} of the day").replace("article>", "div>")) for i in range(20)], "page_id long, url string, html string")
    found = html_text.extract_text(pages, html_text.train_page_model(pages)).collect()
    assert len(found) == 20
    for row in found:
        name = f"topic{row['page_id']} of the day"
        assert f"First & {name}." in row["text"] and f"Second {name} text." in row["text"] and "menu" not in row["text"]


def test_comments_forms_and_adverts_inside_the_article_are_left_out(spark):
    extra = '<section class="comments"><h3>Comments</h3><div class="comment"><p>I liked {0} a lot.</p></div></section><form class="newsletter"><p>Get {0} by mail.</p></form><div class="ad"><p>Buy {0} now.</p></div></article>'
    pages = [(i, "u", PAGE.replace("</article>", extra).format(f"topic{i} of the day")) for i in range(40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for row in html_text.extract_text(table, html_text.train_page_model(table)).collect():
        name = f"topic{row['page_id']} of the day"
        assert row["text"] == f"{name}\n\nFirst & {name}.\n\nSecond {name} text."


def test_unseen_elements_without_an_end_tag_hide_only_their_own_text():
    read = lambda page: [b.text for b in html_text.read_blocks(page)]
    rest = "<article><p>First.</p><p>Second.</p></article>"
    for start in (
        "<form><datalist><option value=a>One<option value=b>Two</datalist></form>", "<div><button>Go</div>", "<div><p><button>Go</p></div>", "<option value=a>One", "<button>Go",
        "<div><noscript>Off</div>", "<div><object data=x>None</div>", "<div><select><option>One</div>", "<noscript><style>p{}</noscript>", "<div><svg><path d='x'/><title>Logo</title></div>",
    ):
        assert read(f"<body>{start}{rest}<select><option>Three</option></select></body>") == ["First.", "Second."], start
    assert read("<p>One <button><div>Go</div></button>line <svg><g><text>x</text></g></svg>only.</p>") == ["One line only."]
    assert read("<p>Text.</p><script>'<p>no text</p>'") == ["Text."]


def test_viterbi_finds_the_best_of_all_labellings():
    pick = np.random.default_rng(3)
    for _ in range(20):
        n = 6
        model = html_text.PageModel({f"<{i}": float(pick.normal()) for i in range(n)}, pick.normal(size=(2, 2)), pick.normal(size=2))
        blocks = [html_text.Block("x", (f"<{i}",), 0.0, False) for i in range(n)]
        emission = model.emissions(blocks)

        def score(labels):
            return model.start[labels[0]] + sum(e for e, x in zip(emission, labels) if x) + sum(model.step[a, b] for a, b in zip(labels, labels[1:]))

        best = max(([k >> i & 1 for i in range(n)] for k in range(1 << n)), key=score)
        assert model.decode(blocks) == [bool(x) for x in best]


def test_tokenizer_folder_can_be_given():
    assert tokenizer_path("/x") == os.path.join("/x", "word_bpe_49k.json")
