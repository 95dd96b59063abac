"""Find and mask e-mail addresses, IP addresses, card numbers and phone numbers.

Exact patterns with their checks give the base spans. Further candidates come
from looser or tighter patterns, such as one of two card numbers in a row. On
every candidate several labelers vote: its check, a gazetteer and the words
before it. Expectation-maximisation estimates how reliable each labeler is
from how they agree, and the resulting probabilities train a classifier of
spans, which decides on the candidates that are not base spans.

All work on texts is made of Spark's own functions. The driver only sees how
often each combination of votes and features occurs, of which there are a few thousand at most.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the conditions in front keep long texts linear; what is found stays the same.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
MORE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[] ?(?:at|AT) ?[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[] ?(?:dot|DOT) ?[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
}
# Gazetteers: common top-level domains, first digits of card issuers, calling codes of large countries.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|us)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|^[23][0-9A-Fa-f]{3}:",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|3[068])",
    "phone": r"^\+(?:1|7|2[07]|3[0-4]|36|39|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
# Words before a span that speak for and against personal data.
CONTEXT_FOR = r"(?i)(?:mail|contact|write to|phone|call|tel|fax|mobile|card|visa|pay|host|server|address|login|adresse|correo|karte|carte|tarjeta)[^\n]{0,12}$"
CONTEXT_AGAINST = r"(?i)(?:order|invoice|serial|isbn|version|release|build|ticket|case|number of|total|sku)[^\n]{0,6}$"
CONTEXT_CHARS = 32
# Every match of any pattern contains one of these. Most texts don't, and are read only once.
ANY_SIGN = r"[0-9@]|[(\[] ?(?:at|AT)|:[0-9A-Fa-f]{1,4}:"
NO_VOTE = -1


# Long lists are summed and long texts are cut in blocks, so that the work hardly grows faster than the text.
BLOCK_ITEMS = 256
BLOCK_CHARS = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers from 0 on, what ``combine``, a sum or maximum, makes of all those before it.

    Appending to an array copies it. So every block gets a list of its own, which begins with what the blocks before come to.
    """
    begin = lambda at: F.struct(at.alias("now"), F.array().cast("array<int>").alias("all"))
    append = lambda state, x: F.struct(combine(state["now"], x).alias("now"), F.array_append(state["all"], state["now"]).alias("all"))
    one_by_one = lambda items, at: F.aggregate(items, begin(at), append, lambda state: state["all"])

    def by_block(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.shiftright(F.greatest(F.size(items) - 1, F.lit(0)), BLOCK_ITEMS.bit_length() - 1)), lambda i: F.slice(items, i * BLOCK_ITEMS + 1, BLOCK_ITEMS))
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, one_by_one(whole, F.lit(0)), one_by_one))

    return let(values, by_block)


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def blocks_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def part_of(blocks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, from its ``blocks_of``. Only the blocks in between are read."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    last = F.floor(end / BLOCK_CHARS).cast("int")
    return F.array_join(F.slice(blocks, first + 1, last - first + 1), "").substr(start - first * BLOCK_CHARS + 1, end - start)


def found_spans(text: Column, pattern: str) -> Column:
    """(start, end, match) of each match, counted in code points from 0."""
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    # After the last match comes a gap without one.
    matched = F.filter(steps, lambda x: x["match"].isNotNull())

    def placed(found: Column) -> Column:
        begin = running(F.transform(found, lambda x: x["gap"] + F.length(x["match"])), lambda a, b: a + b)
        return F.zip_with(found, begin, lambda x, at: F.struct((at + x["gap"]).alias("start"), (at + x["gap"] + F.length(x["match"])).alias("end"), x["match"].alias("match")))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), let(matched, placed)).otherwise(none)


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    size = F.length(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(number.substr(i, F.lit(1))) - 48
        return total + F.when((size - i) % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return (size > 0) & (F.aggregate(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), F.lit(0), add) % 10 == 0)


def checked(kind: str, match: Column) -> Column:
    """Whether a match of the base pattern is valid."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    number = digits(match)
    if kind == "card":
        return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)
    return F.length(number).between(10, 15) if kind == "phone" else F.lit(True)


def loosely_checked(kind: str, match: Column) -> Column:
    """The check as a labeler sees it, for candidates of either pattern."""
    if kind == "card":
        return F.when(F.length(digits(match)).between(13, 19), passes_luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(digits(match)).between(10, 15)
    return F.length(match) <= 254 if kind == "email" else ~match.rlike(r"^0|[.:]0[0-9]")


def valid_spans(kind: str) -> Column:
    return F.filter(F.col(f"base_{kind}"), lambda x: checked(kind, x["match"]))


def without_overlaps(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``.

    Spans at their ends and the others at their starts are put in one order. A span overlaps one of the others if those before it reach beyond its start.
    """
    event = lambda at, is_span, start, end, match: F.struct(at.alias("at"), F.lit(is_span).alias("other"), start.alias("start"), end.alias("end"), match.alias("match"))
    mine = F.transform(spans, lambda x: event(x["end"], 0, x["start"], x["end"], x["match"]))
    theirs = F.transform(others, lambda x: event(x["start"], 1, x["start"], x["end"], F.lit(None).cast("string")))

    def clear(events: Column) -> Column:
        reach = running(F.transform(events, lambda x: F.when(x["other"] == 1, x["end"]).otherwise(0)), larger)
        paired = F.filter(F.arrays_zip(events.alias("x"), reach.alias("reach")), lambda p: (p["x"]["other"] == 0) & (p["reach"] <= p["x"]["start"]))
        return F.transform(paired, lambda p: F.struct(p["x"]["start"].alias("start"), p["x"]["end"].alias("end"), p["x"]["match"].alias("match")))

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(F.array_sort(F.concat(mine, theirs)), clear))


def of_kind(i: int) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == i


def with_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, text, base, more): valid base spans, and candidates that overlap none of them, by kind.

    Each has ``kind`` (position in KINDS), ``start``, ``end``, ``votes`` and ``features``.
    """
    patterns = {f"{name}_{kind}": found_spans(F.col("scanned"), pattern) for name, group in (("base", BASE), ("more", MORE)) for kind, pattern in group.items()}
    scanned = F.when(F.col("text").rlike(ANY_SIGN), F.col("text")).otherwise(F.lit(""))
    found = documents.withColumn("scanned", scanned).withColumns({**patterns, "blocks": blocks_of(F.col("scanned"))})

    def described(i: int, kind: str, is_base: bool) -> Callable[[Column], Column]:
        def describe(x: Column) -> Column:
            match = x["match"]
            before = part_of(F.col("blocks"), F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)), x["start"])
            after = part_of(F.col("blocks"), x["end"], x["end"] + 1)
            votes = F.array(
                F.lit(1 if is_base else NO_VOTE),
                loosely_checked(kind, match).cast("int"),
                match.rlike(GAZETTEER[kind]).cast("int"),
                F.when(before.rlike(CONTEXT_FOR), 1).when(before.rlike(CONTEXT_AGAINST), 0).otherwise(NO_VOTE),
            )
            shape = F.array(
                F.concat(F.lit("before "), F.when(before.rlike(r"[\p{L}\p{N}]$"), "word").when(before.rlike(r"\s$|^$"), "space").otherwise("sign")),
                F.concat(F.lit("after "), F.when(after.rlike(r"[\p{L}\p{N}]"), "word").when(after.rlike(r"\s|^$"), "space").otherwise("sign")),
                F.when(match.rlike("[ ()-]"), "parted").otherwise("whole"),
            )
            return F.struct(F.lit(i).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), votes.alias("votes"), shape.alias("features"))

        return describe

    base, more = [], []
    for i, kind in enumerate(KINDS):
        valid = valid_spans(kind)
        clear = without_overlaps(F.col(f"more_{kind}"), valid)
        base.append(F.transform(valid, described(i, kind, True)))
        more.append(F.transform(clear, described(i, kind, False)))
    return found.withColumns({"base": F.concat(*base), "more": F.concat(*more)}).drop("scanned", *patterns)


def estimate(counts: dict[tuple[int, tuple[int, ...], tuple[str, ...]], int], rounds: int = 30) -> dict[str, float]:
    """Weights of a span classifier from how often each (kind, votes, features) occurs.

    The labelers' hit and false-alarm rates and each kind's share of personal
    data are estimated in turn with the spans' probabilities. These are then the labels that the weight of evidence
    of each vote and feature is learned from.
    """
    chance = {x: 0.9 if sum(v == 1 for v in x[1]) > sum(v == 0 for v in x[1]) else 0.2 for x in counts}
    weights: dict[str, float] = {}

    def learn(parts: Callable) -> dict[str, float]:
        yes, no = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        totals = defaultdict(lambda: [2.0, 2.0])
        for x, n in counts.items():
            for group, name in parts(x):
                yes[name] += n * chance[x]
                no[name] += n * (1 - chance[x])
                totals[group][0] += n * chance[x]
                totals[group][1] += n * (1 - chance[x])
        return {name: math.log(yes[name] / totals[group][0]) - math.log(no[name] / totals[group][1]) for x in counts for group, name in parts(x)}

    votes = lambda x: [(f"{x[0]} {i}", f"{x[0]} vote {i} {v}") for i, v in enumerate(x[1]) if v != NO_VOTE]
    shapes = lambda x: [(f"{x[0]} {i}", f"{x[0]} {f}") for i, f in enumerate(x[2])]
    for last in [*[False] * rounds, True]:
        weights = learn(votes)
        for kind in {x[0] for x in counts}:
            own = [(x, n) for x, n in counts.items() if x[0] == kind]
            yes, every = sum(n * chance[x] for x, n in own), sum(n for _, n in own)
            weights[f"{kind} always"] = math.log((yes + 1) / (every - yes + 1))
        if last:
            weights |= learn(shapes)
        else:
            score = lambda x: weights[f"{x[0]} always"] + sum(weights[name] for _, name in votes(x))
            # Base spans are known to be personal data.
            chance = {x: 1.0 if x[1][0] == 1 else 1 / (1 + math.exp(-max(min(score(x), 30), -30))) for x in counts}
    return weights


def train_span_classifier(documents: DataFrame) -> dict[str, float]:
    """Learn the weights from the candidates of all documents."""
    spans = with_spans(documents.select("text")).select(F.explode(F.concat("base", "more")).alias("span"))
    counts = spans.groupBy("span.kind", "span.votes", "span.features").count()
    return estimate({(r["kind"], tuple(r["votes"]), tuple(r["features"])): r["count"] for r in counts.collect()})


def accepted(span: Column, weights: dict[str, float]) -> Column:
    """The classifier's decision: the weights of the span's votes and features sum to more than 0."""
    if not weights:
        return F.lit(False)
    table = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair])
    kind = span["kind"].cast("string")
    names = [F.concat(kind, F.lit(" always"))]
    names += [F.concat(kind, F.lit(f" vote {i} "), span["votes"][i].cast("string")) for i in range(4)]
    names += [F.concat(kind, F.lit(" "), span["features"][i]) for i in range(3)]
    return reduce(lambda a, b: a + b, [F.coalesce(F.try_element_at(table, name), F.lit(0.0)) for name in names]) > 0


def ordered(spans: Column) -> Column:
    """(start, kind, end) by start, then kind."""
    return F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))


def joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def find_personal_data(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(doc_id, counts of the base spans by kind, base, spans) for each row; both lists are in text order.

    A null text is an empty one. Repeated rows are returned each; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = with_spans(texts)
    added = F.filter("more", lambda x: accepted(x, weights))
    counts = [F.size(F.filter("base", of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, ordered(F.col("base")).alias("base"), ordered(F.concat("base", added)).alias("spans"))


def mask_personal_data(documents: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``documents`` with each span replaced by its kind, as in ``<email>``; spans that overlap become one.

    A column ``n_chars`` is kept true to the new text. Null texts stay null.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    found = with_spans(documents.select(row, F.col("text").cast("string").alias("text")))
    spans = ordered(F.concat("base", F.filter("more", lambda x: accepted(x, weights))))
    masks = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def masked(marked: Column) -> Column:
        reach = running(F.transform(marked, lambda x: x["end"]), larger)
        fresh = F.filter(F.arrays_zip(marked.alias("x"), reach.alias("reach")), lambda p: p["x"]["start"] >= p["reach"])
        pieces = F.transform(fresh, lambda p: F.concat(part_of(F.col("blocks"), p["reach"], p["x"]["start"]), masks[p["x"]["kind"]]))
        return F.concat(F.array_join(pieces, ""), part_of(F.col("blocks"), F.array_max(F.transform(marked, lambda x: x["end"])), F.length("text")))

    new_text = F.when(F.size("spans") > 0, let(F.col("spans"), masked)).otherwise(F.col("text"))
    changed = found.select("row", "text", "blocks", spans.alias("spans")).select("row", new_text.alias("text"))
    own = lambda c: F.col("text") if c == "text" else F.length("text").cast(documents.schema[c].dataType) if c == "n_chars" else F.col("row")[c]
    return changed.select(*[own(c).alias(c) for c in documents.columns])
