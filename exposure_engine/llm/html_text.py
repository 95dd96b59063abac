"""Main text of web pages, by a conditional random field over their blocks.

A page is cut into leaf blocks: stretches of text between the tags that break
lines. A linear-chain conditional random field labels each block as article or
not, from its ancestors' tags and names and from its text, together with its
neighbours, and Viterbi's algorithm finds the best labels of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_engine.llm.words import slices

MAX_PAGES = 300
KEEP_MARK = "data-keep"

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<[!?][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|data-keep)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[a-z]+")
# Elements whose content is never text of the page. Tags have no meaning within the first kind, which only its own end tag ends.
RAW_TEXT = {"script", "style", "title", "textarea", "iframe"}
UNSEEN = {"template", "noscript", "select", "option", "svg", "object", "button"}
# Of these, the ones that hold no parts of a page, so that the start of such a part closes them.
CONTROLS = {"select", "option", "button"}
PAGE_PARTS = {"article", "aside", "body", "footer", "form", "header", "main", "nav", "section", "table"}
# Elements that stand within a line of text; all others end a block. A line break is white space.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# What a start tag closes, if it is open below the nearest container.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "aside", "nav", "main", "body", "blockquote", "form", "header", "footer"}


@dataclass
class Block:
    """Text of a block, its open elements' features, the share of it in links, and whether it was marked to keep."""

    text: str
    path: tuple[str, ...]
    linked: float
    keep: bool


def element_features(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    found = [f"<{tag}"]
    keep = False
    if "=" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            if name.lower() == KEEP_MARK:
                keep = True
            else:
                found += ["." + x for x in NAME_PART.findall("".join(values).lower())]
    return tuple(found), keep


def read_blocks(page: str) -> list[Block]:
    """Leaf blocks with text, in page order. Unclosed and stray tags, comments and cut-off pages are borne."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = []
    pieces: list[str] = []
    linked, links, at = 0, 0, 0
    # Where the outermost open unseen element is on the stack.
    unseen: int | None = None

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                path = tuple(dict.fromkeys(x for _, features, _ in stack for x in features))
                blocks.append(Block(text, path, min(linked / len(text), 1.0), any(keep for _, _, keep in stack)))
            pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and unseen is None:
            pieces.append(text)
            linked += len(text) if links else 0

    def place_of(tag: str) -> int:
        """The innermost open element of that name, or -1."""
        return next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), -1)

    while match := TAG.search(page, at):
        take(page[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        closing, tag = bool(match[1]), match[2].lower()
        if tag in RAW_TEXT:
            if not closing and not match[3].endswith("/"):
                # Browsers that run scripts end noscript at its end tag, whatever is open in it.
                ends = f"{tag}|noscript" if place_of("noscript") >= 0 else tag
                end = re.compile(f"</(?:{ends})[^>]*>", re.I).search(page, at)
                at = end.start() if end else len(page)
            continue
        if unseen is not None:
            # An end tag may be missing: the end of the parent closes the element too.
            if 0 <= place_of(tag) < unseen if closing else tag in PAGE_PARTS and stack[unseen][0] in CONTROLS:
                del stack[unseen:]
                unseen = None
            else:
                if closing:
                    if (place := place_of(tag)) >= 0:
                        del stack[place:]
                        unseen = unseen if place > unseen else None
                elif tag not in VOID and tag not in INLINE and not match[3].endswith("/") and not (tag in CONTROLS and stack[-1][0] == tag):
                    stack.append((tag, (), False))
                continue
        if tag in UNSEEN:
            if not closing and not match[3].endswith("/"):
                unseen = len(stack)
                stack.append((tag, (), False))
        elif tag in INLINE:
            if tag == "br":
                take(" ")
            elif tag == "a":
                links = 0 if closing else 1
        else:
            end_block()
            links = 0
            if closing:
                if (place := place_of(tag)) >= 0:
                    del stack[place:]
            elif tag not in VOID:
                shut = CLOSES.get(tag, {"p"})
                while stack and stack[-1][0] in shut and stack[-1][0] not in CONTAINERS:
                    stack.pop()
                stack.append((tag, *element_features(tag, match[3])))
    tail = page[at:]
    # A tag that the end of the page cuts off is no text.
    cut = re.search(r"<[/!?a-zA-Z][^>]*\Z", tail)
    take(tail[: cut.start()] if cut else tail)
    end_block()
    return blocks


def block_features(block: Block) -> list[str]:
    """Ancestors' tags and names, and the shape of the text."""
    size = len(block.text)
    return [
        *block.path,
        f"length {min(size.bit_length(), 10)}",
        f"links {round(block.linked * 4)}",
        "sentence" if block.text[-1] in ".!?…»”\"" else "no sentence",
        f"sign {block.text[0]}" if not block.text[0].isalnum() else "word",
        "always",
    ]


@dataclass
class PageModel:
    """Log-weights for article over the rest: by feature, and of each pair of neighbouring labels."""

    weight: dict[str, float]
    step: np.ndarray
    start: np.ndarray

    def emissions(self, blocks: list[Block]) -> list[float]:
        get = self.weight.get
        return [sum(get(x, 0.0) for x in block_features(b)) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of the page as a whole."""
        if not blocks:
            return []
        (a, b), (c, d) = self.step.tolist()
        emission = self.emissions(blocks)
        other, article = self.start[0], self.start[1] + emission[0]
        back: list[tuple[int, int]] = []
        for e in emission[1:]:
            back.append((int(article + c > other + a), int(article + d > other + b)))
            other, article = max(other + a, article + c), max(other + b, article + d) + e
        label = int(article > other)
        labels = [label]
        for choice in reversed(back):
            label = choice[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)]


def fit_pages(pages: list[list[Block]], rounds: int = 60, rate: float = 0.5, ridge: float = 1e-3) -> PageModel:
    """Maximise the likelihood of the marked labels, with the forward-backward algorithm over all pages at once."""
    pages = [p for p in pages if p]
    if not pages:
        return PageModel({}, np.zeros((2, 2)), np.zeros(2))
    names: dict[str, int] = {}
    row, column, first, label = [], [], [], []
    for page in pages:
        first.append(len(label))
        for block in page:
            for x in block_features(block):
                row.append(len(label)), column.append(names.setdefault(x, len(names)))
            label.append(int(block.keep))
    row, column, first, label = map(np.array, (row, column, first, label))
    size = np.diff(np.append(first, len(label)))
    n, longest = len(label), size.max()
    weight, step, start = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    past = [np.full(x.shape, 1e-8) for x in (weight, step, start)]
    for _ in range(rounds):
        emission = np.zeros((n, 2))
        emission[:, 1] = np.bincount(row, weight[column], n)
        forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
        forward[first] = start + emission[first]
        for i in range(1, longest):
            at = first[size > i] + i
            forward[at] = np.logaddexp(forward[at - 1, 0, None] + step[0], forward[at - 1, 1, None] + step[1]) + emission[at]
        for i in range(longest - 1, 0, -1):
            at = first[size > i] + i
            after = backward[at] + emission[at]
            backward[at - 1] = np.logaddexp(after[:, 0, None] + step[:, 0], after[:, 1, None] + step[:, 1])
        total = np.logaddexp(*forward[first + size - 1].T)
        whole = np.repeat(total, size)
        chance = np.exp(forward + backward - whole[:, None])
        inner = np.setdiff1d(np.arange(n), first)
        pair = np.exp(forward[inner - 1, :, None] + step + (emission[inner] + backward[inner])[:, None, :] - whole[inner, None, None]).sum(axis=0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[inner - 1], label[inner]), 1)
        gradients = (
            np.bincount(column, (label - chance[:, 1])[row], len(names)) / n - ridge * weight,
            (seen - pair) / n - ridge * step,
            (np.bincount(label[first], minlength=2) - chance[first].sum(axis=0)) / n - ridge * start,
        )
        for value, square, gradient in zip((weight, step, start), past, gradients):
            square += gradient**2
            value += rate * gradient / np.sqrt(square)
    return PageModel({x: float(weight[i]) for x, i in names.items()}, step, start)


# Layouts that training pages are set in again, made up for this purpose. {text} stands for the marked article,
# {menu}, {line} and {words} for other texts of the page.
LAYOUTS = (
    '<header class="site-header"><a href="/">{line}</a></header><nav class="menu"><ul>{menu}</ul></nav><main><article>{text}</article></main><aside class="sidebar"><h3>{line}</h3><p>{words}</p></aside><footer><p>{line}</p></footer>',
    '<div id="header"><div class="logo">{line}</div><ul class="nav">{menu}</ul></div><div class="cookie notice"><p>{words}</p></div><div id="content" class="post entry">{text}</div><div id="comments" class="comment list"><h3>{line}</h3><div class="comment"><p>{words}</p></div><div class="comment"><p>{words}</p></div></div><div id="footer"><p>{line}</p></div>',
    '<nav role="navigation"><ul>{menu}</ul></nav><div class="ad advert"><p>{words}</p></div><article><header></header>{text}<section class="comments"><p>{words}</p><p>{words}</p></section></article><form class="newsletter subscribe"><p>{words}</p><label>{line}</label></form><footer class="footer">{line}</footer>',
    '<div class="banner promo">{words}</div><div class="breadcrumb">{line}</div><section class="article body main">{text}</section><div class="related sidebar widget"><ul>{menu}</ul></div><div class="share social">{line}</div><div class="copyright footer">{line}</div>',
    '<div class="ad">{line}</div><article>{text}<div class="ad"><p>{words}</p></div></article><aside><p>{words}</p></aside><div class="popup modal consent"><p>{words}</p></div>',
)


# The article's own elements in those layouts: its title, then paragraphs for the most part.
TEXT_ELEMENTS = ("<h1>{}</h1>", "<p>{}</p>", "<p>{}</p>", "<ul><li>{}</li></ul>", "<p>{}</p>", "<blockquote><p>{}</p></blockquote>", "<h2>{}</h2>")


# Pages that are always learned from, since a table may hold none that marks its article: (article, rest), made up for
# this purpose. They are set in every layout and in some that name nothing.
SAMPLES = (
    (
        ("A bridge for the old harbour", "The town will build a footbridge across the harbour next spring, the council decided on Monday after a long debate.", "Work begins in March.", "Boats can still pass, as the middle of the bridge turns aside. The harbour master expects about forty openings a day in summer and far fewer during the rest of the year, when most of the boats are ashore.", "What it costs", "Most of the money comes from the region, and the town pays the remainder over ten years."),
        ("Home", "News", "Weather", "Sport", "Contact", "About us", "© The Harbour Post. All rights reserved."),
    ),
    (
        ("Brot aus drei Zutaten", "Mehl, Wasser und Salz genügen für ein gutes Brot, wenn der Teig genug Zeit bekommt.", "Den Teig am Abend kneten und zugedeckt stehen lassen. Am Morgen ist er doppelt so hoch, voller Blasen und riecht leicht säuerlich; dann wird er noch einmal gefaltet.", "Eine Stunde backen.", "Das Brot ist fertig, wenn es beim Klopfen hohl klingt."),
        ("Startseite", "Rezepte", "Anmelden", "Impressum", "Datenschutz", "Alle Angaben ohne Gewähr."),
    ),
    (
        ("Les oiseaux du marais", "Chaque automne, des milliers d'oiseaux se posent dans le marais avant de partir vers le sud.", "Ils restent deux semaines.", "Les visiteurs les observent depuis une cabane en bois, ouverte du matin au soir. On y trouve des jumelles, un carnet où chacun note ce qu'il a vu, et une carte des sentiers."),
        ("Accueil", "Plan du site", "Suivez-nous", "Boutique", "Mentions légales"),
    ),
    (
        ("The library is closed today", "The heating has failed.", "We open again on Friday."),
        ("Home", "Catalogue", "Opening hours", "Log in", "© Town library"),
    ),
    (
        ("Lost cat", "She is grey and shy."),
        ("Home", "Notices", "Contact", "© Village board"),
    ),
)
PLAIN_LAYOUTS = (
    "<div><ul>{menu}</ul></div><div>{line}</div><div>{text}</div><div><ul>{menu}</ul></div><div>{line}</div>",
    "<header>{line}</header><nav><ul>{menu}</ul></nav><div>{text}</div><aside><p>{words}</p></aside><footer>{words}</footer>",
    "<nav><ul>{menu}</ul></nav><div>{text}</div><footer>{line}</footer>",
)


def laid_out(layout: str, text: list[str], rest: list[str], number: int) -> list[Block]:
    """Blocks of a page in that layout; ``number`` varies the article's elements."""
    escape = lambda x: html.escape(x, quote=False)
    body = f'<div {KEEP_MARK}="1">' if number % 2 else f'<section {KEEP_MARK}="1">'
    body += "".join(TEXT_ELEMENTS[0 if i == 0 else 1 + (i + number) % 6].format(escape(x)) for i, x in enumerate(text)) + ("</div>" if number % 2 else "</section>")
    menu = "".join(f'<li><a href="#">{escape(x)}</a></li>' for x in rest[:6])
    # Notices and comments read like the article, so that only their place tells them apart.
    words = escape(text[number % len(text)])
    for name, value in (("{menu}", menu), ("{line}", escape(rest[-1])), ("{words}", words), ("{text}", body)):
        layout = layout.replace(name, value)
    return read_blocks(f"<html><body>{layout}</body></html>")


def sample_pages() -> list[list[Block]]:
    return [laid_out(layout, list(text), list(rest), i + j) for i, (text, rest) in enumerate(SAMPLES) for j, layout in enumerate(LAYOUTS + PLAIN_LAYOUTS)]


# Elements and names that stand for other things than text, also inside an article.
NOT_TEXT = frozenset(
    "<form <aside <nav <footer .comment .comments .reply .replies .ad .ads .advert .advertisement .sponsored .newsletter .subscribe .signup .related .share .social .promo .cookie .sidebar".split())


def is_article_text(block: Block) -> bool:
    """Whether the block stands in an ``article`` element, and not in something else inside that."""
    return "<article" in block.path and NOT_TEXT.isdisjoint(block.path[block.path.index("<article") :])


def training_pages(page: str, number: int) -> list[list[Block]]:
    """The page's blocks, the text of its only ``article`` element marked, as it is and set in one of the layouts."""
    own = read_blocks(page)
    for block in own:
        block.keep = is_article_text(block)
    text = [b.text for b in own if b.keep]
    rest = [b.text for b in own if not b.keep]
    if not text or not rest:
        return []
    return [own, laid_out(LAYOUTS[number % len(LAYOUTS)], text, rest, number)]


def train_page_model(pages: DataFrame, max_pages: int = MAX_PAGES) -> PageModel:
    """Learn from the samples and at most ``max_pages`` pages that mark their article by an ``article`` element."""
    marked = pages.where(F.regexp_count(F.lower("html"), F.lit("<article[ >]")) == 1).select("page_id", "html")
    sample = marked.orderBy(F.xxhash64("page_id"), F.xxhash64("html")).limit(max_pages)
    return fit_pages(sample_pages() + [blocks for i, row in enumerate(sample.collect()) for blocks in training_pages(row["html"], i)])


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) for each row; the article's blocks are joined by two line feeds.

    A null page or one without an article has an empty text. Repeated rows are
    returned each; other columns are ignored.
    """

    def text_of(page: str | None) -> str:
        blocks = read_blocks(page or "")
        return "\n\n".join(b.text for b, keep in zip(blocks, model.decode(blocks)) if keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "html"):
            texts = [text_of(x) for x in piece.column("html").to_pylist()]
            columns = [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return plain.mapInArrow(run, "page_id long, url string, text string, n_chars long")
