"""Main text of web pages, by a recurrent labeller that reads all blocks of a page in order.

A page becomes a sequence of leaf blocks. Each block is a vector of its hashed tag path
(tags, classes, ids, roles) and of its hashed words. A bidirectional LSTM in numpy labels
every block in the context of the whole page. It learns from pages composed by rule, whose
parts are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 512, 64, 16
WIDTH = PATH_BUCKETS + WORD_BUCKETS + 2

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN_TEXT = {"script", "style", "title", "template", "noscript", "iframe", "svg"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The tag path and the text of every leaf block, in page order.

    Any tag that is not inline ends a block. Unclosed and stray tags are tolerated; scripts,
    styles and comments hold no text.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    path: tuple[str, ...] = ()

    def close() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append((path, words))
        text.clear()

    at = 0
    while m := TAG.search(page, at):
        if m.start() > at:
            if not text or not text[-1].strip():
                path = tuple(t for _, names in stack for t in names)
            text.append(page[at: m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        if m[1]:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in HIDDEN_TEXT:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in EMPTY and not m[3].endswith("/"):
            if tag not in INLINE and any(name == "p" for name, _ in stack):   # a paragraph holds no block
                while stack.pop()[0] != "p":
                    pass
            names = " ".join("".join(x) for x in NAMES.findall(m[3])) if m[3] else ""
            stack.append((tag, (tag, *("." + w for w in re.findall(r"[a-z]{2,}", names.lower())))))
    if at < len(page):
        path = path if text else tuple(t for _, names in stack for t in names)
        text.append(page[at:])
    close()
    return found


SENTENCE_ENDS = tuple(".!?:;…。！？")


@cache
def _place(token: str) -> int:
    return crc32(token.encode()) % PATH_BUCKETS


def vectors(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row per block: its path tokens, the shares of its words' buckets, its length, how it ends."""
    out = np.zeros((len(page), WIDTH), np.float32)
    for row, (path, text) in zip(out, page, strict=True):
        row[[_place(t) for t in path]] = 1
        words = text.lower().encode("utf-8", "replace").split()
        counts = np.bincount([crc32(w) % WORD_BUCKETS for w in words], minlength=WORD_BUCKETS)
        row[PATH_BUCKETS: -2] = counts / np.sqrt((counts * counts).sum())
        row[-2:] = np.log1p(len(words)) / 4, text.rstrip("\"'”»)")[-1:] in SENTENCE_ENDS
    return out


# Names that sites give to the parts of their pages, and what these parts tend to say.
CONTENT = ("article", "main", "div.content", "div.post", "div.entry-content", "section.article-body",
           "div.story", "div#main-content", "article.post", "div.text")
FURNITURE = {
    "nav|div.menu|ul.navbar|div#navigation|div.breadcrumbs|div.nav-links|nav.main-menu": "Home News Sport About Contact",
    "header|div.header|div#masthead|div.site-header|div.banner|header.top-bar": "Welcome to our site Search",
    "footer|div.footer|div#colophon|footer.site-footer|div.copyright": "© 2020 All rights reserved Privacy Terms Imprint",
    "aside|div.sidebar|div.widget|div.related|div#secondary|div.recommended|aside.side": "Related articles Most read Popular",
    "div.cookie-notice|div.cookies|div#consent|div.gdpr-banner|div.notice|div.alert|div.popup": "We use cookies Accept all",
    "div.ad|div.ads|div.advert|div.advertisement|div.sponsored|div.promo|ins.adsbygoogle|div.banner-ad": "Advertisement Buy now",
    "form|form.newsletter|div.subscribe|form.search|div.signup|form.login": "Subscribe Enter your email Sign in Send",
    "div.comments|section#comments|ol.comment-list|div.comment|div#disqus|div.replies|section.user-comments":
        "Reply 3 comments wrote: I agree Leave a comment",
    "div.share|div.social|ul.share-buttons|div.tags|div.pagination|div.author-bio|div.toolbar": "Share Tweet Next Previous",
}


def composed_page(rng: random.Random, plain: bool = False) -> tuple[str, list[int]]:
    """A page made by rule, and for each of its blocks whether it belongs to the main text.

    The main text of a ``plain`` page has no telling name around it: a container of any name or
    none at all. There, whole sentences and what stands around them have to tell.
    """
    labels: list[int] = []

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("aeiouéänrstlmdk") for _ in range(rng.randint(2, 9))) for _ in range(n))

    def tagged(kind: str, inside: str) -> str:
        tag, mark, name = re.fullmatch(r"(\w+)([.#]?)(.*)", kind).groups()
        attribute = f' {"id" if mark == "#" else "class"}="{name}"' if mark else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def name() -> str:
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8)))

    def sentences(n: int, share: float) -> str:
        return words(n) + (rng.choice(".....?!") if rng.random() < share else "")

    def links(kinds: str) -> str:
        said = FURNITURE[kinds].split()
        texts = [rng.choice((rng.choice(said), words(rng.randint(1, 3)))) for _ in range(rng.randint(2, 8))]
        labels.extend([0] * len(texts))
        shape = rng.choice(("<li><a href='#'>{}</a></li>", "<td><a href='#'>{}</a></td>", "<div><a href='#'>{}</a></div>"))
        inside = "".join(shape.format(t) for t in texts)
        return f"<table><tr>{inside}</tr></table>" if "<td>" in shape else f"<ul>{inside}</ul>" if "<li>" in shape else inside

    def furniture(kinds: str) -> str:
        if plain and rng.random() < 0.4:
            return rng.choice((str, lambda x: tagged(f"div.{name()}", x)))(links(kinds))
        parts = []
        for _ in range(rng.randint(1, 5)):
            said = rng.choice(FURNITURE[kinds].split()) + " " if rng.random() < 0.4 else ""
            text = said + sentences(rng.choice((1, 2, 5, 12, 40)), 0.6)
            shape = rng.choice(("{}", "<p>{}</p>", "<ul><li><a href='#'>{}</a></li></ul>", "<div>{}</div>", "<h3>{}</h3>"))
            if shape == "{}" and parts:
                shape = "<p>{}</p>"
            parts.append(shape.format(text))
            labels.append(0)
        return tagged(rng.choice(kinds.split("|")), "".join(parts))

    kinds = list(FURNITURE)
    top = [furniture(k) for k in kinds if rng.random() < 0.35]
    body = []
    if rng.random() < 0.8:
        body.append(f"<h1>{words(rng.randint(2, 10))}</h1>")
        labels.append(1)
    for _ in range(rng.choice((1, 2, 3, 6, 15))):
        text = sentences(rng.choice((8, 15, 30, 80) if plain else (1, 3, 10, 30, 80)), 0.95 if plain else 0.6)
        body.append(rng.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}</b></p>", "<h2>{}</h2>", "<div>{}</div>",
                                "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>",
                                "<table><tr><td>{}</td></tr></table>", "<p>{} <a href='#'>x</a></p>")).format(text))
        labels.append(1)
        if rng.random() < 0.08:
            body.append(furniture(rng.choice(kinds[3:])))
    main = "".join(body)
    if not plain:
        main = tagged(rng.choice(CONTENT), main)
    elif rng.random() < 0.6:
        main = tagged(f"{rng.choice(('div', 'div', 'section', 'td'))}.{name()}{rng.choice(('', '-main', '-body'))}", main)
    if rng.random() < 0.3:
        main = tagged(rng.choice(("div.container", "div.wrapper", "div#page", "main", "section")), main)
    bottom = [furniture(k) for k in kinds if rng.random() < 0.35]
    return "<html><body>" + "".join(top) + main + "".join(bottom) + "</body></html>", labels


@dataclass
class Labeller:
    """Weights of a forward and a backward LSTM and of the output layer."""

    inputs: np.ndarray       # direction, input, 4 gates
    states: np.ndarray       # direction, state, 4 gates
    bias: np.ndarray
    out: np.ndarray          # both states and a constant

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.bias, self.out]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _forward(m: Labeller, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """Scores of all blocks (page, block) and what the backward pass needs; padding stays at zero."""
    pages, steps, _ = x.shape
    states, kept = np.zeros((2, steps, pages, HIDDEN), np.float32), [[], []]
    for d in (0, 1):
        gates_in = x @ m.inputs[d] + m.bias[d]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
            g = gates_in[:, t] + h @ m.states[d]
            i, f, o = (_sigmoid(g[:, k * HIDDEN: (k + 1) * HIDDEN]) for k in range(3))
            u = np.tanh(g[:, 3 * HIDDEN:])
            here = mask[:, t, None]
            new = (f * c + i * u) * here
            kept[d].append((t, h, c, i, f, o, u, np.tanh(new)))
            h, c = o * np.tanh(new) * here, new
            states[d, t] = h
    both = np.concatenate([states[0], states[1], np.ones((steps, pages, 1), np.float32)], axis=2)
    return (both @ m.out).T, [both, *kept]


def _gradients(m: Labeller, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all blocks."""
    score, (both, *kept) = _forward(m, x, mask)
    error = ((_sigmoid(score) - y) * mask / mask.sum()).T
    grads = [np.zeros_like(p) for p in m.parts()]
    grads[3] = np.einsum("tb,tbh->h", error, both)
    for d in (0, 1):
        from_out = error[:, :, None] * m.out[d * HIDDEN: (d + 1) * HIDDEN]
        dh = dc = np.zeros((x.shape[0], HIDDEN), np.float32)
        dgates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        for t, h, c, i, f, o, u, squashed in reversed(kept[d]):
            here = mask[:, t, None]
            dh = (dh + from_out[t]) * here
            dc = (dc + dh * o * (1 - squashed * squashed)) * here
            g = np.concatenate([dc * u * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                                dc * i * (1 - u * u)], axis=1)
            dgates[:, t] = g
            grads[1][d] += h.T @ g
            dh, dc = g @ m.states[d].T, dc * f
        grads[0][d] = np.tensordot(x, dgates, ((0, 1), (0, 1)))
        grads[2][d] = dgates.sum(axis=(0, 1))
    return grads


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((len(pages), steps, WIDTH), np.float32), np.zeros((len(pages), steps), np.float32)
    for i, p in enumerate(pages):
        x[i, : len(p)], mask[i, : len(p)] = p, 1
    return x, mask


def train(pages: int = 1400, epochs: int = 6, seed: int = 5) -> Labeller:
    """Fit the labeller on composed pages with Adam; a few seconds on one core."""
    rng, noise = random.Random(seed), np.random.default_rng(seed)
    data = []
    for i in range(pages):
        page, labels = composed_page(rng, plain=i % 5 < 2)
        found = blocks(page)
        if len(found) == len(labels):
            data.append((vectors(found), np.array(labels, np.float32)))

    def draw(*shape: int) -> np.ndarray:
        return (noise.standard_normal(shape) * 0.1).astype(np.float32)

    m = Labeller(draw(2, WIDTH, 4 * HIDDEN), draw(2, HIDDEN, 4 * HIDDEN), draw(2, 4 * HIDDEN), draw(2 * HIDDEN + 1))
    first, second = ([np.zeros_like(p) for p in m.parts()] for _ in range(2))
    step = 0
    for _ in range(epochs):
        rng.shuffle(data)
        for at in range(0, len(data), 32):
            some = data[at: at + 32]
            x, mask = _padded([v for v, _ in some])
            y = np.zeros_like(mask)
            for i, (_, labels) in enumerate(some):
                y[i, : len(labels)] = labels
            step += 1
            for p, g, a, b in zip(m.parts(), _gradients(m, x, mask, y), first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= 0.01 * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return m


def main_texts(m: Labeller, pages: list[str | None]) -> list[str]:
    """The main text of each page: its blocks labelled as content, one per line."""
    found = [blocks(p or "") for p in pages]
    out = [""] * len(pages)
    order = sorted((i for i, f in enumerate(found) if f), key=lambda i: len(found[i]))
    while order:      # pages of like length share a batch, up to a fixed number of blocks
        size = 1
        while size < len(order) and (size + 1) * len(found[order[size]]) <= 4096:
            size += 1
        some, order = order[:size], order[size:]
        x, mask = _padded([vectors(found[i]) for i in some])
        score, _ = _forward(m, x, mask)
        for i, s in zip(some, score, strict=True):
            out[i] = "\n".join(t for (_, t), v in zip(found[i], s, strict=False) if v > 0)
    return out


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row; a null or empty page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                texts = main_texts(model, b.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [b.column("page_id"), b.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id bigint, url string, text string")
