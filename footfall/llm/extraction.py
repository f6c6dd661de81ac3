"""Main text of web pages, by a recurrent labeller of their blocks.

A page is the sequence of its text blocks.  Each block is a vector of its hashed
tag path (tag names, classes and ids around it), its hashed words, its length and
how much of it is links.  A bidirectional LSTM reads the whole sequence in both
directions and says of each block whether it belongs to the article.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import words

# Comments, elements whose content isn't shown as text, tags, and declarations.
# An option may lack its end tag, and an svg that closes itself is empty.  A control without its end tag hides nothing.
_CONTROLS = ("button", "select", "template", "svg")
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<option\b[^>]*+>.*?(?:</option\s*>|(?=<(?:option|optgroup|hr)\b|</(?:optgroup|datalist|select)\b)|\Z)"
    r"|<(script|style|title|noscript|textarea|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)|"
    + "|".join(rf"<{c}\b[^>]*+>(?:(?!<{c}\b).)*?</{c}\s*>" for c in _CONTROLS) +
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr br input link meta source track area base col embed param".split()
)
_CLOSES_ITSELF = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())

PATH_ENTRIES, WORD_ENTRIES, HIDDEN = 160, 16, 12
_INPUTS = PATH_ENTRIES + WORD_ENTRIES + 4


class Block(NamedTuple):
    """A block's text, the names around it from the outside in, and the share of its characters in links."""

    text: str
    path: tuple[str, ...]
    linked: float


def blocks(page: str) -> list[Block]:
    """The blocks of text of an HTML page, in page order, with character references decoded."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    parts: list[str] = []
    in_link, linked, at = False, 0, 0

    def close() -> None:
        nonlocal linked
        joined = "".join(parts)
        if text := " ".join((html.unescape(joined) if "&" in joined else joined).split()):
            found.append(Block(text, path, min(1.0, linked / len(joined))))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        else:
            if tag in _CLOSES_ITSELF and stack and stack[-1][0] == tag:
                stack.pop()
            if not m[4].endswith("/") and tag != "hr" and tag not in _CONTROLS:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])) if m[4] else ""
                stack.append((tag, (tag, *re.findall(r"[a-z]+", names.lower()))))
        path = tuple(name for _, names in stack for name in names if name not in ("html", "body"))
    parts.append(page[at:])
    close()
    return found


def _path_vector(path: tuple[str, ...], known: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    if path not in known:
        if len(known) > 50_000:
            known.clear()
        vector = np.zeros(PATH_ENTRIES, np.float32)
        for name in path:
            spot = zlib.crc32(name.encode("utf-8", "replace"))
            vector[spot % PATH_ENTRIES] += 1.0 if spot >> 16 & 1 else -1.0
            vector[(spot >> 8) % PATH_ENTRIES] += 1.0 if spot >> 17 & 1 else -1.0
        known[path] = np.clip(vector, -2, 2)
    return known[path]


def _in_largest(page: list[Block], counts: np.ndarray) -> list[bool]:
    """Whether each block lies in the container that directly holds the most words outside links."""
    held: dict[tuple[str, ...], float] = {}
    for b, n in zip(page, counts.tolist()):
        held[b.path[:-1]] = held.get(b.path[:-1], 0.0) + n * (1 - b.linked)
    largest = max(held, key=held.__getitem__, default=())
    return [b.path[: len(largest)] == largest for b in page]


def vectors(page: list[Block], known: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    """One row of inputs per block."""
    out = np.zeros((len(page), _INPUTS), np.float32)
    encoded = [b.text.encode("utf-8", "replace") for b in page]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in encoded])))
    found = words(np.frombuffer(b"".join(encoded), np.uint8), bounds, fold_case=True)
    counts = np.diff(found.first)
    spots = np.repeat(np.arange(len(page)), counts) * WORD_ENTRIES + (found.hashes % np.uint64(WORD_ENTRIES)).astype(np.int64)
    bags = np.bincount(spots, minlength=len(page) * WORD_ENTRIES).reshape(len(page), WORD_ENTRIES)
    out[:, :PATH_ENTRIES] = [_path_vector(b.path, known) for b in page]
    out[:, PATH_ENTRIES:-4] = bags / np.sqrt(np.maximum(counts, 1))[:, None] * 0.3
    # Place, length and links count for more than any one name.
    out[:, -4] = _in_largest(page, counts)
    out[:, -4] *= 2
    out[:, -3] = np.log1p(counts) / 2
    out[:, -2] = [3 * b.linked for b in page]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(weights: np.ndarray, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Run an LSTM over ``x`` (step, page, input); ``trace`` collects what learning needs."""
    hidden = np.zeros((x.shape[1], HIDDEN), np.float32)
    cell, out = np.zeros_like(hidden), np.zeros((*x.shape[:2], HIDDEN), np.float32)
    drive = x @ weights[:-HIDDEN]
    for t in range(len(x)):
        gates = drive[t] + hidden @ weights[-HIDDEN:]
        opened, new = _sigmoid(gates[:, : 3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN :])
        take, keep, show = np.split(opened, 3, axis=1)
        before, cell = cell, keep * cell + take * new
        if trace is not None:
            trace.append((hidden, before, cell, take, keep, show, new))
        hidden = show * np.tanh(cell)
        out[t] = hidden
    return out


def _learned(weights: np.ndarray, x: np.ndarray, trace: list, wanted: np.ndarray) -> np.ndarray:
    """The gradient of the LSTM's weights, given that of its outputs."""
    gradient = np.zeros_like(weights)
    on_hidden = on_cell = np.zeros(wanted.shape[1:], np.float32)
    for t in range(len(x) - 1, -1, -1):
        hidden, before, cell, take, keep, show, new = trace[t]
        shown, on_hidden = np.tanh(cell), on_hidden + wanted[t]
        on_cell = on_cell + on_hidden * show * (1 - shown**2)
        gates = np.concatenate(
            (on_cell * new * take * (1 - take), on_cell * before * keep * (1 - keep), on_hidden * shown * show * (1 - show), on_cell * take * (1 - new**2)),
            axis=1,
        )
        gradient[:-HIDDEN] += x[t].T @ gates
        gradient[-HIDDEN:] += hidden.T @ gates
        on_hidden, on_cell = gates @ weights[-HIDDEN:].T, on_cell * keep
    return gradient


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, padded at the end, with the steps that turn each page around, and which steps are real."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), _INPUTS), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
    steps = np.arange(len(x))[:, None]
    return x, np.where(steps < sizes, sizes - 1 - steps, steps), steps < sizes


class Labeller:
    """The two LSTMs, and the weights that make a block's score from their outputs."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        shape = (_INPUTS + HIDDEN, 4 * HIDDEN)
        self.weights = [random.normal(0, 0.15, shape).astype(np.float32) for _ in range(2)]
        self.weights.append(random.normal(0, 0.3, 2 * HIDDEN + 1).astype(np.float32))

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """How sure it is, as log odds, that each block of each page is main text."""
        x, turn, _ = _batch(pages)
        column = np.arange(len(pages))
        back = _read(self.weights[1], x[turn, column])[turn, column]
        both = np.concatenate((_read(self.weights[0], x), back), axis=2)
        scores = both @ self.weights[2][:-1] + self.weights[2][-1]
        return [scores[: len(p), i] for i, p in enumerate(pages)]

    def learn(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 1000, together: int = 24, seed: int = 5) -> None:
        """Fit the weights to labelled pages with Adam."""
        random = np.random.default_rng(seed)
        mean, square = [np.zeros_like(v) for v in self.weights], [np.zeros_like(v) for v in self.weights]
        for step in range(1, steps + 1):
            picked = random.integers(0, len(pages), together)
            x, turn, real = _batch([pages[i] for i in picked])
            truth, column = np.zeros(real.shape, np.float32), np.arange(together)
            for i, p in enumerate(picked):
                truth[: len(labels[p]), i] = labels[p]
            traces: list[list] = [[], []]
            turned = x[turn, column]
            both = np.concatenate((_read(self.weights[0], x, traces[0]), _read(self.weights[1], turned, traces[1])[turn, column]), axis=2)
            wrong = (_sigmoid(both @ self.weights[2][:-1] + self.weights[2][-1]) - truth) * real / real.sum()
            wanted = wrong[:, :, None] * self.weights[2][:-1]
            gradients = [
                _learned(self.weights[0], x, traces[0], wanted[:, :, :HIDDEN]),
                _learned(self.weights[1], turned, traces[1], wanted[:, :, HIDDEN:][turn, column]),
                np.append((both * wrong[:, :, None]).sum(axis=(0, 1)), wrong.sum()),
            ]
            for w, g, m, s in zip(self.weights, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= (0.02 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


# Names that say what surrounds a block; pages for learning are laid out with them.
ARTICLE = ["article", "main", "div content", "div post body", "div entry content", "section story", "div article text", "main article", "div main"]
AROUND = {
    "before": ["nav ul li", "header", "header nav ul li", "div menu ul li", "div navbar", "div header", "div breadcrumb", "div banner", "div cookie notice", "div top bar"],
    "inside": ["div ad", "aside", "div promo", "div share social", "form", "div related ul li", "figure ad", "div newsletter form", "div advert"],
    "after": ["footer", "aside sidebar", "div sidebar ul li", "div comments", "section comments div comment p", "ol comment list li p", "div thread div post message p", "form",
              "div footer", "div related posts", "div copyright", "footer nav ul li", "div cookie consent", "div popup notice", "div advertisement"],
}
_PIECES = ["p", "p", "p", "p", "h1", "h2", "h3", "blockquote p", "ul li", "div", "pre", "table tr td"]
_TAGS = frozenset("article aside blockquote div figure footer form h1 h2 h3 header li main nav ol p pre section table td tr ul".split())
# Part of the pages for learning whose names say nothing: a quarter of these have only tags, the others names made by a tool.
UNNAMED = 0.6


def _renamer(random: np.random.Generator, unnamed: float) -> Callable[[str], list[str]]:
    """How a page writes the names around its blocks: as they are, as made-up letters, or not at all.

    Where names say nothing, only place, length, links and neighbours can tell an article from the rest.
    """
    kind, known = random.random(), {}

    def letters() -> str:
        return "".join(chr(97 + c) for c in random.integers(0, 26, random.integers(1, 7)))

    def rename(names: str) -> list[str]:
        if kind >= unnamed:
            return names.split()
        if names not in known:
            # Such pages are mostly nested div elements, each with a name of its own.
            tags = [n if n in ("ul", "ol", "li", "p", "form") or random.random() < 0.3 else "div" for n in names.split() if n in _TAGS]
            made = kind < 0.75 * unnamed
            known[names] = [x for t in tags for x in (t, *((letters() for _ in range(random.integers(1, 6))) if made and t == "div" else ()))]
        return known[names]

    return rename


def laid_out_pages(texts: list[str], pages: int = 2400, seed: int = 11, unnamed: float = UNNAMED) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Labelled pages for learning: stretches of ``texts`` in common layouts, with what surrounds an article."""
    random = np.random.default_rng(seed)
    found = [t.split() for t in texts if t.strip()] or [["text"]]

    def some(most: int) -> str:
        source = found[random.integers(len(found))]
        start, size = random.integers(len(source)), int(np.exp(random.uniform(0, np.log(most))))
        return " ".join(source[start : start + size])

    made, labels = [], []
    for _ in range(pages):
        rename = _renamer(random, unnamed)
        article = rename(ARTICLE[random.integers(len(ARTICLE))])
        outer = ["div", *(["wrapper"] if random.random() < 0.5 else [])] if random.random() < 0.4 else []
        if random.random() < 0.1:
            outer, article = ["table", "tr", "td"], []
        page: list[tuple[Block, int]] = []

        def add_around(place: str, under: list[str], least: int) -> None:
            for _ in range(random.integers(least, 4)):
                path = tuple(under + rename(AROUND[place][random.integers(len(AROUND[place]))]))
                path += ("p",) * int(path[-1] not in ("li", "p") and random.random() < 0.3)
                listed = path[-1] == "li" or random.random() < 0.2
                if under and random.random() < 0.15:
                    # A row of links without a container of its own.
                    page.append((Block(some(12), tuple(under), 0.9), 0))
                    continue
                for _ in range(random.integers(2, 8) if listed else 1):
                    page.append((Block(some(4 if listed else 40), path, float(listed or random.random() < 0.2)), 0))

        add_around("before", outer, 0)
        for i in range(random.integers(1, 14)):
            piece = ["h1"] if i == 0 and random.random() < 0.7 else _PIECES[random.integers(len(_PIECES))].split()
            page.append((Block(some(150), tuple(outer + article + piece), float(random.random() < 0.02)), 1))
            if random.random() < 0.15:
                add_around("inside", outer + article, 1)
        add_around("after", outer, 0)
        made.append([b for b, _ in page])
        labels.append(np.array([y for _, y in page], np.float32))
    return made, labels


def learned_labeller(texts: list[str]) -> Labeller:
    """A labeller fitted to pages laid out from ``texts``."""
    pages, labels = laid_out_pages(texts)
    known: dict[tuple[str, ...], np.ndarray] = {}
    labeller = Labeller()
    labeller.learn([vectors(p, known) for p in pages], labels)
    return labeller


def _agreed(page: list[Block], scores: np.ndarray) -> np.ndarray:
    """``scores`` after blocks in the same surroundings have voted: their mean counts twice as much as a block's own."""
    places: dict[tuple[tuple[str, ...], bool], int] = {}
    place = np.array([places.setdefault((b.path, b.linked > 0.5), len(places)) for b in page])
    return scores + 2 * (np.bincount(place, scores) / np.bincount(place))[place]


# Steps x pages that are labelled at once.
TOGETHER = 40_000


def main_texts(pages: list[str], labeller: Labeller, known: dict[tuple[str, ...], np.ndarray]) -> list[str]:
    """The main text of each page: its article blocks, with an empty line between them."""
    found = [blocks(p) for p in pages]
    order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
    out, at = [""] * len(pages), 0
    while at < len(order):
        end = at + 1
        while end < len(order) and len(found[order[end]]) * (end + 1 - at) <= TOGETHER:
            end += 1
        group = order[at:end]
        for i, scores in zip(group, labeller.scores([vectors(found[i], known) for i in group])):
            out[i] = "\n\n".join(b.text for b, s in zip(found[i], _agreed(found[i], scores)) if s > 0)
        at = end
    return out


def _extracted(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], np.ndarray] = {}
        for batch in (whole.slice(i, 256) for whole in batches for i in range(0, len(whole), 256)):
            texts = main_texts([p or "" for p in batch.column("html").to_pylist()], sent.value, known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return run


def extract(pages: DataFrame, *, sample_pages: int = 64, sample_chars: int = 20_000) -> DataFrame:
    """The main text of each of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: the blocks of the article in page
    order, white space within each turned into one space, with two line breaks
    between them.  It leaves out menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments.

    The labeller is fitted at the start of each run, to pages laid out from the
    words in the first ``sample_chars`` characters of at most ``sample_pages`` pages.  NULL or empty ``html`` gives an empty
    text.  Repeated rows are each extracted.
    """
    place = F.pmod(F.xxhash64("page_id"), F.lit(sample_pages))
    picked = pages.where("html IS NOT NULL").groupBy(place.alias("place")).agg(F.min_by(F.substring("html", 1, sample_chars), F.xxhash64("page_id", F.lit(1))).alias("html"))
    texts = [" ".join(b.text for b in blocks(r["html"])) for r in picked.orderBy("place").collect()]
    sent = pages.sparkSession.sparkContext.broadcast(learned_labeller(texts))
    return pages.select("page_id", "url", "html").mapInArrow(_extracted(sent), "page_id long, url string, text string")
