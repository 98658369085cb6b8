"""Main text of web pages: a recurrent labeller reads a page's blocks in order.

A page is cut into leaf blocks of text, each with the path of tags above it.  A
bidirectional LSTM in numpy reads the whole sequence, so each block is judged
with the blocks before and after it in view, and says whether it belongs to the
article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.layouts import labelled_pages
from shopflow.llm.text import append_columns, read_table

#: Tags that stand inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript svg iframe object head title select textarea button".split())
#: Those of them whose content is raw text, which only their own end tag or the end of the page ends.
RAW = frozenset("script style iframe title textarea".split())
#: An opening tag of the key closes an open element of the values.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
#: Block elements that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main nav ol p pre section table ul".split())

#: What stands in a tag behind its name.  As in browsers, a quote opens a value only behind an equals sign.
_ATTRIBUTES = r"""((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*)>?"""
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)" + _ATTRIBUTES, re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

PATH_BUCKETS, WORD_BUCKETS, NUMBERS, HIDDEN_UNITS = 192, 48, 5, 16
FEATURES = PATH_BUCKETS + WORD_BUCKETS + NUMBERS


def _bucket(word: str, buckets: int) -> int:
    return crc32(word.encode()) % buckets


def _closed(html: str, tag: str) -> dict[int, int]:
    """Where each element of a tag that has an end tag of its own ends, by the end of its opening tag."""
    ends, opened = {}, []
    for found in re.finditer(rf"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(/?)({tag})(?![^\s/>])" + _ATTRIBUTES,
                             html, re.S | re.I):
        if found[1] and opened:
            ends[opened.pop()] = found.end()
        elif found[2] and not found[1] and not (tag == "svg" and found[3].endswith("/")):
            opened.append(found.end())
    return ends


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's leaf blocks in order: names of tags, classes and ids above it, its text, characters inside links."""
    out: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    closed: dict[str, dict[int, int]] = {}
    linked = link = 0
    position = 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                out.append((tuple(n for _, names in stack for n in names), joined, linked))
        text.clear()
        linked = 0

    while True:
        found = _TOKEN.search(html, position)
        piece = html[position:found.start() if found else len(html)]
        if piece:
            text.append(piece)
            linked += len(piece) if link else 0
        if not found:
            break
        position = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == "a":
                link = 0 if found[1] else 1
            continue
        flush()
        link = 0
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in HIDDEN and tag != "head":
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, position)
                position = end.end() if end else len(html)
            else:
                if tag not in closed:
                    closed[tag] = _closed(html, tag)
                position = closed[tag].get(position, position)
            continue
        if tag in VOID:
            continue
        shut = CLOSES.get(tag, ())
        if stack and (stack[-1][0] in shut or (stack[-1][0] == "p" and tag in ENDS_P)):
            stack.pop()
        names = [tag]
        if "=" in found[3]:
            for attribute in _NAMES.findall(found[3]):
                names += _WORD.findall("".join(attribute).lower())
        stack.append((tag, tuple(names)))
    flush()
    return out


def features(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """A row per block: hashed names on its path, hashed words, and its length, links, place and punctuation."""
    x = np.zeros((len(page), FEATURES), np.float32)
    for i, (path, text, linked) in enumerate(page):
        for name in path:
            x[i, _name_bucket(name)] = 1
        words = text.lower().split()
        x[i, PATH_BUCKETS:PATH_BUCKETS + WORD_BUCKETS] = np.bincount(
            [_word_bucket(word) for word in words], minlength=WORD_BUCKETS) / len(words)
        size = len(text)
        x[i, -NUMBERS:] = (min(1.0, size / 400), min(1.0, size / 40), min(1.0, linked / size),
                           i / len(page), text[-1] in ".!?:;\"'")
    return x


@lru_cache(maxsize=10_000)
def _name_bucket(name: str) -> int:
    return _bucket(name, PATH_BUCKETS)


@lru_cache(maxsize=100_000)
def _word_bucket(word: str) -> int:
    return _bucket(word, WORD_BUCKETS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """One LSTM layer in each direction over a page's blocks, and a logistic output for each block."""

    def __init__(self, seed: int = 4):
        rng = np.random.default_rng(seed)
        h = HIDDEN_UNITS
        self.parts = {"out": rng.normal(0, 0.2, 2 * h), "shift": np.zeros(1)}
        for way in "fb":
            self.parts[f"{way}x"] = rng.normal(0, 0.1, (FEATURES, 4 * h))
            self.parts[f"{way}h"] = rng.normal(0, 0.2, (h, 4 * h))
            self.parts[f"{way}c"] = np.concatenate([np.ones(h), np.zeros(3 * h)])

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(len(p) for p in pages)
        x = np.zeros((longest, len(pages), FEATURES), np.float32)
        there = np.zeros((longest, len(pages), 1), np.float32)
        for i, page in enumerate(pages):
            x[:len(page), i] = page
            there[:len(page), i] = 1
        return x, there

    def _run(self, way: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step in page order; steps beyond a page's end leave the state at 0."""
        h = HIDDEN_UNITS
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        given = x @ self.parts[f"{way}x"] + self.parts[f"{way}c"]
        state, cell = np.zeros((x.shape[1], h)), np.zeros((x.shape[1], h))
        states, trace = np.zeros((len(x), x.shape[1], h)), []
        for t in steps:
            z = given[t] + state @ self.parts[f"{way}h"]
            forget, enter, leave = _sigmoid(z[:, :h]), _sigmoid(z[:, h:2 * h]), _sigmoid(z[:, 2 * h:3 * h])
            new = np.tanh(z[:, 3 * h:])
            before, was = cell, state
            cell = (forget * cell + enter * new) * there[t]
            squashed = np.tanh(cell)
            state = leave * squashed
            states[t] = state
            trace.append((t, forget, enter, leave, new, before, was, squashed))
        return states, trace

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        x, there = self._padded(pages)
        both = np.concatenate([self._run("f", x, there)[0], self._run("b", x, there)[0]], axis=2)
        p = _sigmoid(both @ self.parts["out"] + self.parts["shift"])
        return [p[:len(page), i] for i, page in enumerate(pages)]

    def _back(self, way: str, x: np.ndarray, there: np.ndarray, trace: list, wanted: np.ndarray, grads: dict) -> None:
        h = HIDDEN_UNITS
        state_grad, cell_grad = np.zeros((x.shape[1], h)), np.zeros((x.shape[1], h))
        z_grad = np.zeros((len(x), x.shape[1], 4 * h))
        hidden = np.zeros_like(self.parts[f"{way}h"])
        for t, forget, enter, leave, new, before, was, squashed in reversed(trace):
            d = wanted[t] + state_grad
            cell_grad = (cell_grad + d * leave * (1 - squashed ** 2)) * there[t]
            z_grad[t] = np.concatenate([cell_grad * before * forget * (1 - forget), cell_grad * new * enter * (1 - enter),
                                        d * squashed * leave * (1 - leave), cell_grad * enter * (1 - new ** 2)], axis=1)
            hidden += was.T @ z_grad[t]
            state_grad, cell_grad = z_grad[t] @ self.parts[f"{way}h"].T, cell_grad * forget
        grads[f"{way}h"] = hidden
        grads[f"{way}c"] = z_grad.sum(axis=(0, 1))
        grads[f"{way}x"] = x.reshape(-1, FEATURES).T @ z_grad.reshape(-1, 4 * h)

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 8, batch: int = 16,
            rate: float = 0.01, seed: int = 6) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items()}
        step, h = 0, HIDDEN_UNITS
        for epoch in range(epochs):
            order = rng.permutation(len(pages))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                x, there = self._padded([pages[r] for r in rows])
                y = np.zeros(there.shape[:2])
                for k, r in enumerate(rows):
                    y[:len(labels[r]), k] = labels[r]
                (ahead, f), (behind, b) = self._run("f", x, there), self._run("b", x, there)
                both = np.concatenate([ahead, behind], axis=2)
                error = (_sigmoid(both @ self.parts["out"] + self.parts["shift"]) - y) * there[:, :, 0] / there.sum()
                grads = {"out": np.einsum("tn,tnh->h", error, both), "shift": error.sum(keepdims=True).reshape(1)}
                wanted = error[:, :, None] * self.parts["out"]
                self._back("f", x, there, f, wanted[:, :, :h], grads)
                self._back("b", x, there, b, wanted[:, :, h:], grads)
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.parts[k] -= (rate * (1 - epoch / epochs)
                                      * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8))
        return self


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 1200) -> BlockLabeller:
    """The labeller, fitted to composed pages of many layouts whose article is known."""
    made = []
    for html, article in labelled_pages(pages):
        page = blocks(html)
        if page:
            made.append((features(page), np.array([text in article for _, text, _ in page], float)))
    return BlockLabeller().fit([x for x, _ in made], [y for _, y in made])


def main_texts(pages: list[str], model: BlockLabeller, together: int = 128) -> Iterator[str]:
    """The blocks that belong to the article, joined by a space, for each page in order."""
    for i in range(0, len(pages), together):
        cut = [blocks(p) for p in pages[i:i + together]]
        # Pages of similar length run together, so little of a batch is padding.
        order = sorted((k for k, page in enumerate(cut) if page), key=lambda k: len(cut[k]))
        texts = [""] * len(cut)
        for j in range(0, len(order), 32):
            part = order[j:j + 32]
            for k, p in zip(part, model.chances([features(cut[k]) for k in part])):
                texts[k] = " ".join(text for (_, text, _), chance in zip(cut[k], p) if chance >= 0.5)
        yield from texts


def extract_main_text(pages: DataFrame, model: BlockLabeller, column: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of each page, from its whole html; empty for a null or empty page or one without an article."""
    return append_columns(pages, column, {name: T.StringType()},
                          lambda: lambda html: [list(main_texts(html.to_pylist(), model))])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, trained_labeller()).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
