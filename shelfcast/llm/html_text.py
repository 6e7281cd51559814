"""Main text of web pages: a recurrent network labels every block of a page."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import small_batches

# The network is fitted on at most so many pages, those with the smallest hash of page_id.
FIT_PAGES = 300
# Longer pages are learnt in stretches of so many blocks, which bounds the steps of one pass.
STRETCH = 256
ROUNDS = 120
TAG_SLOTS, WORD_SLOTS, UNITS = 64, 32, 12

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    # A quote opens a value only after "="; one that never closes is an ordinary character.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>(?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*))>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[^\W_]+")

# Elements that run inside a line of text, and those that never have content.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
                   " sup time tt u var wbr br img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Marks of content and of what surrounds it, for the labels that the network is fitted on.
CONTENT = frozenset("article main".split())
SURROUND = frozenset("head title nav header footer aside form button menu dialog iframe ad ads advert advertisement banner"
                     " sidebar cookie cookies consent notice comment comments popup promo share related breadcrumb".split())


class Block(NamedTuple):
    """A stretch of text within one block element; ``path`` names the open elements and their classes."""

    path: tuple[str, ...]
    text: str
    linked: int


def page_blocks(page: str) -> list[Block]:
    """Split a page into its blocks of text, without scripts, styles, comments and markup."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = place = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(name for tag, names in open_tags if tag not in INLINE for name in (tag, *names))
            blocks.append(Block(path, text, linked))
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(page):
        text = page[place:found.start()]
        place = found.end()
        if text:
            parts.append(text)
            linked += len(text) * any(tag == "a" for tag, _ in open_tags)
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
        else:
            close_block()
        if found[2]:
            at = max((k for k, (name, _) in enumerate(open_tags) if name == tag), default=None)
            if at is not None:
                del open_tags[at:]
        elif tag not in VOID:
            if tag not in INLINE and any(name == "p" for name, _ in open_tags):  # a block ends an open paragraph
                del open_tags[max(k for k, (name, _) in enumerate(open_tags) if name == "p"):]
            names = " ".join(filter(None, (part for group in _NAMES.findall(found[4] or "") for part in group)))
            open_tags.append((tag, tuple(_WORD.findall(names.lower()))))
    parts.append(page[place:])
    close_block()
    return blocks


def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % slots


def block_vectors(blocks: list[Block], hide: frozenset[str] = frozenset()) -> np.ndarray:
    """Hashed tag path, hashed words, length, share of links and place of every block."""
    vectors = np.zeros((len(blocks), TAG_SLOTS + WORD_SLOTS + 4), np.float32)
    for at, block in enumerate(blocks):
        for name in block.path:
            if name not in hide:
                vectors[at, _slot(name, TAG_SLOTS)] = 1
        words = block.text.lower().split()
        slots = np.bincount([_slot(word, WORD_SLOTS) for word in words], minlength=WORD_SLOTS)
        vectors[at, TAG_SLOTS:-4] = slots / len(words)
        vectors[at, -4:] = (np.log1p(len(words)) / 5, block.linked / len(block.text), at / len(blocks), 1)
    return vectors


def labels_from_structure(blocks: list[Block], marked: bool = True) -> np.ndarray:
    """Content blocks of pages that mark their article; other pages have none. If not ``marked``, all that nothing marks as surroundings."""
    return np.array([(not marked or bool(CONTENT.intersection(b.path))) and not SURROUND.intersection(b.path) for b in blocks], np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page, so each label depends on the whole page."""

    def __init__(self, width: int, units: int = UNITS, seed: int = 7):
        random = np.random.default_rng(seed)
        shape = {"in": (width, 4 * units), "back": (units, 4 * units)}
        self.weights = {f"{way}_{part}": random.normal(0, size[0] ** -0.5, size).astype(np.float32)
                        for way in ("left", "right") for part, size in shape.items()}
        self.weights["out"] = random.normal(0, 0.1, (2 * units + 1, 1)).astype(np.float32)
        self.units = units

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over (page, step, feature), and what learning needs."""
        u, steps = self.units, range(x.shape[1])
        gates_in = x @ self.weights[f"{way}_in"]
        h, c = np.zeros((2, len(x), u), np.float32)
        states, trace = np.zeros((len(x), x.shape[1], u), np.float32), []
        for t in steps if way == "left" else reversed(steps):
            g = gates_in[:, t] + h @ self.weights[f"{way}_back"]
            i, f, o, n = _sigmoid(g[:, :u]), _sigmoid(g[:, u:2 * u] + 1), _sigmoid(g[:, 2 * u:3 * u]), np.tanh(g[:, 3 * u:])
            on = mask[:, t, None]
            new = f * c + i * n
            trace.append((t, h, c, i, f, o, n, new, on))
            c = on * new
            h = on * o * np.tanh(new)
            states[:, t] = h
        return states, trace

    def predict(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of each block to be content."""
        states = [self._run(way, x, mask)[0] for way in ("left", "right")]
        return _sigmoid(np.concatenate([*states, np.ones((*mask.shape, 1), np.float32)], axis=2) @ self.weights["out"])[..., 0]

    def _gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        u = self.units
        runs = {way: self._run(way, x, mask) for way in ("left", "right")}
        top = np.concatenate([runs["left"][0], runs["right"][0], np.ones((*mask.shape, 1), np.float32)], axis=2)
        error = (_sigmoid(top @ self.weights["out"]) - y[..., None]) * mask[..., None] / mask.sum()
        found = {"out": np.einsum("pth,pto->ho", top, error)}
        to_states = error @ self.weights["out"].T
        for k, (way, (_, trace)) in enumerate(runs.items()):
            back = self.weights[f"{way}_back"]
            d_in, d_back = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(back)
            dh, dc = np.zeros((2, len(x), u), np.float32)
            for t, h, c, i, f, o, n, new, on in reversed(trace):
                dh = on * (dh + to_states[:, t, k * u:(k + 1) * u])
                squashed = np.tanh(new)
                dc = on * dc + dh * o * (1 - squashed ** 2)
                dg = np.concatenate([dc * n * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o),
                                     dc * i * (1 - n ** 2)], axis=1)
                d_in += x[:, t].T @ dg
                d_back += h.T @ dg
                dh, dc = dg @ back.T, dc * f
            found |= {f"{way}_in": d_in, f"{way}_back": d_back}
        return found

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int = ROUNDS, rate: float = 0.02) -> None:
        """Adam over the whole sample at once; ``batches`` hold vectors, mask and labels."""
        blocks = sum(mask.sum() for _, mask, _ in batches)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, rounds + 1):
            total = {name: np.zeros_like(w) for name, w in self.weights.items()}
            for x, mask, y in batches:
                for name, gradient in self._gradients(x, mask, y).items():
                    total[name] += gradient * (mask.sum() / blocks)
            for name, gradient in total.items():
                mean[name] += 0.1 * (gradient - mean[name])
                spread[name] += 0.01 * (gradient ** 2 - spread[name])
                self.weights[name] -= rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-8)


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, rows))
    x = np.zeros((len(rows), longest, *rows[0].shape[1:]), np.float32)
    mask = np.zeros((len(rows), longest), np.float32)
    for k, row in enumerate(rows):
        x[k, :len(row)], mask[k, :len(row)] = row, 1
    return x, mask


def _fit_batches(pages: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Every block of the pages (vectors, labels), padded among stretches of similar length."""
    alike = defaultdict(list)
    for vectors, labels in pages:
        for start in range(0, len(labels), STRETCH):
            stretch = slice(start, start + STRETCH)
            alike[len(labels[stretch]).bit_length()].append((vectors[stretch], labels[stretch]))
    return [(*_padded([vectors for vectors, _ in group]), _padded([labels for _, labels in group])[0])
            for group in alike.values()]


def fit_block_labeller(pages: DataFrame, fit_pages: int = FIT_PAGES) -> BlockLabeller:
    """Fit the network on pages that mark their article.

    Each page is learnt twice, the second time with the marks of content hidden from the
    network, so it also knows articles by what surrounds them. In a collection where no page of the sample
    marks an article, everything outside menus, footers and other marked surroundings counts as content.
    """
    numbers = pages.select(F.col("page_id").cast("long").alias("page_id")).where("page_id is not null").distinct()
    chosen = [row.page_id for row in numbers.orderBy(F.xxhash64("page_id"), "page_id").limit(fit_pages).collect()]
    # Only now the texts, one for each of these pages.
    sample = (pages.where(F.col("page_id").cast("long").isin(chosen)).groupBy(F.col("page_id").cast("long").alias("page_id"))
              .agg(F.min(F.col("html").cast("string")).alias("html")).orderBy("page_id").collect())
    split = [blocks for blocks in (page_blocks(row.html or "") for row in sample) if blocks]
    network = BlockLabeller(TAG_SLOTS + WORD_SLOTS + 4)
    labelled = [(blocks, labels) for blocks in split if (labels := labels_from_structure(blocks)).any()]
    labelled = labelled or [(blocks, labels_from_structure(blocks, marked=False)) for blocks in split]
    if labelled:
        network.fit(_fit_batches([(block_vectors(blocks, hide), labels)
                                  for hide in (frozenset(), CONTENT) for blocks, labels in labelled]))
    return network


def _extract(network: BlockLabeller):
    def texts(pages: list[list[Block]]) -> list[str]:
        found = [""] * len(pages)
        order = sorted((k for k, blocks in enumerate(pages) if blocks), key=lambda k: len(pages[k]))
        for start in range(0, len(order), 64):  # pages of similar length share a batch
            group = order[start:start + 64]
            chances = network.predict(*_padded([block_vectors(pages[k]) for k in group]))
            for k, chance in zip(group, chances):
                found[k] = "\n\n".join(block.text for block, p in zip(pages[k], chance) if p >= 0.5)
        return found

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                found = texts([page_blocks(page.as_py() or "") for page in batch.column("html")])
                yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                       pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])
    return extract


def extract_main_text(pages: DataFrame, network: BlockLabeller | None = None) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Reads ``page_id``, ``url`` and ``html``; a null page is empty. Every block that the network
    takes for content is kept whole, with character references decoded and white space reduced
    to single blanks, and blocks are joined by an empty line. Repeated rows give repeated results, an empty table
    gives an empty one, and other columns are ignored. Very long pages are read whole.
    """
    network = network or fit_block_labeller(pages)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.transform(small_batches).mapInArrow(_extract(network), "page_id long, url string, text string, n_chars long")
