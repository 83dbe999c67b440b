"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each is read as hashed counts of the
elements around it (tags, classes, ids, roles) and of its words. A
bidirectional LSTM carries what it has seen from both ends of the page to every
block and decides whether the block belongs to the article.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.html_blocks import Block, page_blocks
from tessera.llm.html_layouts import PageMaker
from tessera.llm.words import plain, word_hashes
from tessera.sources.tables import read_table

PATH_FEATURES, WORD_FEATURES, SHAPE_FEATURES = 160, 48, 4
FEATURES = PATH_FEATURES + WORD_FEATURES + SHAPE_FEATURES
STATE = 24
TRAINING_PAGES = 1000
#: Blocks read at once, padding included.
_BLOCKS_AT_ONCE = 1 << 14

_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@functools.lru_cache(maxsize=50_000)
def _path_features(path: tuple[str, ...]) -> np.ndarray:
    counts = np.zeros(PATH_FEATURES, np.float32)
    for depth, element in enumerate(reversed(path)):
        tag, _, attributes = element.partition(" ")
        named = " ".join(_NAMES.findall(attributes))
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())
        for word in [f"<{tag}", *words, *([f"in {tag}"] if not depth else [])]:
            counts[zlib.crc32(word.encode()) % PATH_FEATURES] = 1
    return counts


def block_features(blocks: list[Block]) -> np.ndarray:
    x = np.zeros((len(blocks), FEATURES), np.float32)
    for row, block in zip(x, blocks, strict=True):
        row[:PATH_FEATURES] = _path_features(block.path)
        words = word_hashes(plain).of(block.text)
        if len(words):
            row[PATH_FEATURES:-SHAPE_FEATURES] = np.bincount((words % WORD_FEATURES).astype(int), minlength=WORD_FEATURES) / len(words)
        row[-SHAPE_FEATURES:] = np.log1p(len(words)) / 4, block.link_chars / len(block.text), block.text[-1] in ".!?", 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """Two LSTMs, one from either end, and a logistic output over both states.
    Sequences are arrays of (step, page, feature) with a mask of real steps."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {}
        for way in ("down", "up"):
            self.weights |= {f"{way}_in": normal(FEATURES, 4 * STATE), f"{way}_state": normal(STATE, 4 * STATE)}
        self.weights |= {"out": normal(2 * STATE), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after every step, and what the gradient needs."""
        inputs = x @ self.weights[f"{way}_in"]
        states = np.zeros((*mask.shape, STATE), np.float32)
        state = cell = np.zeros((x.shape[1], STATE), np.float32)
        trace = []
        for t in range(len(x)) if way == "down" else range(len(x) - 1, -1, -1):
            gates = inputs[t] + state @ self.weights[f"{way}_state"]
            let_in, keep, let_out = (_sigmoid(gates[:, i * STATE : (i + 1) * STATE]) for i in range(3))
            new = np.tanh(gates[:, 3 * STATE :])
            real = mask[t][:, None]
            before, cell = cell, (keep * cell + let_in * new) * real
            shown = np.tanh(cell)
            trace.append((t, let_in, keep, let_out, new, before, shown, state))
            state = states[t] = let_out * shown * real
        return states, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Positive for blocks of the article."""
        both = np.concatenate([self._run(x, mask, way)[0] for way in ("down", "up")], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, main: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all real blocks."""
        runs = {way: self._run(x, mask, way) for way in ("down", "up")}
        both = np.concatenate([states for states, _ in runs.values()], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - main) * mask / mask.sum()
        found = {"out": np.einsum("tbs,tb->s", both, error), "bias": error.sum(keepdims=True).reshape(1)}
        for i, (way, (_, trace)) in enumerate(runs.items()):
            outer = error[:, :, None] * self.weights["out"][i * STATE : (i + 1) * STATE]
            recurrent = self.weights[f"{way}_state"]
            d_gates = np.zeros((*mask.shape, 4 * STATE), np.float32)
            d_recurrent = np.zeros_like(recurrent)
            d_state = d_cell = np.zeros((x.shape[1], STATE), np.float32)
            for t, let_in, keep, let_out, new, before, shown, state in reversed(trace):
                real = mask[t][:, None]
                d_state = (d_state + outer[t]) * real
                d_cell = (d_cell + d_state * let_out * (1 - shown**2)) * real
                d_gates[t] = np.hstack(
                    [
                        d_cell * new * let_in * (1 - let_in),
                        d_cell * before * keep * (1 - keep),
                        d_state * shown * let_out * (1 - let_out),
                        d_cell * let_in * (1 - new**2),
                    ]
                )
                d_recurrent += state.T @ d_gates[t]
                d_state, d_cell = d_gates[t] @ recurrent.T, d_cell * keep
            found[f"{way}_state"] = d_recurrent
            found[f"{way}_in"] = np.tensordot(x, d_gates, axes=([0, 1], [0, 1]))
        return found


def _sequences(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), FEATURES), np.float32)
    mask = np.zeros((longest, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, 1
    return x, mask


def fit_labeller(pages: int = TRAINING_PAGES, rounds: int = 8, rate: float = 0.01, seed: int = 5) -> BlockLabeller:
    """Learn from ``pages`` made-up pages by Adam, in batches of pages of about
    equal length."""
    maker, labeller = PageMaker(seed), BlockLabeller(seed)
    made = []
    for _ in range(pages):
        page, main = maker.page()
        blocks = page_blocks(page)
        made.append((block_features(blocks), np.array([block.text in main for block in blocks], np.float32)))
    made.sort(key=lambda page: len(page[0]))
    batches = []
    for i in range(0, pages, 40):
        x, mask = _sequences([x for x, _ in made[i : i + 40]])
        main = np.zeros_like(mask)
        for j, (_, own) in enumerate(made[i : i + 40]):
            main[: len(own), j] = own
        batches.append((x, mask, main))
    mean = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    square = {k: np.zeros_like(v) for k, v in labeller.weights.items()}
    steps = 0
    for turn in range(rounds):
        for i in maker.random.permutation(len(batches)):
            steps += 1
            for k, gradient in labeller.gradients(*batches[i]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * gradient
                square[k] = 0.99 * square[k] + 0.01 * gradient**2
                step = mean[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-8)
                labeller.weights[k] -= rate * (1 - turn / rounds) * step
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The article's blocks of each page, one per line."""
    blocks = [page_blocks(page) for page in pages]
    texts = [""] * len(pages)
    waiting = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while waiting:
        together = max(1, _BLOCKS_AT_ONCE // len(blocks[waiting[-1]]))
        now, waiting = waiting[-together:], waiting[:-together]
        scores = labeller.scores(*_sequences([block_features(blocks[i]) for i in now]))
        for column, i in enumerate(now):
            texts[i] = "\n".join(block.text for block, score in zip(blocks[i], scores[:, column], strict=False) if score > 0)
    return texts


def extract_text(
    pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` (the article, one line per block)
    and ``n_chars``, its code points.

    A null page and one without an article have an empty text. Repeated rows
    are read each; other columns are ignored; an empty table gives no rows.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = main_texts([page or "" for page in part.column(2).to_pylist()], shared.value)
                yield pa.record_batch(
                    {
                        "page_id": part.column(0),
                        "url": part.column(1),
                        "text": pa.array(texts, pa.string()),
                        "n_chars": pa.array([len(text) for text in texts], pa.int64()),
                    }
                )

    chosen = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return chosen.mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return extract_text(read_table(spark, folder, "pages"), fit_labeller())
