"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

Each block is main text or not, judged by the elements around it, by its own text, and by its
neighbours.  Weights are fitted to labelled pages; Viterbi decoding finds the best labels of a page.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.html_blocks import Block, leaf_blocks
from areametrics.llm.labelled_pages import labelled_page
from areametrics.llm.tables import read

TRAINING_PAGES = 600


@dataclass(frozen=True)
class BlockLabeller:
    """``weights`` count for label 1; ``moves[a][b]`` for a block of label b after one of label a."""

    weights: dict[str, float]
    bias: float
    moves: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The best sequence of labels, by Viterbi's algorithm."""
        (m00, m01), (m10, m11) = self.moves
        no, yes, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = self.bias + sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from_no, from_yes = (no + m00 < yes + m10), (no + m01 < yes + m11)
                back.append((from_no, from_yes))
                no, yes = max(no + m00, yes + m10), max(no + m01, yes + m11)
            yes += own
        out = [int(yes > no)] if blocks else []
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]


def fit(pages: list[tuple[list[Block], list[int]]], steps: int = 250, ridge: float = 0.02) -> BlockLabeller:
    """Weights that make the given labels likeliest, by gradient steps on all pages at once."""
    names = sorted({f for blocks, _ in pages for b in blocks for f in b.features})
    at = {f: i for i, f in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names) + 1), dtype=np.float32)
    y, real = np.zeros((len(pages), longest), dtype=int), np.zeros((len(pages), longest), dtype=bool)
    for p, (blocks, labels) in enumerate(pages):
        for t, block in enumerate(blocks):
            x[p, t, [at[f] for f in block.features]] = 1
        x[p, :len(blocks), -1] = 1
        y[p, :len(blocks)], real[p, :len(blocks)] = labels, True
    both = real[:, 1:] & real[:, :-1]
    seen = np.array([[(both & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(names) + 1 + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        own, moves = x @ theta[:-4].astype(np.float32), theta[-4:].reshape(2, 2)
        scores = np.stack((np.zeros_like(own), own), axis=2).astype(float)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            later = behind[:, t + 1] + scores[:, t + 1]
            on = np.logaddexp(moves[:, 0] + later[:, :1], moves[:, 1] + later[:, 1:])
            behind[:, t] = np.where(both[:, t, None], on, 0)
        total = ahead[:, 0] + behind[:, 0]
        total = np.logaddexp(total[:, 0], total[:, 1])[:, None]
        likely = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total) * real
        slope = np.tensordot((y - likely) * real, x, axes=2)
        pair = ahead[:, :-1, :, None] + moves + (behind + scores)[:, 1:, None, :] - total[:, :, None, None]
        expected = (np.exp(np.where(both[:, :, None, None], pair, -np.inf))).sum(axis=(0, 1))
        slope = np.concatenate((slope, (seen - expected).ravel())) / len(pages) - ridge * theta / 10
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    moves = tuple(tuple(float(v) for v in row) for row in theta[-4:].reshape(2, 2))
    return BlockLabeller({f: float(w) for f, w in zip(names, theta)}, float(theta[-5]), moves)


@lru_cache(maxsize=1)
def standard_labeller() -> BlockLabeller:
    """Fitted to the labelled pages that come with the library."""
    pages = [labelled_page(seed) for seed in range(TRAINING_PAGES)]
    return fit([(leaf_blocks(page), labels) for page, labels in pages])


def main_text(page: str | None, labeller: BlockLabeller) -> str:
    blocks = leaf_blocks(page or "")
    return "\n".join(b.text for b, label in zip(blocks, labeller.labels(blocks)) if label)


def extract(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``, the text's code points.

    Main blocks are joined in page order by line feeds.  NULL and empty pages, and pages without main
    text, get an empty text.  Other columns are ignored.
    """
    labeller = labeller or standard_labeller()

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, labeller) for page in column], dtype=object)

    return pages.select("page_id", "url", text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(read(spark, tables_dir, "pages"))
