"""Texts of an Arrow batch as numpy arrays of characters or bytes, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: A batch is worked off in pieces of about this many characters (a longer text is a piece of its own).
PIECE = 250_000
#: No code point from here on is a letter.
LETTERS_END = 0x34000


def pieces(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts, each with the place of its first; NULL counts as empty."""
    first, size, run = 0, 0, []
    for text in texts:
        text = text or ""
        if run and size + len(text) > PIECE:
            yield first, run
            first, size, run = first + len(run), 0, []
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def code_points(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the run, a line feed after each text, and where each text starts."""
    joined = "\n".join(run) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(t) + 1 for t in run])[:-1])).astype(np.int64)


def letter_classes(letters: str) -> np.ndarray:
    """For each code point: 0 if not a letter, n + 2 for the n-th of ``letters``, else 1."""
    table = np.fromiter((chr(c).isalpha() for c in range(LETTERS_END)), dtype=np.uint8, count=LETTERS_END)
    table = table.astype(np.min_scalar_type(len(letters) + 2))
    for n, c in enumerate(letters):
        table[ord(c)] = n + 2
    return table


def classify(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Classes of characters; the last entry of the table stands for all code points beyond it."""
    return table[np.minimum(codes, len(table) - 1)]
