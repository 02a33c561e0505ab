"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines between two classes at a time, over the share of each
three-letter sequence in the text.  A text is scored by looking up its sequences in one table of weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areametrics.llm.characters import code_points, pieces
from areametrics.llm.shingles import mixed
from areametrics.llm.tables import is_held_out, read

#: Languages of one family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sk", "uk"),
}
UNKNOWN = "und"
#: At most so many labelled rows of each language are learned from, chosen by a hash of the id.
SAMPLE_ROWS = 400
#: Sequences of any script are hashed into so many places, of which so many are weighed, equally many for each language.
PLACES = 2**18
SEQUENCES = 4000


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each Unicode code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def sequences(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Place of each three-character sequence in the run, and the text that it belongs to.

    Runs of other characters count as one space; a sequence has at least one letter.
    """
    codes, starts = code_points([t.lower() for t in run])
    is_letter = letters()[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    places = np.flatnonzero(keep)
    k = np.concatenate(([0], np.where(is_letter[places], codes[places], 0), [0, 0])).astype(np.uint64)
    packed = ((k[:-2] << np.uint64(42)) | (k[1:-1] << np.uint64(21)) | k[2:])[:len(places)]
    text = np.searchsorted(starts, places, side="right") - 1
    useful = packed > 0
    return (mixed(packed[useful]) % np.uint64(PLACES)).astype(np.int32), text[useful]


@dataclass(frozen=True)
class LanguageModel:
    """``pairs[i]`` names two classes; column i of ``weights`` is positive for the first of them."""

    langs: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, margins: np.ndarray, classes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most, by summed margins, and how sure that is."""
        if len(classes) == 1:
            return np.zeros(len(margins), dtype=int), np.ones(len(margins))
        sums = np.zeros((len(margins), len(classes)))
        for i, (a, b) in enumerate(self.pairs):
            if a in classes and b in classes:
                m = np.clip(margins[:, i], -3, 3)
                sums[:, classes.index(a)] += m
                sums[:, classes.index(b)] -= m
        order = np.sort(sums, axis=1)
        return sums.argmax(axis=1), 1 / (1 + np.exp(-(order[:, -1] - order[:, -2])))

    def predict(self, run: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.langs:
            return np.full(len(run), UNKNOWN, dtype=object), np.zeros(len(run))
        grams, text = sequences(run)
        total = np.bincount(text, minlength=len(run))
        sums = np.column_stack([np.bincount(text, w[grams], minlength=len(run)) for w in self.weights.T]
                               or [np.zeros(len(run))])
        margins = sums / np.maximum(total, 1)[:, None] + (self.bias if len(self.bias) else 0)
        families = sorted({"family " + family_of(x) for x in self.langs})
        family, sure = self.decide(margins, families)
        lang, score = np.full(len(run), UNKNOWN, dtype=object), np.zeros(len(run))
        for i, name in enumerate(families):
            inside = [x for x in self.langs if "family " + family_of(x) == name]
            which, surer = self.decide(margins, inside)
            mine = (family == i) & (total > 0)
            lang[mine], score[mine] = np.array(inside, dtype=object)[which[mine]], (sure * surer)[mine]
        return lang, score


def support_vectors(x: np.ndarray, y: np.ndarray, c: float = 10.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear SVM with squared hinge loss, by dual coordinate descent."""
    x = np.column_stack((x, np.ones(len(x))))
    w, alpha, square = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(axis=1) + 0.5 / c
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(x)):
            slope = y[i] * (x[i] @ w) - 1 + alpha[i] * 0.5 / c
            new = max(alpha[i] - slope / square[i], 0.0)
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from text and lang of documents that are not held out, ``sample_rows`` of each language.

    Rows without a text or language, and texts without letters, teach nothing.
    """
    @F.pandas_udf("array<int>")
    def counted(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            grams, n = np.unique(sequences([text])[0], return_counts=True)
            out.append(np.concatenate((grams, n)).astype(np.int32))
        return pd.Series(out, dtype=object)

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~is_held_out(F.col("doc_id")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= sample_rows)
    rows = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "lang", counted("text").alias("grams")).collect()
    rows = [r for r in rows if r["grams"]]  # a filter in the plan would count every document before the join
    if not rows:
        return LanguageModel((), (), np.zeros((PLACES, 0), dtype=np.float32), np.zeros(0))
    found = sorted({r["lang"] for r in rows})
    shares = np.zeros((len(found), PLACES))
    parts = [np.split(np.array(r["grams"]), 2) for r in rows]
    for r, (grams, n) in zip(rows, parts):
        shares[found.index(r["lang"]), grams] += n / n.sum()
    overall = shares.sum(axis=0)
    top = np.unique(np.argsort(-shares, axis=1, kind="stable")[:, :max(1, SEQUENCES // len(found))])
    place = np.full(PLACES, -1)
    place[top] = np.arange(len(top))
    scale = 1 / np.sqrt(np.maximum(overall[top] / len(rows), 1e-6))
    x = np.zeros((len(rows), len(top)))
    for i, (grams, n) in enumerate(parts):
        at = place[grams]
        x[i, at[at >= 0]] = n[at >= 0] / n.sum()
    x *= scale
    lang = np.array([r["lang"] for r in rows])
    family = np.array(["family " + family_of(r["lang"]) for r in rows])
    pairs = [(p, family) for p in combinations(sorted({"family " + family_of(v) for v in found}), 2)]
    pairs += [(p, lang) for p in combinations(found, 2) if family_of(p[0]) == family_of(p[1])]
    weights, bias = np.zeros((PLACES, len(pairs)), dtype=np.float32), np.zeros(len(pairs))
    for i, ((a, b), of) in enumerate(pairs):
        rows_of = (of == a) | (of == b)
        w, bias[i] = support_vectors(x[rows_of], np.where(of[rows_of] == a, 1.0, -1.0))
        weights[top, i] = w * scale
    return LanguageModel(tuple(found), tuple(p for p, _ in pairs), weights, bias)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1).

    NULL texts and texts without a letter get ``und`` and 0.
    """
    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(run) for _, run in pieces(texts)]
        return pd.DataFrame({"lang": [x for p in parts for x in p[0]], "score": [float(x) for p in parts for x in p[1]]})

    guessed = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), guess("text").alias("g"))
    return guessed.select("doc_id", "held_out", F.col("g.lang").alias("lang_pred"), F.col("g.score").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those with a known one."""
    docs = read(spark, tables_dir, "documents")
    return identify(docs, fit(docs))
