"""Toxicity scores from a lexicon that is learned from labels and found again when misspelled.

The lexicon is a set of stems that tell toxic documents from clean ones.  Its trie is intersected
with the Levenshtein automaton of one edit into a single table of transitions, which runs over all
words of a batch at once.  Hits between quotation marks count for less than hits outside of them.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areametrics.llm.characters import classify, code_points, letter_classes, pieces
from areametrics.llm.tables import is_held_out, read

#: At most so many labelled rows of each class are learned from, chosen by a hash of the id.
SAMPLE_ROWS = 3000
SHORTEST, LONGEST = 4, 12
#: Shorter words, down to so many letters, are terms only as a whole.
SHORTEST_WORD = 2
#: Terms of at least so many letters may have one edit; a shorter one is an edit away from too many words.
FUZZY_LENGTH = 5
#: A term, or a misspelled one, is so many times as common in toxic texts as in clean ones.
TELLING = 10
#: A log-likelihood ratio that chance reaches once in a hundred thousand words.
SURE = 20
#: A misspelled hit counts for a little less than an exact one.
FUZZY_WEIGHT = 0.8
#: A hit with quotation marks within so many characters on either side is a quotation, and weighs less.
QUOTE_WINDOW, QUOTE_WEIGHT = 60, 0.25
QUOTES = "\"“”„«»‹›"

DEAD, EXACT, FUZZY, START = 0, 1, 2, 3


@dataclass(frozen=True)
class Automaton:
    """``moves[state, class]`` over the letter classes of ``letters``; class 0 ends a word."""

    letters: str
    moves: np.ndarray


def compile_terms(terms: list[str], fuzzy_length: int = FUZZY_LENGTH, ordinary: Collection[str] = ()) -> Automaton:
    """An automaton that takes words beginning with a term, and words one edit away from a term
    of ``fuzzy_length`` letters or more, but for the ``ordinary`` ones.  Terms under four letters must be the whole word."""
    letters = "".join(sorted(set("".join([*terms, *ordinary]))))
    beginnings = {w[:n] for w in ordinary for n in range(len(w) + 1)}
    ends, whole, children = {}, set(), [{}]
    for term in terms:
        node = 0
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        if len(term) < SHORTEST:
            whole.add(node)
        else:
            ends[node] = len(term)

    def closed(items: set[tuple[int, int]]) -> frozenset:
        """With the nodes that are reached when a letter of the term is left out."""
        items = items | {(child, 1) for node, edits in items if edits == 0 for child in children[node].values()}
        return frozenset((n, e) for n, e in items if e == 0 or (n, 0) not in items)

    def step(state: frozenset, c: str | None) -> frozenset | int:
        if any(e == 0 and n in ends for n, e in state if n):
            return EXACT
        out = set()
        for node, edits in state:
            if c in children[node]:
                out.add((children[node][c], edits))
            if edits == 0:
                out.add((node, 1))
                out |= {(child, 1) for child in children[node].values()}
        if any(e == 0 and n in ends for n, e in out):
            return EXACT
        return closed(out) if out else DEAD

    start = (closed({(0, 0)}), "" if ordinary else None)
    numbers, queue, rows = {start: START}, [start], {}
    for state, read_so_far in queue:  # the letters are only kept while an ordinary word begins with them
        near = any(ends.get(n, 0) >= fuzzy_length for n, _ in state) and read_so_far not in ordinary
        row = [EXACT if any(e == 0 and n in whole for n, e in state) else FUZZY if near else DEAD]
        for c in [None, *letters]:
            to = step(state, c)
            if isinstance(to, frozenset):
                letters_read = None if c is None or read_so_far is None else read_so_far + c
                to = (to, letters_read if letters_read in beginnings else None)
                if to not in numbers:
                    numbers[to] = START + len(numbers)
                    queue.append(to)
            row.append(numbers[to] if isinstance(to, tuple) else to)
        rows[numbers[state, read_so_far]] = row
    moves = np.zeros((START + len(numbers), len(letters) + 2), dtype=np.int32)
    moves[EXACT], moves[FUZZY] = EXACT, FUZZY
    for n, row in rows.items():
        moves[n] = row
    return Automaton(letters, moves)


def in_quotations(codes: np.ndarray, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether the places ``found`` have quotation marks of their own text near them on both sides."""
    quotes = np.concatenate(([0], np.cumsum(np.isin(codes, [ord(q) for q in QUOTES]))))
    text = np.searchsorted(starts, found, side="right") - 1
    ends = np.append(starts[1:], len(codes))
    left, right = np.maximum(found - QUOTE_WINDOW, starts[text]), np.minimum(found + QUOTE_WINDOW, ends[text])
    return (quotes[found] > quotes[left]) & (quotes[right] > quotes[found])


def hits(automaton: Automaton, run: list[str], table: np.ndarray) -> np.ndarray:
    """For each text: exact hits outside quotations, exact hits inside, misspelled hits."""
    codes, starts = code_points([t.lower() for t in run])
    kinds = classify(codes, table)
    words = np.flatnonzero((kinds[1:] > 0) & (kinds[:-1] == 0)) + 1
    if kinds[0]:
        words = np.concatenate(([0], words))
    at, state = words, automaton.moves[START, kinds[words]]
    found, how = [], []
    offset = 1
    while len(at):
        done = (state == EXACT) | (state == FUZZY)
        found.append(at[done])
        how.append(state[done])
        going = state > FUZZY
        at, state = at[going], state[going]
        state = automaton.moves[state, kinds[at + offset]]  # a line feed ends the last word
        offset += 1
    found, how = np.concatenate(found or [words]), np.concatenate(how or [words])
    out = np.zeros((len(run), 3))
    if len(found):
        text = np.searchsorted(starts, found, side="right") - 1
        quoted = in_quotations(codes, starts, found)
        np.add.at(out, (text, np.where(how == FUZZY, 2, quoted.astype(int))), 1)
    return out


def count_hits(text: Column, automaton: Automaton) -> Column:
    """Array of the three counts of :func:`hits` for each text."""
    table = letter_classes(automaton.letters)

    @F.pandas_udf("array<double>")
    def counts(texts: pd.Series) -> pd.Series:
        parts = [hits(automaton, run, table) for _, run in pieces(texts)]
        return pd.Series(list(np.concatenate(parts)) if parts else [], dtype=object)

    return counts(text)


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton | None
    terms: tuple[str, ...] = ()
    weights: tuple[float, float] = (0.0, 0.0)

    def score(self, text: Column) -> Column:
        """Between 0 and 1; 0 if there was nothing to learn from."""
        if self.automaton is None:
            return F.lit(0.0)
        n = count_hits(text, self.automaton)
        bias, slope = self.weights
        return 1 / (1 + F.exp(-bias - slope * F.log1p(n[0] + QUOTE_WEIGHT * n[1] + FUZZY_WEIGHT * n[2])))


def _words(texts: pd.Series) -> pd.DataFrame:
    """The distinct words of each text, 2 letters and longer: those used outside quotations, and those used inside."""
    table, out = letter_classes(""), []
    for _, run in pieces(texts):
        run = [t.lower() for t in run]
        codes, starts = code_points(run)
        edges = np.flatnonzero(np.diff((classify(codes, table) > 0).astype(np.int8), prepend=0))
        first, end = edges[::2], edges[1::2]  # a line feed ends the last word
        first, end = first[end - first >= SHORTEST_WORD], end[end - first >= SHORTEST_WORD]
        text, joined = np.searchsorted(starts, first, side="right") - 1, "\n".join(run)
        found: list[tuple[set, set]] = [(set(), set()) for _ in run]
        for t, quoted, lo, hi in zip(text.tolist(), in_quotations(codes, starts, first).tolist(), first.tolist(), end.tolist()):
            found[t][quoted].add(joined[lo:hi])
        out += [(sorted(plain), sorted(quoted)) for plain, quoted in found]
    return pd.DataFrame(out, columns=["plain", "quoted"])


def _stems(words: Column) -> Column:
    """The distinct beginnings, 4 to 12 letters long, of words, and shorter words as they are."""
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.when(F.length(w) < SHORTEST, F.array(w)).otherwise(F.transform(
        F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST)))), lambda n: F.substring(w, 1, n))))))


def _covers(term: str, other: str) -> bool:
    """Whether all words that begin with ``other`` are found by ``term`` already."""
    return term == other or len(term) >= SHORTEST and other.startswith(term)


def _evidence(bad: Column, good: Column, all_bad: int, all_good: int) -> Column:
    """The log-likelihood ratio of a stem in ``bad`` toxic and ``good`` clean texts; 0 if it doesn't tell toxic ones."""
    total = all_bad + all_good

    def part(n: Column, of: int, among: Column) -> Column:
        return F.when(n > 0, n * (F.log(n) - F.log(among) + float(np.log(total / of)))).otherwise(0.0)

    have, lack = bad + good, total - bad - good
    ratio = 2 * (part(bad, all_bad, have) + part(good, all_good, have)
                 + part(all_bad - bad, all_bad, lack) + part(all_good - good, all_good, lack))
    return F.when(bad * all_good >= TELLING * good * all_bad, ratio).otherwise(0.0)


def learn_terms(words: DataFrame, bad: int, good: int, most_candidates: int = 5000) -> list[str]:
    """Stems that mark toxic documents: few that cover nearly all of them, and all very common ones.

    ``words`` has the ``plain`` and ``quoted`` words of ``bad`` toxic and ``good`` clean documents.
    Candidates tell toxic documents better than the best of as many stems would by chance, either by
    all of their uses or by those outside quotations.  The one that covers most documents not yet
    covered, and fewest clean ones, is taken again and again; at the end, only stems that are common
    in toxic documents are worth a place for one or two of them.  Stems of a tenth of the toxic documents
    that clean ones only quote are all taken: elsewhere they may stand alone.
    """
    plain = _stems(F.col("plain"))
    only_quoted = F.array_except(_stems(F.col("quoted")), plain)
    seen = words.select("doc_id", "toxic", F.inline(F.concat(
        F.transform(plain, lambda s: F.struct(s.alias("stem"), F.lit(0).alias("quoted"))),
        F.transform(only_quoted, lambda s: F.struct(s.alias("stem"), F.lit(1).alias("quoted"))))))
    toxic, outside = F.col("toxic"), 1 - F.col("quoted")
    counts = seen.groupBy("stem").agg(
        F.sum(toxic).alias("bad"), F.sum(1 - toxic).alias("good"),
        F.sum(toxic * outside).alias("plain_bad"), F.sum((1 - toxic) * outside).alias("plain_good")).persist()
    try:
        sizes = counts.groupBy((F.col("bad") + F.col("good")).alias("texts")).count().collect()
        evidence = F.greatest(*[_evidence(F.col(b), F.col(g), bad, good) for b, g in (("bad", "good"), ("plain_bad", "plain_good"))])
        best = counts.withColumn("evidence", evidence).where("evidence > 0 and bad > 1").orderBy(
            F.desc("evidence"), "stem").limit(most_candidates).collect()
    finally:
        counts.unpersist()
    as_common = np.zeros(bad + good + 2)
    for r in sizes:
        as_common[r["texts"]] = r["count"]
    as_common = np.cumsum(as_common[::-1])[::-1]  # stems in so many texts or more
    wrong = {r["stem"]: r["plain_good"] for r in best if r["evidence"] > 2 * np.log(as_common[r["bad"] + r["good"]])}
    rows = seen.where((toxic == 1) & F.col("stem").isin(list(wrong))).groupBy("stem").agg(F.collect_set("doc_id").alias("docs")).collect()
    left = {r["stem"]: set(r["docs"]) for r in rows}
    total = {s: len(d) for s, d in left.items()}
    terms: list[str] = []
    while left:
        best = max(left, key=lambda s: (len(left[s]) - 3 * wrong[s], total[s], len(s), s))
        if not left[best] or len(left[best]) < 3 and total[best] < bad / 50:
            break
        covered = set(left[best])
        terms.append(best)
        left = {s: d - covered for s, d in left.items() if s != best}
    for s in sorted(total, key=lambda s: (-total[s], -len(s), s)):
        if 10 * total[s] >= bad and not wrong[s] and not any(_covers(t, s) or _covers(s, t) for t in terms):
            terms.append(s)
    return [t for t in terms if not any(t != o and _covers(o, t) for o in terms)]


def ordinary_words(words: DataFrame, terms: list[str], bad: int, good: int) -> list[str]:
    """Words one edit away from a term that clean texts use as well, outside quotations, and that don't surely tell toxic ones."""
    toxic = F.col("toxic")
    counts = words.select("toxic", F.explode("plain").alias("word")).groupBy("word").agg(
        F.sum(toxic).alias("bad"), F.sum(1 - toxic).alias("good"))
    common = counts.where((F.col("good") > 0) & (_evidence(F.col("bad"), F.col("good"), bad, good) < SURE))
    return sorted(r["word"] for r in common.where(count_hits(F.col("word"), compile_terms(terms))[2] > 0).collect())


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of documents that are not held out.

    At most ``sample_rows`` rows of each class are used.  Labels without a document, and documents
    without a text, teach nothing.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for c in (0, 1)]
    sample = docs.where("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        bad, good = sizes.get(1, 0), sizes.get(0, 0)
        if not bad or not good:
            return ToxicityModel(None)
        words = sample.select("doc_id", "toxic", F.pandas_udf(_words, "plain array<string>, quoted array<string>")("text").alias("w")).select(
            "doc_id", "toxic", "w.*").persist()
        try:
            terms = learn_terms(words, bad, good)
            if not terms:
                return ToxicityModel(None)
            automaton = compile_terms(terms, ordinary=ordinary_words(words, terms, bad, good))
        finally:
            words.unpersist()
        rows = sample.select("toxic", count_hits(F.col("text"), automaton).alias("n")).collect()
    finally:
        sample.unpersist()
    n, y = np.array([r["n"] for r in rows]), np.array([r["toxic"] for r in rows], dtype=float)
    x = np.log1p(n @ np.array([1, QUOTE_WEIGHT, FUZZY_WEIGHT]))
    return ToxicityModel(automaton, tuple(terms), tuple(_logistic(np.column_stack((np.ones(len(y)), x)), y)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 50) -> list[float]:
    """Weights of a logistic regression with both classes weighing the same, by Newton's method."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty @ w
        w = w - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return [float(v) for v in w]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 up).

    The score depends on the text alone; NULL and empty texts get the score of a text without hits.
    """
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    docs = read(spark, tables_dir, "documents")
    return score(docs, fit(docs, read(spark, tables_dir, "labels")))
