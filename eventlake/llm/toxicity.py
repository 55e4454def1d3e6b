"""Toxic language found by a misspelling-tolerant lexicon and judged by its surroundings.

The lexicon is a trie of terms and word stems.  Every word of a text runs through Levenshtein
automata intersected with that trie: one walk tells whether the word is a term, or starts with a
stem, with at most one edit.  Each hit is weighed by its context window: a term in quotation marks
with no unquoted term near it is cited rather than hurled at someone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.logistic import fit_logistic, sigmoid

WORD = re.compile(r"[^\W_]+")
# A quotation stands between two marks of a kind in the same line, at most so many characters apart.
# By the blanks around them, marks that only close (5" wide) or only open are told from pairs.
LONGEST_QUOTATION = 400
QUOTATION = re.compile(
    r"""(?:(?<!\S)"|(?<!\w)"(?=\S)) [^"\n]{1,N} (?:(?<=\S)"(?!\w)|"(?!\S))
    | [“„”] (?=\S) [^“„”\n]{1,N} (?<=\S) [“”] (?!\w)
    | « [^«»\n]{1,N} »
    | (?<!\w) » (?=\S) [^«»\n]{1,N} (?<=\S) « (?!\w)""".replace("N", str(LONGEST_QUOTATION)),
    re.VERBOSE,
)
# Documents at or above this score count as toxic.
CUT = 0.7
# Shorter terms must be spelled exactly; one edit would turn them into other words.
SHORTEST_MISSPELLED = 5
STEM_LENGTHS = range(4, 10)
# One edit like any other, but at the letter reached last.
LAST = 2
# Words on each side of a hit that make up its context, and what remains of a cited term's weight.
WINDOW = 8
CITED = 0.1
# What a worker remembers before it starts anew.
REMEMBERED = 200_000


def any_last(stem: str) -> str:
    """``ab?*`` for the stem ``abc*``."""
    return stem[:-2] + "?*"


class Lexicon:
    """Weighted terms; ``abc*`` stands for every word that starts with ``abc``.

    A weight is the logarithm of how much likelier the term is in a toxic text.  ``misspelled``
    holds the weights of words one edit away from a term, or whose start is one edit away from a
    stem; it is low where ordinary words are spelled almost like the term.  Words that miss just the
    last letter of the stem ``abc*`` all start with ``ab``, which is often common, so they have a
    weight of their own, named ``ab?*``.

    The automaton's states are sets of (trie node, edits so far), where ``LAST`` stands for one edit
    that made the node's own letter.  They are worked out when first reached and kept, so a word costs
    one look-up for each character, and most words leave the automaton after a few.
    """

    def __init__(self, terms: dict[str, float], misspelled: dict[str, float] | None = None):
        self.terms = terms
        self.misspelled = misspelled or {}
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            (self.stems if term.endswith("*") else self.ends)[node] = term
        self.letters = {letter for node in self.children for letter in node}
        self._restart()

    def _restart(self) -> None:
        self.states: list[frozenset] = [self._closed({(0, 0)})]
        self.begun: list[list[tuple[str, int]]] = [[]]  # stems that end in each state
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, str], int] = {}
        self.seen: dict[str, float] = {}

    def _closed(self, state: set) -> frozenset:
        """Adds the nodes reached if the word lacks a letter."""
        skipped = {(child, LAST) for node, edits in state if not edits for child in self.children[node].values()}
        return frozenset(state | skipped)

    def _next(self, number: int, letter: str) -> int:
        step = (number, letter if letter in self.letters else "")
        if step not in self.moves:
            self.moves[step] = self._move(*step)
        return self.moves[step]

    def _move(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[number]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], min(edits, 1)))
            if not edits:
                reached.add((node, 1))  # a letter too many
                reached.update((child, LAST) for child in self.children[node].values())  # a wrong letter
        state = self._closed(reached)
        if state not in self.numbers:
            self.numbers[state] = len(self.states) if state else -1
            self.states.append(state)
            begun = [(self.stems[node], edits) for node, edits in state if node in self.stems]
            self.begun.append([(any_last(stem) if edits == LAST else stem, edits) for stem, edits in begun])
        return self.numbers[state]

    def almost(self, word: str) -> list[str]:
        """The terms that ``word`` misses by one edit; none if it matches a term as it is."""
        found = self._matches(word)
        return [] if any(not edits for _, edits in found) else [term for term, _ in found]

    def _matches(self, word: str) -> list[tuple[str, int]]:
        number, found = 0, []
        for letter in word:
            number = self._next(number, letter)
            if number < 0:
                return found
            found += self.begun[number]
        return found + [(self.ends[node], edits) for node, edits in self.states[number] if node in self.ends]

    def weight(self, word: str) -> float:
        """The weight of the best term that the lower-case ``word`` matches, or 0."""
        known = self.seen.get(word)
        if known is None:
            if len(self.seen) >= REMEMBERED or len(self.states) >= REMEMBERED:
                self._restart()
            known = self.seen[word] = self._weigh(word)
        return known

    def _weigh(self, word: str) -> float:
        best = 0.0
        for term, edits in self._matches(word):
            best = max(best, self.misspelled.get(term, 0.0) if edits else self.terms[term])
        return best

    def evidence(self, text: str | None) -> list[float]:
        """What speaks for abuse: whether any term is met, all weights, the largest, the length."""
        lower = (text or "").lower()
        if not any(map(self.weight, set(WORD.findall(lower)))):
            return [1.0, 0.0, 0.0, 0.0, 0.0]
        quotations = [m.span() for m in QUOTATION.finditer(lower)]
        hits, near, words = [], 0, 0
        for match in WORD.finditer(lower):
            if weight := self.weight(match[0]):
                while near < len(quotations) and quotations[near][1] <= match.start():
                    near += 1
                hits.append((words, weight, near < len(quotations) and quotations[near][0] < match.start()))
            words += 1
        weights = in_context(hits)
        return [1.0, 1.0, math.sqrt(sum(weights)), max(weights), math.log(words)]


def in_context(hits: list[tuple[int, float, bool]]) -> list[float]:
    """Weights of hits ``(word number, weight, quoted)`` once their windows are looked at."""
    hurled = [at for at, _, quoted in hits if not quoted]
    weights, near = [], 0
    for at, weight, quoted in hits:
        while near < len(hurled) and hurled[near] < at - WINDOW:
            near += 1
        alone = near == len(hurled) or hurled[near] > at + WINDOW
        weights.append(weight * CITED if quoted and alone else weight)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon's terms and the weights of the evidence it gathers from a text."""

    terms: dict[str, float]
    misspelled: dict[str, float]
    evidence: np.ndarray

    def lexicon(self) -> Lexicon:
        return Lexicon(self.terms, self.misspelled)


def fit_toxicity(labelled: DataFrame, size: int = 2_000) -> ToxicityModel:
    """Learn from a bounded table of ``text`` and ``label`` (1 is toxic); at most ``size`` terms.

    Near copies are counted once.  Without texts of both kinds every document scores 0.
    """
    sketched = labelled.withColumn("sketch", _sketch_udf()("text"))
    texts = sketched.groupBy("label", "sketch").agg(F.min("text").alias("text")).select("text", "label").persist()
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return ToxicityModel({}, {}, np.array([-50.0, 0.0, 0.0, 0.0, 0.0]))
    odds = totals[0] / totals[1]
    terms = choose_terms(telling_terms(texts, totals[1], totals[0], size), odds)
    misspelled = misspelled_weights(texts, terms, odds)

    def gather(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms, misspelled)
        for part in parts:
            yield pd.Series([lexicon.evidence(t) for t in part])

    rows = texts.select(F.pandas_udf(gather, "array<double>")("text").alias("found"), "label").collect()
    texts.unpersist()
    found = np.array([r["found"] for r in rows])
    return ToxicityModel(terms, misspelled, fit_logistic(found, np.array([r["label"] for r in rows]), penalty=1e-4))


def _sketch_udf():
    """The least hash of a text's three-word shingles, which near copies mostly share."""

    @F.pandas_udf("long")
    def sketch(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([least_shingle(t) for t in texts], dtype="int64")

    return sketch


def least_shingle(text: str) -> int:
    words = text.lower().split()
    shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    return min(xxhash.xxh64_intdigest(" ".join(s).encode("utf-8", "surrogatepass")) for s in shingles) >> 1


def telling_terms(texts: DataFrame, toxic: int, clean: int, size: int) -> list[tuple[str, int, int]]:
    """Words and word starts that toxic texts hold more often than chance allows, strongest first.

    Each comes with its number of toxic and of clean texts.  The strength is the log-likelihood
    ratio against an even spread; 10 is beyond what chance gives among a few hundred thousand words.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally = {0: Counter(), 1: Counter()}
        for part in parts:
            for text, label in zip(part["text"], part["label"]):
                words = {w for w in WORD.findall(text.lower()) if w.isalpha()}
                tally[label].update(words | {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n})
        for label, counts in tally.items():
            if counts:
                terms = pd.Series(list(counts), dtype=object)
                yield pd.DataFrame({"term": terms, "toxic": label, "texts": list(counts.values())})

    a, b, base = F.col("a"), F.col("b"), toxic / (toxic + clean)
    counted = texts.mapInPandas(count, "term string, toxic int, texts long").groupBy("term")
    counted = counted.agg(F.sum(F.col("texts") * F.col("toxic")).alias("a"), F.sum("texts").alias("held"))
    strong = counted.withColumn("b", F.col("held") - a).where(a > 3 * base * F.col("held"))
    gain = a * F.ln(a / F.col("held") / base) + F.when(b > 0, b * F.ln(b / F.col("held") / (1.0 - base))).otherwise(0.0)
    best = strong.withColumn("gain", gain).where("gain > 10").orderBy(F.desc("gain"), F.desc(F.length("term")), "term")
    return [(r["term"], r["a"], r["b"]) for r in best.limit(size).collect()]


def may_be_misspelled(term: str) -> bool:
    return len(term.rstrip("*")) >= SHORTEST_MISSPELLED


def choose_terms(found: list[tuple[str, int, int]], odds: float) -> dict[str, float]:
    """Weights of the terms, strongest first, without those that a stronger one already covers.

    Of a word and its starts with equal counts the word stays: its misspellings are easier to tell
    from other words.  A stem too short to be misspelled leaves longer terms in for their
    misspellings, at no more than its own weight.
    """
    counts = {term: (a, b) for term, a, b in found}
    kept: dict[str, float] = {}
    for term, a, b in found:
        root = term.rstrip("*")
        whole = [w for w in counts if term.endswith("*") and not w.endswith("*") and w.startswith(root)]
        if any(counts[w][0] >= 0.9 * a for w in whole):
            continue
        covers = [k for k in kept if root.startswith(k.rstrip("*"))]
        needed = may_be_misspelled(term) and not any(map(may_be_misspelled, covers))
        if (needed or not covers) and not any(k.startswith(root) for k in kept):
            kept[term] = min([max(0.0, math.log((a + 0.5) / (b + 0.5) * odds)), *map(kept.get, covers)])
    return kept


def misspelled_weights(texts: DataFrame, terms: dict[str, float], odds: float) -> dict[str, float]:
    """For each term, the weight of words that miss it by one edit, from the texts that hold such words."""
    lenient = {term: weight for term, weight in terms.items() if may_be_misspelled(term)}
    for stem in [term for term in lenient if term.endswith("*")]:
        lenient[any_last(stem)] = max(lenient.get(any_last(stem), 0.0), terms[stem])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact, tally = Lexicon(terms), Counter()
        for part in parts:
            for text, label in zip(part["text"], part["label"]):
                tally.update({(term, label) for w in set(WORD.findall(text.lower())) for term in exact.almost(w)})
        if tally:
            rows = [(*key, n) for key, n in tally.items()]
            yield pd.DataFrame(rows, columns=["term", "toxic", "texts"]).astype({"term": object})

    counted = texts.mapInPandas(count, "term string, toxic int, texts long").groupBy("term", "toxic")
    met = {(r["term"], r["toxic"]): r["n"] for r in counted.agg(F.sum("texts").alias("n")).collect()}
    return {
        t: min(most, max(0.0, math.log((met.get((t, 1), 0) + 1.0) / (met.get((t, 0), 0) + 0.1) * odds)))
        for t, most in lenient.items()
    }


def toxicity_of(model: ToxicityModel, text: Column, documents: DataFrame) -> Column:
    """The toxicity of each whole text, 0 to 1; an empty text scores like one without any term."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = shared.value.lexicon()
        for texts in parts:
            found = np.array([lexicon.evidence(t) for t in texts]).reshape(-1, 5)
            yield pd.Series(sigmoid(found @ shared.value.evidence))

    return score(text)
