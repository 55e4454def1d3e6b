"""Language identification: known words first, then ever shorter character n-grams.

A word seen in the learning documents scores by its log frequency in each language.  An unseen
word is scored by its n-grams of four characters, or of three, two or one if no longer one is
known.  The word scores add up over the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.prefix_sums import hashed_unit

UNKNOWN = "und"
LONGEST_GRAM = 4
WORD = re.compile(r"[^\W\d_]+")
# Words, and scores of words, that a worker remembers; beyond that it starts anew.
REMEMBERED = 200_000
REMEMBERED_SCORES = 20_000_000
# Scores of a table that are laid out in full at most.
LAID_OUT = 4_000_000


def grams_of(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked, so that endings differ from middles."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies per language, of words (table 0) and of n-grams (table n).

    Most entries occur in few languages.  So a table holds ``rare``, the scores of what a language
    lacks, and for each entry only the languages that have it and what they score above that.  With few
    languages the scores are also laid out in full, which is faster to read.
    """

    def __init__(self, languages: list[str], counts: dict[int, dict[str, dict[str, int]]]):
        self.languages = languages
        self.rows: list[dict[str, int]] = []
        self.rare: list[np.ndarray] = []
        self.starts: list[list[int]] = []
        self.having: list[np.ndarray] = []
        self.above: list[np.ndarray] = []
        self.full: list[np.ndarray | None] = []
        place = {lang: number for number, lang in enumerate(languages)}
        for n in range(LONGEST_GRAM + 1):
            table = counts.get(n, {})
            having = np.fromiter((place[lang] for c in table.values() for lang in c), dtype=np.int32)
            times = np.fromiter((t for c in table.values() for t in c.values()), dtype=float)
            total = np.bincount(having, weights=times, minlength=len(languages))
            self.rows.append({key: row for row, key in enumerate(table)})
            self.rare.append(np.log(0.5) - np.log(total + len(table) + 1.0))
            self.starts.append([0, *accumulate(map(len, table.values()))])
            self.having.append(having)
            self.above.append(np.log(times + 0.5) - np.log(0.5))
            full = None
            if len(table) * len(languages) <= LAID_OUT:
                full = np.tile(self.rare[n], (len(table), 1))
                full[np.repeat(np.arange(len(table)), np.diff(self.starts[n])), having] += self.above[n]
            self.full.append(full)
        self.nothing = np.zeros(len(languages))

    def mean_scores(self, n: int, rows: list[int]) -> np.ndarray:
        if self.full[n] is not None:
            return self.full[n][rows[0]] if len(rows) == 1 else self.full[n][rows].mean(axis=0)
        starts, having, above = self.starts[n], self.having[n], self.above[n]
        scores = np.zeros(len(self.languages))
        for row in rows:
            entry = slice(starts[row], starts[row + 1])
            scores[having[entry]] += above[entry]
        return scores / len(rows) + self.rare[n]

    def word_scores(self, word: str) -> np.ndarray:
        known = self.rows[0].get(word)
        if known is not None:
            return self.mean_scores(0, [known])
        for n in range(LONGEST_GRAM, 0, -1):
            found = [row for row in map(self.rows[n].get, grams_of(word, n)) if row is not None]
            if found:
                return self.mean_scores(n, found)
        return self.nothing


class Identifier:
    """Scores texts with a model and remembers the words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.seen: dict[str, np.ndarray | None] = {}
        self.most = min(REMEMBERED, REMEMBERED_SCORES // max(1, len(model.languages)))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = Counter(WORD.findall(text.lower())) if text else {}
        scores, times = [], []
        for word, count in words.items():
            if word not in self.seen:
                if len(self.seen) >= self.most:
                    self.seen.clear()
                self.seen[word] = self.model.word_scores(word) if any(map(str.isalpha, word)) else None
            score = self.seen[word]
            if score is not None:
                scores.append(score)
                times.append(count)
        if not scores or not self.model.languages:
            return UNKNOWN, 0.0
        total = np.asarray(times, dtype=float) @ np.asarray(scores, dtype=float)
        best = int(total.argmax())
        return self.model.languages[best], float(1.0 / np.exp(np.maximum(total - total[best], -700)).sum())


def fit_languages(documents: DataFrame, sample: int = 20_000, entries: int = 10_000) -> LanguageModel:
    """Learn every language from ``text`` and ``lang`` of about ``sample`` documents at most.

    Of each language the ``entries`` most frequent words are kept, and as many n-grams of each
    length, however many languages there are.  Rows without text or language teach nothing.
    """
    known = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    per_lang = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not per_lang:
        return LanguageModel([], {})
    quota = sample / len(per_lang)
    share = F.create_map(*[F.lit(x) for lang, n in per_lang.items() for x in (lang, min(1.0, quota / n))])
    drawn = known.where(hashed_unit(12, F.col("text")) < share[F.col("lang")]).select("text", "lang")

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for part in parts:
            for text, lang in zip(part["text"], part["lang"]):
                words.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
                if len(words[lang]) > REMEMBERED:
                    yield from tables_of(lang, words.pop(lang))
        for lang, counts in words.items():
            yield from tables_of(lang, counts)

    def tables_of(lang: str, counts: Counter) -> Iterator[pd.DataFrame]:
        for n in range(LONGEST_GRAM + 1):
            table = counts
            if n:
                table = Counter()
                for word, times in counts.items():
                    for gram in grams_of(word, n):
                        table[gram] += times
            keys = pd.Series(list(table), dtype=object)
            if table:
                yield pd.DataFrame({"n": n, "lang": lang, "key": keys, "times": list(table.values())})

    counted = drawn.mapInPandas(count, "n int, lang string, key string, times long")
    counted = counted.groupBy("n", "lang", "key").agg(F.sum("times").alias("times")).where("times > 1 OR n > 0")
    ranked = Window.partitionBy("n", "lang").orderBy(F.desc("times"), "key")
    kept = counted.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= entries)
    tables: dict[int, dict[str, dict[str, int]]] = {}
    for row in kept.select("n", "lang", "key", "times").toLocalIterator():
        tables.setdefault(row["n"], {}).setdefault(row["key"], {})[row["lang"]] = row["times"]
    return LanguageModel(sorted(per_lang), tables)


def language_of(model: LanguageModel, text: Column, documents: DataFrame) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for texts in parts:
            found = [identifier.identify(t) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "score"]).astype({"lang": object, "score": float})

    return identify(text)
