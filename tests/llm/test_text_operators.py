"""Classifiers, language identification, url rules and passages on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import decontamination, language_id, quality, toxicity, url_filter
from eventlake.llm.logistic import fit_logistic

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
LONG = "word " * 50_000


def _prose(seed: int, words: int = 60, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def test_the_longest_fitting_rule_decides(spark):
    urls = [
        "http://a.example.net/en/1?x=/de/", "http://example.net/de/1", "HTTPS://WWW.Example.COM/de/", "http://example.com/de",
        "http://x.org/fr/y#top", "http://badexample.com/de/1", "http://b.net?q", "no scheme", "", None, "http://b.net/" + LONG,
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = url_filter.judge_urls(pages, RULES).orderBy("page_id").collect()

    def expected(host: str, path: str):
        fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        return max(((len(h) + len(p), h + p, v) for v, h, p in fits), default=(0, None, "allow"))[1:]

    assert [(r.rule, r.verdict) for r in rows] == [expected(r.host, r.path) for r in rows]
    assert [rows[2].host, rows[2].path, rows[6].path, rows[7].host, rows[9].host] == ["www.example.com", "/de/", "", "", ""]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_quality_ranks_prose_above_junk(spark):
    junk = lambda n: " ".join(w + "$$$" for w in _prose(n).split()) if n % 2 else " ".join([_prose(n, 1)] * 50)
    rows = [(_prose(n), 1) for n in range(80)] + [(junk(n), 0) for n in range(40)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int"))
    fresh = [(_prose(500), 1), (junk(501), 0), (junk(502), 0), (_prose(503), 1), ("", None), (None, None), (LONG, 0)]
    scored = spark.createDataFrame(fresh, "text string, label int").select("label", quality.quality_of(model, F.col("text")).alias("s"))
    for row in scored.collect():
        assert 0 <= row.s <= 1
        assert row.label is None or (row.s >= quality.CUT) == bool(row.label)
    empty = quality.fit_quality(spark.createDataFrame([], "text string, label int"))
    assert empty.probabilities(np.ones((1, quality.FEATURES)))[0] == pytest.approx(0.5)


def test_quality_learns_from_every_pair(spark):
    draw = random.Random(3)
    spoil = lambda text, share: " ".join(w.upper() + "!!" if draw.random() < share else w for w in text.split())
    rows = [(spoil(_prose(n, 20 + n), draw.uniform(0, 0.4)), 1) for n in range(60)]
    rows += [(spoil(_prose(n, 20 + n), draw.uniform(0.2, 0.6)), 0) for n in range(60, 105)]
    model = quality.fit_quality(spark.createDataFrame(rows, "text string, label int"))
    features, good = np.array([quality.features_of(t) for t, _ in rows]), np.array([label for _, label in rows]) == 1
    spread = features.std(axis=0) + 0.02
    gaps = (features[good][:, None] - features[~good][None]).reshape(-1, quality.FEATURES) / spread
    weights = fit_logistic(gaps, np.ones(len(gaps))) / spread
    assert model.weights == pytest.approx(weights, rel=2e-3, abs=2e-3 * np.abs(weights).max())
    scores = np.sort(features @ model.weights)
    assert model.cut == pytest.approx(scores[44:46].mean(), abs=1e-2)
    assert (scores < model.cut).sum() == 45


def test_score_at_each_rank(spark):
    values = [0.0, 1e-9, 1e-9, 2e-9, 5.0, 5.0, 5.0, 1e6, -3.0]
    scores = spark.createDataFrame([(v,) for v in values], "score double")
    assert [quality.score_at(scores, rank) for rank in range(len(values))] == sorted(values)


def test_toxicity_finds_misspelled_terms_and_spares_citations(spark):
    rows = [(_prose(n) + " you zorblat " + _prose(n + 900, 5), 1) for n in range(40)] + [(_prose(n), 0) for n in range(100, 300)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    fresh = [_prose(400) + f" {word} " + _prose(401) for word in ("zorblat", "zorblatt", "zrblat", "zorblxt")]
    fresh += [_prose(402) + ' the word "zorblat" is rude ' + _prose(403), _prose(404), "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(fresh)], "n int, text string")
    scores = [r.s for r in frame.select("n", toxicity.toxicity_of(model, F.col("text"), frame).alias("s")).orderBy("n").collect()]
    assert all(s >= toxicity.CUT for s in scores[:4]) and all(s < toxicity.CUT for s in scores[4:])


def test_toxicity_finds_misspelled_words_of_a_learned_stem(spark):
    endings = ["en", "er", "te", "ung", "isch", "haft", "los", "bar"]  # with these, no whole word is common
    rows = [(_prose(n) + " you zorblat" + endings[n % 8] + " " + _prose(n + 900, 5), 1) for n in range(64)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows + [(_prose(n), 0) for n in range(100, 400)], "text string, label int"))
    assert [term for term in model.terms if term.startswith("zorb")] == ["zorblat*"]
    lexicon = model.lexicon()
    for word in ("zorblaten", "zorrblaten", "zrblatung", "zoxblatlos", "zorblaxbar", "zorblatnew"):
        text = _prose(400) + f" {word} " + _prose(401)
        assert toxicity.sigmoid(np.array(lexicon.evidence(text)) @ model.evidence) >= toxicity.CUT, word
    assert not lexicon.weight("zarbblaten") and not lexicon.weight("zorb")


def test_words_of_a_short_stem_may_be_misspelled():
    found = [("zorb*", 40, 0), ("zorblat", 20, 0), ("zorbing", 15, 0)]
    terms = toxicity.choose_terms(found, 5.0)
    assert set(terms) == {"zorb*", "zorblat", "zorbing"} and max(terms.values()) == terms["zorb*"]


@pytest.mark.parametrize(
    "text, cited",
    [
        ('he said "you zorblat" to me', True), ("« zorblat » est un mot", True), ("»zorblat« ist ein Wort", True),
        ("„zorblat“ ist ein Wort", True), ("the word “zorblat” is rude", True), ('("zorblat!"), they said', True),
        ('a 5" pipe, "one" zorblat "two" end', False), ('an "unclosed one. "One" zorblat "two" end', False),
        ("an “unclosed one. “One” zorblat “two” end", False), ("« ouvert. « Un » zorblat « deux » fin", False),
        ("un » perdu « un » zorblat « deux » fin", False), ('"one\nzorblat\ntwo"', False), ('a 5" pipe and "zorblat" is a word', True),
        ('"open ' + "word " * 200 + 'zorblat" end', False),
    ],
)
def test_only_terms_between_paired_marks_are_cited(text, cited):
    found = toxicity.Lexicon({"zorblat": 4.0}).evidence(text)
    assert found[3] == pytest.approx(4.0 * toxicity.CITED if cited else 4.0)


def test_automaton_agrees_with_edit_distance():
    terms = {"abcde": 1.0, "bcdea": 1.0, "aabbcc": 1.0}
    lexicon = toxicity.Lexicon(terms, dict(terms))

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    draw = random.Random(3)
    words = ["".join(draw.choices("abcdex", k=draw.randint(3, 7))) for _ in range(3000)]
    words += [t[:i] + x + t[j:] for t in terms for i in range(len(t)) for j in (i, i + 1) for x in ("", "x")]
    for word in words:
        assert (lexicon.weight(word) > 0) == (min(distance(word, t) for t in terms) <= 1), word


def test_languages_are_told_apart_also_by_unseen_words(spark):
    alphabets = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrstu"}
    rows = [(_prose(n, letters=letters), lang) for lang, letters in alphabets.items() for n in range(30)]
    model = language_id.fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    fresh = [(_prose(999, letters=letters), lang) for lang, letters in alphabets.items()]
    fresh += [(None, "und"), ("", "und"), ("12 ... 34 ²", "und"), ("GFEDCBA", "aa")]
    frame = spark.createDataFrame(fresh, "text string, lang string")
    found = frame.select("lang", language_id.language_of(model, F.col("text"), frame).alias("f")).collect()
    assert all(r.f["lang"] == r["lang"] and 0 <= r.f.score <= 1 for r in found)
    nothing = language_id.fit_languages(frame.limit(0))
    assert language_id.Identifier(nothing).identify("words") == ("und", 0.0)


def test_scores_are_the_same_laid_out_or_not(monkeypatch):
    counts = {0: {"ab": {"x": 3, "y": 1}, "cd": {"y": 2}}, 1: {"a": {"x": 5}, "b": {"x": 2, "y": 9}}}
    full = language_id.LanguageModel(["x", "y", "z"], counts)
    monkeypatch.setattr(language_id, "LAID_OUT", 0)
    sparse = language_id.LanguageModel(["x", "y", "z"], counts)
    for word in ("ab", "cd", "ba", "bbx", "q"):
        assert full.word_scores(word) == pytest.approx(sparse.word_scores(word))


def test_every_language_is_learned_with_as_many_entries(spark):
    word = lambda lang, n: chr(0x4E00 + lang) + chr(0x61 + n)  # each made-up language has a letter of its own
    rows = [(" ".join(word(lang, n) for n in range(20) for _ in "ab"), f"l{lang:03}") for lang in range(230)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"), entries=15)
    assert len(model.languages) == 230 and len(model.rows[0]) == 230 * 15
    identifier = language_id.Identifier(model)
    assert all(identifier.identify(text)[0] == lang for text, lang in rows)


def test_passages_are_found_with_edits_and_nowhere_else(spark):
    passages = [(n, _prose(n, 30)) for n in range(5)] + [(98, "short"), (99, None)]
    exact, edited = passages[0][1], list(passages[1][1])
    edited[20], edited[60] = "#", "zz"
    texts = [
        _prose(50) + ". " + exact.upper().replace(" ", " - ") + "\n" + _prose(51), _prose(52) + " " + "".join(edited) + " " + _prose(53),
        _prose(54), exact[: len(exact) // 2], "", None, LONG + exact + " " + exact,
    ]
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, item_id int")
    benchmark = spark.createDataFrame(passages, "item_id int, text string")
    found = decontamination.find_passages(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (6, 0)]
    assert {r.doc_id: r.edits > 0 for r in found} == {0: False, 1: True, 6: False}
    kept = decontamination.without_passages(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5] and kept.columns == documents.columns
    assert decontamination.find_passages(documents, benchmark.limit(0)).count() == 0


def test_alignment_gives_the_least_edits():
    draw = random.Random(5)
    for _ in range(200):
        passage = np.array(draw.choices(range(97, 101), k=25), dtype=np.uint32)
        text = list(passage)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text))
            text[at : at + draw.randint(0, 1)] = draw.choices(range(97, 101), k=draw.randint(0, 1))
        text = np.array([120, 121, *text, 122], dtype=np.uint32)
        row = [0] * (len(text) + 1)
        for i, x in enumerate(passage, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        place = decontamination.aligned(passage, text, -6, 10, 4)
        assert (place[2] if place else 5) == min(5, min(row))


def test_texts_without_words_are_rejected(spark):
    prose = [(f"the {a} ran to the {b} and the {c} saw it go home", 1) for a in ("cat", "dog", "hen") for b in ("barn", "pond") for c in ("boy", "man")]
    junk = [(f"{'$$$ ' * n}BUY NOW!!! {'click ' * n}", 0) for n in range(2, 12)]
    model = quality.fit_quality(spark.createDataFrame(prose + junk + [("", 0), (" \n", 1)], "text string, label int"))
    texts = spark.createDataFrame([("",), (None,), (" \n\t",), (prose[0][0],)], "text string")
    scores = [r.score for r in texts.select(quality.quality_of(model, F.col("text")).alias("score")).collect()]
    assert scores[:3] == [0.0] * 3 and scores[3] >= quality.CUT
