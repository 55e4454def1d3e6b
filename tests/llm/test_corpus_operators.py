"""Near-duplicates, search, mixing, sharding and tool calls against plain computations."""

from __future__ import annotations

import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlake.llm import components, mixing, sharding, simhash, tool_calls, vector_search
from eventlake.llm.prefix_sums import with_running_total

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def _groups(links, nodes):
    """Least node of each node's component, by repeated merging."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_stars_and_loops(spark, scratch):
    draw = random.Random(1)
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), scratch)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in _groups(links, sorted(nodes)).items()}


def test_near_links_connect_what_all_pairs_connect(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 50)
    draw = np.random.default_rng(4)
    values = draw.integers(0, 1 << 63, size=60, dtype=np.uint64)
    hub = values[0]
    near = [hub ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, size=n % 5, replace=False))) for n in range(300)]
    values = np.unique(np.concatenate([values, np.array(near, dtype=np.uint64)]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = [(r.a, r.b) for r in simhash.near_links(frame, 4, 6).collect()]
    signed = values.view(np.int64).tolist()
    pairs = [
        (signed[i], signed[j]) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4) if i < j
    ]
    assert set(map(tuple, map(sorted, found))) <= set(map(tuple, map(sorted, pairs)))
    assert _groups(found, signed) == _groups(pairs, signed)


def test_near_duplicate_groups_of_odd_texts(spark):
    texts = ["a b c d e f", "A  b\tC d e f", "", None, " \n", "x", "x", "one two three four five " * 9000, "quite another text, this is"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, texts[1]), (None, "x"), (None, "nobody else")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    found = {(r.doc_id, r.component_id) for r in simhash.group_near_duplicates(frame).collect()}
    assert found == {(0, 0), (1, 0), (2, 2), (3, 2), (4, 2), (5, 5), (6, 5), (7, 7), (8, 8), (None, 5), (None, None)}
    kept = simhash.keep_one_of_each(frame)
    assert Counter(r.doc_id for r in kept.collect()) == {0: 1, 2: 1, 5: 1, 7: 1, 8: 1, None: 1} and kept.columns == frame.columns
    assert simhash.group_near_duplicates(frame.limit(0)).count() == 0


def test_different_texts_with_one_id_stay_and_copies_without_id_go(spark):
    one, two, three = ("".join(f"{word}{n} " for n in range(40)) for word in ("red", "green", "blue"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, three), (None, "alone here"), (None, "alone here")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (2, two), (3, three), (None, "alone here")])


def test_top_k_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "BINS", 16)
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 500)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8), (903, [float("inf")] * 8), (0, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = vector_search.usable_vectors(frame, 256.0)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(vectors.where("vec_id % 25 = 0"), vectors, 5).collect()}
    whole = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    expected = {}
    for query in range(0, 500, 25):
        best = sorted((-int(whole[query] @ whole[i]), i) for i in range(500) if i != query)[:5]
        expected |= {(query, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert found == expected
    few = vectors.where("vec_id < 3")
    assert vector_search.top_k(few, few, 5).count() == 6
    assert vector_search.top_k(few.limit(0), few, 5).count() == 0


def _corpus(spark):
    draw = random.Random(8)
    sources = ["b", "a", None, "c", "", "d"]
    rows = []
    for n in range(600):
        source = "a" if n % 3 == 0 else draw.choice(sources)
        rows.append((n, " ".join(["w"] * draw.randint(0, 40)), "en", source, 1, "old"))
    rows += [(600, None, None, "a", None, None), (5, rows[5][1], "en", rows[5][3], 1, "old"), (None, "w w", "en", "b", 1, "old")]
    return spark.createDataFrame(rows, DOCUMENTS), rows


def test_mix_meets_its_targets(spark):
    frame, rows = _corpus(spark)
    mix = mixing.mix_sources(frame, corpus_pipeline.curriculum(frame)).select("document.source", "size", "source_size", "target", "taken", "passes").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size and all(0 <= p.position <= 1 for p in r.passes)
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights, expected, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, {}, 1.5 * sum(sizes.values())
    while True:  # hand out by weight, fix what exceeds its cap, and again
        rest = [s for s in names if s not in expected]
        share = {s: left * weights[s] / sum(weights[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            expected |= share
            break
        for s in over:
            expected[s] = 2.0 * sizes[s]
            left -= expected[s]
    for s in names:
        assert abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - target[s]) <= 1
    order = mixing.training_order(mixing.mix_sources(frame, corpus_pipeline.curriculum(frame)))
    assert order.columns == frame.columns and order.count() > 0
    assert mixing.mix_sources(frame.limit(0), corpus_pipeline.curriculum(frame)).count() == 0


def test_shards_have_equal_counts_and_mixture(spark):
    frame, rows = _corpus(spark)
    by = defaultdict(list)
    for r in sharding.assign_shards(frame, 7).collect():
        by[r.shard].append((r.slot, r.document.source))
    counts = [len(v) for v in by.values()]
    assert len(by) == 7 and sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    for shard in by.values():
        assert sorted(slot for slot, _ in shard) == list(range(len(shard)))
    share = [sum(s == "a" for _, s in shard) for shard in by.values()]
    assert max(share) - min(share) <= 2
    assert corpus_pipeline.shard(spark, frame, "").columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert sharding.assign_shards(frame.limit(0), 7).count() == 0


def test_rows_without_id_are_spread_by_their_text(spark, monkeypatch):
    rows = [(None, f"text {n}", "en", "a", 1, "old") for n in range(200)]
    frame, units = spark.createDataFrame(rows, DOCUMENTS), []

    def watched(rows, group, unit, *rest):
        units.append(rows.select(unit).distinct().count())
        return with_running_total(rows, group, unit, *rest)

    for module in (sharding, mixing):
        monkeypatch.setattr(module, "with_running_total", watched)
    sharding.assign_shards(frame, 7)
    mixing.mix_sources(frame, corpus_pipeline.curriculum(frame))
    assert units == [200, 200, 200]


def test_tool_calls_are_linked_checked_and_ordered(spark):
    schemas = {"find": {"properties": {"q": "string", "n": "integer"}, "required": ["q"]}}
    calls = [
        (1, 0, "a", "find", '{"q": "é", "n": 2}'), (1, 1, "b", "find", '{"q":"result:a"}'), (1, 2, "c", "find", '{"q":"result:d"}'),
        (1, 3, "d", "find", '{"q":"result:c"}'), (1, 4, "e", "find", '{"n":"x"}'), (1, 5, "f", "other", "{}"), (1, 6, "g", "find", "{"),
        (1, 7, "h", "find", None), (1, 9, "a", "find", '{"q":"later"}'), (None, 1, "z", "find", "{}"), (2, 0, "b", "find", '{"q":"result:a"}'),
    ]
    results = [(1, 1, "a", 'said "hi"'), (1, 8, "c", "x"), (3, 0, "q", None)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn int, call_id string, content string"),
        schemas,
    )
    rows = {(r.conv_id, r.call_id): r for r in linked.collect()}
    assert {k: (r.status, r.level) for k, r in rows.items()} == {
        (1, "a"): ("linked", 0), (1, "b"): ("no result", 1), (1, "c"): ("unordered", None), (1, "d"): ("unordered", None),
        (1, "e"): ("invalid", 0), (1, "f"): ("invalid", 0), (1, "g"): ("invalid", 0), (1, "h"): ("invalid", 0),
        (2, "b"): ("unordered", None), (3, "q"): ("no call", None),
    }
    assert rows[1, "a"].message == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"said \\"hi\\""}'
    assert all(json.loads(r.message) for r in rows.values())


def _levels(needs):
    """Level of each call, by settling whatever has all it needs until nothing changes."""
    levels, changed = {}, True
    while changed:
        ready = {c: 1 + max((levels[n] for n in own), default=-1) for c, own in needs.items() if c not in levels and all(n in levels for n in own)}
        levels |= ready
        changed = bool(ready)
    return levels


def test_call_levels_of_chains_circles_and_random_needs(spark, scratch):
    draw = random.Random(5)
    needs = {("chain", n): [n - 1] if n else [] for n in range(1000)}
    needs |= {("circle", n): [(n + 1) % 7] for n in range(7)} | {("circle", 7): [3], ("circle", 8): []}
    needs |= {("knot", n): [m for m in range(3) if m != n] for n in range(3)} | {("knot", 3): [0, 4], ("knot", 4): [4], ("knot", 5): [99]}
    for group in range(20):
        order = draw.sample(range(30), 30)
        needs |= {(f"random {group}", c): draw.sample(order[:i], min(i, draw.choice([0, 1, 1, 2, 3]))) for i, c in enumerate(order)}
        if group % 2:
            needs[f"random {group}", order[3]].append(order[8])
    rows = [(conv, str(call), [str(n) for n in own]) for (conv, call), own in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id string, call_id string, needs array<string>")
    found = {(r.conv_id, int(r.call_id)): r.level for r in tool_calls.call_levels(calls, f"{scratch}/levels").collect()}
    assert found == _levels({(conv, call): [(conv, n) for n in own] for (conv, call), own in needs.items()})
    assert found["chain", 999] == 999 and len(os.listdir(f"{scratch}/levels")) < 20


def test_arguments_that_are_no_strict_json_are_invalid(spark):
    schemas = {"find": {"properties": {"q": "string", "n": "number"}}}
    texts = ['{"q": "\\ud83d"}', '{"n": NaN}', '{"n": 1e999}', '{"n": -Infinity}', '{"\\udc00": 1}', '{"q": "\\ud83d\\ude00", "n": 1e9}', "[" * 100_000]
    calls = [(1, n, str(n), "find", text) for n, text in enumerate(texts)]
    kind = "conv_id long, turn int, call_id string, name string, arguments string"
    none = spark.createDataFrame([], "conv_id long, turn int, call_id string, content string")
    frame = spark.createDataFrame(calls, kind)
    rows = {int(r.call_id): r for r in tool_calls.link_tool_calls(frame, none, schemas).collect()}
    assert [rows[n].fault for n in range(7)] == ["arguments are not JSON"] * 5 + [None, "arguments are not JSON"]
    refuse = lambda text: pytest.fail(f"{text} is no JSON")
    assert all(json.loads(r.message, parse_constant=refuse) for r in rows.values())
    assert json.loads(rows[5].message)["arguments"] == {"q": "\U0001f600", "n": 1e9}
    assert tool_calls.link_tool_calls(frame.limit(0), none, schemas).count() == 0


def test_sources_of_one_document_spread_over_the_order(spark, monkeypatch):
    frame, shares = spark.createDataFrame([(n, f"text {n}", "en", f"source {n}", 1, "old") for n in range(200)], DOCUMENTS), []

    def watched(rows, group, unit, *rest):
        shares.append(rows.select(F.floor(F.col(unit) * 64)).distinct().count())
        return with_running_total(rows, group, unit, *rest)

    monkeypatch.setattr(sharding, "with_running_total", watched)
    sharding.assign_shards(frame, 7)
    assert min(shares) > 40


def test_pipeline_runs_on_odd_tables(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    assert result.count() > 0 and result.columns[-2:] == ["shard", "slot"]
