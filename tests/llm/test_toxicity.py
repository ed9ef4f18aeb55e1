"""Toxicity scores against a plain restatement that compares every text with every example."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from segmentary.llm import toxicity


def terms_of(text):
    """Words, and their beginnings of four to eight bytes."""
    words = [w.lower() for w in re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode())]
    return Counter(words) + Counter((w[:n],) for w in words for n in toxicity.STEMS if len(w) > n)


def plain_scores(rows, labels, groups, k=15):
    """Score and cosines per row; ``groups`` has the examples' groups of near copies. Beginnings are tuples, words are bytes."""
    terms = {i: terms_of(text) for i, text in rows}
    single = {}
    for i, label in labels.items():
        single[groups[i]] = max(single.get(groups[i], (0, ())), (label, tuple(sorted(terms[i], key=repr))))
    single = [(label, set(found)) for label, found in single.values()]
    rate, tested = sum(label for label, _ in single) / len(single), {t for _, found in single for t in found}
    marks = {}
    for t in tested:
        found = [label for label, group in single if t in group]
        toxic, n = sum(found), len(found)
        part = lambda count, p, base: count * math.log(p / base) if count else 0
        strength = 2 * (part(toxic, toxic / n, rate) + part(n - toxic, 1 - toxic / n, 1 - rate))
        if toxic / n > math.sqrt(rate) and strength > 2 * math.log(len(tested)):
            marks[t] = 2 * math.sqrt(strength / (2 * math.log(len(tested))))
    used = {t for i in labels for t in terms[i] if isinstance(t, bytes) or t in marks}
    df = Counter(t for found in terms.values() for t in found)
    vectors = {}
    for i, found in terms.items():
        x = {t: (1 + math.log(n)) * math.log((len(rows) + 1) / df[t]) * marks.get(t, 1) for t, n in found.items() if t in used}
        norm = math.sqrt(sum(v * v for v in x.values()))
        vectors[i] = {t: v / norm for t, v in x.items()}

    def vote(i, without=None):
        cosines = {j: round(sum(v * vectors[j].get(t, 0) for t, v in vectors[i].items()), 12) for j in labels if j != without}
        near = sorted((-c, j) for j, c in cosines.items() if c > 0)[:k]
        base = (sum(labels.values()) + 0.5) / (len(labels) + 1)
        p = (sum(c * c * labels[j] for c, j in near) + base) / (sum(c * c for c, _ in near) + 1)
        return math.log(p / (1 - p)), [-c for c, _ in near]

    slope, shift = toxicity.fit_curve(np.array([vote(i, i)[0] for i in sorted(labels)]), np.array([labels[i] for i in sorted(labels)], float))
    found = {i: vote(i) for i, _ in rows}
    return {i: (1 / (1 + math.exp(-slope * v - shift)), near) for i, (v, near) in found.items()}


def made_rows(n, rand):
    """Made-up texts: "grobble" and its forms stand for insults."""
    common = ["".join(rand.choices("abcdefgü", k=rand.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        words = rand.choices(common, k=rand.choice((20, 60, 90)))
        rows.append((i, " ".join(words + [f"Grobble{rand.choice('xyz')}"] * (i % 4 == 0) * rand.randint(1, 3)), int(i % 4 == 0)))
    return rows


def test_scores_and_evidence_equal_brute_force(spark):
    rows = made_rows(360, random.Random(2))
    rows += [(400, None, 0), (401, "", 0), (402, "42 - !", 1), (403, "unheardof", 0), (404, rows[0][1], 1), (405, rows[0][1], 1), (406, "ab " * 40_000, 0)]
    docs = spark.createDataFrame([(*r, 5, 0.5) for r in rows], "doc_id long, text string, toxic int, label int, score double").repartition(3)
    labels = docs.where("doc_id < 240 or doc_id in (401, 402, 404)")
    examples = toxicity.example_terms(labels.select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"), "text"))
    groups = {r.key: r.group for r in examples.collect()}
    assert groups[404] == groups[0] and len(set(groups.values())) > 200
    expected = plain_scores([r[:2] for r in rows], {r.doc_id: r.toxic for r in labels.collect()}, groups)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == len(rows)
    for i, (score, near) in expected.items():
        assert np.allclose([e.cosine for e in got[i].evidence], near, atol=1e-9), i
        assert abs(got[i].score - score) < 1e-6
    assert all((got[i].score >= 0.7) == bool(label) for i, _, label in rows[240:360])
    assert got[404].score == got[405].score == got[0].score and not got[403].evidence and len(got[1].evidence) == 15
    ties = [(-e.cosine, e.key) for e in got[405].evidence]
    assert ties == sorted(ties) and {e.key for e in got[405].evidence[:2]} == {0, 404}


def test_nearest_examples_equal_brute_force():
    rand = np.random.default_rng(3)
    dense = np.where(rand.random((400, 40)) < rand.random(40) * 0.3, rand.random((400, 40)), 0)
    example, term = np.nonzero(dense)
    for often in (0.0, 0.1, 1.0):  # all terms common, some, none
        index = toxicity.BlockMaxIndex.build(400, example, term, dense[example, term], 40, often)
        for i, (best, cosines) in enumerate(index.nearest(example, term, dense[example, term], 400, 9, np.arange(400))):
            everything = np.round(dense @ dense[i], 12)
            everything[i] = 0
            expected = np.lexsort((np.arange(400), -everything))[:9]
            expected = expected[everything[expected] > 0]
            assert np.allclose(cosines, everything[expected]) and (best == expected).all()


def test_repeated_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    scores = [(r.doc_id, round(r.score, 9)) for r in toxicity.score_toxicity(docs, labels).collect()]
    assert len(scores) == 4 and len({s for i, s in scores if i != 2}) == 1 and dict(scores)[2] < dict(scores)[1]
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
