"""Toxicity, language and benchmark filters on made-up texts, against plain versions and on odd rows."""

import zlib

import numpy as np
import pytest

from pawgrid.llm import decontamination, language, toxicity

#: Made-up vocabulary: harmless words, insults that stand for toxic text, and words of two invented languages.
PLAIN = "river stone cloud garden window market paper silver morning travel bridge winter".split()
RUDE = "grolmp snivvit blarghead".split()
NORTH, SOUTH = "skog hjem vinter elv stein".split(), "casa verde libro mesa noche".split()


def made_up_texts(rng, words, n, extra=(), low=5, high=60):
    out = []
    for _ in range(n):
        text = rng.choice(words, rng.integers(low, high)).tolist()
        if extra:
            at = rng.integers(0, len(text))
            text[at:at] = rng.choice(extra, 3).tolist()
        out.append(" ".join(text))
    return out


def plain_segments(scores):
    """Maximal scoring segments by definition: cut out the best one, then treat both sides alike."""
    def cut(low, high):
        best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return cut(low, a) + [(a, b, float(best[0]))] + cut(b, high)
    return cut(0, len(scores))


def test_segments_match_their_definition():
    rng = np.random.default_rng(8)
    for _ in range(200):
        scores = rng.integers(-9, 8, rng.integers(0, 14)) + rng.permutation(14)[:1] / 64 + np.arange(1)
        scores = scores + rng.random(len(scores)) / 16  # no ties
        got = toxicity.all_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in plain_segments(scores.tolist())]


def test_toxic_texts_of_the_held_out_fold_are_found(spark):
    rng = np.random.default_rng(1)
    texts = made_up_texts(rng, PLAIN, 500) + made_up_texts(rng, PLAIN, 150, RUDE)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (None, "river", None)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i >= 500)) for i in range(650)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(got) == len(rows) + 1 and got[0].score == "x"
    held = [r for r in got if r.doc_id is not None and r.doc_id < 650 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    right = sum((r.toxicity.score >= toxicity.THRESHOLD) == (r.doc_id >= 500) for r in held)
    assert right > 0.95 * len(held) > 0
    assert all(r.toxicity.score < toxicity.THRESHOLD for r in got if not r.text)
    empty = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs.limit(0), empty).count() == 0 and toxicity.score(docs, empty).count() == len(got)


def test_languages_of_the_held_out_fold_are_found(spark):
    rng = np.random.default_rng(2)
    rows = [(i, t, "north") for i, t in enumerate(made_up_texts(rng, NORTH, 80))]
    rows += [(i + 80, t, "south") for i, t in enumerate(made_up_texts(rng, SOUTH, 80))]
    odd = {500: None, 501: "", 502: "12 !? 34", 503: "µ", 504: "ª º", 505: "٣", 506: "字"}
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in odd.items()], "doc_id long, text string, lang string")
    model = language.train(docs)
    got = {r.doc_id: r.language for r in language.identify(docs, model).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert held and all(got[i].name == lang for i, _, lang in held)
    assert {i: got[i].name == language.UNKNOWN for i in odd} == {
        500: True, 501: True, 502: True, 503: False, 504: False, 505: True, 506: False}
    mixed = spark.createDataFrame([(1, " ".join(NORTH * 4 + SOUTH * 3))], "doc_id long, text string")
    spans = language.identify(mixed, model).first().language.spans
    assert [(s.name, s.first, s.end) for s in spans] == [("north", 0, 20), ("south", 20, 35)]


@pytest.mark.parametrize("items", [{}, {1: "cloud", 2: "river stone", 3: None, 4: "", 5: "one two three four five six"}])
def test_short_items_must_occur_as_they_are(spark, items):
    texts = {1: "a River, stone! and river stone", 2: "river and stone", 3: "clouds", 4: None, 5: "", 6: "Cloud",
             7: "so one two three four five six then", 8: "stone river"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.leaks(docs, decontamination.build_index(benchmark, docs)).collect()
    got = {(r.doc_id, leak.item_id, leak.first) for r in found for leak in r.leaks}
    assert got == ({(1, 2, 1), (6, 1, 0), (7, 5, 1)} if items else set())
