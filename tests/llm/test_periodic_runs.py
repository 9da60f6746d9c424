"""Runs of repeated words against a search over every period and start, and on odd rows."""

import hashlib
import random

import pandas as pd

from pawgrid.llm import periodic_runs as P


def every_run(words):
    """(start, length, period) of all runs, found by trying every period."""
    found = {}
    for period in range(1, len(words) // P.REPEATS + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(P.LEAST_WORDS, P.REPEATS * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Random words, some stretches of which are overwritten with repetitions."""
    words = [str(rng.randint(1, rng.choice([1, 2, 9]))) for _ in range(rng.choice([0, 1, 7, 60, 250]))]
    for _ in range(rng.randint(0, 3) if len(words) > 8 else 0):
        period, start = rng.randint(1, len(words) // 4), rng.randrange(len(words))
        for i in range(start, min(len(words), start + rng.randint(period, len(words)))):
            words[i] = words[start + (i - start) % period]
    return words


def test_all_runs_are_found():
    rng = random.Random(5)
    for _ in range(400):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 4))]
        for words, (runs, collapsed) in zip(texts, P.search(pd.Series([" ".join(w) for w in texts]))):
            want = every_run(words)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == want
            repeated = {i for s, n, p in want for i in range(s + p, s + n)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_groups_of_texts_do_not_change_results(monkeypatch):
    rng = random.Random(6)
    texts = pd.Series([" ".join(made_up_words(rng)) for _ in range(30)])
    want = list(P.search(texts))
    monkeypatch.setattr(P, "GROUP_WORDS", 100)
    monkeypatch.setattr(P, "WORKSPACE", 64)
    assert list(P.search(texts)) == want


def test_digests_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "x " * 9), (4, "x " * 9), (5, "a b　c"),
            (None, "k a b a b a b a b a z z z z z z")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, runs string")
    got = P.run_digests(docs).collect()
    assert len(got) == len(rows)
    of = {r.doc_id: r for r in got}
    nothing = hashlib.sha256(b"").hexdigest()
    for i in (1, 2, 3):
        assert tuple(of[i])[1:] == (0, None, None, None, None, nothing, nothing)
    assert tuple(of[4])[1:6] == (1, 0, 9, 1, 9000) and of[4].collapsed_sha256 == hashlib.sha256(b"x").hexdigest()
    assert of[5].n_runs == 0 and of[5].collapsed_sha256 == hashlib.sha256("a b　c".encode()).hexdigest()
    assert tuple(of[None])[1:6] == (2, 10, 6, 1, 6000)
    assert of[None].runs_sha256 == hashlib.sha256(b"1,9,2\n10,6,1\n").hexdigest()
    kept = P.periodic_runs(docs)
    assert kept.columns == ["doc_id", "text", "runs", "repetition"] and {r.runs for r in kept.collect()} == {"kept"}
    assert P.run_digests(docs.limit(0)).count() == 0
