"""Corpus operations on small tables with nulls, empty texts, copies, repeated rows and clashing columns."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pawgrid.llm import decontamination, language, language_model, main_text, near_duplicates, nearest
from pawgrid.llm import packing, sharding, token_counts, toxicity
from pawgrid.llm.tokens import vocabulary_path

LONG = " ".join(f"word{i} and, it's №{i % 7}" for i in range(1500))
TEXTS = [None, "", "One two three four five six", "One two three four five six", "  a\tb\n", LONG, "x" * 3000,
         "İstanbul <|endoftext|> café \x1c don't 12.5"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "shard") for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string")


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_token_counts_and_cuts(docs, ids):
    for r in token_counts.token_counts(docs, limit=50).collect():
        assert r.n_tokens == len(ids[r.doc_id]) and r.over_limit == (r.n_tokens > 50)
        assert (r.fit_chars == len(TEXTS[r.doc_id] or "")) == (not r.over_limit)


def test_pieces_cover_every_document_once(docs, ids):
    pieces = packing.pack(docs.filter("lang is not null")).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS
    covered = pieces.groupby("doc_id").length.sum()
    assert covered.to_dict() == {i: len(x) + 1 for i, x in enumerate(ids)}


def test_equal_texts_share_a_shard(docs):
    out = sharding.shard(docs, 3).toPandas()
    assert len(out) == len(TEXTS) + 1 and out[out.doc_id.isin([2, 3])].shard.nunique() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard").slot)


def test_differencing_balances_better_than_its_largest_part():
    parts = np.zeros((500, 7), dtype=np.int64)
    parts[:, 0] = np.random.default_rng(1).integers(1, 1000, 500)
    sums = np.bincount(sharding.differencing(parts)[:, 0], weights=parts[:, 0])
    assert sums.max() - sums.min() < 20


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SEEN_BY_ALL", 1)
    r = np.random.default_rng(2)
    base = [[f"w{x}" for x in r.integers(0, 50, 60)] for _ in range(6)]
    texts = [" ".join(w if r.random() > 0.015 else "new" for w in base[i % 6]) for i in range(60)] + [None, "", "a b"]
    got = {x.doc_id: x.component_id for x in near_duplicates.duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").split()) else set() for t in texts]
    low = list(range(len(texts)))
    for _ in low:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 10 * len(a & b) >= 9 * len(a | b):
                    low[i] = min(low[i], low[j])
    assert got == dict(enumerate(low))


def test_reworded_benchmark_item_is_found(spark):
    item = " ".join(f"term{i}" for i in range(30))
    filler = " ".join(f"other{i}" for i in range(100))
    changed = item.replace("term7 ", "").replace("term15", "word")
    docs = spark.createDataFrame([(1, f"{filler} {changed} {filler}"), (2, filler), (3, None), (4, "")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None)], "item_id long, text string")
    found = decontamination.leaks(docs, decontamination.build_index(bench, docs)).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {1: [9], 2: [], 3: [], 4: []}


def leaked(items, text, idf):
    """Items found whole in ``text``, by number; ``idf`` gives the weight of a word."""
    weights = np.full(1 << decontamination.SLOT_BITS, 9.0)
    words = decontamination._text_words([*items, text])
    for name in {w for item in items for w in item.split()}:
        weights[decontamination._slots(decontamination._text_words([name])[0])] = idf
    index = decontamination.index_items(list(enumerate(words[:-1])), weights)
    near = decontamination._candidates(index, np.zeros(len(words[-1]), dtype=int), words[-1])
    hits = {(item, decontamination._covers(words[-1], at, words[item])) for _, at, item in near}
    return {item for item, hit in hits if hit and hit[0] == 1}


def test_short_copies_amid_rare_words_are_found():
    common = [f"common{i}" for i in range(40)]
    items = [" ".join(common[i: i + n]) for i, n in ((0, 6), (6, 15), (21, 19))]
    rare = [" ".join(f"rare{k}x{i}" for i in range(37)) for k in range(4)]
    text = " ".join(x for pair in zip(rare, [*items, ""]) for x in pair)
    assert leaked(items, text, 0.5) == {0, 1, 2}


def test_every_item_of_a_large_benchmark_is_found():
    r = np.random.default_rng(6)
    items = [" ".join(f"w{x}" for x in r.integers(0, 3000, 20)) for _ in range(1100)]
    assert leaked(items, " and then ".join(items), 5.0) == set(range(1100))


def test_main_text_leaves_clutter_out():
    page = """<body><div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav><div class="post">
    <h1>Title</h1><p>First &amp; <b>bo</b>ld.</p><div class="ad">Buy!</div><p>Second
    line.</p></div><div class="comments"><p>Nice one</p></div><footer>(c)</footer></body>"""
    assert main_text.main_texts([page, ""], main_text.train()) == ["Title First & bold. Second line.", ""]


@pytest.mark.parametrize("odd", [
    '<svg class="icon"/>', "<select><option>", "<canvas>", "<a><svg></a>", '<svg><path d="M0"/><svg/><text>no</text></svg>',
    "<noscript><p>no</p></noscript>", "<select><option>no<option>no</select>", "<script>'<select>'</script>"])
def test_article_goes_on_after_elements_without_text(odd):
    page = f'''<nav><a href="/">Home</a></nav><div class="post"><h1>Title</h1><p>First line.</p>{odd}<p>Second
    line.</p></div><div class="comments"><svg><path/></svg><select><option>no</select><canvas></canvas></div>'''
    assert main_text.main_texts([page], main_text.train()) == ["Title First line. Second line."]


def test_segments_and_languages():
    assert toxicity.all_segments(np.array([-1, 2, -1, 3, -9, 1.0])) == [(1, 4, 4.0), (5, 6, 1.0)]
    scores = np.array([[3, 0], [0, 1], [3, 0], [0, 9], [0, 9.0]])
    assert language.viterbi(scores, np.array([0, 5]), penalty=4).tolist() == [0, 0, 0, 1, 1]


def test_small_languages_keep_their_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 20)
    rows = [(i, "the cat and the dog", "en") for i in range(2000)] + [(i, "kot oraz pies", "pl") for i in range(2000, 2008)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.filter("doc_id >= 1990"), language.train(docs)).collect()
    assert all(r.language.name == r.lang for r in found)


def test_scores_prefer_common_pairs(docs):
    got = {r.doc_id: r.log_score for r in language_model.scores(docs).collect()}
    assert got[0] is None and got[3] > got[6]


def test_an_opening_is_weighed_by_the_number_of_texts(spark):
    texts = ["same opening"] * 3 + [f"other{i}" for i in range(37)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for parts in (1, 5):
        got = {r.doc_id: r.log_score for r in language_model.scores(docs.repartition(parts)).collect()}
        # Two of 40 texts open with "same" besides this one; "opening" follows it there each time.
        assert got[0] == pytest.approx((np.log10(2 / 40) + np.log10(2 / 3)) / 2)


def test_scores_match_exact_counts_of_many_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_BYTES", 1 << 18)
    r = np.random.default_rng(8)
    texts = [[f"w{int(x)}" for x in 1e5 * r.random(400) ** r.integers(1, 9)] for _ in range(300)]
    texts[7] = texts[8]
    pairs = [list(zip(["", *t], t)) for t in texts]
    words, both = Counter(w for t in texts for w in t), Counter(p for t in pairs for p in t)
    total, words[""] = sum(words.values()), len(texts)
    ids = [None, *range(2 ** 60 + 1, 2 ** 60 + 300)]
    rows = [(i, " ".join(t)) for i, t in zip(ids, texts)]
    got = {x.doc_id: x for x in language_model.scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in zip(ids, pairs):
        own = Counter(text)
        values = [(both[p] - own[p]) / words[p[0]] or 0.4 * words[p[1]] / total for p in text]
        assert got[i].n_words == 400 and got[i].log_score == pytest.approx(np.log10(values).mean(), abs=1e-9)


def test_a_repeated_line_is_dealt_once_a_piece():
    words, n_words = language_model._words(["the same line again\n" * 50] * 200)
    keys, times = language_model._keys(words, n_words)
    # Any word and the start; four words; the pairs in and between lines, and the one that opens each text.
    assert len(keys) == 2 + 4 + 5 and times.max() == 200 * 50 * 4 and sorted(times)[0] == 200


def test_nearest_match_brute_force(spark):
    x = np.random.default_rng(4).normal(size=(200, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8)]
    got = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    for q, own in got.groupby("query_id"):
        score = x @ x[q]
        score[q] = -np.inf
        assert own.sort_values("rank").vec_id.tolist() == np.argsort(-score)[:20].tolist()


def test_empty_table(spark, docs):
    none = docs.limit(0)
    for f in (token_counts.token_counts, packing.pack, sharding.shard, near_duplicates.duplicates, language_model.scores):
        assert f(none).count() == 0
