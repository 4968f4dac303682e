"""Phrases, vector search and hard negatives on small rows, held against plain versions of their rules.

All texts and vectors are made up for the tests.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparkwright.llm import collocations, hard_negatives, search
from sparkwright.llm.products import best, products

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, best_of):
    found, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {k: v for k, v in found.items() if v >= min_count}
    absorbed = {(lang, w[i : i + k]) for (lang, w), a in found.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
                if 100 * a >= 80 * found[lang, w[i : i + k]]}
    ranked = {}
    for (lang, w), a in found.items():
        if len(w) > 1 and (lang, w) not in absorbed:
            score, k = min((2000000 * a // (found[lang, w[:k]] + found[lang, w[k:]]), k) for k in range(1, len(w)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), found[lang, w[:k]], found[lang, w[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                  for lang, rows in ranked.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:best_of]))


@pytest.mark.parametrize("map_bits", [8, 20])  # a crowded map lets rare phrases pass; the result is the same
def test_collocations_equal_plain_counts(spark, monkeypatch, map_bits):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 3000)
    random = np.random.default_rng(5)
    bank = "new york Ünï city 日本 the of a\x1cb \x00 new york".split(" ")
    texts = [" ".join(random.choice(bank, 40)) for _ in range(150)]
    texts += ["New York City, the\tcity!", "a.b:c;d\x0bnew york\x0c\rcity", None, "", "...", " \t ", "word " * 5000, "new york " * 300, "the city"] * 2
    rows = [(t, [None, "en", "fr"][i % 3], i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase long")
    got = sorted(map(tuple, collocations.collocations(docs, min_count=6, best=60, map_bits=map_bits).collect()))
    assert got == plain_collocations([r[:2] for r in rows], 6, 60) and len(got) == 180


def test_collocations_of_shorter_phrases_only(spark):
    docs = spark.createDataFrame([("a b c", "en")] * 5 + [("b c", "en")] * 5, "text string, lang string")
    assert {r.phrase for r in collocations.collocations(docs, most_words=2, min_count=5).collect()} == {"a b", "b c"}
    assert {r.phrase for r in collocations.collocations(docs, most_words=3, min_count=5).collect()} == {"a b c", "b c"}


def test_languages_of_rare_words_only(spark):
    rare = [("seldom heard words", "fr"), ("never twice", None)]
    assert collocations.collocations(spark.createDataFrame(rare, "text string, lang string"), min_count=5).isEmpty()
    docs = spark.createDataFrame([("a b", "en")] * 5 + rare, "text string, lang string").coalesce(1)
    assert [(r.lang, r.phrase, r.a) for r in collocations.collocations(docs, min_count=5).collect()] == [("en", "a b", 5)]


def test_counts_of_phrases_take_little_room():
    random = np.random.default_rng(3)
    parts = [(random.integers(0, 1 << 32, 400_000).astype(np.uint64), random.geometric(0.9, 400_000)) for _ in range(2)]
    rows = pa.Table.from_batches([collocations.packed_counts(*part) for part in parts])
    hashes, n = map(np.concatenate, zip(*parts))
    want, place = np.unique(hashes, return_inverse=True)
    found, total = collocations.summed_counts(rows)
    assert (found == want.astype(np.int64)).all() and (total == np.bincount(place, n)).all()
    size = sum(len(pa.compress(b"".join(rows[name].to_pylist()), "lz4", asbytes=True)) for name in ("hashes", "counts"))
    assert size < 4 * len(hashes)  # a row of a table for each takes more than 8 bytes


def test_texts_of_phrases_take_little_room():
    random = np.random.default_rng(7)
    bank = np.array([b"%x" % i for i in random.permutation(1 << 16)[:3000]], object)
    parts, want, plain = [], Counter(), 0
    for _ in range(2):
        own = random.permutation(bank)[:2500]
        longest = np.minimum(random.geometric(0.002, (30_000, 4)), len(own))
        found = Counter(tuple(map(int, phrase[:k])) for phrase in longest for k in range(1, 5))
        phrases = np.array([[*phrase, 0, 0, 0][:4] for phrase in found])
        parts.append((pa.array(own, pa.binary()), phrases, np.array([*found.values()])))
        texts = {b" ".join(own[i - 1] for i in phrase).decode(): n for phrase, n in found.items()}
        want.update(texts)
        plain += sum(map(len, texts))
    rows = pa.Table.from_batches([collocations.packed_phrases(lang, some) for lang, some in (("en", parts[:1]), ("en", parts[1:]), ("fr", parts))])
    got = {(r["lang"], r["phrase"]): r["a"] for r in collocations.summed_phrases(rows).to_pylist()}
    assert got == {(lang, phrase): n for lang in ("en", "fr") for phrase, n in want.items()}
    assert sum(map(len, rows["phrases"].to_pylist())) < plain  # both languages together take less than half of their texts


def vectors():
    """Close groups, spread and repeated vectors of many lengths, ones that can't compare, and an extra column."""
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 5))
    x = [((centres[i % 6] + 0.02 * random.normal(size=5)) * (1 + i % 9)).tolist() for i in range(240)]
    x += [random.normal(size=5).tolist() for _ in range(60)] + [[0.5] * 5] * 40 + [[0.0] * 5] * 3 + [[1.0, 2.0]] * 3
    odd = [None, [float("nan")] * 5, [float("inf")] * 5, [None] * 5, [1.0, None, 0.0, 0.0, 0.0]]
    rows = [(i, v, i % 3) for i, v in enumerate(x + odd)] + [(900, x[0], None), (None, x[0], 1), (0, x[0], 0)]
    return [(*r, "extra") for r in rows]


def usable(rows, scale):
    out = {i: (np.floor(scale * np.pad(v, (0, 5 - len(v)))).astype(int), label) for i, v, label, _ in rows
           if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    ids = np.array(sorted(out))
    return ids, np.array([out[i][0] for i in ids]), [out[i][1] for i in ids]


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 30)
    monkeypatch.setattr(search, "LONGEST", 20)
    rows = vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    ids, x, _ = usable(rows, 1024)
    want = set()
    for i in np.flatnonzero(ids % 7 == 0):
        scores = x @ x[i]
        first = [j for j in np.lexsort((ids, -scores)) if j != i][:4]
        want |= {(int(ids[i]), r + 1, int(ids[j]), int(scores[j])) for r, j in enumerate(first)}
    got = [tuple(r) for r in search.top_products(df, "vec_id % 7 = 0", k=4).collect()]
    assert len(got) == len(want) and set(got) == want
    few = search.top_products(df.where("vec_id < 3"), "vec_id = 1").collect()
    assert {r.vec_id for r in few} == {0, 2}


def test_range_of_a_coordinate():
    random = np.random.default_rng(4)
    x = random.normal(size=(3000, 3))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for least in (-1.0, 0.2, 0.9, 0.999):
        low, high = search.coordinate_range(x[:50, 0], np.full(50, least))
        row, column = np.nonzero(x[:50] @ x.T >= least)
        assert (low[row] <= x[column, 0]).all() and (x[column, 0] <= high[row]).all()


def test_hard_negatives_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 25)
    rows = vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, zone string")
    ids, x, labels = usable(rows, 256)
    ids, x, labels = (np.array([v for v, label in zip(part, labels) if label is not None]) for part in (ids, x, labels))
    want = set()
    for i in np.flatnonzero(ids % 5 == 0):
        scores = x @ x[i]
        order = np.array([j for j in np.lexsort((ids, -scores)) if j != i])
        for p in order[labels[order] == labels[i]][:3]:
            fit = [j for j in order[labels[order] != labels[i]] if 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:6]
            want |= {(int(ids[i]), int(ids[p]), r + 1, int(ids[j]), int(scores[p]), int(scores[j])) for r, j in enumerate(fit)}
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, "vec_id % 5 = 0", positives=3, negatives=6).collect()]
    assert len(got) == len(want) > 500 and set(got) == want


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), axis=-1).reshape(-1, dimensions)
    place = hard_negatives.hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_products_stay_exact_and_ties_rank_by_id():
    large = np.array([[2**40, 1], [2**62, 2**62]])
    assert products(large, large).tolist() == [[2**63 - 1] * 2] * 2
    assert products(np.array([[2**30, 1]]), np.array([[2**30, 3]])).tolist() == [[2**60 + 3]]
    row, column = best(np.array([[5, 7, 5, 5]]), np.array([4, 9, 2, 3]), 3)
    assert row.tolist() == [0, 0, 0] and column.tolist() == [1, 2, 3]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert search.top_products(empty, "vec_id = 1").isEmpty()
    assert hard_negatives.hard_negatives(empty, "vec_id = 1").isEmpty()
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
