"""Each corpus operator on small rows, held against a plain version of its rule.

All texts, pages and vectors are made up for the tests.
"""

import base64
import hashlib
import os
import timeit

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from sparkwright.llm import fertility, language, mixing, pieces, quality, simhash, storage, toxicity, training_order, vectors, warc
from sparkwright.llm.components import components
from sparkwright.llm.storage import new_folder, stored

DOCS = "doc_id long, text string, lang string, source string, n_tokens string"
ODD_TEXTS = [None, "", "   ", "one", "a b", "tab\tand\nline", "Ünïcode 日本語 😀 ▁ mark", "x" * 5000, "  two  spaces  ", "a\x00b"]


def make(spark, texts, langs=None, sources=None):
    """Documents as a Parquet scan, with an extra column that clashes with results."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else None, "extra") for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, DOCS), "test-docs")


def words(seed, n, bank="lorem ipsum dolor sit amet elit sed do tempor magna aliqua quis nisi".split()):
    return " ".join(np.random.default_rng(seed).choice(bank, n))


def test_ids_and_texts_equal_the_library(spark):
    texts = ODD_TEXTS + [" " * 40 + "x", "aaaaaaa " * 30, "the▁▁ cat", "\n\n a",
                         "a \uffffb", "\uffffa b", "a\n\uffff b\uffff", "\uffff"]
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    for row in pieces.encoded(make(spark, texts), pieces.default_model_path()).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_long_texts_are_encoded_in_small_batches(spark):
    """A batch of long documents is never held as a whole, neither on its way to a worker nor in it."""
    docs = make(spark, ["word " * 40_000] * 60 + [None, ""])  # 12 MB
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    try:
        assert corpus_pipeline.encode(spark, docs, "").count() == 62
        sizes = docs.coalesce(1).select("text").mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long")
        assert max(r.size for r in sizes.collect()) < 5_000_000
    finally:
        spark.conf.set(setting, before)
    rows = pa.record_batch({"doc_id": range(6), "text": ["a" * 50, None, "b" * 70, "", "c" * 500, "d"]})
    parts = list(pieces.small_batches(rows, 100))
    assert pa.Table.from_batches(parts).to_pylist() == rows.to_pylist() and [len(p) for p in parts] == [2, 2, 2]
    assert [len(p) for p in pieces.small_batches(rows.slice(0, 0))] == [0]


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD_TEXTS + [words(i % 12, 400) + f" end{i}" for i in range(60)]
    docs = make(spark, texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    assert prints[0] == prints[1] == 0
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[i].component_id for i in range(len(texts))] == least
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == sorted(set(least))


def test_large_buckets_split_into_trees_lose_no_link(spark):
    values = [int(v) for v in np.random.default_rng(1).integers(0, 1 << 9, 300)]
    edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in set(values)], "fp long"), tree_size=20)
    roots = {r.node: r.root for r in components(edges).collect()}
    linked = [(a, b) for a in set(values) for b in set(values) if a < b and (a ^ b).bit_count() <= 2]
    assert linked and all(roots[a] == roots[b] for a, b in linked)


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/ä", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (None, "u", "ü" * 9000), (5, "u", "y")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_folder(spark, "test-warc")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, folder, archive_bytes=200), folder).collect()}
    assert len(got) == len(pages) and all(r.intact for r in got.values())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), None: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert got[page_id].payload_bytes == len(raw)
        assert got[page_id].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert got[page_id].record_type == "revisit" or bytes(got[page_id].payload) == raw


def test_mix_meets_targets(spark):
    texts = [words(i, 50 + i) for i in range(120)] + [None, ""]
    sources = ["a" if i % 3 else "b" if i % 2 else "c" for i in range(121)] + [None]
    docs = make(spark, texts, sources=sources)
    rows = mixing.mixture(docs).toPandas()
    assert len(rows) == len(texts) and (rows["taken"] <= 3 * rows["size"]).all()
    assert rows["size"].sum() == pytest.approx(rows.groupby("source")["target"].max().sum())
    for _, group in rows[rows["size"] > 0].groupby("source"):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= mixing.BLOCK_WORDS
    assert sum(len(r.text.split()) for r in mixing.mixed_documents(docs).collect()) == rows["taken"].sum()


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 16)
    random = np.random.default_rng(3)
    centres = random.normal(size=(30, 8))
    x = [(centres[i % 30] + 0.15 * random.normal(size=8)).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, x[0], x[0]]
    rows = [(i, v, i % 2 if i < 200 else 0) for i, v in enumerate(x + odd)] + [(900, x[0], None)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 200 or i >= 205)}
    near = {i: [j for j in unit if j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93] for i in unit}
    least = {i: i for i in got}
    for _ in range(20):
        least |= {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    assert len(got) == len(rows)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == {i: (len(near.get(i, [])), least[i]) for i in got}


def test_vectors_within_reach_of_many_cells_are_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 50)
    written = []
    monkeypatch.setattr(vectors, "stored", lambda df, name: written.append(storage.stored(df, name)) or written[-1])
    monkeypatch.setattr(vectors, "new_folder", lambda _, name: f"{tmp_path}/{name}")
    # Without clusters nearly every vector is within reach of every cell.
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.random.default_rng(5).normal(size=(1000, 32)))]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert found.where("n_links = 0 and kept").count() == 1000
    assert spark.read.parquet(f"{tmp_path}/distinct-vectors").select("cell").distinct().count() > 5
    assert sum(df.count() for df in written) + spark.read.parquet(f"{tmp_path}/distinct-vectors").count() < 4000


def test_toxicity_on_held_out_texts(spark):
    texts = [words(i, 60) + (" awfulslur nastyword" if i % 4 == 0 else "") for i in range(600)] + [None]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity.toxicity(make(spark, texts), labels).toPandas().set_index("doc_id")
    held = rows[rows["held_out"]]
    assert len(rows) == 601 and len(held) > 100 and rows.loc[600, "predicted"] == 0
    assert (held["predicted"] == [int(i % 4 == 0 and i < 600) for i in held.index]).mean() > 0.97


def test_words_of_letters_are_split_without_searching_numerals():
    assert language._words("A½b ²x Ⅷ ①② é9Ü_z") == ["a", "b", "x", "é", "ü", "z"] and language._words(None) == []
    text = words(1, 20_000)
    quick, slow = (min(timeit.repeat(lambda: split(text), number=1, repeat=5)) for split in (language._words, language._LETTERS.findall))
    assert 3 * quick < slow


def test_language_on_held_out_texts(spark):
    banks = {"aa": "kato mira solen vanta".split(), "bb": "grundt schaft weiler zuch".split()}
    langs = ["aa" if i % 2 else "bb" for i in range(200)] + [None, None]
    rows = language.languages(make(spark, [words(i, 30, banks[langs[i]]) for i in range(200)] + [None, "12 !"], langs)).toPandas()
    assert (rows["lang_pred"] == [lang or "und" for lang in langs]).all()
    assert language.languages(make(spark, ODD_TEXTS, [None] * len(ODD_TEXTS))).where("lang_pred <> 'und'").isEmpty()


def test_quality_rejects_junk(spark):
    texts = [words(i, 80) + "." for i in range(200)] + ["| ## | $$ " * 40 + str(i) for i in range(30)] + [None, ""]
    rows = quality.quality(make(spark, texts)).toPandas().sort_values("doc_id")
    assert rows["kept"][:200].all() and not rows["kept"][200:230].any() and len(rows) == len(texts)


def test_quality_rejects_each_kind_of_junk(spark):
    # Made-up junk: every text has one defect only.
    bank = [a + b for a in "lorem ipsum dolor amet elit magna aliqua quis nisi tempor".split() for b in ("", "is", "um", "et", "or")]
    plain = [words(i, 80, bank) + "." for i in range(1000)]
    junk = {"echoes": [" ".join(w for w in t.split()[:20] for _ in range(4)) for t in plain[:40]],
            "symbols": [" ".join(w + "&&&" for w in t.split()) for t in plain[40:80]],
            "tables": [t.replace(" ", " | ") for t in plain[80:120]],
            "capitals": [t.upper() for t in plain[120:160]]}
    rows = quality.quality(make(spark, [*plain, *sum(junk.values(), [])])).toPandas().sort_values("doc_id")
    kept = rows["kept"].to_numpy()
    assert kept[:1000].all()
    assert {k: int(kept[1000 + 40 * i : 1040 + 40 * i].sum()) for i, k in enumerate(junk)} == dict.fromkeys(junk, 0)


def test_fertility_base_measures(spark):
    again = "one two three four five six seven eight"
    folder = os.environ["TOKENIZER_DIR"]
    texts = [f"{again} x {again}", "a # b\na # b\n\n", None, words(5, 100, [f"w{i}ord" for i in range(999)])]
    rows = fertility.judged(make(spark, texts), [os.path.join(folder, fertility.MODEL_FILE)]).toPandas().sort_values("doc_id")
    assert rows["n_words"].tolist() == [17, 6, 0, 100] and rows["n_repeat_words"].tolist() == [16, 0, 0, 0]
    assert rows["n_dup_lines"].tolist() == [0, 1, 0, 0] and rows["n_symbols"].tolist() == [0, 2, 0, 0]
    assert rows["base_failed"].tolist() == [True, True, True, False]


def test_fertility_rejects_symbols_stuck_to_words(spark):
    # Made-up junk: ordinary words with symbols at their ends.
    bank = "the house water people number would other which their about many then these some could time look write more day".split()
    plain = [words(i, 40, bank) for i in range(300)]
    junk = [" ".join(w + "&$%#*"[k % 5] * 3 for k, w in enumerate(t.split())) for t in plain[:30]]
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (fertility.MODEL_FILE, fertility.RANKS_FILE)]
    for langs in (["en"] * 330, [None if i % 2 else f"l{i}" for i in range(330)]):
        rows = fertility.judged(make(spark, plain + junk, langs), vocabularies).toPandas().sort_values("doc_id")
        assert not rows["base_failed"].any() and rows["kept"].to_numpy()[:300].all() and not rows["kept"].to_numpy()[300:].any()


def test_training_order_round_trip(spark):
    for n in (1, 2, 3, 17, 1000):
        assert sorted(training_order.feistel(np.arange(n), n)) == list(range(n))
    texts = ODD_TEXTS + [words(i, 30) for i in range(30)]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE)
    folder = new_folder(spark, "test-order")
    index = training_order.write_shards(make(spark, texts), folder, ranks, row_tokens=64, shard_sequences=16).collect()
    assert sorted(r.slot for r in index) == list(range(len(texts)))
    with open(ranks, "rb") as f:
        coder, end = training_order._coder(f.read())
    shards = {s: np.concatenate([*training_order.read_rows(folder, s, row_tokens=64)]) for s in {r.shard for r in index}}
    for r in index:
        ids = shards[r.shard][r.first_token : r.first_token + r.n_tokens]
        assert ids[-1] == end and coder.decode(ids[:-1].tolist()) == (texts[r.doc_id] or "")


def test_repeated_rows_and_null_ids_come_back_each(spark):
    rows = [(i, t, "en", "s", "extra") for i, t in enumerate(ODD_TEXTS)] * 2 + [(None, words(1, 40), None, None, None)] * 2
    docs = stored(spark.createDataFrame(rows, DOCS), "test-docs")
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = pieces.default_model_path()
    for result in (quality.quality(docs), toxicity.toxicity(docs, labels), simhash.near_duplicates(docs), mixing.mixture(docs),
                   language.languages(docs), fertility.judged(docs, [model]), pieces.encoded(docs, model)):
        ids = [r.doc_id for r in result.collect()]
        assert sorted(ids, key=str) == sorted([r[0] for r in rows], key=str)


def test_empty_tables(spark):
    docs = make(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vocabularies = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (fertility.MODEL_FILE, training_order.RANKS_FILE)]
    for result in (fertility.judged(docs, vocabularies),
                   training_order.write_shards(docs, new_folder(spark, "test-order"), vocabularies[1]),
                   quality.quality(docs), toxicity.toxicity(docs, labels), simhash.near_duplicates(docs), mixing.mixture(docs),
                   language.languages(docs), pieces.encoded(docs, pieces.default_model_path()),
                   warc.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")),
                   vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.isEmpty()
