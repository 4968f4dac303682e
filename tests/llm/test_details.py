"""Bounds of the fitted models, permuted blocks, very long white space, wide token ids and texts without letters. All texts are made up."""

import base64
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwright.llm import fertility, language, mixing, toxicity, training_order
from sparkwright.llm.storage import new_folder, stored


def test_blocks_are_permuted_as_if_by_chance(spark):
    for sizes in (range(1, 130), (1_000, 99_962)):
        rows = spark.createDataFrame([(n,) for n in sizes], "n long").select("n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"))
        places = rows.select("n", "i", mixing.permuted(F.col("i"), F.col("n"), F.lit(7), F.col("n")).alias("place"))
        whole = places.groupBy("n").agg(F.min("place"), F.max("place"), F.count_distinct("place")).collect()
        assert {tuple(r) for r in whole} == {(n, 0, n - 1, n) for n in sizes}
    # The first half of the draws takes about half of every tenth of the source.
    tenths = places.where("n = 99962 and i < n / 2").groupBy(F.floor(F.col("place") * 10 / F.col("n"))).count().collect()
    assert len(tenths) == 10 and all(4700 < r["count"] < 5300 for r in tenths)


def test_long_white_space_round_trips(spark, tmp_path):
    texts = [" " * 2_000_000 + "x", "a" + "\n" * 2_000_000, "\t" * 4096, " " * 4095 + "b", "plain text"]
    docs = stored(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "test-docs")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE)
    with open(ranks, "rb") as f:
        coder, end = training_order._coder(f.read())
    # With a larger vocabulary ids take four bytes.
    wide = tmp_path / "wide.tiktoken"
    with open(ranks, "rb") as f:
        wide.write_bytes(f.read().rstrip(b"\n") + b"\n" + b"".join(base64.b64encode(b"\xff%d\xff" % i) + b" %d\n" % i for i in range(end, 70_000)))
    for path, width, last in ((ranks, 2, end), (str(wide), 4, 70_000)):
        folder = new_folder(spark, "test-order")
        for r in training_order.write_shards(docs, folder, path, shard_sequences=2).collect():
            ids = np.concatenate([*training_order.read_rows(folder, r.shard, width=width)])[r.first_token : r.first_token + r.n_tokens]
            assert ids[-1] == last and coder.decode(ids[:-1].tolist()) == texts[r.doc_id]
    assert training_order.token_ids(coder, texts[3]).tolist() == coder.encode(texts[3])


def test_numerals_are_no_letters(spark):
    docs = [(i, t, lang) for i, (t, lang) in enumerate([("some plain words", "en"), ("einige schlichte wörter", "de")] * 20)]
    docs += [(100 + i, t, None) for i, t in enumerate(["½", "²", "① Ⅷ", "12 _", "½x"])]
    rows = language.languages(spark.createDataFrame(docs, "doc_id long, text string, lang string")).where("doc_id >= 100").orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in rows] == [True, True, True, True, False]


def test_rare_language_keeps_its_words(spark):
    often = [(" ".join(f"word{chr(97 + i)}{chr(97 + j)}" for j in range(20)), "en") for i in range(20)]
    model = language.fit(spark.createDataFrame([*often, ("saluton mondo", "eo")], "text string, lang string"), known_words=5)
    known = model.levels[0].place
    assert len(known) == 7 and {"saluton", "mondo"} <= set(known)


def test_new_words_of_several_texts_are_scored_at_once(monkeypatch):
    counts = {"the": [5, 0], "house": [3, 0], "das": [0, 6], "haus": [0, 2]}
    model = language.LanguageModel(["en", "de"], {w: np.array(n, float) for w, n in counts.items()})
    texts = ["The house", None, "das Haus, das", "", "12 !", "housing hausen", "The the", "xq"]
    alone = [next(language.Identifier(model).identify([t])) for t in texts]
    asked, scores = [], model.word_scores
    monkeypatch.setattr(model, "word_scores", lambda words: asked.append(words) or scores(words))
    assert [*language.Identifier(model).identify(texts)] == alone
    assert asked == [["the", "house", "das", "haus", "housing", "hausen", "xq"]]
    assert [a[0] for a in alone[:5]] == ["en", "und", "de", "und", "und"]
    # A worker that forgets its words after every text finds the same.
    monkeypatch.setattr(language, "WORDS_TOGETHER", 1)
    monkeypatch.setattr(language, "CACHED_WORDS", 1)
    assert [*language.Identifier(model).identify(texts)] == alone


def test_bands_of_a_language_approach_their_own_with_its_documents(spark):
    def low(n):
        rows = [("latin", "en", False, [5 + i % 3 / 10]) for i in range(900)] + [("latin", "eo", False, [9.0])] * n
        bands = fertility.spread_bands(spark.createDataFrame(rows, "script string, lang string, base_failed boolean, measures array<double>"), 1)
        return bands.where("lang = 'eo'").first()["bands"][0]["low"]

    lows = [low(n) for n in (1, 10, 49, 50, 51, 200)]
    assert lows == sorted(lows) and lows[4] - lows[2] < 0.1 and lows[0] < 5.1 and lows[-1] > 8.5
    assert lows[1] == pytest.approx((8.94 + 4.4) / 2, abs=0.05)  # halfway from the script's to its own


def test_repeated_ids_do_not_multiply_the_toxicity_sample(spark):
    docs = spark.createDataFrame([(i % 4, "kind words") for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 4, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int")
    assert toxicity.toxicity(docs, labels).count() == 40
