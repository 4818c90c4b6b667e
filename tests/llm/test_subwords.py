"""Held-out accuracy of the two text classifiers on small invented texts."""

import random

from trendstar.llm import language, subwords, toxicity

#: Syllables of invented languages and an invented insult.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["scht", "ung", "ver", "lich"]}
INSULT = "grobnik"


def _text(rng, lang, insults=0, spell=lambda w: w):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(40)]
    for _ in range(insults):
        words[rng.randrange(40)] = spell(INSULT)
    return " ".join(words)


def _documents(spark, rows):
    return spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 !", None), (903, "ka" * 50_000, None), (904, "½ ²", None)]
    docs = _documents(spark, rows + odd)
    got = {r.doc_id: r for r in language.languages(docs, language.train_languages(docs)).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 295
    assert [got[i].lang_pred for i in (900, 901, 902, 904)] == ["und"] * 4 and not got[900].accepted
    assert got[903].lang_pred == "aa" and all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_of_unseen_misspellings(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, "aa", insults=3 * (i % 3 == 0)), None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), "x") for i in range(300)] + [(1, None, "x")], "doc_id long, toxic int, text string")
    docs = _documents(spark, rows)
    model = toxicity.train_toxicity(docs, labels)
    new = [_text(rng, "aa", 3 * (i % 2), lambda w: w.replace("o", "0o") + "s") for i in range(60)]
    asked = _documents(spark, [(i, t, None) for i, t in enumerate(new)] + [(90, None, None), (91, "", None)])
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(asked, model).collect()}
    assert sum((got[i] >= 0.3) == i % 2 for i in range(60)) >= 55
    assert got[90] == got[91] and 0 <= got[90] <= 1
    kept = toxicity.drop_toxic(asked, model)
    assert kept.columns == asked.columns and {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s < 0.3}


def test_nothing_to_learn_from(spark):
    docs = _documents(spark, [(1, "ka lo", None)])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(docs, toxicity.train_toxicity(docs, none)).first().score == 0
    assert language.languages(docs, language.train_languages(docs)).first().lang_pred == "und"


def test_grams_do_not_depend_on_neighbouring_words():
    together = subwords.word_grams(["ab", "xyz", "ß"])
    alone = [subwords.word_grams([w])[1].tolist() for w in ("ab", "xyz", "ß")]
    assert [sorted(together[1][together[0] == k].tolist()) for k in range(3)] == [sorted(a) for a in alone]


def test_repeated_words_count_once():
    rng = random.Random(3)
    texts = [_text(rng, "aa", 3 * (i % 2)) for i in range(300)]
    model = subwords.train(texts, [i % 2 for i in range(300)], neutral=30)
    once, often = model.probabilities(["kalo mitu", "kalo mitu " * 500])
    assert (once == often).all() and once[1] < 0.7


def test_rare_labels_are_learned(spark):
    rows = [(i, f"common words {i}", "en") for i in range(20_000)] + [(20_000 + i, f"seltene wörter {i}", "de") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.train_languages(docs, rows=200).model.classes == ["de", "en"]
    labelled = docs.withColumnRenamed("lang", "label")
    counts = {r.label: r["count"] for r in subwords.sampled(labelled, 200, least=50).groupBy("label").count().collect()}
    assert counts["de"] == 8 and 100 < counts["en"] < 300


def test_one_insult_in_a_long_text_decides(spark):
    # Made-up words; every third text has one of two insults among fifty others.
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdeilmnorst") for _ in range(7)) for _ in range(3000)]
    texts = [rng.choices(words, k=50) + [["zzidiot", "qqmoron"][i % 2]] * (i % 3 == 0) for i in range(900)]
    model = toxicity._train([" ".join(t) for t in texts], [int(i % 3 == 0) for i in range(900)])
    new = [" ".join(rng.choices(words, k=400) + extra) for extra in ([], ["zzidiots"], ["qqmorons"]) for _ in range(50)]
    got = model.scores(new) >= toxicity.REJECT_FROM
    assert got[50:].mean() > 0.9 and got[:50].mean() < 0.1
