"""URL rules, language, quality and toxicity on rows that the tests make up."""

import fnmatch
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from prepkit.llm import language_id, quality, toxicity, url_filter
from prepkit.llm.common import utf8


def test_globs_match_like_fnmatch():
    rng = random.Random(4)
    globs = ["".join(rng.choice("ab**?") for _ in range(rng.randint(1, 70))).replace("*", "**") for _ in range(60)]
    texts = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 40))) for _ in range(200)]
    found = url_filter.GlobAutomaton(globs).matches(*utf8(pa.array(texts)))
    assert found.tolist() == [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]


def test_url_rules(spark):
    want = {
        "http://www.Example.NET/en/1?q": ("example.net/en/", "allow"), "https://example.net/de": ("net/", "block"),
        "http://net/": ("net/", "block"), "http://net": (None, "allow"), "http://planet/x": (None, "allow"),
        "http://a.example.com/de/": ("example.com/de/", "block"), "http://x.org/fr/a": ("org/fr/", "allow"),
        "http://x.com/a.net/b": (None, "allow"), "http://x.com/casino": (None, "block"), "x.net/a": (None, "allow"),
        "": (None, "allow"), "http://x.net?://y.com/": (None, "allow"), "http://é.net/" + "a" * 5000: ("net/", "block"),
    }
    rows = spark.createDataFrame([(u, "kept") for u in [*want, None]], "url string, rule string")
    got = {r["url"]: r for r in url_filter.judge_urls(rows).collect()}
    assert {u: (r["rule"], r["verdict"]) for u, r in got.items() if u is not None} == want
    assert (got[None]["host"], got[None]["path"], got[None]["verdict"]) == ("", "", "allow")
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def test_language_is_learnt_and_odd_texts_are_und(documents, spark):
    rng = random.Random(1)
    words = {"en": "the and with that from", "de": "und der nicht schön ist"}
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=30)), lang) for k, lang in enumerate(["en", "de"] * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.fit_language_network(labelled)
    odd = documents((1, "der und nicht " * 9000), (2, "with that"), (3, None), (4, ""), (5, "12 !?"), (5, "12 !?"))
    got = [(r["lang_pred"], 0 <= r["score"] <= 1) for r in language_id.identify_languages(odd, network).collect()]
    assert got == [("de", True), ("en", True), *[("und", True)] * 4]
    assert language_id.fit_language_network(labelled.limit(0)) is None
    assert language_id.identify_languages(odd, None).select("lang_pred").distinct().collect() == [("und",)]


def _noisy_and_clean(n):
    rng = random.Random(2)
    words = [rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice("aeiou") for _ in range(400)]
    clean = [" ".join(rng.choices(words, k=60)).capitalize() + "." for _ in range(n)]
    return clean, [t.replace(" ", " $$$ %% ") for t in clean]


def test_quality_keeps_good_texts_and_shrinks_small_sites(documents, spark):
    clean, noisy = _noisy_and_clean(60)
    docs = documents(*enumerate(clean + noisy), (500, None), (501, ""), (502, clean[0]), (502, clean[0]))
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(0, 120, 2)], "doc_id long, quality int")
    weights = quality.fit_quality(docs, labels)
    own = quality.text_quality(F.col("text"), weights)
    kept = quality.good_documents(docs, own, F.col("source"), F.col("lang"))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(ids) >= set(range(60)) and not set(ids) & set(range(60, 120)) and ids.count(502) == 2
    assert quality.fit_quality(docs, labels.limit(0)) is None

    sites = spark.createDataFrame([("big", "a", 1.0)] * 200 + [("bad", "a", 0.0)] * 200 + [("new", "a", 0.0)],
                                  "host string, path string, own double")
    share = {r["host"]: r["quality"]["path"] for r in
             quality.score_quality(sites, F.col("own"), F.col("host"), F.col("path")).collect()}
    assert share["bad"] < share["new"] < 0.5 < share["big"]


def test_a_site_says_nothing_of_its_only_document(spark):
    sites = spark.createDataFrame([("strong", "a", 0.9)] * 20 + [("weak", "a", 0.1)] * 20 + [("lone", "a", 0.35)],
                                  "host string, path string, own double")
    found = quality.score_quality(sites, F.col("own"), F.col("host"), F.col("path")).filter("host = 'lone'").first()
    assert abs(found["quality"]["score"] - 0.35) < 1e-9


def test_sampled_classes_keep_their_natural_shares(documents, spark):
    """Texts tell nothing here, so the probability has to be the share of good labels."""
    docs = documents(*((k, "all texts are the same") for k in range(2000)))
    labels = spark.createDataFrame([(k, int(k % 10 > 0), int(k % 10 == 0)) for k in range(2000)],
                                   "doc_id long, quality int, toxic int")
    weights = quality.fit_quality(docs, labels, max_per_class=150)
    own = docs.limit(1).select(quality.text_quality(F.col("text"), weights)).first()[0]
    model = toxicity.fit_toxicity(docs, labels, max_per_class=150)
    toxic = toxicity.score_toxicity(docs.limit(1), model).first()["score"]
    assert abs(own - 0.9) < 0.04 and abs(toxic - 0.1) < 0.04


def test_fuzzy_lexicon_equals_edit_distance():
    def one_edit(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]

    rng = random.Random(3)
    terms = ["".join(rng.choice("abc") for _ in range(rng.randint(3, 7))) for _ in range(12)]
    lexicon = toxicity.FuzzyLexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 8)))
        near = any(one_edit(t, word) for t in terms if len(t) >= toxicity.FUZZY_LENGTH)
        assert lexicon.match(word) == (2 if word in terms else int(near)), word


def test_toxicity_finds_misspelt_terms_and_spares_quotation(documents, spark):
    clean, _ = _noisy_and_clean(120)
    rng = random.Random(5)
    rude = [" ".join(w if rng.random() > 0.15 else rng.choice(["zzidiot", "qqmoron"]) for w in t.split()) for t in clean[:60]]
    docs = documents(*enumerate(rude + clean[60:]))
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert model.terms == ["qqmoron", "zzidiot"]
    odd = documents((1, "what a zzidi0t you are, ZZIDIOT and qqmoron"), (2, "hello there"), (3, None), (4, ""),
                    (5, 'the report said "zzidiot" was the word'))
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert score[1] > 0.5 > score[5] and score[2] == score[3] == score[4] < 0.5
    assert {r["doc_id"] for r in toxicity.without_toxic(odd, model).collect()} == {2, 3, 4, 5}
    assert toxicity.fit_toxicity(docs, labels.limit(0)).terms == []
    assert np.isfinite(list(score.values())).all()
