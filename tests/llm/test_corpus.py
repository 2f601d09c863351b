"""Near duplicates, benchmark leaks, licenses, packing, neighbours and the language model against plain versions."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from prepkit.llm import common, decontamination, language_model, licenses, neighbours, packing, quality, simhash


def _texts(n, seed=1, size=40):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(1, size))) for _ in range(n)]


def test_fingerprint_bits():
    for text in [*_texts(20), "One", "A  b\tC d\ne", "é È x y", "", None]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def test_near_links_lose_no_component(spark):
    rng = random.Random(6)
    codes = [0, (1 << 64) - 1] + [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        codes.append(rng.choice(codes) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    codes = sorted(set(codes))
    root = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"))
    got = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
    groups = {}
    for code, r in zip(signed, root):
        groups.setdefault(r, []).append(code)
    assert all(got.get(c, c) == min(g) for g in groups.values() for c in g)


def test_one_document_of_each_group_stays(documents):
    long = " ".join(_texts(1, 3, 4000) * 30)
    docs = documents((5, long), (3, long), (4, long + " extra"), (7, "other words here"), (7, "other words here"),
                     (8, None), (9, ""), (None, "only this one"), (None, "only this one"))
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(5, 3), (3, 3), (4, 3), (7, 7), (7, 7), (8, 8), (9, 8), (None, None),
                                             (None, None)], key=str)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted([r["doc_id"] for r in kept.collect()], key=str) == [3, 7, 8, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


QUESTION = "Last week Anna bought 12 apples for 3 dollars, then Anna sold 12 apples to Peter for 5 dollars in town."


def test_leaks_survive_new_values_but_not_mixed_ones(documents, spark):
    bench = spark.createDataFrame([(1, QUESTION), (2, "Short one"), (3, None), (4, ""), (5, QUESTION)],
                                  "item_id long, text string")
    filler = " ".join(_texts(5))
    again = QUESTION.replace("Anna", "Maria").replace("12", "1,700").replace("Peter", "John")
    mixed = ("Last week Anna bought 1 apples for 2 dollars, then Bob sold 3 apples to Carl for 4 dollars in town.")
    docs = documents((10, f"{filler}. {QUESTION} {filler}"), (11, f"{filler}. {again}"), (12, mixed), (13, filler),
                     (14, None), (15, ""), (16, "short ONE"), (10, f"{filler}. {QUESTION} {filler}"))
    leaks = decontamination.benchmark_leaks(docs, bench)
    assert sorted({(r["doc_id"], r["item_id"]) for r in leaks.collect()}) == [(10, 1), (11, 1), (16, 2)]
    kept = decontamination.without_leaks(docs, bench)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {12, 13, 14, 15}
    assert decontamination.without_leaks(docs, bench.limit(0)).count() == docs.count()


def test_leaks_are_found_when_sentences_start_with_new_names(documents, spark):
    bench = spark.createDataFrame(
        [(1, "Tom has 12 apples. Tom gives 3 apples to Anna. How many apples does Tom have left?"),
         (2, "Will runs 5 miles. Twelve friends follow Will. Who of them is faster than Will?")], "item_id long, text string")
    docs = documents((1, "Lucy has 40 apples. Lucy gives 7 apples to Ben. How many apples does Lucy have left?"),
                     (2, "Read The Times in The Hague.\nNina runs 8 miles. Thirty friends follow Nina. Who of them is faster than Nina?"),
                     (3, "Lucy has 40 pears. Ben takes 7 of them home to Lucy. How many pears did they eat?"))
    leaks = decontamination.benchmark_leaks(docs, bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks) == [(1, 1), (2, 2)]


def test_every_use_of_an_item_is_compared(documents, spark):
    long = f"{QUESTION} How much did she earn in the end, if each of them also paid the driver of the bus to the market?"
    bench = spark.createDataFrame([(1, QUESTION), (2, long)], "item_id long, text string")
    mixed = "Last week Anna bought 1 apples for 2 dollars, then Bob sold 3 apples to Carl for 4 dollars in town."
    merged = "Last week Bob bought 7 apples for 7 dollars, then Bob sold 7 apples to Bob for 7 dollars in town."
    longer = long.replace("then Anna", "then one day Anna").replace("Anna", "Maria")
    docs = documents((1, f"{mixed} {QUESTION}"), (2, f"{QUESTION} {mixed}"), (3, f"{mixed} {mixed}"), (4, merged), (5, longer),
                     (6, f"{mixed} {merged} and so on {QUESTION} {merged}"), (8, "1 2 3 4 5 6 7 8 9 " * 500))
    leaks = decontamination.benchmark_leaks(docs, bench).filter("doc_id <> 5 or item_id = 2").collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks) == [(1, 1), (2, 1), (5, 2), (6, 1)]
    assert all(r["consistency"] == 1 for r in leaks if r["item_id"] == 1)


def test_columns_of_any_name_and_type_pass_through(documents, spark):
    docs = (documents((1, QUESTION), (2, "another text of some words"), (3, "another text of some words"), (4, None))
            .withColumns({"_row": F.lit("mine"), "row": F.lit(5), "a.b": F.col("doc_id"), "document": F.lit(None).cast("int"),
                          "tags": F.create_map(F.lit("k"), F.col("doc_id"))}))
    bench = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    passed = decontamination.without_leaks(simhash.without_near_duplicates(quality.good_documents(
        docs, F.lit(0.9), F.col("source"), F.col("lang"))), bench)
    assert passed.schema.names == docs.schema.names
    assert sorted(map(str, passed.collect())) == sorted(map(str, docs.filter("doc_id in (2, 4)").collect()))


def test_license_phrases_and_notices(documents):
    docs = documents((1, "CC BY cc-by x All rights reserved"), (2, None), (3, ""), (4, "cc"), (5, "all rights were reserved"),
                     (6, "Licensed under the new Apache License, Version 2.0 é"), (1, "GNU General Public License"),
                     (7, "cc by"), (7, "cc by"))
    got = sorted(tuple(r) for r in licenses.scan_licenses(docs).select(
        "doc_id", "n_words", "n_base", F.coalesce("first_word", F.lit(-1)), F.coalesce("last_word", F.lit(-1)), "labels").collect())
    assert got == [(1, 4, 1, 1, 1, "gpl"), (1, 8, 3, 0, 5, "cc-by,reserved"), (2, 0, 0, -1, -1, ""), (3, 0, 0, -1, -1, ""),
                   (4, 1, 0, -1, -1, ""), (5, 4, 0, -1, -1, ""), (6, 10, 0, -1, -1, "apache-2.0"), (7, 2, 1, 0, 0, "cc-by"),
                   (7, 2, 1, 0, 0, "cc-by")]


def test_short_notices_may_be_worded_differently_but_name_their_license(documents):
    want = {"licensed under the MIT license": "mit", "Released within the MIT license": "mit", "the code is under the MIT License": "mit",
            "licensed under the Apache License 2.0": "apache-2.0", "released under the FOO license": "",
            "licensed under CC BY-NC 3.0": "cc-by", "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
            "available under the GNU General Public License, version 3": "gpl,gpl-3.0",
            "licensed under the GNU General Public License version 2": "gpl", "MIT has a license office": "",
            "Licensed under the BSD license.": "bsd", "SPDX-License-Identifier: MIT": "mit"}
    found = licenses.scan_licenses(documents(*enumerate(want))).collect()
    assert {list(want)[r["doc_id"]]: r["labels"] for r in found} == want


def _plain_best_fit(sizes, capacity):
    rooms = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - size)
    return len(rooms)


def _fewest(sizes, capacity):
    """The best packing of a few pieces, by trying all."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    best = len(sizes)
    for chosen in range(1 << len(rest)):
        beside = [s for k, s in enumerate(rest) if chosen >> k & 1]
        if first + sum(beside) <= capacity:
            best = min(best, 1 + _fewest([s for k, s in enumerate(rest) if not chosen >> k & 1], capacity))
    return best


def test_fixed_sequences_belong_to_a_best_packing():
    rng = random.Random(7)
    for _ in range(150):
        sizes = [rng.randint(1, 12) for _ in range(rng.randint(1, 7))]
        rest = dict(Counter(sizes))
        fixed = packing.fix_dominating(rest, 12)
        left = [s for s, n in rest.items() for _ in range(n)]
        assert sum(n for n, _ in fixed) + _fewest(left, 12) == _fewest(sizes, 12), sizes


def test_plans_are_complete_and_no_worse_than_plain_best_fit():
    rng = random.Random(8)
    for _ in range(60):
        capacity = rng.choice([10, 37, 100])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(0, 400))]
        plan = packing.plan_sequences(dict(Counter(sizes)), capacity)
        used = Counter()
        for number, filling in plan:
            assert number > 0 and sum(s * n for s, n in filling.items()) <= capacity
            used.update({s: n * number for s, n in filling.items()})
        assert used == Counter(sizes)
        assert sum(n for n, _ in plan) <= _plain_best_fit(sizes, capacity)


def test_packed_pieces_fit_without_gaps(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*_texts(40), "long " * 3000, None, "", "", "Größe 12,5 \n\n don't"]
    docs = documents(*enumerate(texts), (0, texts[0]))
    rows = packing.pack_documents(docs, packing.vocabulary(), length=64, with_ids=True).toPandas()
    for k, text in enumerate(texts):
        own = rows[rows.doc_id == k].sort_values("piece").drop_duplicates("piece")
        assert np.concatenate(own.ids.tolist()).tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (own.length.iloc[1:] == 64).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = (rows.offset + rows.length).groupby(rows.sequence_id).shift(fill_value=0)
    assert (ends == rows.offset).all() and (rows.offset + rows.length).max() <= 64
    assert packing.pack_documents(docs.limit(0), packing.vocabulary()).count() == 0


def test_ids_equal_the_tokenizers_file_on_odd_texts():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    encode = packing.text_encoder(packing.vocabulary())
    space = " " * 12_000
    for text in (" " * 2_000_000, f"a{' ' * 1_500_000}b", f"x{space}", f"{space}\n1", f"{space}'s {space}!", f"é{space[:9999]}é\u3000{space}\x1c.",
                 "\n\t" * 9000 + "word", "an <|endoftext|> in a text </s>", "", "z" * 300_000):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_products_are_computed_for_few_rows_of_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 32))
    vectors = centres[rng.integers(0, 100, 4000)] + rng.normal(size=(4000, 32)) * 0.1
    codes = neighbours.learn_codes(vectors, float(np.sqrt((vectors ** 2).sum(axis=1).max())), 10)
    probed = list(neighbours.probe(codes.radius, 11, codes.encode(vectors[:100], True), codes.encode(vectors, False)))
    score = vectors[:100] @ vectors.T
    hits = sum(len(np.intersect1d(np.argsort(-score[q])[:11], rows)) for q, rows in probed)
    assert sorted(q for q, _ in probed) == list(range(100)) and hits >= 0.9 * 1100
    assert sum(len(rows) for _, rows in probed) < 0.2 * score.size


def test_neighbours_are_nearly_all_found(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 16)).astype(np.float32) * rng.uniform(0.5, 2, (600, 1)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (None, rows[0][1]), (760, [None] * 16), (780, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        score = vectors.astype(float) @ vectors[query].astype(float)
        score[query] = -np.inf
        best = np.lexsort((np.arange(600), -score.round(9)))[:5]
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, score[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert set(got.query_id) == set(range(0, 600, 20)) and hits >= 0.9 * 150
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_large_groups_join_like_small_ones(spark):
    keys = [7] * 2000 + list(range(1000)) + [None] * 3
    rows = spark.createDataFrame(list(enumerate(keys)), "at long, key long")
    groups = spark.createDataFrame([(k, k * 2, keys.count(k)) for k in range(900)], "key long, twice long, n long")
    got = common.join_groups(rows, groups, "key", len(keys)).select("at", "key", "twice").collect()
    assert sorted(map(tuple, got)) == [(at, k, k * 2) for at, k in enumerate(keys) if k is not None and k < 900]


def test_language_model_counts_and_adds_up(documents):
    texts = [*_texts(150), None, "", "Ab aB ab", "x" * 100_000]
    docs = documents(*enumerate(texts), (0, texts[0]))
    rows = language_model.held_out_scores(docs, F.col("doc_id") % 5 == 1, resolution=400).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for t in texts]
    seen = Counter(w for k, t in enumerate(tokens) if k % 5 != 1 for w in t) + Counter(tokens[0])
    total, different = sum(seen.values()), len(seen)
    assert len(rows) == len(texts) + 1
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + different + 1)) for w in own))
        assert -math.inf < r["score"] < 0
    assert language_model.held_out_scores(docs.limit(0), F.lit(False)).count() == 0


def test_language_model_backs_off_like_a_plain_one(documents):
    """Most words and pairs are too rare for the model's own tables here; they count as exactly as frequent ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(200)]
    texts = [" ".join(words[min(int(rng.expovariate(0.05)), 199)] for _ in range(30)) for _ in range(200)]
    docs = documents(*enumerate(texts))
    trained = docs.filter("doc_id % 4 > 0")
    model, counts = language_model.fit_backoff_model(trained, resolution=300)
    tokens = [t.split() + ["\n"] for t in texts]
    seen = Counter(w for k, t in enumerate(tokens) if k % 4 for w in t)
    total, unseen = sum(seen.values()), max(1, sum(c == 1 for c in seen.values()))
    words_of = [["<start>"] + [w if w in seen else "<unseen>" for w in t] for t in tokens]
    pairs = Counter(p for k, c in enumerate(words_of) if k % 4 for p in zip(c, c[1:]))
    share = {w: c / (total + unseen) for w, c in seen.items()} | {"<unseen>": unseen / (total + unseen)}
    kept = language_model.good_turing(Counter(pairs.values()))
    assert 2 <= len(model.words) < len(seen) and 0 < len(model.pairs) < len(pairs) and min(kept[1:]) < 1

    def after(before):
        left = {b: c * (kept[c] if c < len(kept) else 1) for (a, b), c in pairs.items() if a == before}
        count = max(1, sum(c for (a, _), c in pairs.items() if a == before))
        count += 1 if count - sum(left.values()) < 1e-9 * count else 0
        weight = (1 - sum(left.values()) / count) / (1 - sum(share[b] for b in left))
        return {b: left[b] / count if b in left else weight * share[b] for b in share}

    chances = {a: after(a) for a in {"<start>", *share}}
    assert all(sum(c.values()) == pytest.approx(1) for c in chances.values())
    want = sorted(sum(math.log10(chances[a][b]) for a, b in zip(c, c[1:])) for c in words_of)
    got = sorted(r["score"] for r in language_model.score_documents(docs, model, counts).collect())
    assert got == pytest.approx(want)


def test_language_model_keeps_many_pairs_in_a_row(documents):
    """A row for each pair would take several times the room of the texts."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(40)) for _ in range(100)]
    model, counts = language_model.fit_backoff_model(documents(*enumerate(texts)), resolution=300)
    pairs = {p for t in texts for p in zip(["", *t.split()], [*t.split(), ""])}
    assert 0 < counts.count() < len(pairs) / 20

    codes = np.array([0, 3, -8, 5, -(1 << 62), 7, 299])
    keys = np.sort(model.slices.keys(codes, codes[::-1].copy()))
    dealt = [model.slices.unpack(model.slices.pack(keys[at]), k) for k, at in model.slices.dealt(keys)]
    assert sorted(np.concatenate(dealt)) == list(keys)
    for numbers in ([], [0], [255, 256], [-1, 1 << 40]):
        assert language_model.unpacked(language_model.packed(np.array(numbers, np.int64))).tolist() == numbers
