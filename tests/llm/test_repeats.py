"""Repeated passages, filter orders and the conversation trie against plain versions on small made-up rows."""

import hashlib
import random
import re
from itertools import permutations

import pytest

from prepkit.llm import filter_audit, prefix_trie, repeated_passages


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghé", k=rng.randint(1, 9))) for _ in range(n))


def _plain_cut(texts):
    """Per text: bytes, removed bytes, removed stretches and the digest of the rest."""
    seen = {}
    for t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("class_places", [20_000, 2])
def test_repeated_passages_equal_a_plain_search(spark, documents, monkeypatch, class_places):
    monkeypatch.setattr(repeated_passages, "CLASS_PLACES", class_places)
    rng = random.Random(3)
    shared = [_words(rng, n) for n in (30, 45, 60, 200)]
    exact = _words(rng, 60).encode()[:200].decode(errors="ignore").ljust(200, "x")[:190]
    exact = exact + "y" * (200 - len(exact.encode()))
    texts = [None, "", "short", "é" * 99, "é" * 100, " " * 700, "ab" * 300, exact, f"one {exact} two", exact[1:] + "z"]
    for k in range(40):
        parts = [_words(rng, rng.randint(0, 60)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            parts.insert(rng.randint(0, 3), passage[cut:cut + rng.randint(150, 900)])
        texts.append(" ".join(parts))
    texts += [texts[20], texts[20], texts[21] + "!"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "other text of the same id"), (None, texts[22]), (20, texts[20])]
    got = repeated_passages.without_repeats(documents(*rows)).collect()
    want = _plain_cut([(t or "").encode() for _, t in rows])
    assert sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest())
                   for r in got), key=str) == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=str)
    assert repeated_passages.without_repeats(documents()).count() == 0


def _plain_audit(docs, labels):
    texts = {}
    for i, t, _ in docs:
        texts.setdefault(t or "", []).append(i)
    fails = []
    for i, t, part in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        f = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        f += "C" * (100 * len(re.findall("[A-Z]", t)) > 3 * len(t)) + "D" * bool(re.search("[#$%&*|]", t))
        fails.append((part or "", set(f + "E" * (min(texts[t]) < i)), *labels.get(i, (0, 0))))
    out = {}
    for part in {f[0] for f in fails}:
        mine = [f[1:] for f in fails if f[0] == part]
        removed_ever = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            for step, k in enumerate(order, 1):
                gone = [f for f in mine if k in f[0] and not f[0] & set(order[:step - 1])]
                removed_ever[k] += len(gone)
                out[part, order, step] = [sum(not f[0] & set(order[:step]) for f in mine), len(gone),
                                          sum(k in f[0] for f in mine) - len(gone), sum(f[0] == {k} for f in mine),
                                          sum(f[1] == 1 for f in gone), sum(f[2] == 1 for f in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(removed_ever[order[step - 1]])
    return out


def test_filter_orders_equal_applying_them(spark):
    rng = random.Random(5)
    pool = [_words(rng, 260), _words(rng, 10), "Low Caps " + _words(rng, 220), "same same " * 150, "a | b", "", None,
            _words(rng, 230) + " #tag", "\ttabs\x0b and é " + _words(rng, 210)]
    docs = [(i, rng.choice(pool) if i % 3 else _words(rng, 5 * i), rng.choice(["en", "fr", None])) for i in range(90)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 90, 2)}
    counts = filter_audit.failure_counts(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5),
        spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
        for r in filter_audit.audit_orders(counts).collect()}
    assert got == _plain_audit(docs, labels)


def _plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children, ends = {}, {}
    for node in members:
        children.setdefault(node[:-1] if node else None, []).append(node)
    for c, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[b] for b in below)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])), leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
            for node, m in members.items()}


@pytest.mark.parametrize("range_bytes", [1 << 24, 300])
def test_trie_equals_a_plain_one(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(prefix_trie, "RANGE_BYTES", range_bytes)
    rng = random.Random(8)
    said = [(r, t) for r in ("user", "assistant", "") for t in ("hello there", "yes", "", "a b\tc", "b:c")]
    talks = {c: rng.choices(said[:6] if c % 3 else said, k=rng.choice([0, 1, 2, 3, 5, 20])) for c in range(150)}
    for c in range(150, 210):
        talks[c] = talks[7] + rng.choices(said, k=rng.randint(0, 2))
    talks[65_536 * 3 + 1] = talks[70_000] = talks[7]
    turns = [(c, None if k == 0 else k, r or None, t or None) for c, ts in talks.items() for k, (r, t) in enumerate(ts)]
    rng.shuffle(turns)
    frame = spark.createDataFrame([*turns, (None, 1, "user", "of no conversation")],
                                  "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie.prefix_trie(prefix_trie.conversation_paths(frame, ids)).collect()
    want = _plain_trie(talks)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(frame.limit(0))).count() == 0
