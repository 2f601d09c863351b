"""Toxicity scores from a learnt lexicon, tolerant of misspellings and aware of quotation.

The lexicon holds words that labelled toxic texts use in many different places
and clean ones do not. Its trie is intersected with Levenshtein automata of one
edit, which finds misspelt terms too. The words around each find tell abuse from
quotation, and a logistic regression turns the evidence into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import fit_logistic, labelled_sample, logistic, remainder, table, written

#: Most labelled documents of each class that are used for learning.
MAX_PER_CLASS = 4000

#: Terms shorter than this have to match exactly.
FUZZY_LENGTH = 5

#: So do terms with more harmless words than this just one edit away.
MAX_NEIGHBOURS = 2

#: What a misspelt find counts, against 1 for an exact one.
MISSPELT = 0.7

WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile("[\"“”«»]")
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quote|quoted|quoting|reported|term|word|words|slur)\b")
ADDRESS = re.compile(r"\b(?:you|your|youre|yourself)\b")
CONTEXT = 80


class FuzzyLexicon:
    """Finds lexicon terms in words, exactly (2) or with one edit (1).

    The states of the combined automaton are sets of (trie node, edits so far);
    each is built when a word first leads to it.
    """

    def __init__(self, terms: list[str], exact: frozenset[str] = frozenset()) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.edits: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.edits[node] = int(len(term) >= FUZZY_LENGTH and term not in exact)
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.begin = self._closed({0: 0})

    def _closed(self, edits: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        for node, n in list(edits.items()):
            if n == 0:
                for child in self.children[node].values():
                    edits.setdefault(child, 1)
        return frozenset(edits.items())

    def _move(self, state: frozenset, letter: str) -> frozenset:
        edits: dict[int, int] = {}
        for node, n in state:
            if letter in self.children[node]:
                child = self.children[node][letter]
                edits[child] = min(edits.get(child, n), n)
            if n == 0:
                for other in (node, *self.children[node].values()):
                    edits.setdefault(other, 1)
        return self._closed(edits)

    def match(self, word: str) -> int:
        state = self.begin
        for letter in word:
            key = (state, letter)
            state = self.moves.get(key)
            if state is None:
                state = self.moves[key] = self._move(key[0], letter)
            if not state:
                return 0
        found = 0
        for node, n in state:
            if n <= self.edits.get(node, -1):
                found = max(found, 2 - n)
        return found


class _Remembered(dict):
    """What a word is in the lexicon, looked up once for each word."""

    def __init__(self, lexicon: FuzzyLexicon, innocent: frozenset[str]) -> None:
        self.lexicon, self.innocent = lexicon, innocent

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = 0 if word in self.innocent else self.lexicon.match(word)
        return found


@dataclass
class ToxicityModel:
    terms: list[str]
    exact: frozenset[str] = frozenset()
    innocent: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([2.0, 0.0, -1.5]))

    def reader(self) -> _Remembered:
        return _Remembered(FuzzyLexicon(self.terms, self.exact), self.innocent)


def quotation(text: str, begin: int, end: int) -> float:
    """How much the words around a find look like quotation: 0 (abuse) to 1."""
    before, after = text[max(0, begin - CONTEXT):begin], text[end:end + CONTEXT]
    score = 0.6 * bool(len(QUOTES.findall(before)) % 2 and QUOTES.search(after))
    score += 0.4 * bool(REPORTING.search(before)) - 0.4 * bool(ADDRESS.search(before) or ADDRESS.search(after))
    return min(1.0, max(0.0, score))


def evidence(text: str | None, known: _Remembered) -> tuple[float, float]:
    """Abusive finds and quoted ones, each on a log scale."""
    text = (text or "").lower()
    words = set(WORD.findall(text))
    if not any(known[w] for w in words):
        return 0.0, 0.0
    sums = np.zeros(2)
    for find in WORD.finditer(text):
        if kind := known[find.group()]:
            quoted = quotation(text, *find.span())
            sums += np.array([1 - quoted, quoted]) * (1 if kind == 2 else MISSPELT)
    return tuple(np.log1p(sums))


def learn_lexicon(sample: DataFrame, text: str = "text", toxic: str = "toxic") -> tuple[list[str], list[str]]:
    """Terms typical of toxic texts, and words of clean texts one edit away from them.

    A term's support is the number of different pairs of neighbours it has in
    toxic texts, so one much-copied text cannot put its own words in.
    """
    words = sample.select(F.col(toxic).alias("toxic"),
                          F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+").alias("words"))
    places = words.select("toxic", F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("around")))).alias("at"))
    usage = (places.filter("length(at.word) > 2").groupBy("at.word", "at.around")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
             .groupBy("word").agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.sum("toxic").alias("uses"),
                                  F.count_if(F.col("clean") > 0).alias("clean")))
    usage = written(usage, "word-usage")
    texts = sample.agg(F.sum(toxic).alias("toxic"), F.sum(1 - F.col(toxic)).alias("clean")).first()
    if not texts["toxic"]:
        return [], []
    ratio = (texts["clean"] or 1) / texts["toxic"]
    support = max(4, 0.01 * texts["toxic"])
    terms = [r["word"] for r in usage.filter(
        (F.col("toxic") >= support) & (F.col("toxic") >= 0.2 * F.col("uses"))
        & (F.col("toxic") * ratio >= 20 * (F.col("clean") + 0.15))).orderBy("word").collect()]

    @F.arrow_udf("boolean")
    def misspelt(candidates: pa.Array) -> pa.Array:
        lexicon = FuzzyLexicon(terms)
        return pa.array([lexicon.match(w) == 1 for w in candidates.to_pylist()])

    near = usage.filter("clean > 0").filter(misspelt("word")) if terms else usage.limit(0)
    return terms, [r["word"] for r in near.select("word").collect()]


def fit_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 toxic: str = "toxic", max_per_class: int = MAX_PER_CLASS) -> ToxicityModel:
    """Learn lexicon and weights from at most about ``max_per_class`` labelled texts of each class."""
    sample = written(labelled_sample(documents, labels, toxic, max_per_class, doc_id, (text,)), "toxicity-sample")
    terms, innocent = learn_lexicon(sample, text, toxic)
    alone = {term: FuzzyLexicon([term]) for term in terms}
    crowded = frozenset(t for t, one in alone.items() if sum(one.match(w) == 1 for w in innocent) > MAX_NEIGHBOURS)
    model = ToxicityModel(terms, crowded, frozenset(innocent))

    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        known = model.reader()
        return pa.array([evidence(t.as_py(), known) for t in texts], pa.list_(pa.float64()))

    rows = sample.select(F.col(toxic).alias("toxic"), "weight", found(text).alias("found")).toPandas()
    if rows["toxic"].nunique() == 2:
        model.weights = fit_logistic(np.array(rows["found"].tolist()), rows["toxic"].to_numpy(float),
                                     rows["weight"].to_numpy())
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that each whole text is toxic."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        known = model.reader()
        found = np.array([evidence(t.as_py(), known) for t in texts]).reshape(-1, 2)
        return pa.array(logistic(found @ model.weights[:-1] + model.weights[-1]))

    return scored(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from a score of 0.5 on) for every whole text.

    A null or empty text has no finds and gets the score of such texts. Columns
    of those names are replaced.
    """
    return (documents.withColumn("score", toxicity(F.col(text), model))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows of ``documents`` with a score below 0.5, unchanged."""
    return documents.filter(toxicity(F.col(text), model) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.filter(remainder("doc_id", 5) != 0))
    return (score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted"))
