"""Language identification with a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of UTF-8 bytes; the
strongest answer of each filter feeds a softmax over the languages. The network
is trained with numpy on a bounded sample of labelled text. A document's answer
is the mean over all of its windows, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import LOWER, remainder, table, text_chunks, utf8

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16

#: Most documents of one language that the network is trained on.
MAX_PER_LANGUAGE = 200


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # per width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest answer of every filter in every window, and its place."""
        best, places = [], []
        for bank in self.filters:
            span = windows.shape[1] - len(bank) + 1
            answers = bank[0][windows[:, :span]]
            for k in range(1, len(bank)):
                answers += bank[k][windows[:, k:k + span]]
            places.append(answers.argmax(axis=1))
            best.append(np.take_along_axis(answers, places[-1][:, None, :], axis=1)[:, 0, :])
        return np.concatenate(best, axis=1), places

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """Like ``pooled``, without places."""
        best = []
        for bank in self.filters:
            span = windows.shape[1] - len(bank) + 1
            answers = bank[0][windows[:, :span]]
            for k in range(1, len(bank)):
                answers += bank[k][windows[:, k:k + span]]
            best.append(answers.max(axis=1))
        return np.concatenate(best, axis=1)

    def shares(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.tanh(pooled) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], epochs: int = 8,
          batch: int = 128, rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Fit a network to ``windows`` (a row of bytes each) with Adam."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(languages,
                      [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    values = [*net.filters, net.weights, net.bias]
    first, second, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for begin in range(0, len(order), batch):
            rows = order[begin:begin + batch]
            x, (pooled, places) = windows[rows], net.pooled(windows[rows])
            error = net.shares(pooled)
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            hidden = np.tanh(pooled)
            back = (error @ net.weights.T) * (1 - hidden ** 2)
            slopes = []
            for k, bank in enumerate(net.filters):
                slope, part = np.zeros_like(bank), back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(bank)):
                    np.add.at(slope[j], (x[np.arange(len(rows))[:, None], places[k] + j],
                                         np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [hidden.T @ error, error.sum(axis=0)]
            steps += 1
            for value, slope, m, v in zip(values, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                value -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)
    return net


def cut_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in windows of ``WINDOW`` bytes: the windows, each one's text and length.

    The last window of a text is filled up with zeros; an empty text has none.
    """
    lengths = np.diff(starts)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins, sizes = starts[:-1][text] + number * WINDOW, np.minimum(WINDOW, lengths[text] - number * WINDOW)
    places = np.minimum(begins[:, None] + np.arange(WINDOW), max(len(data) - 1, 0))
    windows = LOWER[data[places]] if len(text) else np.empty((0, WINDOW), np.uint8)
    windows[np.arange(WINDOW) >= sizes[:, None]] = 0
    return windows, text, sizes


def fit_language_network(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                         max_per_language: int = MAX_PER_LANGUAGE) -> ByteNetwork | None:
    """Train on at most about ``max_per_language`` documents of each language, chosen by a hash.

    All windows of their whole texts take part. Without a labelled text the
    result is None.
    """
    known = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")
                            ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rate = F.lit(0.0)
    for row in labelled.groupBy(F.col(lang).alias("lang")).count().filter("lang is not null").collect():
        rate = F.when(F.col("lang") == row["lang"], min(1.0, max_per_language / row["count"])).otherwise(rate)
    sample = (known.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < rate * (1 << 20))
              .toArrow().sort_by([("id", "ascending"), ("text", "ascending")]))
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"].to_pylist()))
    windows, owner, _ = cut_windows(*utf8(sample["text"].combine_chunks()))
    targets = np.array([languages.index(x) for x in sample["lang"].to_pylist()])[owner]
    return train(windows, targets, languages)


def identify_languages(documents: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the share of that language, 0 to 1) for every whole text.

    A null text, one without a letter, and every text when there is no network
    get ``und`` with score 0. Columns of those names are replaced.
    """
    if network is None:
        return documents.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_chunks(texts, 1 << 18):
            windows, owner, sizes = cut_windows(*utf8(part))
            total = np.zeros((len(part), len(network.languages)))
            for begin in range(0, len(windows), 512):
                rows = slice(begin, begin + 512)
                shares = network.shares(network.strongest(windows[rows])) * sizes[rows, None]
                for k in range(shares.shape[1]):
                    total[:, k] += np.bincount(owner[rows], shares[:, k], len(part))
            best = total.argmax(axis=1)
            names += [network.languages[k] for k in best]
            scores.append(total[np.arange(len(part)), best] / np.maximum(total.sum(axis=1), 1e-12))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            ["lang", "score"])

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    guess = predicted(F.col(text))
    return (documents.withColumn("lang_pred", F.struct(readable.alias("ok"), guess.alias("guess")))
            .withColumns({"score": F.when(F.col("lang_pred.ok"), F.least(F.col("lang_pred.guess.score"), F.lit(1.0))).otherwise(0.0),
                          "lang_pred": F.when(F.col("lang_pred.ok"), F.col("lang_pred.guess.lang")).otherwise("und")}))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 3) == 1
    network = fit_language_network(documents.filter(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), network
                              ).select("doc_id", "held_out", "lang_pred", "score")
