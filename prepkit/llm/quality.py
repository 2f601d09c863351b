"""Document quality from the text itself and from the sites that it comes from.

A logistic regression judges each text. Its verdicts are then summed up by host
and by path, and each site's share of good documents is drawn towards its
parent's, the more so the fewer documents it has. A document's score combines
its own evidence with what is known of its path.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import (fit_logistic, labelled_sample, logistic, sums_by_text, table, text_chunks, utf8,
                                written)

#: Most labelled documents of each class that the classifier is fitted to.
MAX_PER_CLASS = 4000

#: Bytes told apart: letters (all non-ASCII ones too), capitals, digits, white
#: space, sentence marks, other marks, and the two marks that tables and shouting use.
BYTE_KINDS = np.zeros((256, 8), np.float32)
BYTE_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)], 0] = 1
BYTE_KINDS[65:91, 1] = 1
BYTE_KINDS[48:58, 2] = 1
BYTE_KINDS[[9, 10, 13, 32], 3] = 1
BYTE_KINDS[[ord(c) for c in ".,;:?'\"-()"], 4] = 1
BYTE_KINDS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~"], 5] = 1
BYTE_KINDS[ord("|"), 6] = 1
BYTE_KINDS[ord("!"), 7] = 1


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of the kinds of bytes, compressibility and length of each text."""
    rows = []
    for part in text_chunks(texts, 1 << 20):
        data, starts = utf8(part)
        lengths = np.diff(starts)
        shares = np.sqrt(sums_by_text(BYTE_KINDS[data], starts) / np.maximum(lengths, 1)[:, None])
        packed = np.array([len(zlib.compress(data[a:b], 1)) for a, b in zip(starts[:-1], starts[1:], strict=True)])
        squeezed = np.minimum(packed / np.maximum(lengths, 1), 1.2)
        size = np.log1p(lengths)
        rows.append(np.column_stack([shares, squeezed, squeezed * size, size]))
    return np.concatenate(rows) if rows else np.empty((0, 11))


def fit_quality(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                quality: str = "quality", max_per_class: int = MAX_PER_CLASS) -> np.ndarray | None:
    """Weights of the text classifier, from at most about ``max_per_class`` texts of each class.

    None if the labels do not hold both classes.
    """
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    rows = (labelled_sample(documents, labels, quality, max_per_class, doc_id, (text,))
            .select(F.col(quality).alias("quality"), "weight", features(text).alias("features")).toPandas())
    if rows["quality"].nunique() < 2:
        return None
    return fit_logistic(np.array(rows["features"].tolist()), rows["quality"].to_numpy(float),
                        rows["weight"].to_numpy(), 0.01)


def text_quality(text: Column, weights: np.ndarray | None) -> Column:
    """The classifier's probability that each text is good; 0.5 without a classifier.

    A null text is judged like an empty one.
    """
    if weights is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array(logistic(text_features(texts) @ weights[:-1] + weights[-1]))

    return judged(text)


def site_evidence(judged: DataFrame) -> DataFrame:
    """Documents and good ones by path (``n``, ``good``) and by host, with the priors that they are drawn to.

    ``judged`` has ``host``, ``path`` and ``own`` (a probability). The strength
    of each prior, in documents, comes from how much the sites of that level
    really differ: the less they do, the more a site is drawn to its parent.
    """
    paths = written(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("good")), "sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    prior = (total["good"] + 0.5) / (total["n"] + 1) if total["n"] else 0.5
    both = paths.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))).drop("of")
    strength = {}
    for level, frame, n, good, parent in (
            ("host", hosts, F.col("host_n"), F.col("host_good"), F.lit(prior)),
            ("path", both, F.col("n"), F.col("good"), F.col("host_good") / F.col("host_n"))):
        fit = frame.agg(F.sum(n * (good / n - parent) ** 2).alias("between"),
                        F.sum(parent * (1 - parent)).alias("noise"), F.sum(n).alias("n")).first()
        spread = max(0.0, (fit["between"] or 0) - (fit["noise"] or 0)) / max(fit["n"] or 0, 1)
        strength[level] = min(1e4, max(1.0, prior * (1 - prior) / max(spread, 1e-9) - 1))
    return both.withColumns({"prior": F.lit(prior), "host_strength": F.lit(strength["host"]),
                             "path_strength": F.lit(strength["path"])})


def _log_odds(share: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(bounded / (1 - bounded))


def _judged(documents: DataFrame, own: Column, host: Column, path: Column) -> DataFrame:
    """Every row as the struct ``row``, with its verdict as the struct ``quality``.

    Rows are written with their own probability, so that each text is judged once.
    """
    rows = written(documents.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), own.alias("own")),
                   "judged-texts")
    sites = written(site_evidence(rows.select("host", "path", "own")), "site-quality")
    sites = sites.select(F.struct("*").alias("site"))
    joined = rows.join(sites, F.col("host").eqNullSafe(F.col("site.host")) & F.col("path").eqNullSafe(F.col("site.path")))

    def others(good: str, n: str, strength: str, prior: Column) -> Column:
        """The shrunk share of good ones among all other documents."""
        known = F.greatest(F.lit(0.0), F.col(good) - F.col("own"))
        return (known + F.col(strength) * prior) / (F.col(n) - 1 + F.col(strength))

    of_host = others("site.host_good", "site.host_n", "site.host_strength", F.col("site.prior"))
    joined = joined.withColumn("of_host", of_host)
    joined = joined.withColumn("of_path", others("site.good", "site.n", "site.path_strength", F.col("of_host")))
    odds = _log_odds(F.col("own")) + _log_odds(F.col("of_path")) - _log_odds(F.col("site.prior"))
    score = 1 / (1 + F.exp(-odds))
    return joined.select("row", F.struct("own", F.col("of_host").alias("host"), F.col("of_path").alias("path"),
                                         score.alias("score"), (score >= 0.5).alias("keep")).alias("quality"))


def score_quality(documents: DataFrame, own: Column, host: Column, path: Column) -> DataFrame:
    """Add the struct ``quality`` (``own``, ``host``, ``path``, ``score``, ``keep``) to every row.

    ``own`` is the text's probability of being good, ``host`` and ``path`` the
    shrunk shares of good ones among the other documents there, ``score`` all
    evidence together and ``keep`` whether it reaches 0.5. Null hosts and paths form a site of their
    own. A column named ``quality`` is replaced.
    """
    others = [F.col("row")[c].alias(c) for c in documents.columns if c != "quality"]
    return _judged(documents, own, host, path).select(*others, "quality")


def good_documents(documents: DataFrame, own: Column, host: Column, path: Column) -> DataFrame:
    """The rows of ``documents`` whose score reaches 0.5, unchanged."""
    return _judged(documents, own, host, path).filter("quality.keep").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; its source is the host, its language there the path."""
    documents = table(spark, data_dir, "documents")
    weights = fit_quality(documents, table(spark, data_dir, "labels"))
    own = documents.select("doc_id", "source", "lang", text_quality(F.col("text"), weights).alias("own"))
    return score_quality(own, F.col("own"), F.col("source"), F.col("lang")).select(
        "doc_id", "source", "lang", "own", F.col("quality.host").alias("source_quality"),
        F.col("quality.path").alias("path_quality"), "quality.score", "quality.keep")
