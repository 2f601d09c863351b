"""License scans by diagonal voting.

All word pairs of a text are joined to their places in license templates. Each
match votes for a diagonal: the place in the text less the place in the
template. A stretch of text that follows a template gathers its votes on one
diagonal, or on neighbouring ones where words were put in or left out. Then all
words on these diagonals are compared, so a replaced word costs only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.llm.common import table

#: Phrases that count word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Longer notices, which may be worded a little differently, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under apache 2 0": "apache-2.0",
    "spdx license identifier apache 2 0": "apache-2.0",
    "licensed under mit": "mit",
    "the mit license mit": "mit",
    "spdx license identifier mit": "mit",
    "licensed under the bsd license": "bsd",
    "licensed under the bsd 2 clause license": "bsd",
    "licensed under the bsd 3 clause license": "bsd",
    "licensed under the mozilla public license": "mpl",
    "licensed under the gnu gpl version 3": "gpl-3.0",
    "licensed under the gnu gpl v3": "gpl-3.0",
    "licensed under the gnu general public license v3": "gpl-3.0",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
    "creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "released under the unlicense": "unlicense",
}

#: Share of a notice's words that a stretch of text has to hold.
MIN_COVERAGE = 0.8

#: In notices of up to this many words only words of phrasing may differ; the others name the license.
SHORT_NOTICE = 10
PHRASING = frozenset("a an are available by distributed in is license licensed made of provided published released subject "
                     "terms the this to under version".split())

#: Diagonals this many words apart may belong to one stretch.
MAX_SHIFT = 3


def license_spans(documents: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """A row for each place where a text holds a phrase or notice, and one for each text.

    The row of a text has a null ``label`` and in ``copies`` how many rows of
    ``documents`` are equal to it. Other rows have ``label``, ``exact`` (a phrase,
    not a notice), ``first_word`` and ``coverage``. Words are runs of digits,
    letters and non-ASCII characters, in lower case, counted from 0.
    """
    spark = documents.sparkSession
    known = [(t, label, True) for t, label in (PHRASES if phrases is None else phrases).items()]
    known += [(t, label, False) for t, label in (NOTICES if notices is None else notices).items()]
    #: the pair "" stands at the head of each text, so that texts without a match stay
    pairs = [("", -1, 0, [], 0, None, True)]
    for number, (phrase, label, exact) in enumerate(known):
        words = phrase.split()
        names = sum(1 << k for k, word in enumerate(words)
                    if word.isdigit() or (len(words) <= SHORT_NOTICE and word not in PHRASING))
        pairs += [(" ".join(words[k:k + 2]), number, k, [(word, i, 1 << i) for i, word in enumerate(words)], names, label, exact)
                  for k in range(len(words) - 1)]
    templates = F.broadcast(spark.createDataFrame(
        pairs, "pair string, template int, template_at int, template_words array<struct<word: string, at: int, bit: long>>, "
               "names long, label string, exact boolean"))
    longest = max([len(phrase.split()) for phrase, _, _ in known], default=1)

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))),
                                   r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(*documents.columns).alias("row"), words.alias("words"))
    neighbours = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                            lambda a, b: F.concat(a, F.lit(" "), b))
    places = F.filter(F.transform(F.concat(F.array(F.lit("")), neighbours), lambda pair, at: F.struct(
        at.alias("at"), pair.alias("pair"))), lambda place: place["pair"].isin(*sorted({p[0] for p in pairs})))
    # each place takes along the words around it, from the word number ``start`` on
    start = lambda at: F.greatest(at - longest, F.lit(0))
    votes = (rows.select("doc_id", "row", F.size("words").alias("n_words"), F.explode(F.transform(places, lambda place: F.struct(
        place["at"].alias("at"), place["pair"].alias("pair"), start(place["at"]).alias("start"),
        F.slice("words", start(place["at"]) + 1, 2 * longest).alias("around")))).alias("place"))
             .select("doc_id", "row", "n_words", "place.*").join(templates, "pair")
             .withColumn("shift", F.col("at") - F.lit(1) - F.col("template_at")))
    same = F.aggregate("template_words", F.lit(0).cast("long"), lambda bits, word: bits + F.when(
        F.get("around", F.col("shift") + word["at"] - F.col("start")) == word["word"], word["bit"]).otherwise(F.lit(0).cast("long")))

    keys = ["doc_id", "row", "template"]
    diagonals = (votes.withColumn("same", same).withColumn("size", F.size("template_words"))
                 .groupBy(*keys, "shift", "size", "names", "label", "exact")
                 .agg(F.max("n_words").alias("n_words"), F.count("*").alias("copies"), F.min("at").alias("begin"),
                      F.max("at").alias("end"), F.bit_or("same").alias("found")))
    order = Window.partitionBy(*keys).orderBy("begin", "shift")
    apart = (F.col("exact") | F.lag("shift").over(order).isNull()
             | (F.abs(F.col("shift") - F.lag("shift").over(order)) > MAX_SHIFT)
             | (F.col("begin") > F.lag("end").over(order) + 1 + MAX_SHIFT))
    stretches = (diagonals.withColumn("apart", apart.cast("int"))
                 .withColumn("stretch", F.sum("apart").over(order))
                 .groupBy(*keys, "stretch", "size", "names", "label", "exact")
                 .agg(F.max("n_words").alias("n_words"), F.max("copies").alias("copies"),
                      (F.min("begin") - 1).alias("first_word"), F.bit_or("found").alias("found")))
    coverage = F.when(F.col("label").isNull(), 1.0).otherwise(F.bit_count("found") / F.greatest("size", F.lit(1)))
    return (stretches.withColumn("coverage", coverage)
            .filter((F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(MIN_COVERAGE))
                    & (F.col("found").bitwiseAND(F.col("names")) == F.col("names")))
            .select("doc_id", "row", "n_words", "copies", "label", "exact", "first_word", "coverage"))


def scan_licenses(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document with what it says about its license.

    ``n_base`` counts the places of fixed phrases, ``first_word`` and
    ``last_word`` are the first and last of them (null without any),
    ``base_labels`` and ``labels`` are sorted and comma-joined, and ``score`` is
    the best coverage of any template. A null text has no words.
    """
    phrase = F.col("exact") & F.col("label").isNotNull()
    found = license_spans(documents, text, doc_id).groupBy("doc_id", "row").agg(
        F.max(F.when(F.col("label").isNull(), F.col("copies"))).alias("copies"),
        F.max("n_words").cast("long").alias("n_words"), F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score"))
    return found.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
