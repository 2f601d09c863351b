"""Benchmark decontamination by question templates, with DataFrame functions only.

Numbers, names and units become typed placeholders, so a question that was only
given new values keeps its template. Documents and benchmark items are joined on
hashes of template windows. Wherever most of an item's windows stand together,
the values in its slots are compared: each has to be replaced by one and the
same, and different ones by different ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm.common import row_hash, table, written

#: Words in a template window, and the share of an item's windows that a leak has.
WINDOW = 5
MIN_COVERAGE = 0.8

#: Share of an item's distinct slot values that may be counted on to be replaced alike.
MIN_CONSISTENCY = 0.8

#: Different values may by chance get the same new one. This share of them has to stay apart.
MIN_DISTINCT = 0.6

#: Share of an item's windows that have to stand together for its slots to be compared there.
MIN_TOGETHER = 0.5

#: Words that may be added or left out within a use of an item.
MAX_DRIFT = 2

#: Benchmark windows are broadcast up to this many (about 50 MB), else joined by a shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000

NUMBER_WORDS = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve",
                "twenty", "thirty", "forty", "fifty", "hundred", "thousand", "million")
UNITS = ("mm|cm|m|km|inches|inch|feet|foot|ft|yards|miles|mile|mg|g|kg|grams|pounds|lb|tons|ml|l|liters|litres|gallons|"
         "seconds|second|minutes|minute|hours|hour|days|day|weeks|months|years|dollars|cents|euros|percent|degrees|mph|kmh")

#: Words that say nothing of a name when a sentence begins with them. Those that are given names
#: too (Will, Mark, May, Grace) are left out, so that they count as names wherever they stand.
COMMON_WORDS = (*NUMBER_WORDS, *"""
    a about above according add after again all along also although always among an and another any anything apart are
    around as ask assume at away back bad based be because become before begin behind being below beside besides best better
    between big both bring but buy by calculate call can change choose come compare complete compute consider convert could
    count day days define describe determine did divide do does down draw due during each early easy either else estimate
    even every everyone everything evaluate example explain express factor few fill final finally find first
    following for from full further get give given go good great had half has have he help hence her here high his
    how however i identify if imagine in initially inside instead into is it its just keep know large last late later least
    less let like list little long look low make many match maybe mean meanwhile more moreover most much multiply must my
    name near need never new next no nobody none nor not nothing now of off often old on once only or order other our out
    outside over part people per perhaps please prove put quite rather read round same say second see select several shall
    she short should show similarly simplify since small so solve some someone sometimes soon start state still such suppose
    take tell than that the their them then there therefore these they thing third this those though through thus time to
    today together tomorrow too toward true under unless until up upon use using usually very was we week weeks well were
    what when whenever where whether which while who whole whom whose why with within without word work would write year
    years yes yesterday yet you your
    aber als am auf aus bei das dem den der des die ein eine einem einen einer er es für ich im ist mit nach nicht oder sie
    sind und von was wenn wer wie wieviel wir wird zu zum zur
    au aux avec ce ces cette combien comment dans de du elle en est et il ils la le les lorsque mais ou où par pas pour
    quand que quel quelle qui se si son sont sur un une
    al como con cual cuando cuánto cuántos del donde el ella ellos era las lo los más no para pero por qué quién según ser
    sin sobre su sus también una uno unos y""".split())
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"


def question_words(text: Column) -> Column:
    """Lower-case words; names and units carry a mark in front.

    A name is a capitalised word; at the start of a sentence, only if it is not
    a common word. No other part of the text matters, so a question gets the
    same marks in every document. A unit follows a number. Marks for thousands
    and decimals are left out of numbers.
    """
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{N})[.,](?=\p{N})", "$1")
    common = "|".join(sorted({word.capitalize() for word in COMMON_WORDS}))
    names = F.regexp_replace(joined, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}])(?:(?<=[\p{Ll}\p{N},;] )"
                             rf"|(?!(?:{common})(?![\p{{L}}\p{{N}}])))", NAME)
    units = F.regexp_replace(F.lower(names), rf"(\p{{N}} ?)(?=(?:{UNITS})\b)", f"$1 {UNIT}")
    return F.array_remove(F.split(units, rf"[^\p{{L}}\p{{N}}{NAME}{UNIT}]+"), "")


def template(words: str) -> Column:
    """The words with a placeholder for each name, number and unit."""
    return F.transform(words, lambda w: (
        F.when(w.startswith(NAME), NAME).when(w.startswith(UNIT), UNIT)
        .when(((w >= "0") & (w < ":")) | w.isin(*NUMBER_WORDS), NUMBER).otherwise(w)))


def template_windows(template_words: str) -> Column:
    """Hashes of all windows; fewer words than a window are one window, no words none."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(template_words) - (WINDOW - 1)))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(template_words, at, WINDOW)))
    return F.when(F.size(template_words) > 0, hashes)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    item_text: str = "text", item_id: str = "item_id",
                    min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    ``row`` is a hash of the document's columns; ``coverage`` the share of the
    item's distinct template windows found in the document; ``n_slots`` how many
    of its slots could be compared and ``consistency`` how far each slot value
    has one counterpart (1 without slots). A document may use an item's template
    several times; the use that agrees best counts. Null and empty texts neither leak nor
    are leaked. Repeated rows give one row, and so do benchmark items of equal
    text, under the smallest id.
    """
    items = (benchmark.groupBy(F.col(item_text).alias("item_text")).agg(F.min(item_id).alias("item_id"))
             .select("item_id", question_words(F.col("item_text")).alias("item_words"))
             .withColumn("item_template", template("item_words")))
    items = written(items, "benchmark-templates")
    windows = (items.select("item_id", F.posexplode(template_windows("item_template")).alias("item_at", "window"))
               .groupBy("item_id", "window").agg(F.min("item_at").alias("item_at")))
    sizes = windows.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    windows = written(windows.join(sizes, "item_id"), "benchmark-windows")
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    rows = documents.select(F.col(doc_id).alias("doc_id"), row_hash(documents).alias("row"),
                            F.col(text).alias("text"))
    found = (rows.select("doc_id", "row", question_words(F.col("text")).alias("words"))
             .select("doc_id", "row", template("words").alias("template"))
             .select("doc_id", "row", F.posexplode(template_windows("template")).alias("at", "window"))
             .join(windows, "window")
             .select("doc_id", "row", "item_id", "window", "n_windows").distinct()
             .groupBy("doc_id", "row", "item_id", "n_windows").agg((F.count("*") / F.col("n_windows")).alias("coverage"))
             .filter(F.col("coverage") >= min_coverage))
    found = written(found.drop("n_windows"), "benchmark-candidates")

    texts = rows.join(found.select("row").distinct(), "row", "left_semi").dropDuplicates(["row"])
    texts = written(texts.select("row", question_words(F.col("text")).alias("words"))
                    .withColumn("template", template("words")), "benchmark-texts")
    uses = item_uses(texts, windows)
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    pairs = F.transform(places, lambda k: F.struct(
        F.get("item_template", k).alias("kind"), F.get("item_words", k).alias("item"),
        F.get("template", k + F.col("shift")).alias("doc_kind"), F.get("words", k + F.col("shift")).alias("doc")))
    slots = F.filter(pairs, lambda p: p["kind"].isin(NAME, NUMBER, UNIT) & p["kind"].eqNullSafe(p["doc_kind"]))
    share = lambda values: F.when(F.size("slots") == 0, 1.0).otherwise(
        F.size(F.array_distinct(values)) / F.size(F.array_distinct("slots")))
    best = (uses.join(texts, "row").join(items, "item_id").select("row", "item_id", slots.alias("slots"))
            .select("row", "item_id", F.size("slots").alias("n_slots"), share("slots.item").alias("consistency"),
                    share("slots.doc").alias("distinct"))
            .filter((F.col("consistency") >= MIN_CONSISTENCY) & (F.col("distinct") >= MIN_DISTINCT))
            .groupBy("row", "item_id").agg(F.max(F.struct("consistency", "n_slots")).alias("use")))
    return (found.join(best, ["row", "item_id"])
            .select("doc_id", "item_id", "coverage", "use.n_slots", "use.consistency", "row"))


def item_uses(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``row``, ``item_id`` and ``shift`` (from the item's places to the text's) of each use of an item in a text.

    The windows of a use lie on one diagonal, or on a few side by side where
    words were added or left out. Each diagonal that holds a good part of them
    is a row of its own.
    """
    found = (texts.select("row", F.posexplode(template_windows("template")).alias("at", "window"))
             .join(windows, "window")
             .select("row", "item_id", "n_windows", (F.col("at") - F.col("item_at")).alias("shift"), "window").distinct())
    near = F.explode(F.sequence(F.lit(-MAX_DRIFT), F.lit(MAX_DRIFT))).alias("drift")
    return (found.select("row", "item_id", "n_windows", "window", "shift", near)
            .groupBy("row", "item_id", "n_windows", (F.col("shift") + F.col("drift")).alias("shift"), "window")
            .agg(F.max(F.when(F.col("drift") == 0, 1).otherwise(0)).alias("own"))
            .groupBy("row", "item_id", "n_windows", "shift").agg(F.count("*").alias("all"), F.sum("own").alias("own"))
            .filter((F.col("all") >= MIN_TOGETHER * F.col("n_windows")) & (F.col("own") * 3 >= F.col("all")))
            .select("row", "item_id", "shift"))


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, unchanged."""
    leaks = benchmark_leaks(documents, benchmark, text, doc_id).select("row").distinct()
    return (documents.select(F.struct("*").alias("document"), row_hash(documents).alias("row"))
            .join(leaks, "row", "left_anti").select("document.*"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_leaks(documents, table(spark, data_dir, "benchmark")).drop("row")
