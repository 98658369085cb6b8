"""Removal of passages that repeat across documents, by overlapping three-line windows.

A text is cut into lines: at line breaks, after the end of a sentence, and
inside long sentences behind words that only the words nearby choose.  So a
passage is cut in the same way whatever stands around it, and one of over 50
words holds three whole lines wherever it begins.  Every run of three
consecutive lines is one window.  Where the same window occurs again later (by
doc_id, then by place), it covers its lines; covered lines that touch are one
passage, which is removed if it is long enough.  All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.text import read_table
from shopflow.session import materialize

LINES = 3
#: Of any so many words in a row (a power of two), a line ends behind one at least.  A passage of n words has the same line ends in
#: every text but for NEAR - 1 words at each side, so it holds LINES whole lines if n + 2 >= (LINES + 3) * NEAR.
NEAR = 8
#: A covered passage goes if it has LEAST_WORDS, which is less than what is covered of any 51 repeated words; or if it
#: has LEAST_CHARS and is LINES whole sentences or the whole text.
LEAST_WORDS, LEAST_CHARS = 20, 60

#: Share of the documents in which frequent windows are looked for, how many there can be, and how many tasks share one.
SAMPLED, FREQUENT, DEALT = 0.01, 1000, 256

_CUT = "\u0001"
_PLACES = 1 << 31
#: More than the words of a window: a line has NEAR at most.
_SPAN_BITS = 5
_SPAN = 1 << _SPAN_BITS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and in whatever loop it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The text's words, each with the space or line feed behind it; joined they are the text.

    A control character marks the cuts, which is much faster than the regular
    expression that serves texts with that very character.
    """
    text = F.coalesce(text, F.lit(""))
    marked = F.replace(F.replace(text, F.lit(" "), F.lit(" " + _CUT)), F.lit("\n"), F.lit("\n" + _CUT))
    return F.when(F.contains(text, F.lit(_CUT)), F.split(text, "(?<=[ \n])")).otherwise(F.split(marked, _CUT))


def _ends_sentence(word: Column) -> Column:
    return F.endswith(word, F.lit("\n")) | F.endswith(word, F.lit(". ")) | F.endswith(word, F.lit("! ")) | F.endswith(word, F.lit("? "))


def _hash(word: Column) -> Column:
    return F.xxhash64(F.rtrim(word, F.lit(" \t\r\n")))


def line_ends(words: Column, hashes: Column) -> Column:
    """Places of the words that end a line: of any NEAR words in a row, the one with the least key.

    The end of a sentence, and of the text, comes before all other words, so a
    sentence is cut without regard to its neighbours.  Of equal words the last
    one is taken.
    """
    keys = F.transform(words, lambda word, place: F.when(_ends_sentence(word), F.lit(-_PLACES)).otherwise(
        F.shiftright(F.get(hashes, place), 34)) * _PLACES - place)
    # A sentence also ends before the first word, so that the text's first sentences are cut like all others.
    before = F.array_repeat(F.lit(1 - _PLACES * _PLACES), NEAR)
    keys = F.concat(before, F.slice(keys, 1, F.size(words) - 1), F.array(-_PLACES * _PLACES - F.size(words) + 1))
    step = 1
    while step < NEAR:
        keys = _let(keys, lambda k: F.zip_with(k, F.slice(k, step + 1, F.size(k)), lambda key, ahead: F.least(key, ahead)))
        step *= 2
    ends = F.transform(F.array_distinct(keys), lambda key: F.pmod(-key, F.lit(_PLACES)).cast("int"))
    return F.slice(ends, 2, F.greatest(F.size(words), F.lit(1)))


def _windows(docs: DataFrame) -> DataFrame:
    """doc_id, hash and place of every window; a text of fewer lines is one window.

    A place is the number of the first word times _SPAN, plus how many words follow it in the window.
    Each window becomes a row before it is hashed: Spark compiles expressions over rows, but interprets those over array elements.
    """
    def cut(words: Column) -> Column:
        return _let(F.transform(words, _hash), lambda each: F.array(F.struct(each.alias("each"), line_ends(words, each).alias("ends"))))

    texts = docs.filter(F.length("text") >= LEAST_WORDS).select("doc_id", F.inline(_let(words(F.col("text")), cut)))
    starts = F.slice("ends", F.lit(1), F.greatest(F.size("ends") - (LINES - 1), F.lit(1)))
    first = F.coalesce(F.get("ends", F.col("line") - 1) + 1, F.lit(0))
    last = F.coalesce(F.get("ends", F.col("line") + LINES - 1), F.size("each") - 1)
    found = texts.select("doc_id", "each", "ends", F.posexplode(starts).alias("line", "end")).select(
        "doc_id", "each", first.alias("first"), (last - first).alias("more"))
    return found.select("doc_id", F.xxhash64(F.slice("each", F.col("first") + 1, F.col("more") + 1)).alias("window"),
                        (F.col("first").cast("long") * _SPAN + F.col("more")).alias("place"))


def _frequent(windows: DataFrame) -> list[int]:
    """Windows that alone make up about a thousandth of all or more: never more than FREQUENT."""
    top = F.expr(f"approx_top_k(window, {FREQUENT}, {10 * FREQUENT})")
    found = windows.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).first()
    return [w["item"] for w in found["top"] or [] if w["count"] * FREQUENT >= found["n"] and w["count"] > 1]


def _later_places(docs: DataFrame) -> DataFrame:
    """doc_id and place of every window that stands earlier too, by doc_id and then by place.

    All windows are shuffled once.  A very frequent window is dealt over many
    tasks, and what comes first in each of them is then compared once more.
    Which windows are frequent is estimated from some of the documents; it
    decides where rows are compared, not what is found.
    """
    frequent = _frequent(_windows(docs.sample(SAMPLED, seed=5)))
    deal = F.when(F.col("window").isin(frequent), F.pmod(F.xxhash64("doc_id"), F.lit(DEALT)).cast("int") + 1) if frequent else F.lit(0)
    windows = _windows(docs).withColumn("deal", F.coalesce(deal, F.lit(0)))

    def rank(*keys: str) -> Column:
        return F.dense_rank().over(Window.partitionBy(*keys).orderBy("doc_id", "place"))

    found = materialize(windows.withColumn("rank", rank("window", "deal")).filter("rank > 1 or deal > 0"))
    first = found.filter("rank = 1").withColumn("rank", rank("window"))
    return found.filter("rank > 1").unionByName(first.filter("rank > 1")).select("doc_id", "place")


def _passages(places: Column, words: Column) -> Column:
    """Merge the windows at ``places`` where they touch, and keep what is long enough: first and last word, and number of lines."""
    def first(place: Column) -> Column:
        return F.shiftright(place, _SPAN_BITS)

    def last(place: Column) -> Column:
        return first(place) + F.pmod(place, F.lit(_SPAN))

    def judged(p: Column) -> Column:
        part = F.slice(words, p["first"] + 1, p["last"] - p["first"] + 1)
        at_end = p["last"] == F.size(words) - 1
        closed = at_end | _ends_sentence(F.get(words, p["last"]))
        opened = (p["first"] == 0) | _ends_sentence(F.get(words, p["first"] - 1))
        begun = F.size(F.filter(part, _ends_sentence)) + F.when(at_end & ~_ends_sentence(F.get(words, p["last"])), 1).otherwise(0)
        return F.struct(p["first"].alias("first"), p["last"].alias("last"), F.size(part).alias("words"),
                        F.length(F.array_join(part, "")).alias("chars"), (begun - F.when(opened, 0).otherwise(1)).alias("whole"),
                        (begun + F.when(closed, 0).otherwise(1)).alias("lines"), ((p["first"] == 0) & at_end).alias("all"))

    firsts = F.filter(places, lambda p, i: F.coalesce(first(p) > last(F.get(places, i - 1)) + 1, F.lit(True)))
    lasts = F.filter(places, lambda p, i: F.coalesce(first(F.get(places, i + 1)) > last(p) + 1, F.lit(True)))
    merged = F.transform(F.zip_with(firsts, lasts, lambda a, b: F.struct(
        first(a).cast("int").alias("first"), last(b).cast("int").alias("last"))), judged)
    return F.filter(merged, lambda p: (p["words"] >= LEAST_WORDS)
                    | ((p["chars"] >= LEAST_CHARS) & ((p["whole"] >= LINES) | p["all"])))


def _without(words: Column, passages: Column) -> Column:
    """What stands before, between and behind the passages."""
    before = F.transform(passages, lambda p, i: _let(F.coalesce(F.get(passages, i - 1)["last"] + 1, F.lit(0)), lambda at: F.array_join(
        F.slice(words, at + 1, p["first"] - at), "")))
    behind = F.coalesce(F.get(passages, F.size(passages) - 1)["last"] + 1, F.lit(0))
    return F.concat(F.array_join(before, ""), F.array_join(F.slice(words, behind + 1, F.size(words)), ""))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Keep the first occurrence of every passage and remove the later ones.

    Takes doc_id and text (null stays null); other columns are kept.  Rows with
    a null id stay as they are; rows that repeat an id are the same document and
    lose nothing to each other.  Adds n_removed, the number of sentences or
    lines cut, whole or in part; the text of a document of which nothing is left is empty.
    """
    later = _later_places(docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text"))
    covered = later.groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("_covered"))

    def shortened(words: Column) -> Column:
        return _let(_passages(F.col("_covered"), words), lambda passages: F.struct(
            _without(words, passages).alias("text"),
            F.aggregate(passages, F.lit(0), lambda n, p: n + p["lines"]).alias("n_removed")))

    cut = docs.drop("n_removed").join(covered, "doc_id", "left")
    cut = cut.withColumn("_cut", F.when(F.col("_covered").isNotNull(), _let(words(F.col("text")), shortened)))
    return cut.withColumns({
        "text": F.when(F.col("_covered").isNull(), F.col("text")).otherwise(F.col("_cut.text")),
        "n_removed": F.coalesce("_cut.n_removed", F.lit(0)),
    }).select(*docs.drop("n_removed").columns, "n_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
