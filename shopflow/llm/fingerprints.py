"""SimHash fingerprints of whole documents, and the search for close ones.

All of it is DataFrame work.  Every pair of neighbouring words of a text is a
term; its 64-bit hash votes for or against each bit of the fingerprint once per
occurrence.  Two bits are counted in the halves of one number, so 32 sums hold
all votes.

Close fingerprints are found through permuted block tables: the bits are cut
into blocks, and two fingerprints that differ in at most ``radius`` bits agree
on all but ``radius`` of the blocks.  There is one table for each choice of
blocks that may agree, keyed by those blocks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.text import read_table
from shopflow.session import materialize

BITS = 64
#: Fingerprints that differ in at most so many bits count as close.
RADIUS = 3
#: Blocks that the bits are cut into for the search; those left by RADIUS key a table.
BLOCKS = 6
#: One in so many documents (by id) is searched for among all.
SEARCH_EVERY = 100

_HALVES = 0x0000000100000001
_WHITE_SPACE = "[ \\t\\n\\u000B\\f\\r]+"


def _term_hash(words: Column, place: Column) -> Column:
    return F.xxhash64(words[place], F.when(place + 1 < F.size(words), words[place + 1]))


def _votes(term: Column, counted: Column) -> list[Column]:
    """32 sums; the lower half of sum i counts set bits i, the upper half set bits i + 32."""
    return [F.sum(F.when(counted, F.shiftrightunsigned(term, i).bitwiseAND(F.lit(_HALVES))).otherwise(F.lit(0)))
            for i in range(32)]


def _fingerprint(sums: list[str], terms: str) -> Column:
    """Each bit is set if more than half of the terms have it set."""
    bits = F.lit(0).cast("long")
    for i, name in enumerate(sums):
        low = F.col(name).bitwiseAND(F.lit(0xFFFFFFFF))
        high = F.shiftrightunsigned(F.col(name), 32)
        for count, bit in ((low, i), (high, i + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(2 * count > F.col(terms), F.lit(value).cast("long")).otherwise(F.lit(0)))
    return bits


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def fingerprint_texts(df: DataFrame, keys: list[str], texts: dict[str, Column]) -> DataFrame:
    """A fingerprint (long) of every text, one row per distinct ``keys``.

    ``texts`` maps the names of the results to string columns.  Words are
    parted by white space; A-Z count as a-z.  A text of one word has that word
    as its only term; the fingerprint of one without words is 0.
    """
    words = F.array(*[F.struct(F.lit(i).alias("which"), F.split(F.trim(F.regexp_replace(F.lower(t), _WHITE_SPACE, " ")), " ")
                               .alias("words")) for i, t in enumerate(texts.values())])
    each = df.select(*keys, F.explode(words).alias("_text")).select(*keys, "_text.which", "_text.words")
    terms = each.select(*keys, "which", "words", F.posexplode("words").alias("_place", "_word"))
    # A text's last word only stands alone if it is the first as well.
    counted = (F.col("_word") != "") & ((F.col("_place") + 1 < F.size("words")) | (F.col("_place") == 0))
    terms = terms.select(*keys, "which", _term_hash(F.col("words"), F.col("_place")).alias("_term"), counted.alias("_counted"))
    sums = [f"_s{i}" for i in range(32)]
    voted = terms.groupBy(*keys, "which").agg(
        F.count_if("_counted").alias("_n"), *[v.alias(s) for v, s in zip(_votes(F.col("_term"), F.col("_counted")), sums)])
    single = voted.select(*keys, "which", _fingerprint(sums, "_n").alias("_print"))
    return single.groupBy(*keys).agg(
        *[F.max(F.when(F.col("which") == i, F.col("_print"))).alias(name) for i, name in enumerate(texts)])


def block_keys(fingerprint: Column, radius: int = RADIUS, blocks: int = BLOCKS) -> Column:
    """The fingerprint's keys in all permuted tables, each with its table's number."""
    width = -(-BITS // blocks)
    masks = [(((1 << min(width, BITS - i * width)) - 1) << (i * width)) for i in range(blocks)]
    keys = []
    for table, agree in enumerate(combinations(masks, blocks - radius)):
        mask = sum(agree)
        keys.append(F.struct(F.lit(table).alias("table"),
                             fingerprint.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("key")))
    return F.array(*keys)


def within_radius(searched: DataFrame, table: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs of distinct fingerprints of two frames that differ in at most ``radius`` bits.

    Both frames have a column ``fingerprint`` (long); repeated ones count once,
    so a group of equal documents is a single row here.  Returns ``searched``
    and ``found``.
    """
    a = searched.select(F.col("fingerprint").alias("searched")).distinct()
    b = table.select(F.col("fingerprint").alias("found")).distinct()
    a = a.select("searched", F.inline(block_keys(F.col("searched"), radius, blocks)))
    b = b.select("found", F.inline(block_keys(F.col("found"), radius, blocks)))
    near = F.bit_count(F.col("searched").bitwiseXOR(F.col("found"))) <= radius
    return a.join(b, ["table", "key"]).filter(near).select("searched", "found").distinct()


def with_next_text(docs: DataFrame) -> DataFrame:
    """Every document with the text and id of the next one by ascending doc_id; after the last comes the first.

    The ids are cut into ranges of about equal size, and one window runs in
    each range.  The first document of each range is also sent to the range
    before it.  Rows with a null id are left out, and of several rows with one
    id a single one counts.  Returns range, doc_id, text, next_id, next_text.
    """
    spark = docs.sparkSession
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))
    number = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c < F.col("doc_id")))
    docs = docs.withColumn("range", number)
    firsts = sorted((r[0], r[1]) for r in docs.groupBy("range").agg(F.min("doc_id")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    moved = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else None
    if moved is None:
        guests = docs.limit(0).withColumn("guest", F.lit(1))
    else:
        guests = (docs.filter(F.col("doc_id").isin(list(before)))
                      .withColumns({"range": moved[F.col("doc_id")], "guest": F.lit(1)}))
    order = Window.partitionBy("range").orderBy("guest", "doc_id")
    return (docs.withColumn("guest", F.lit(0)).unionByName(guests)
                .withColumn("copy", F.row_number().over(Window.partitionBy("range", "guest", "doc_id").orderBy("text")))
                .filter("copy = 1").drop("copy")
                .withColumns({"next_id": F.lead("doc_id").over(order), "next_text": F.lead("text").over(order)})
                .filter("guest = 0").drop("guest"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it.

    In the edited text the last half is replaced by the beginning of the next
    document.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document), and for one in a hundred ids n_close: how many
    other documents have a fingerprint within the radius.
    """
    docs = with_next_text(read_table(spark, data_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"),
                      F.substring(F.col("next_text"), F.lit(1), half))
    docs = docs.withColumn("edited", edited).withColumns(
        {"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2(F.encode("edited", "UTF-8"), 256)})
    prints = materialize(fingerprint_texts(docs, ["range", "doc_id", "next_id", "n_chars", "edited_sha256"],
                                           {"fingerprint": F.col("text"), "edited_fingerprint": F.col("edited")}))

    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_print"))
    searched = prints.filter(F.col("doc_id") % SEARCH_EVERY == 0)
    sizes = prints.groupBy(F.col("fingerprint").alias("found")).agg(F.count(F.lit(1)).alias("n"))
    close = (within_radius(searched, prints).join(sizes, "found").groupBy(F.col("searched").alias("fingerprint"))
             .agg((F.sum("n") - 1).alias("n_close")))
    n_close = searched.join(close, "fingerprint").select("doc_id", "n_close")
    return prints.join(following, "next_id").join(n_close, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"), "n_close")
