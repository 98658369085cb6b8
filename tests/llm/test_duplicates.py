"""Near duplicates, fingerprints, repeated lines and benchmark leaks against brute force on small rows."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopflow.llm import repeated_lines
from shopflow.llm.components import connected_components
from shopflow.llm.contamination import benchmark_leaks
from shopflow.llm.fingerprints import fingerprint_texts, with_next_text, within_radius
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.repeated_lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, digest string, bands int, place int"


def texts(count=60, seed=1):
    """Made-up documents: random words, many of them copies with a few words changed, and odd ones."""
    rng = random.Random(seed)
    made = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randint(20, 120))) for _ in range(8)]
    for _ in range(count - 8):
        words = rng.choice(made[:12]).split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"W{rng.randrange(400)}"
        made.append(" ".join(words))
    return made + [None, "", " \t\n", "one", "ONE", "two words", "two  Words", "a b c d", "x " * 30_000, "é\u00a0ü \x0b z"]


def frame(spark, rows):
    """Documents with extra columns that have the names of inner ones."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = list(enumerate(texts(), start=-3))
    sets = {i: shingle_set(t, words) for i, t in rows}
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                group[a] = group[b] = min(group[a], group[b])
    docs = frame(spark, rows + [(None, "one"), rows[0]])
    found = near_duplicate_groups(docs, words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert near_duplicate_groups(docs).count() == 0
    assert remove_repeated_lines(docs).count() == 0
    assert with_next_text(docs).count() == 0
    assert benchmark_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}


def test_next_text_goes_round(spark):
    rows = [(i * i, t) for i, t in enumerate(texts(20))]
    found = {r.doc_id: (r.text, r.next_id, r.next_text) for r in with_next_text(frame(spark, rows + rows[:2])).collect()}
    expected = {i: (t or "", *((rows + rows[:1])[k + 1][0], (rows + rows[:1])[k + 1][1] or "")) for k, (i, t) in enumerate(rows)}
    assert found == expected


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A  b\nC"), (3, "q r s"), (4, ""), (5, "one")], "doc_id long, text string")
    prints = {r.doc_id: r.fingerprint for r in fingerprint_texts(docs, ["doc_id"], {"fingerprint": F.col("text")}).collect()}
    assert prints[1] == prints[2] != prints[3]
    assert prints[4] == 0 and prints[5] != 0


@pytest.mark.parametrize("radius, blocks", [(3, 6), (2, 4)])
def test_block_tables_find_all_within_the_radius(spark, radius, blocks):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(20)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(8)]
    signed = [x - (1 << 64) if x >> 63 else x for x in base + near]
    frame_of = [spark.createDataFrame([(x,) for x in part], "fingerprint long") for part in (signed[:20], signed)]
    found = {(r.searched, r.found) for r in within_radius(*frame_of, radius, blocks).collect()}
    assert found == {(a, b) for a in signed[:20] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= radius}


def test_repeated_lines(spark):
    passage = "The first line of a long passage.\nIts second line, no shorter.\nAnd a third one that ends it.\n"
    rows = [(1, f"Alone here.\n{passage}Tail one."), (2, f"Other start.\n{passage}Tail two."), (3, passage), (4, None), (5, ""),
            (6, passage.replace("\n", " ")), (7, f"Cut\u0001mark.\n{passage}"), (8, "Short.\nShort.\nShort.\nShort.\n"),
            (9, "This very sentence comes again and again in one text. " * 6), (1, f"Alone here.\n{passage}Tail one."), (None, passage)]
    found = {(r.doc_id, r.text) for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert found == {(1, rows[0][1]), (2, "Other start.\nTail two."), (3, ""), (4, None), (5, ""), (6, ""), (7, "Cut\u0001mark.\n"),
                     (8, rows[7][1]), (9, "This very sentence comes again and again in one text. "), (None, passage)}


def test_very_frequent_passage_keeps_its_first_place_only(spark):
    passage = "The first line of a long passage.\nIts second line, no shorter.\nAnd a third one that ends it.\n"
    rows = [(i, f"Number {i} starts.\n{passage}{passage if i % 7 == 3 else ''}Number {i} ends.") for i in range(3, 1500)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows).repartition(8)).collect()}
    assert found == {i: f"Number {i} starts.\n{passage if i == 3 else ''}Number {i} ends." for i, _ in rows}


def test_short_repeated_lines_add_up(spark):
    menu = "".join(f"Item {i}.\n" for i in range(12))
    rows = [(1, f"First shop.\n{menu}Tail one."), (2, f"Second shop.\n{menu}Tail two."), (3, "Item 1.\nItem 2.\nItem 3.\nNo more.")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "Second shop.\nTail two.", 3: rows[2][1]}


def test_repeated_passage_of_two_long_sentences(spark):
    rng = random.Random(9)
    words = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    rows, own = [], {}
    for i in range(0, 80, 2):
        passage = f"{words(i % 50 + 1)}. {words(50 - i % 50)}".strip()
        own[i + 1] = words(9), words(9)
        rows += [(i, f"{words(12)} {passage} {words(12)}"), (i + 1, f"{own[i + 1][0]} {passage} {own[i + 1][1]}")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    for i, text in rows:
        if i in own:
            assert len(found[i].split()) <= len(text.split()) - 20
            assert found[i].startswith(own[i][0]) and found[i].endswith(own[i][1])
        else:
            assert found[i] == text


def test_windows_are_three_lines_hashed_in_compiled_code(spark, capsys):
    rng = random.Random(4)
    words = lambda n: "".join(f"v{rng.randrange(10**6)}{rng.choice([' '] * 9 + ['. ', '! ', '.', chr(10), chr(9) + ' '])}" for _ in range(n))
    passage = words(60)
    rows = [(1, words(40) + passage), (2, passage + words(30)), (3, passage), (4, "one line of a few words"), (5, None), (6, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = repeated_lines.words(F.col("text"))
    ends = docs.select("doc_id", cut.alias("words"), repeated_lines.line_ends(cut, F.transform(cut, repeated_lines._hash)).alias("ends"))
    expected = {}
    for r in ends.filter(F.length("text") >= repeated_lines.LEAST_WORDS).collect():
        for i in range(max(1, len(r.ends) - 2)):
            first, last = r.ends[i - 1] + 1 if i else 0, r.ends[min(i + 2, len(r.ends) - 1)]
            expected[r.doc_id, first * repeated_lines._SPAN + last - first] = tuple(w.rstrip(" \t\r\n") for w in r.words[first:last + 1])
    windows = repeated_lines._windows(docs)
    found = {(r.doc_id, r.place): r.window for r in windows.collect()}
    assert found.keys() == expected.keys()
    assert len(set(found.values())) == len(set(expected.values())) == len({(found[k], expected[k]) for k in found}) < len(found)
    capsys.readouterr()
    windows.explain()
    assert re.search(r"\*\(\d+\) Project \[[^\n]*xxhash64\(slice\(", capsys.readouterr().out)


def test_benchmark_leaks(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate((12, 30, 60, 5, 3))] + [(7, None), (8, "...")]
    long_one = items[2][1].split(" ")
    changed = " ".join(long_one[:30] + ["other"] + long_one[31:])
    docs = [(1, f"{words(50)} {items[1][1].upper()}, {words(9)}"), (2, words(200)), (3, f"{words(3)}\n{changed} {words(40)}"),
            (4, items[4][1]), (5, None), (6, ""), (7, f"{items[0][1]} {items[3][1]}"), (8, " ".join(long_one[:30]))]
    found = benchmark_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (4, 4), (7, 0), (7, 3)}
    assert all(0.8 <= r.similarity <= 1 for r in found)


def test_edited_text_matches_its_digest(spark):
    rows = [(i, t) for i, t in enumerate(texts(12))]
    docs = with_next_text(frame(spark, rows)).select("doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("sha"))
    assert {r.doc_id: r.sha for r in docs.collect()} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in rows}
