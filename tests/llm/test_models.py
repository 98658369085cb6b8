"""Learned filters and extraction on held-out rows, packing as an exact round trip, url rules by hand."""

import os
import random
from array import array
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import html, language, quality, toxicity, urls
from shopflow.llm.layouts import labelled_pages
from shopflow.llm.packing import END_ID, best_two_fit, pack_pieces, token_pieces, tokenizer_definition
from shopflow.llm.text import read_table

ODD = [(1, None), (2, ""), (3, " \n"), (4, "1234 !?"), (5, "x"), (6, "word " * 40_000), (6, "word " * 40_000)]


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def odd_rows(spark):
    """Odd texts with extra columns that have the names of results."""
    return spark.createDataFrame([(i, t, "x", 5) for i, t in ODD], "doc_id long, text string, score string, toxic int")


def test_quality_on_held_out_documents(spark, data_dir):
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    found = quality.document_quality(spark, data_dir).join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.9


def test_language_on_held_out_documents(spark, data_dir):
    lang = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, data_dir).join(lang, "doc_id").filter("held_out and lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95


def test_toxicity_on_labelled_documents(spark, data_dir):
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = toxicity.learn_toxicity(docs.filter(~held_out), labels)
    found = toxicity.grade_toxicity(docs.filter(held_out).join(labels, "doc_id"), model).collect()
    assert np.mean([r.toxic == (r.label == 1) for r in found]) > 0.9
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) >= 0).all()


def test_models_take_odd_rows(spark):
    docs = odd_rows(spark)
    nothing = spark.createDataFrame([], "doc_id long, label int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, nothing)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.score <= 1 for r in scored)
    graded = toxicity.grade_toxicity(docs, toxicity.learn_toxicity(docs, nothing)).collect()
    assert not any(r.toxic for r in graded)
    told = language.identify_languages(docs, language.CodeClassifier(["de", "en"])).collect()
    assert {r.doc_id for r in told if r.lang_pred == language.UNDETERMINED} == {1, 2, 3, 4}


def test_codewords_are_far_apart():
    for classes in (2, 4, 6, 9, 40):
        codes = language.codewords(classes)
        distances = (codes.shape[1] - codes @ codes.T) / 2
        assert (distances[~np.eye(classes, dtype=bool)] >= codes.shape[1] / 5).all()


def test_main_text_of_unseen_layouts():
    model, right, total = html.trained_labeller(), 0, 0
    for page, article in labelled_pages(100, seed=77):
        cut = html.blocks(page)
        for (_, text, _), chance in zip(cut, model.chances([html.features(cut)])[0] if cut else []):
            right += (chance >= 0.5) == (text in article)
            total += 1
    assert right / total > 0.98


@pytest.mark.parametrize("before, after", [("<svg/>", "<svg><text>no</text></svg>"), ("<button>", "<button>no</button>"), ("<select>", ""),
                                           ("<object data=x>", ""), ("<svg><svg></svg><text>no</text></svg>", "<script>no")])
def test_hidden_elements_end_where_they_should(before, after):
    found = [text for _, text, _ in html.blocks(f"<div>{before}</div><article><p>The article.</p></article>{after}")]
    assert found == ["The article."]


def test_all_words_of_a_block_count():
    one, other = (html.features([(("p",), "word " * 200 + last, 0)]) for last in ("alpha.", "gamma."))
    assert (one != other).any()


def test_extraction_decodes_and_joins(spark):
    article = "<article><h1>A &amp; B</h1><p>One  two<br>three &eacute;<p>Fo<b>ur</b> words stand here.</article>"
    page = f"<nav><ul><li><a href=/x>Menu</a></ul></nav>{article}<footer>&copy; site</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<script>var a = '<p>no</p>'")], "page_id long, html string")
    found = {r.page_id: r.text for r in html.extract_main_text(pages, html.trained_labeller()).collect()}
    assert found[1] == "A & B One two three é Four words stand here."
    assert found[2] == found[3] == found[5] == ""


@pytest.mark.parametrize("seed", range(4))
def test_best_two_fit_is_gapless_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(4, 1, 3000).astype(int) + 1, 1000)
    bins, places = best_two_fit(lengths, 1000)
    content = defaultdict(list)
    for b, p, n in zip(bins, places, lengths):
        content[b].append((p, n))
    for pieces in content.values():
        at = 0
        for place, n in sorted(pieces):
            assert place == at
            at += n
        assert at <= 1000
    assert len(content) <= -(-lengths.sum() // 1000) * 1.01 + 1
    assert len(best_two_fit(np.zeros(0, int), 10)[0]) == 0


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(2)
    alphabet = "aB'st.,~!é\u0301 \n9Σ$|İ\u001c"
    # Made-up texts of odd characters, and one with the string of a special token.
    rows = [(i, "".join(rng.choices(alphabet, k=rng.randint(0, 300)))) for i in range(200)]
    rows += [(900, None), (901, "so <|endoftext|> it goes"), (902, "Long, long text! " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    found = defaultdict(list)
    for r in pack_pieces(token_pieces(docs, tokenizer_definition())).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        parts = [ids[i:i + 4096] for i in range(0, len(ids), 4096)]
        assert sorted(found[doc_id]) == [(k, 4096 * k, len(p), crc32(array("I", p).tobytes())) for k, p in enumerate(parts)]


def test_url_rules_and_links(spark):
    linked = '<a href="https://bad.net/x">x</a>'
    rows = [(1, "https://WWW.Example.ORG/es/1?q#f", None), (2, "http://example.org/en/17", ""), (3, "http://example.org/en/2", ""),
            (4, "http://a.com/fr/x", ""), (5, "http://a.com/de/", ""), (6, "http://notorg/x", ""), (7, None, ""), (8, "no address", ""),
            (9, "http://spam.com/de/1", linked), (10, "http://spam.com/de/2", ""), (11, "http://feeder.net/a", '<a href="//spam.com/">x</a>'),
            (12, "http://friend.net", ""), (13, "http://good.org/a", '<a href=http://friend.net/>x</a>'), (14, "a://h?x://y/z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages).collect()}
    assert found == {
        1: ("www.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/17", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"), 4: ("a.com", "/fr/x", "com/fr/", "allow"), 5: ("a.com", "/de/", "com/de/", "block"),
        6: ("notorg", "/x", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("spam.com", "/de/1", "com/de/", "block"), 10: ("spam.com", "/de/2", "com/de/", "block"),
        11: ("feeder.net", "/a", None, "block"), 12: ("friend.net", "", None, "allow"), 13: ("good.org", "/a", "org/", "allow"),
        14: ("h", "", None, "allow")}
    assert urls.judge_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, found", [
    ("""<p class="a"">First part stands here. She said "yes" today.</p><p>More "text" here.</p>""",
     ["""First part stands here. She said "yes" today.""", """More "text" here."""]),
    ("<p title=it's>The first words.</p><p>It doesn't end.</p><p>Third one.</p>", ["The first words.", "It doesn't end.", "Third one."]),
    ("""<p title = "a > b" id='c>d' x=a="b>One.</p><button y="z">No</button><p =">Two.</p>""", ["One.", "Two."]),
])
def test_stray_quotes_in_a_tag_hide_no_text(page, found):
    assert [text for _, text, _ in html.blocks(page)] == found
