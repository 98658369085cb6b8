"""Aligned tokens against a plain walk over the bytes of whole texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import alignment
from shopflow.llm.packing import tokenizer_definition

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST = tokenizer_definition(FOLDER, "byte_bpe_50k.json")
with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
    SECOND = file.read()


def texts():
    """Made-up texts of words, symbols of several bytes, white space of all kinds and strings that look like special tokens."""
    rng = random.Random(4)
    parts = ["the", "Théâtre", "naïve", "语言模型", "🧿🦾", "≠", "don't", "x" * 40, "3.14", "...", "\n", "\t", "  ", " ", " ", "\u0085",
             "\x1c", "<s>", "<|endoftext|>", "<0x41>", "é", "ﬁ", "\r\n", "-", "(a)", "word,", "Ω", "\x01", "​"]
    made = [rng.choice(["", " ", " "]).join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [*made, None, "", " ", "\n", "a", " a ", "▁", "one ▁ mark", made[0], "long words " * 5000, "y" * 20_000]


def aligned_by_walk(texts):
    """Groups of token ids and linked pairs of each text, byte by byte."""
    first = Tokenizer.from_str(FIRST)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=SECOND)
    symbols = alignment.byte_symbols()

    def walk(text):
        if not text:
            return [], []
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        raw = f" {text}".encode()
        if b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            return [], []
        owners = [[k for k, (_, x) in enumerate(tokens) for _ in x] for tokens in (a, b)]
        links = sorted(set(zip(*owners)))
        groups, start = [], 0
        for at in range(1, len(raw) + 1):
            if at == len(raw) or all(o[at] != o[at - 1] for o in owners):
                groups.append("|".join(",".join(str(t[k][0]) for k in sorted(set(o[start:at]))) for t, o in zip((a, b), owners)))
                start = at
        return groups, [(a[i][0], b[k][0]) for i, k in links]
    return [walk(text) for text in texts]


@pytest.fixture(scope="module")
def aligned(spark):
    rows = [(i, t, 1, "own") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, links string")
    return alignment.aligned_tokens(docs, FIRST, SECOND).withColumn("row", F.monotonically_increasing_id()).cache()


def test_alignment_and_scores_equal_a_walk_over_bytes(aligned):
    expected = aligned_by_walk(texts())
    held = Counter(link for _, links in expected for link in set(links))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: r for r in alignment.score_links(aligned, alignment.link_counts(aligned)).collect()}
    assert len(found) == len(expected)
    assert [found[i].groups for i in range(len(expected))] == [";".join(groups) for groups, _ in expected]
    for i, (groups, links) in enumerate(expected):
        row = found[i]
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.n_best == sum(held[link] == best[link[0]] for link in links)
        assert row.count_sum == sum(held[link] for link in links)


def test_links_too_many_to_broadcast_are_joined_by_a_shuffle(aligned, monkeypatch):
    counts = alignment.link_counts(aligned)
    before = {(r.row, r.n_best, r.count_sum) for r in alignment.score_links(aligned, counts).collect()}
    monkeypatch.setattr(alignment, "BROADCAST_LINKS", 0)
    assert {(r.row, r.n_best, r.count_sum) for r in alignment.score_links(aligned, counts).collect()} == before


def test_no_documents_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert alignment.aligned_tokens(docs.limit(0), FIRST, SECOND).count() == 0
    assert [r.n_a for r in alignment.aligned_tokens(docs, FIRST, SECOND).collect()] == [2, 2, 2]
