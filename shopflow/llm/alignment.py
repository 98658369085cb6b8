"""Alignment of the tokens that two tokenizers make of the same texts.

The byte-level tokenizer tells the characters that each token covers, the
piece tokenizer the bytes.  Both are exact only down to whole characters:
where several tokens share one, the bytes that they decode to divide it.  Two
lists of token ends then give everything: ends that both have close a group,
and every stretch between neighbouring ends is one link of two tokens.

Neither tokenizer joins anything across a single space between two words, so
a text is aligned word by word, and a task remembers the words it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.packing import tokenizer_definition
from shopflow.llm.text import read_table
from shopflow.session import subfolder

SPACE = "▁"
#: A link of two ids is the first one times PAIR plus the second; no vocabulary has more ids than that.
PAIR = 1 << 20
#: Links that a task remembers with their words.
REMEMBERED = 5_000_000
#: Most different links that are sent to every executor, 24 bytes each; more are joined by a shuffle.
BROADCAST_LINKS = 4_000_000

#: Texts that are aligned together.
TEXTS = 256

_WORD = re.compile(r"(?<=\S)(?= \S)")
_DOUBLE = re.compile(r"\s | \s| $")


def byte_symbols() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


def byte_ends(spans: np.ndarray, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``spans`` holds the ends that the tokenizer tells; they are exact but for
    the ``shared`` tokens, which end inside a character.  Those are placed by
    the sizes of the decoded tokens since the last exact end.
    """
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(shared, -1, np.arange(len(spans))))
    inside = np.flatnonzero(shared)
    ends = spans.copy()
    known = last[inside]
    ends[inside] = np.where(known >= 0, spans[known] - total[known], 0) + total[inside]
    return ends


class Aligner:
    """Aligned tokens of whole texts, word by word."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        symbols = byte_symbols()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.first_bytes[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                             for i, p in enumerate(names)]
        self.parts = not any(SPACE in p.lstrip(SPACE) for p in names)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """The text behind one more space, cut before each single space between words."""
        text = f" {text}"
        if not self.parts:
            return [text]
        if _DOUBLE.search(text):
            return _WORD.split(text)
        return [f" {word}" for word in text[1:].split(" ")]

    def _ends(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers' tokens; None if either does not give the text back."""
        found = self.first.encode(text, add_special_tokens=False)
        a = np.array(found.ids, np.int64)
        decoded = [self.first_bytes[i] for i in found.ids]
        pieces = self.second.encode(text[1:], return_type="proto", num_threads=1).pieces
        spans = np.array([(p.id, p.begin, p.end) for p in pieces], np.int64).reshape(-1, 3)
        b = spans[:, 0]
        other = [self.second_bytes[i] for i in b.tolist()]
        if b"".join(decoded) != raw or b"".join(other) != raw:
            return None
        data = np.frombuffer(raw, np.uint8)
        place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        chars = np.array(found.offsets, np.int64).reshape(-1, 2)
        within = np.append(chars[1:, 0] < chars[:-1, 1], False)
        first = byte_ends(place[chars[:, 1]], within, np.fromiter(map(len, decoded), np.int64, len(decoded)))
        # The piece tokenizer did not see the first space.  All bytes of a character but the last have an empty span.
        second = byte_ends(spans[:, 2] + 1, spans[:, 1] == spans[:, 2], np.fromiter(map(len, other), np.int64, len(other)))
        return a, first, b, second

    def learn(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Align new words in one go, as one text; gives their counts and links."""
        raw = [w.encode() for w in words]
        found = self._ends("".join(words), b"".join(raw))
        if found is None:
            if len(words) > 1:
                middle = len(words) // 2
                yield from self.learn(words[:middle])
                yield from self.learn(words[middle:])
                return
            counts, links, groups = np.zeros((1, 4), np.int64), np.zeros(0, np.int64), [None]
        else:
            a, first, b, second = found
            cuts = np.union1d(first, second)
            links = a[np.searchsorted(first, cuts)] * PAIR + b[np.searchsorted(second, cuts)]
            common = np.intersect1d(first, second, assume_unique=True)
            stops = np.cumsum([len(r) for r in raw])
            counts = np.diff([np.searchsorted(ends, stops, "right") for ends in (first, second, common, cuts)], prepend=0).T
            names = [list(map(str, ids.tolist())) for ids in (a, b)]
            at = [[0, *np.searchsorted(ends, common, "right").tolist()] for ends in (first, second)]
            each = [f"{','.join(names[0][i:j])}|{','.join(names[1][k:m])}"
                    for (i, j), (k, m) in zip(pairwise(at[0]), pairwise(at[1]))]
            groups = [";".join(each[i:j]) for i, j in pairwise([0, *np.cumsum(counts[:, 2]).tolist()])]
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        yield counts, links

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Of each text: four counts (tokens of both kinds, groups, links) and its groups as text.

        Then the different links of the texts with how often each occurs, text
        by text, and the bounds of the texts in those.
        """
        if len(self.links) > REMEMBERED:
            self.forget()
        rows = [self.words(text) if text else [] for text in texts]
        new = set().union(*rows).difference(self.known)
        # White space at the end of a text would join that of the next word.
        last = [word for word in new if word[-1].isspace()]
        learnt = [part for words in (list(new.difference(last)), *([word] for word in last)) if words for part in self.learn(words)]
        if learnt:
            counts, links = zip(*learnt)
            self.counts = np.concatenate([self.counts, *counts])
            self.links = np.concatenate([self.links, *links])
        seen = [list(map(self.known.__getitem__, row)) for row in rows]
        groups = []
        for i, row in enumerate(seen):
            parts = [self.groups[k] for k in row]
            if None in parts:
                seen[i], parts = [], []
            groups.append(";".join(parts))
        sizes = np.array([len(row) for row in seen])
        word = np.concatenate([np.array(row, np.int64) for row in seen])
        text = np.repeat(np.arange(len(texts)), sizes)
        counts = np.zeros((len(texts), 4), np.int64)
        np.add.at(counts, text, self.counts[word])
        n = self.counts[word, 3]
        start = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[word]
        place = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
        links, times = np.unique(np.repeat(text, n) * PAIR * PAIR + self.links[place], return_counts=True)
        return counts, groups, links % (PAIR * PAIR), times, np.searchsorted(links, np.arange(len(texts) + 1) * PAIR * PAIR)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """Kept between the tasks of one Python worker, with the words it knows."""
    return Aligner(byte_level, pieces)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Align the tokens of every whole text under two tokenizers.

    Takes doc_id and text; other columns play no part.  Returns a row for each
    row, also for null and repeated ids: doc_id, n_a, n_b, n_groups, n_links,
    groups (the ids of each group, such as ``a1,a2|b1;a3|b2,b3``), links (the
    different pairs of linked ids, as first id * 2^20 + second) and times (how
    often each occurs).  Texts that are null, empty, or that a tokenizer does
    not give back unchanged have no tokens.
    """
    def run(batches):
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS):
                part = batch.slice(i, TEXTS)
                counts, groups, links, times, bounds = aligner.align(part.column(1).to_pylist())
                bounds = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(c, pa.int64()) for c in counts.T], pa.array(groups),
                     pa.ListArray.from_arrays(bounds, pa.array(links, pa.int64())),
                     pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many texts hold each link: link, count, and whether no other link of its first id is in more texts.

    A first id has at most as many links as the second vocabulary has ids, so
    the window over one id is bounded.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count"))
    first = Window.partitionBy(F.shiftright("link", PAIR.bit_length() - 1))
    return counts.withColumn("best", F.col("count") == F.max("count").over(first))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_best and count_sum, over all links of a text, to rows that have a unique ``row``."""
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_LINKS else counts
    held = aligned.select("row", F.inline(F.arrays_zip("links", "times")).alias("link", "times"))
    sums = held.join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document, and how common its links are.

    ``folder`` holds the vocabularies and defaults to TOKENIZER_DIR.  The
    aligned documents are written once, to the shared checkpoint folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    path = subfolder(spark, f"alignment-{uuid4()}")
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition(folder, "byte_bpe_50k.json"), pieces)
    (aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
            .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    aligned = spark.read.parquet(path)
    counts = link_counts(aligned)
    counts.write.parquet(f"{path}-links")
    return score_links(aligned, spark.read.parquet(f"{path}-links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
