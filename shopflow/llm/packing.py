"""Packing tokenised documents into training sequences by best-two-fit.

Tokenising runs once per document; only lengths and checksums travel on.  The
pieces are dealt at random to groups of bounded size, and each group fills its
sequences by itself, so no task sees all pieces and a group wastes at most the
end of its last sequences.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm.text import read_table
from shopflow.session import materialize

LONGEST = 4096
#: The id that closes every document.
END_ID = 1
#: Pieces that one group packs, on average.
GROUP_PIECES = 50_000
#: Words whose ids a task remembers.
REMEMBERED = 1_500_000

#: A word of its own that parts the words of one call to the tokenizer.
_MARK = "~"
#: Punctuation that is a token run of its own behind a letter.
_CLOSING = ".,;:!?$#%&*|"


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, remembering the ids of words.

    The vocabulary never joins tokens across white space, so a text's ids are
    its words' ids in a row.  Words seen for the first time go through the
    tokenizer together, parted by a mark.  A text that holds one of the
    tokenizer's special strings, or a control character that is white space to
    only one of the two sides, goes through the tokenizer whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._whole(_MARK)
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, which are those of a lower-case core and its closing punctuation."""
        known, parts = self.known, {}
        for word in words:
            core = word.rstrip(_CLOSING)
            if not core or not core[-1].lower().isalpha():
                core = word
            parts[word] = (core.lower() if core.isascii() else core, word[len(core):])
        known[""] = b""
        new = {part for pair in parts.values() for part in pair}.difference(known)
        plain = [w for w in new if _MARK not in w]
        if plain and len(self.mark) == 4:
            ids = self.tokenizer.encode_batch_fast([f" {_MARK} ".join(plain)], add_special_tokens=False)[0].ids
            ids = np.array(ids, np.uint32)
            stops = np.flatnonzero(ids == np.frombuffer(self.mark, np.uint32)[0]) * 4
            raw, start = ids.tobytes(), 0
            for word, stop in zip(plain, [*stops.tolist(), len(raw)]):
                known[word] = raw[start:stop]
                start = stop + 4
        for word in new.difference(known):
            known[word] = self._whole(word)
        for word, (core, closing) in parts.items():
            known[word] = known[core] + known[closing]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; texts share one round of unknown words."""
        split = [None if any(s in t for s in self.special) or any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split()
                 for t in texts]
        words = set().union(*filter(None, split))
        new = words.difference(self.known)
        if len(self.known) + 2 * len(new) > REMEMBERED:
            self.known.clear()
            new = words
        if new:
            self._learn(new)
        find = self.known.__getitem__
        return [self._whole(text) if row is None else b"".join(map(find, row)) for text, row in zip(texts, split)]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """Kept between the tasks of one Python worker, with the words it knows."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, definition: str, longest: int = LONGEST) -> DataFrame:
    """Cut every document's ids, closed by the end id, into pieces of at most ``longest``.

    Takes doc_id and text (null: empty); returns doc_id, piece, start, length, ids_crc32.
    """
    def run(batches):
        tokenizer = _tokenizer(definition)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            ids, columns = batch.column(0).to_pylist(), ([], [], [], [], [])
            for i in range(0, len(ids), 256):
                texts = batch.column(1).slice(i, 256).to_pylist()
                for doc_id, raw in zip(ids[i:i + 256], tokenizer.encode(texts)):
                    raw += end
                    for piece, at in enumerate(range(0, len(raw), 4 * longest)):
                        part = raw[at:at + 4 * longest]
                        for column, value in zip(columns, (doc_id, piece, at // 4, len(part) // 4, crc32(part))):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(columns)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place of every length (1 to ``size``), in as few bins of ``size`` as best-two-fit finds.

    Each bin takes the largest piece left and then, again and again, the
    largest that fits its gap.  If a gap stays, the smallest piece is taken
    back when two pieces that are left fill its room more tightly.  Pieces of
    equal length are alike, so filling only looks at how many of each are left.
    """
    order = np.argsort(lengths, kind="stable")
    following = np.searchsorted(lengths[order], np.arange(size + 2))
    left = np.diff(following)
    values = np.arange(size + 1)
    # largest[gap]: the largest length left that fits the gap, or 0; it never falls as the gap grows.
    largest = np.maximum.accumulate(np.where(left > 0, values, 0))

    def take(n: int) -> None:
        left[n] -= 1
        if not left[n]:
            largest[n:np.searchsorted(largest, n, "right")] = largest[n - 1]

    def put_back(n: int) -> None:
        left[n] += 1
        if left[n] == 1:
            largest[n:np.searchsorted(largest, largest[n], "right")] = n

    def tighter_two(room: int, than: int) -> tuple[int, int] | None:
        one = values[1:room // 2 + 1]
        one = one[left[1:room // 2 + 1] > 0]
        if not len(one):
            return None
        two = largest[room - one]
        total = np.where((two > one) | ((two == one) & (left[one] > 1)), one + two, 0)
        best = int(total.argmax())
        return (int(two[best]), int(one[best])) if total[best] > than else None

    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    packed = number = 0
    while packed < len(lengths):
        content, gap = [], size
        while gap and largest[gap]:
            content.append(int(largest[gap]))
            take(content[-1])
            gap -= content[-1]
        if gap and len(content) > 1 and (pair := tighter_two(gap + content[-1], content[-1])):
            put_back(content.pop())
            content += pair
            for n in pair:
                take(n)
        at = 0
        for n in content:
            piece = order[following[n]]
            following[n] += 1
            bins[piece], places[piece] = number, at
            at += n
        packed += len(content)
        number += 1
    return bins, places


def pack_pieces(pieces: DataFrame, size: int = LONGEST) -> DataFrame:
    """Add sequence_id and offset to pieces, each with a ``length`` of 1 to ``size``.

    Pieces of one sequence stand next to each other from offset 0 on.
    """
    pieces = materialize(pieces)
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pa.Table) -> pa.Table:
        bins, places = best_two_fit(group.column("length").to_numpy(), size)
        number = group.column("group").to_numpy() + groups * bins
        return (group.drop_columns(["group"]).append_column("sequence_id", pa.array(number, pa.int64()))
                     .append_column("offset", pa.array(places, pa.int64())))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, f"{columns}, sequence_id long, offset long")


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's file, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return pack_pieces(token_pieces(read_table(spark, data_dir, "documents"), tokenizer_definition()))
