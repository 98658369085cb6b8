"""Search-text tokenisers: letter/digit runs in the JVM, plus an optional user dictionary.

The default tokeniser (``shopflow.plans.warehouse.keywords``) lower-cases the
text and takes every maximal run of letters and digits; it runs as a built-in
expression.  Text without spaces between words (Chinese search terms) stays one
run.  ``register_dictionary_tokenizer`` adds a SQL table function that splits
such runs further by longest match against a user dictionary; it is per-row
Python, so it is meant for the keyword column only, after filtering.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

RUN = re.compile(r"[^\W_]+", re.UNICODE)


def segment(run: str, words: frozenset[str], longest: int) -> list[str]:
    """Split one run greedily: at each position take the longest dictionary word.

    Characters not starting any dictionary word are kept together until the
    next position where a word starts, so unknown text is never dropped.
    """
    out: list[str] = []
    pending = ""
    i = 0
    while i < len(run):
        match = None
        for size in range(min(longest, len(run) - i), 0, -1):
            if run[i:i + size] in words:
                match = run[i:i + size]
                break
        if match is None:
            pending += run[i]
            i += 1
            continue
        if pending:
            out.append(pending)
            pending = ""
        out.append(match)
        i += len(match)
    if pending:
        out.append(pending)
    return out


def tokenize(text: str | None, words: frozenset[str], longest: int) -> list[str]:
    if text is None:
        return []
    tokens: list[str] = []
    for run in RUN.findall(text.lower()):
        tokens.extend(segment(run, words, longest) if words else [run])
    return tokens


def register_dictionary_tokenizer(spark: SparkSession, words: list[str],
                                  name: str = "explode_keywords_dict") -> str:
    """Register a SQL table function ``name(text)`` yielding one ``keyword`` row per token."""
    vocabulary = frozenset(w.lower() for w in words if w)
    longest = max((len(w) for w in vocabulary), default=1)

    @udtf(returnType="keyword: string")
    class DictionaryKeywords:
        def eval(self, text: str):
            for token in tokenize(text, vocabulary, longest):
                yield (token,)

    spark.udtf.register(name, DictionaryKeywords)
    return name
