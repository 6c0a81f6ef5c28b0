"""Which licences a text names, and how freely it may be used under them.

One Aho-Corasick automaton finds notice phrases and identifier tags in the text's words.
After a tag such as ``SPDX-License-Identifier:`` an expression follows, for instance
``(MIT OR GPL-2.0) AND CC-BY-4.0``.  A shunting-yard parser evaluates it: ``OR`` leaves the
reader the freer side, ``AND`` binds them to the stricter one, and ``WITH`` adds an exception
that eases a copyleft licence.

Words are lower-cased (A-Z only) runs of ASCII letters, digits and characters beyond ASCII.
Phrases match whole words, whatever stands between these.

Nulls: a null text is empty and names no licence.  Repeated rows give a row each, an empty
table gives none, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.resampling import WORDS_ONLY
from buslag.llm.tokenfiles import text_slices

# How freely works under a licence may be reused, from 1 (any use) to 0 (none).
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "zlib": 0.9,
    "apache-2": 0.9, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.3, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2, "cc-by-nc-nd": 0.1, "all-rights-reserved": 0.0,
}
EASED = 0.7  # a copyleft licence with an exception
UNKNOWN = 0.1

# Words that stand in a licence's notice or text, and the licence they show.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAGS = ("spdx license identifier", "license expression")
_EXPRESSION = re.compile(r"(?:spdx-license-identifier|license-expression)[ \t]*:([^\n\r]*)", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def licence_of(identifier: str) -> str:
    """The licence an identifier stands for, without its version: ``GPL-2.0-or-later`` is ``gpl``."""
    name = identifier.lower()
    while name not in FREEDOM and "-" in name:
        name = name.rpartition("-")[0]
    if name not in FREEDOM and identifier.lower().startswith("apache-2"):
        return "apache-2"
    return name if name in FREEDOM else identifier.lower()


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences that an expression names and the freedom it leaves; None if it holds none.

    The expression ends at the first token that can't continue it, such as a comment's end.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: set[str] = set()

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and" else max(left, EASED))

    value_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if value_next and token == "(":
            waiting.append(token)
        elif value_next and word not in _BINDS and token != ")":
            if waiting[-1:] != ["with"]:
                names.add(licence_of(token))
            values.append(FREEDOM.get(licence_of(token), UNKNOWN))
            value_next = False
        elif not value_next and word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply()
            waiting.append(word)
            value_next = True
        elif not value_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while value_next and waiting:  # an operator without a right side says nothing
        value_next = waiting.pop() == "("
    if not values:
        return None
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return names, values[-1]


class Scanner:
    def __init__(self, phrases: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase in {*phrases, *NOTICES, *TAGS}:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, phrases.get(phrase), NOTICES.get(phrase), phrase in TAGS))
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple:
        """Words, places of the given phrases, the first and last of them, their labels, all labels, freedom."""
        words = b" ".join(text.encode().translate(WORDS_ONLY).split()).decode()
        n_words = words.count(" ") + 1 if words else 0
        words, counted, word = f" {words} ", 0, 0
        starts, base, notices, tagged = [], set(), {}, False
        for end, (length, label, notice, tag) in self.automaton.iter(words):
            if label:
                start = end - length
                # Matches come by their end; a longer one may start before the last.
                word += words.count(" ", counted, start) if start >= counted else -words.count(" ", start, counted)
                counted = start
                starts.append(word)
                base.add(label)
            if notice:
                notices[end - length] = notice  # "cc by nc" replaces the "cc by" that it begins with
            tagged |= tag
        named = set(notices.values())
        freedoms = [FREEDOM.get(label, UNKNOWN) for label in named | base]
        if tagged:
            for found in filter(None, map(evaluate, _EXPRESSION.findall(text))):
                named |= found[0]
                freedoms.append(found[1])
        labels = [",".join(sorted(x)) for x in (base, base | named)]
        return (n_words, len(starts), min(starts, default=None), max(starts, default=None), *labels, min(freedoms, default=0.0))


_RESULT = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
           "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def _scan(phrases: dict[str, str]):
    def scan(batches) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = [scanner.scan(t or "") for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(_RESULT.values()))],
                    ["doc_id", *_RESULT])
    return scan


def find_licenses(documents: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Per document the licences it names.

    ``phrases`` maps lower-case words, separated by single blanks, to labels.  ``n_base`` counts
    all places where one stands; ``first_word`` and ``last_word`` are the smallest and largest
    of them, in words from 0, or null; ``base_labels`` holds their labels.  ``labels`` adds what
    notices and expressions name.  ``score`` is the freedom left when every statement holds, 0
    without any.
    """
    result = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select("doc_id", F.col("text")).mapInArrow(_scan(phrases), f"doc_id {dict(documents.dtypes)['doc_id']}, {result}")
