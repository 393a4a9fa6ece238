"""Licence notices in texts: identifier tags, notice phrases and what they permit together."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.text import read_documents

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Names of licences and sentences that only their texts hold.
MORE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2 0": "apache-2",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "business source license": "busl",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and distribute this software for any purpose": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "server side public license": "sspl",
    "sil open font license": "ofl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty": "zlib",
}
# How freely a text under each licence may be reused, from 0 to 1; unknown ones count as 0.
FREEDOM = {
    "0bsd": 1.0, "agpl": 0.3, "apache-2": 0.95, "artistic": 0.7, "bsd": 1.0, "bsl": 1.0, "busl": 0.1, "cc-by": 0.9, "cc-by-nc": 0.2,
    "cc-by-nc-nd": 0.1, "cc-by-nc-sa": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.5, "cc0": 1.0, "epl": 0.6, "eupl": 0.5, "gpl": 0.4, "isc": 1.0,
    "lgpl": 0.6, "mit": 1.0, "mit-0": 1.0, "mpl": 0.7, "ofl": 0.7, "public-domain": 1.0, "sspl": 0.1, "unlicense": 1.0, "zlib": 1.0,
}
# Stands above most licences too, so it says something only where no licence is found.
RESERVED = "all-rights-reserved"
EXCEPTION_FREEDOM = 0.2
TAG = "spdx-license-identifier:"
# An identifier neither starts nor ends with a dot or hyphen, which belong to the sentence around it.
TOKEN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?")
BINDING = {"or": 1, "and": 2, "with": 3}
# Every byte that is no part of a word becomes a space; A-Z are lower-cased before.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Finding(NamedTuple):
    """``places`` are (word, label) of the base phrases, ``expressions`` the tag lines that hold nothing else."""

    n_words: int
    places: list[tuple[int, str]]
    labels: list[str]
    expressions: list[str]
    score: float


def licence_label(identifier: str) -> str:
    """Short label of a lower-case identifier: no minor version, no "or later"."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier)
    if name.startswith(("agpl", "artistic", "bsd", "bsl", "busl", "cc", "epl", "eupl", "gpl", "lgpl", "mpl", "ofl", "sspl")):
        return re.sub(r"-\d.*$", "", name)
    return re.sub(r"\.0$", "", name)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences named in an expression and the freedom it gives; None if it is malformed.

    A choice (or) gives the freer side, a combination (and) the stricter one, and an exception
    (with) adds a little to its licence. Brackets bind first, then with, and, or.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        sign, right, left = waiting.pop(), values.pop(), values.pop()
        if sign == "with":
            values.append((left[0], min(1.0, left[1] + EXCEPTION_FREEDOM)))
        else:
            values.append((left[0] | right[0], (max if sign == "or" else min)(left[1], right[1])))

    operand_next = True
    for token in TOKEN.findall(expression.lower()):
        if operand_next != (token == "(" or token not in BINDING and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[token]:
                apply()
            waiting.append(token)
            operand_next = True
        else:
            label = licence_label(token)
            values.append(({label}, FREEDOM.get(label, 0.0)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def leading_expression(line: str) -> str:
    """The longest leading part of a lower-case line that is a well-formed expression; may be empty."""
    end = depth = 0
    operand_next = True
    for found in TOKEN.finditer(line):
        token = found[0]
        if operand_next != (token == "(" or token not in BINDING and token != ")"):
            break
        if token in "()":
            depth += 1 if token == "(" else -1
        else:
            operand_next = token in BINDING
        if depth < 0:
            break
        if not depth and not operand_next:
            end = found.end()
    return line[:end]


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for base, table in ((True, BASE_PHRASES), (False, MORE_PHRASES)):
        for phrase, label in table.items():
            phrases.add_word(f" {phrase} ", (len(phrase) + 1, label, base))
    tags.add_word(TAG, TAG)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def find_licences(text: str | None) -> Finding:
    """All notices of a whole text; see ``scan_licences``."""
    phrases, tags = _automata()
    lowered = (text or "").encode().lower()
    words = lowered.translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    places, labels, freedom = [], set(), []
    word = seen = 0
    for end, (length, label, base) in phrases.iter(joined):
        labels.add(label)
        if label != RESERVED:
            freedom.append(FREEDOM.get(label, 0.0))
        if base:
            start = end - length
            word += joined.count(" ", seen, start) if start >= seen else -joined.count(" ", start, seen)
            seen = start
            places.append((word, label))
    expressions = []
    if TAG.encode() in lowered:
        plain = lowered.decode()
        for end, _ in tags.iter(plain):
            stop = plain.find("\n", end)
            line = plain[end + 1 : stop if stop >= 0 else None].strip(" \t\r*/#<>-!")
            leading = leading_expression(line)
            if result := evaluate(leading):
                if not TOKEN.search(line, len(leading)):
                    expressions.append(line)
                labels |= result[0]
                freedom.append(result[1])
    return Finding(len(words), places, sorted(labels), expressions, min(freedom, default=0.0))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text: ``n_words``, ``places``, ``labels``, ``expressions``, ``score``.

    One pass of an automaton finds all phrases over the text's words (letters and digits, A-Z
    lower-cased), another all identifier tags, whose expressions are then evaluated. Where other
    text follows an expression on its line, the longest leading part that is well-formed counts. ``score``
    says how freely the text may be reused by its strictest notice: 1 for no conditions, 0 for
    reserved or unknown rights, and 0 without any notice. Reserved rights beside a licence don't lower it. Null and empty texts have no words.
    Each row is scanned by itself; other columns are left out.
    """
    source = docs.select(F.col(id_col), F.col(text_col))
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    kinds = [pa.int64(), pa.list_(place), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_licences(t) for t in batch.column(1).to_pylist()]
            columns = list(zip(*found, strict=True)) or [[]] * len(kinds)
            columns[1:2] = [[[{"word": w, "label": x} for w, x in p] for p in columns[1]]]
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], [id_col, *Finding._fields])

    fields = "n_words long, places array<struct<word: long, label: string>>, labels array<string>, expressions array<string>, score double"
    return source.mapInArrow(scan, f"`{id_col}` {source.schema[0].dataType.simpleString()}, {fields}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, with counts and places of the base phrases."""
    words = F.transform("places", lambda p: p["word"])
    return scan_licences(read_documents(spark, folder)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )
