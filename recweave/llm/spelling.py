"""Spelling variants: rare words tied to much more frequent words that are one edit away."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.text import read_documents

# Characters of words that one task compares at a time, and most words of one half before it is cut into blocks.
TASK_CHARS = 1_000_000
HALF_WORDS = 20_000
QUERIES = 4_096
COUNTED = 100_000
LETTERS = "A-Za-zÀ-ÿ"


def word_counts(docs: DataFrame, min_chars: int, misspelt: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every ``word`` of ``min_chars`` letters or more with its number of occurrences ``n``.

    Words are runs of letters with A-Z in lower case. With ``misspelt`` = m, about one in m of the
    different words of a text loses a letter, chosen by a checksum of the id and the word: noise
    of a known rate. Words are counted within the task first; a null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{min_chars},}}")
        total: Counter[str] = Counter()
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                start = zlib.crc32(f"{key}:".encode())
                for word, n in Counter(runs.findall((text or "").encode().lower().decode())).items():
                    mark = zlib.crc32(word.encode(), start) if misspelt else 1
                    if misspelt and mark % misspelt == 0:
                        at = mark % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < min_chars:
                            continue
                    total[word] += n
                if len(total) >= COUNTED:
                    yield pa.record_batch({"word": list(total), "n": list(total.values())})
                    total.clear()
        if total:
            yield pa.record_batch({"word": list(total), "n": list(total.values())})

    counted = docs.select(id_col, text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _shared(letters: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of a sorted matrix shares with the row before it; -1 for the first."""
    differ = letters[1:] != letters[:-1]
    return np.concatenate([[-1], np.where(differ.any(1), differ.argmax(1), letters.shape[1])])


def one_edit_pairs(words: list[str], group: np.ndarray, shorter: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of words of one group that are one edit apart.

    The list is sorted by group, then word, without repeats; the words of a group share their first
    ``half`` letters. The first of a pair is marked ``shorter``; all words of its group have its
    length or one letter more.

    The list is scanned for many words at once. A row of the edit matrix belongs to a prefix: all
    words that share this prefix with their neighbours in the list use the same row, and where it
    exceeds one edit, their whole range is skipped. Towards words that are not shorter, only two
    cells of a row stay within one edit: no letter inserted yet, and one inserted.
    """
    size = np.array([len(w) for w in words], np.int64) + 1
    width = int(size.max(initial=0)) + 1
    letters = np.zeros((len(words), width), np.uint32)
    letters[:, 0] = group
    filled = np.arange(width) < size[:, None]
    filled[:, 0] = False
    letters[filled] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    shared = _shared(letters)
    asking, half, found = np.flatnonzero(shorter), half + 1, []
    for first in range(0, len(asking), QUERIES):
        waiting = asking[first : first + QUERIES]
        depth = int(half[waiting].min())
        ask = start = same = more = np.zeros(0, np.int64)
        while len(waiting) or len(ask):
            heads = np.flatnonzero(shared < depth)
            new = half[waiting] == depth
            if new.any():
                ask = np.concatenate([ask, waiting[new]])
                start = np.concatenate([start, heads[np.searchsorted(heads, waiting[new], "right") - 1]])
                same = np.concatenate([same, np.zeros(new.sum(), np.int64)])
                more = np.concatenate([more, np.ones(new.sum(), np.int64)])
                waiting = waiting[~new]
            edits = np.where(size[ask] == depth, same, more)
            hit = (size[start] == depth) & (size[ask] >= depth - 1) & (edits == 1)
            found.append((ask[hit], start[hit]))
            # A range of words with one prefix parts into ranges whose prefix is a letter longer.
            stop = np.append(heads, len(words))[np.searchsorted(heads, start, "right")]
            parts = np.flatnonzero(shared <= depth)
            low, times = np.searchsorted(parts, start), np.searchsorted(parts, stop) - np.searchsorted(parts, start)
            at = np.repeat(np.arange(len(ask)), times)
            start = parts[np.arange(len(at)) + np.repeat(low - np.cumsum(times) + times, times)]
            ask, letter = ask[at], letters[start, min(depth, width - 1)]
            more = np.minimum(more[at] + (letter != letters[ask, depth - 1]), same[at] + 1)
            same = same[at] + (letter != letters[ask, min(depth, width - 1)])
            near = (np.minimum(more, same) <= 1) & (letter > 0)
            ask, start, same, more = ask[near], start[near], same[near], more[near]
            depth += 1
    if not found:
        return asking, asking
    one, two = zip(*found, strict=True)
    return np.concatenate(one), np.concatenate(two)


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of a task: how many near words it meets here, and the most frequent of them."""
    table = table.sort_by([("key", "ascending"), ("spelt", "ascending")])
    key, n, short, back, front, own = (table.column(c).to_numpy() for c in ("key", "n", "short", "back", "front", "own"))
    group = np.unique(key, return_inverse=True)[1]
    a, b = one_edit_pairs(table.column("spelt").to_pylist(), group, short, table.column("half").to_numpy())
    # A pair that shares both halves counts at the front one, and a pair within a block where the block meets itself.
    once = ~(back[a] & (front[a] == front[b]))
    if table.column("block1")[0] != table.column("block2")[0]:
        once &= own[a] != own[b]
    a, b = a[once], b[once]
    longer = ~short[b]
    one, two = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    words = table.column("word").combine_chunks()
    rank = np.empty(len(words), np.int64)
    rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[two], -n[two], one))
    one, first, near = np.unique(one[order], return_index=True, return_counts=True)
    best = two[order][first]
    return pa.table({"word": words.take(pa.array(one)), "near": near, "form": words.take(pa.array(best)), "form_n": n[best]})


def _halves(word: Column) -> Column:
    """The four places where a word can meet one that is an edit away.

    Of two words, the shorter of m letters, an edit leaves the first m // 2 letters alone or the
    last m - m // 2. A word can be the shorter or the longer one; last letters are spelt backwards.
    """
    places = []
    for short in (True, False):
        length = F.char_length(word) - (0 if short else 1)
        front = F.floor(length / 2).cast("int")
        for back in (False, True):
            half = length - front if back else front
            spelt = F.reverse(word) if back else word
            columns = {
                "short": F.lit(short), "back": F.lit(back), "spelt": spelt, "half": half, "kind": F.floor(F.log2(length)),
                "key": F.xxhash64(F.lit(back), length, F.substring(spelt, F.lit(1), half)),
                "front": F.xxhash64(F.substring(word, F.lit(1), front)),
            }
            places.append(F.struct(*[value.alias(name) for name, value in columns.items()]))
    return F.inline(F.array(*places))


def near_words(words: DataFrame) -> DataFrame:
    """Words one edit away from each ``word`` that has any: their number ``n_near``, and the most frequent.

    That one is ``near_word``, with its ``near_n`` occurrences; of equally frequent words, the first
    by code points. ``words`` (``word``, ``n``) are distinct and have two letters or more.

    Words meet where they share half their letters. Many halves make a task; a half that very many
    words share is cut into blocks that meet in pairs.
    """
    placed = words.select("word", "n", _halves(F.col("word")))
    common = placed.groupBy("key").count().where(F.col("count") > HALF_WORDS).checkpoint()
    sizes = placed.groupBy("kind").agg(F.sum(F.char_length("word"))).collect()
    tasks = F.lit(1)
    for kind, chars in sizes:
        tasks = F.when(F.col("kind") == kind, -(-chars // TASK_CHARS)).otherwise(tasks)
    blocks = F.coalesce(F.ceil(F.col("count") / (HALF_WORDS // 2)), F.lit(1))
    dealt = (
        placed.join(common, "key", "left")
        .withColumns({
            "task": F.when(F.col("count").isNull(), F.pmod("key", tasks)).otherwise(F.col("key")),
            "own": F.pmod(F.xxhash64("word"), blocks),
            "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)),
        })
        .withColumns({"block1": F.least("own", "other"), "block2": F.greatest("own", "other")})
        .drop("other", "count")
    )
    found = dealt.groupBy("kind", "task", "block1", "block2").applyInArrow(_near_words, "word string, near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("near_word"), (-F.col("best.col1")).alias("near_n")
    )


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (``word``, ``n``) with the more frequent spelling each of them is a variant of.

    A word's ``form`` is its most frequent near word, if that occurs ``ratio`` times as often or
    more, with ``form_n`` occurrences; ``root`` is the end of the chain of forms, the word itself if
    it has none. ``n_near`` counts all words one edit away. Null words are left out.
    """
    known = words.where("word is not null").checkpoint()
    told = F.col("near_n") >= ratio * F.col("n")
    named = (
        known.join(near_words(known), "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(told, F.col("near_word")).alias("form"),
                F.when(told, F.col("near_n")).alias("form_n"))
        .checkpoint()
    )
    # Each round doubles the steps taken, and a chain grows in frequency at every step, so rounds are few.
    roots = named.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            break
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling forms of all words of seven letters or more that the documents hold twice or more.

    One in 31 of the words of a document is first misspelt, so that variants of a known rate exist.
    """
    words = word_counts(read_documents(spark, folder), min_chars=7, misspelt=31)
    return spelling_forms(words.where("n >= 2"))
