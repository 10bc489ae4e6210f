"""Phrases whose words occur together far more often than apart.

Texts are cut into pieces at punctuation, and a phrase lies within one piece.  Phrases
are counted level by level: words, pairs, triples.  A phrase can only be frequent if
both phrases that are one word shorter are, so each level looks only at places where
the level before was frequent.  Tasks get that knowledge as a bitmap of fixed size,
which may let rare phrases through but never hides a frequent one.

Within a task, words are numbered by frequency, so frequent ones meet in the first
*tiles* of the table of all pairs.  A tile with many pairs is counted by direct
addressing, the others as sorted coordinates.  The frequent pairs are then numbered by
frequency in turn, and paired with the next word.  Spark adds up the tasks' counts.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.words import mix
from foldwise.session import Scratch

LEAST_COUNT = 10
MOST_WORDS = 3
#: A phrase is dropped where a longer one accounts for so many per cent of its occurrences.
COVERED_PERCENT = 50
TOP = 2000

#: Texts are hashed in slices of about so many bytes, and counted in blocks of so many words.
SLICE_BYTES = 1 << 18
BLOCK_WORDS = 1 << 17
#: Numbers on each side of a tile.
TILE = 512
#: Bits of the bitmap of frequent phrases; with more phrases it only saves less work.
FILTER_BITS = 1 << 26
#: Parts of a language that are ranked by themselves before the last ranking.
PARTS = 64

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK


class _Words:
    """Hash, piece and bytes of the words of some texts; words of one piece have one piece number."""

    def __init__(self, texts: list[str | None], seed: int):
        self.buffer = b"\n".join((t or "").encode("utf-8", "replace") for t in texts).lower() + b"\n"
        codes = np.frombuffer(self.buffer, np.uint8)
        kind = _KIND[codes]
        edge = np.flatnonzero(np.diff(kind == 0, prepend=False))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.pieces = np.searchsorted(np.flatnonzero(kind == _BREAK), self.starts)
        # A polynomial in an odd base; dividing by the power at a word's start makes it independent of the place.
        base = int(mix(np.array([seed + 1]))[0]) | 1
        powers = np.full((2, len(codes)), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
        powers[:, 0] = 1
        np.multiply.accumulate(powers, axis=1, out=powers)
        sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers[0], dtype=np.uint64))
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * powers[1][self.starts])


def _slices(frame: pd.DataFrame) -> Iterator[tuple[str, list[str | None]]]:
    """The texts of each language, in lists of about SLICE_BYTES."""
    for lang, texts in frame.groupby("lang", sort=False)["text"]:
        part, size = [], 0
        for text in texts:
            part.append(text)
            size += len(text or "")
            if size >= SLICE_BYTES:
                yield lang, part
                part, size = [], 0
        if part:
            yield lang, part


def _word_counts(frames: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """lang, w1 (hash), phrase and n of each word; the row without a hash counts all words."""
    for frame in frames:
        for lang, texts in _slices(frame):
            words = _Words(texts, seed)
            hashes, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            yield pd.DataFrame(
                {
                    "lang": lang,
                    "w1": pd.arrays.IntegerArray(np.append(hashes.view(np.int64), 0), np.arange(len(at) + 1) == len(at)),
                    "phrase": [*(words.buffer[a:b].decode("utf-8", "replace") for a, b in spans), None],
                    "n": np.append(n, len(words.hashes)),
                }
            )


def _ranked(ids: np.ndarray, size: int) -> np.ndarray:
    """``ids`` (below ``size``) numbered anew by falling frequency."""
    rank = np.empty(size, np.int64)
    rank[np.argsort(-np.bincount(ids, minlength=size), kind="stable")] = np.arange(size)
    return rank[ids]


def tile_counts(left: np.ndarray, right: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count equal pairs (left[i], right[i]) of numbers that are small where they are frequent.

    Returns the number of each pair, and for each number a place of its pair and its
    count.  Tiles with at least a sixteenth as many pairs as cells are counted by direct
    addressing, all others together as sorted coordinates.
    """
    number = np.empty(len(left), np.int64)
    places, counts, done = [], [], 0
    across = int(right.max(initial=0)) // tile + 1
    tiles = left // tile * across + right // tile
    found, pairs = np.unique(tiles, return_counts=True)
    dense = found[pairs * 16 >= tile * tile]
    rest = np.ones(len(left), bool)
    for one in dense:
        at = np.flatnonzero(tiles == one)
        rest[at] = False
        cell = left[at] % tile * tile + right[at] % tile
        n = np.bincount(cell, minlength=tile * tile)
        used = np.flatnonzero(n)
        table = np.empty(tile * tile, np.int64)
        table[cell] = at
        places.append(table[used])
        counts.append(n[used])
        table[used] = done + np.arange(len(used))
        number[at] = table[cell]
        done += len(used)
    at = np.flatnonzero(rest)
    key = left[at] * (int(right.max(initial=0)) + 1) + right[at]
    _, first, own, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    number[at] = done + own
    return number, np.concatenate([*places, at[first]]), np.concatenate([*counts, n])


def _spots(lang: str, hashes: list[np.ndarray]) -> np.ndarray:
    """Where phrases of a language stand in a bitmap, from the hashes of their words."""
    total = np.full(len(hashes[0]), zlib.crc32(lang.encode()), np.uint64)
    for word in hashes:
        total = mix(total + word)
    return (total % np.uint64(FILTER_BITS)).astype(np.int64)


def _blocks(frame: pd.DataFrame, seed: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Hashes and pieces of the words of each language, in blocks of about BLOCK_WORDS."""
    held, now, size, shift = [], None, 0, 0
    for lang, texts in itertools.chain(_slices(frame), [(None, [])]):
        if held and (lang != now or size >= BLOCK_WORDS):
            yield now, *map(np.concatenate, zip(*held, strict=True))
            held, size, shift = [], 0, 0
        words = _Words(texts, seed)
        held.append((words.hashes, words.pieces + shift))
        now, size, shift = lang, size + len(words.hashes), shift + len(words.buffer)


def _phrase_counts(
    frames: Iterator[pd.DataFrame], seed: int, length: int, frequent: list[np.ndarray]
) -> Iterator[pd.DataFrame]:
    """lang, the hashes w1 to w<length> and n of each phrase whose parts pass the bitmaps in ``frequent``."""
    for frame in frames:
        for lang, hashes, pieces in _blocks(frame, seed):
            known, ids = np.unique(hashes, return_inverse=True)
            word = _ranked(ids, len(known))
            # units[i] numbers the phrase of `size` words that begins at word at[i].
            at, units = np.arange(len(word)), word
            for size in range(1, length):
                passes = np.zeros(len(word) + 1, bool)
                spots = _spots(lang, [hashes[at + i] for i in range(size)])
                passes[at] = frequent[size - 1][spots >> 3] >> (spots & 7) & 1
                longer = passes[at] & passes[at + 1]
                longer[longer] = pieces[at[longer]] == pieces[at[longer] + size]
                at, units = at[longer], units[longer]
                if not len(at):
                    break
                units, places, n = tile_counts(_ranked(units, int(units.max()) + 1), word[at + size])
            if len(at):
                first = at[places]
                columns = {f"w{i + 1}": hashes[first + i].view(np.int64) for i in range(length)}
                yield pd.DataFrame({"lang": lang} | columns | {"n": n})


def _bitmap(phrases: DataFrame, length: int) -> np.ndarray:
    """The bitmap of ``phrases`` (lang, w1 to w<length>): FILTER_BITS bits, however many there are."""

    def spots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang", sort=False):
                hashes = [rows[f"w{i + 1}"].to_numpy(np.int64).view(np.uint64) for i in range(length)]
                yield pd.DataFrame({"spot": _spots(lang, hashes)})

    size = 1 << 15  # bits of one row of the aggregate
    parts = (
        phrases.select("lang", *_words(length))
        .mapInPandas(spots, "spot long")
        .groupBy(F.floor(F.col("spot") / size).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("spot") % size).alias("bits"))
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[row.part * size // 8 :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return out


def _words(length: int, first: int = 1) -> list[str]:
    return [f"w{i}" for i in range(first, first + length)]


def _frequent_words(scratch: Scratch, docs: DataFrame, least: int) -> tuple[int, DataFrame]:
    """Words (lang, w1, phrase, n) found at least ``least`` times, and the hash seed that tells all words apart.

    The row of a language without w1 counts all its words.
    """
    for seed in itertools.count():
        words = (
            docs.mapInPandas(lambda frames, seed=seed: _word_counts(frames, seed), "lang string, w1 long, phrase string, n long")
            .groupBy("lang", "w1")
            .agg(F.sum("n").alias("n"), F.min("phrase").alias("phrase"), F.max("phrase").alias("other"))
            .where(f"n >= {least} OR w1 IS NULL OR phrase != other")
        )
        words = scratch.table(words, "words")
        if words.where("phrase != other").isEmpty():
            return seed, words.drop("other")
        scratch.drop(words)
    raise AssertionError


def _with_cuts(counted: DataFrame, shorter: dict[int, DataFrame], length: int) -> DataFrame:
    """``counted`` with its text and the lowest-scoring way to cut it in two: score, cut, l and r."""
    out, cuts = counted, []
    for k in range(1, length):
        for side, size, first in (("l", k, 1), ("r", length - k, k + 1)):
            part = shorter[size].select(
                "lang",
                *(F.col(a).alias(b) for a, b in zip(_words(size), _words(size, first), strict=True)),
                F.col("n").alias(f"{side}{k}"),
                F.col("phrase").alias(f"{side}_text"),
            )
            out = out.join(part, ["lang", *_words(size, first)])
            if k < length - 1:
                out = out.drop(f"{side}_text")
        # In decimals of 38 digits, as the products pass 64 bits.
        score = f"(1000000 * cast(n AS decimal(38, 0)) * n) div (cast(l{k} AS decimal(38, 0)) * r{k})"
        cuts.append(F.expr(f"struct({score} AS score, {k} AS cut, l{k} AS l, r{k} AS r)"))
    best = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return out.select(
        "lang", *_words(length), "n", F.concat_ws(" ", "l_text", "r_text").alias("phrase"), best.alias("best")
    )


def _first(rows: DataFrame, top: int, *part: F.Column | str) -> DataFrame:
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top)


def collocations(
    spark: SparkSession,
    docs: DataFrame,
    top: int = TOP,
    most_words: int = MOST_WORDS,
    least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``most_words`` words of each language of ``docs`` (text, lang).

    A-Z are lower-cased.  Texts are cut at ``.,;:!?`` and line ends into pieces, and these
    at spaces and tabs into words.  A phrase that occurs a >= ``least`` times is cut in
    two, with parts that occur l and r times; its score is floor(1000000 * a * a / (l * r))
    for the cut with the lowest score, or the first of equal ones.  Phrases are dropped
    where one longer phrase around them has ``covered_percent`` per cent of their count.

    Returns lang, rank (by falling score, then a, then the phrase's bytes), phrase, a, l,
    r, n (all words of the language) and score.  All counts are exact and cover all
    texts.  A null lang counts as ``und``; null and empty texts hold no words; repeated
    rows count each time; an empty table gives an empty result; other columns are ignored.
    """
    scratch = Scratch(spark, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    seed, words = _frequent_words(scratch, docs, least)
    tables, frequent = {1: words.where("w1 IS NOT NULL")}, []
    for length in range(2, most_words + 1):
        frequent.append(_bitmap(tables[length - 1], length - 1))
        names = _words(length)
        counted = (
            docs.mapInPandas(
                lambda frames, length=length, bits=tuple(frequent): _phrase_counts(frames, seed, length, bits),
                f"lang string, {', '.join(f'{w} long' for w in names)}, n long",
            )
            .groupBy("lang", *names)
            .agg(F.sum("n").alias("n"))
            .where(f"n >= {least}")
        )
        tables[length] = scratch.table(_with_cuts(counted, tables, length), f"phrases-{length}")

    kept = None
    for length in range(2, most_words + 1):
        names, rows = _words(length), tables[length]
        around = [
            tables[longer].select(
                "lang", *(F.col(a).alias(b) for a, b in zip(_words(length, first), names, strict=True)), F.col("n").alias("around")
            )
            for longer in range(length + 1, most_words + 1)
            for first in range(1, longer - length + 2)
        ]
        if around:
            most = functools.reduce(DataFrame.union, around).groupBy("lang", *names).agg(F.max("around").alias("around"))
            covered = most.where("around IS NOT NULL")
            rows = rows.join(covered, ["lang", *names], "left").where(
                f"around IS NULL OR 100 * around < {covered_percent} * n"
            )
        rows = rows.select("lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", "best.score")
        kept = rows if kept is None else kept.union(rows)
    # A language may hold most phrases, so its parts are ranked first.
    first = _first(kept, top, F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).drop("rank")
    totals = words.where("w1 IS NULL").select("lang", F.col("n").alias("total"))
    return (
        _first(first, top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )
