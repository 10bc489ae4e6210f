"""Passages that near-duplicate a passage of another document.

For each of a few hash functions a document's sequence of ten-word phrases is cut into
*compact windows*: the smallest hash of a range splits it in two, as in a Cartesian
tree, and every subsequence that lies in the range and holds that phrase has the
same min-hash.  A document of n words has about 2n / t windows of at least t words.
Two passages that have a share s of their phrases in common get the same min-hash with
probability s, so near-duplicate passages meet in windows with equal signatures; equal
passages always do.  Phrases are longer than the shingles that passages are compared on,
as common turns of five words stand in very many documents that share no passage.

Windows with equal signatures are first joined with the one in the smallest document,
which keeps candidates linear in the number of windows.  The overlap of the two windows
around the common phrase bounds where the passages can be.  The bytes of these
intervals are then fetched and compared in full.

The smallest document may hold the common phrase without the passage.  So windows
whose common phrase lies in no passage found so far are compared with those of all
smaller documents, block by block within tasks, which return passages only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from foldwise.llm.words import SHINGLE, WordList, mix, slices
from foldwise.session import Scratch

HASHES = 3
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Words of the phrases that windows are cut by.
PHRASE = 10
#: Windows of one signature are compared in blocks of about so many bytes.
BLOCK_BYTES = 1 << 21
#: A word and the white space after it count as long beyond so many bytes.
LONG_WORD = 16

REPEATS = (
    "doc_id long, start long, end long, n_words long, "
    "source_doc_id long, source_start long, source_end long, similarity double"
)


def compact_windows(values: np.ndarray, cuts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First, smallest and last position of each window of at least ``least`` values.

    ``cuts`` are the bounds of the texts within ``values``.  All windows of one depth
    of the Cartesian trees are split at once.  Ties go to the first position, and a
    value over and over, as in a text that repeats a word, splits a window only once.
    """
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    new[cuts[cuts < len(values)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(values)) - 1
    values, cuts = values[starts], np.searchsorted(starts, cuts)
    n = len(values)
    width = np.uint64(max(1, int(n).bit_length()))
    ranked = (values >> width << width) | np.arange(n, dtype=np.uint64)
    ranked = np.append(ranked, np.uint64(0xFFFFFFFFFFFFFFFF))
    mask = (np.uint64(1) << width) - np.uint64(1)
    first, last = cuts[:-1], cuts[1:] - 1
    found = []
    while True:
        some = first <= last
        first, last = first[some], last[some]
        wide = ends[last] - starts[first] + 1 >= least
        first, last = first[wide], last[wide]
        if not len(first):
            break
        bounds = np.column_stack((first, last + 1)).ravel()
        middle = (np.minimum.reduceat(ranked, bounds)[::2] & mask).astype(np.int64)
        found.append((starts[first], starts[middle], ends[last]))
        first, last = np.column_stack((first, middle + 1)).ravel(), np.column_stack((middle - 1, last)).ravel()
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def _windows(frames: Iterator[pd.DataFrame], passage_words: int, hashes: int) -> Iterator[pd.DataFrame]:
    """signature, doc_id and, in bytes of the text: the common phrase, the ends of the window, its long words."""
    phrase = min(PHRASE, passage_words)
    for frame in slices(frames):
        words = WordList(frame["text"])
        phrases, at = words.windows(phrase)
        cuts = np.searchsorted(at, words.offsets)
        doc_ids = frame["doc_id"].to_numpy()
        steps = np.diff(words.starts, append=len(words.buffer))
        long = np.concatenate(([0], np.cumsum(np.maximum(steps - LONG_WORD, 0))))
        for k in range(hashes):
            values = mix(phrases ^ mix(np.array([k + 1], np.uint64)))
            first, seed, last = compact_windows(values, cuts, passage_words - phrase + 1)
            text = np.searchsorted(cuts, seed, side="right") - 1
            base = words.text_starts[text]
            yield pd.DataFrame(
                {
                    "signature": values[seed].view(np.int64),
                    "doc_id": doc_ids[text],
                    "seed": words.starts[at[seed]] - base,
                    "first": words.starts[at[first]] - base,
                    "last": words.ends[at[last] + phrase - 1] - base,
                    "long": long[at[last] + phrase] - long[at[first]],
                }
            )


def _reach(bytes_there: F.Column, long_here: F.Column | str) -> F.Column:
    """How far to read beside the common phrase, given how far the other text's window goes.

    Edits may lengthen one side: half more is read, and this window's own long words besides.
    """
    return bytes_there + F.ceil(bytes_there / 2) + 64 + F.col(long_here)


def _shared_run(text: np.ndarray, source: np.ndarray) -> int:
    """How many values the two begin with in common."""
    most, done, step = min(len(text), len(source)), 0, 64
    while done < most:
        same = text[done : min(done + step, most)] == source[done : min(done + step, most)]
        if not same.all():
            return done + int(np.argmin(same))
        done, step = done + len(same), 2 * step
    return most


def _without_stutter(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of one repeated value as a single value, with the run's first and last position."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], first, np.append(first[1:], len(values)) - 1


def matched_passages(
    text: np.ndarray, source: np.ndarray, passage_words: int, similarity: float
) -> list[tuple[int, int, int, int, float]]:
    """Passages of ``text`` with a near-duplicate in ``source``, both given as shingles in order.

    Where a run of equal shingles begins, every occurrence in the source is tried and
    followed both ways.  Runs are merged across edits while the share of common shingles
    stays high enough; a merged passage is then confirmed on its sets.  One shingle over
    and over, as in a text that repeats a word, counts as one on this way.  Returns
    first and last shingle in text and in source, and the similarity of the sets.
    """
    if not len(source) or not len(text):
        return []
    text, text_from, text_to = _without_stutter(text)
    source, source_from, source_to = _without_stutter(source)
    order = np.argsort(source, kind="stable")
    low, high = (np.searchsorted(source[order], text, side=side) for side in ("left", "right"))
    hits, p, found_runs = np.flatnonzero(low < high), 0, set()
    while p < len(hits):
        i, end = int(hits[p]), 0
        for j in order[low[i] : high[i]].tolist():
            n, before = _shared_run(text[i:], source[j:]), _shared_run(text[:i][::-1], source[:j][::-1])
            found_runs.add((i - before, i + n - 1, j - before, j + n - 1))
            end = max(end, i + n)
        p = int(np.searchsorted(hits, end))

    # For each run the merged passage that ends with it and has most in common.
    runs = np.array(sorted(found_runs), np.int64).reshape(-1, 4)
    merged, common = runs.copy(), runs[:, 1] - runs[:, 0] + 1
    for r in range(1, len(runs)):
        a, b, c, d = runs[r]
        from_text, to_text, from_source, to_source = merged[:r].T
        new = np.minimum(b - np.maximum(a - 1, to_text), d - np.maximum(c - 1, to_source))
        joint = common[:r] + new
        fits = (new > 0) & (from_source <= c) & (joint >= similarity * (b - from_text + d - from_source + 2 - joint))
        best = int(np.argmax(np.where(fits, joint, 0)))
        if fits[best] and joint[best] > common[r]:
            merged[r], common[r] = (from_text[best], b, from_source[best], d), joint[best]

    least, found = passage_words - SHINGLE + 1, []
    spans = np.unique(np.concatenate((merged, runs)), axis=0)
    sizes = text_to[spans[:, 1]] - text_from[spans[:, 0]] + 1
    long = np.minimum(sizes, source_to[spans[:, 3]] - source_from[spans[:, 2]] + 1) >= least
    for a, b, c, d in spans[long][np.argsort(-sizes[long], kind="stable")]:
        if any(x[0] <= text_from[a] and text_to[b] <= x[1] for x in found):
            continue
        x, y = np.unique(text[a : b + 1]), np.unique(source[c : d + 1])
        both = len(np.intersect1d(x, y, assume_unique=True))
        score = both / (len(x) + len(y) - both)
        if score >= similarity:
            found.append((text_from[a], text_to[b], source_from[c], source_to[d], score))
    return found


class _Parts:
    """Parts of texts, compared two at a time; ``bases`` are the bytes before each part in its text."""

    def __init__(self, parts: list[bytes], bases: np.ndarray):
        words = WordList(parts)
        self.shingles, at = words.windows()
        self.cuts = np.searchsorted(at, words.offsets)
        shift = np.repeat(bases - words.text_starts[:-1], np.diff(self.cuts))
        self.starts, self.ends = words.starts[at] + shift, words.ends[at + SHINGLE - 1] + shift

    def of(self, i: int) -> np.ndarray:
        """The shingles of part ``i`` in order."""
        return self.shingles[self.cuts[i] : self.cuts[i + 1]]

    def matched(self, i: int, k: int, passage_words: int, similarity: float) -> Iterator[tuple]:
        """Start, end and words of each passage of part ``i`` that part ``k`` has, its start and end there, similarity."""
        a, b = self.cuts[i], self.cuts[k]
        for first, last, there, until, score in matched_passages(self.of(i), self.of(k), passage_words, similarity):
            yield (
                self.starts[a + first], self.ends[a + last], last - first + SHINGLE,
                self.starts[b + there], self.ends[b + until], score,
            )


def _rows(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=[x.split()[0] for x in REPEATS.split(", ")])


def _compared(frames: Iterator[pd.DataFrame], passage_words: int, similarity: float) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, "part"):
        n = len(frame)
        parts = _Parts([*frame["part"], *frame["source_part"]], np.concatenate((frame["first"], frame["source_first"])))
        yield _rows(
            [
                (row.doc_id, start, end, words, row.source_doc_id, there, until, score)
                for i, row in enumerate(frame.itertuples(index=False))
                for start, end, words, there, until, score in parts.matched(i, n + i, passage_words, similarity)
            ]
        )


def _fewest_distinct(values: np.ndarray, size: int) -> int:
    """The least number of distinct values in any ``size`` values in a row."""
    n = len(values)
    order = np.argsort(values, kind="stable")
    before = np.full(n, -1)
    same = values[order[1:]] == values[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    # A value is new to all stretches that begin after its last occurrence.
    at = np.arange(n)
    changes = np.bincount(np.maximum(before, at - size) + 1, minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
    return int(np.cumsum(changes)[: n - size + 1].min())


def _compared_in_block(frame: pd.DataFrame, passage_words: int, similarity: float) -> pd.DataFrame:
    """Passages of the windows on the side "open" that a smaller document on the other side has.

    A window is done once its common phrase lies in a passage.  Any passage around that
    phrase has ``enough`` shingles in common, so at least one besides the most frequent
    ``enough - 1``.  Only windows that share such a one are looked at, and only if they
    have as much in common as any passage of theirs needs.
    """
    frame = frame.sort_values("open", ascending=False, kind="stable")
    n, doc_ids = int(frame["open"].sum()), frame["doc_id"].to_numpy()
    if n == 0 or n == len(frame) or doc_ids[:n].max() <= doc_ids[n:].min():
        return _rows([])
    parts = _Parts(frame["part"].to_list(), frame["first"].to_numpy())
    others = [np.unique(parts.of(k)) for k in range(n, len(frame))]
    values, owner = np.concatenate(others), np.repeat(np.arange(len(others)), list(map(len, others)))
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    least, found = passage_words - SHINGLE + 1, []

    def needed(shingles: np.ndarray) -> int:
        return max(1, int(np.ceil(similarity * _fewest_distinct(shingles, least) - 1e-9)))

    there = [parts.of(k) for k in range(n, len(frame))]
    needed_there = np.array([needed(x) if len(x) >= least else len(x) + 1 for x in there])
    for i, seed in enumerate(frame["seed"].to_numpy()[:n]):
        own = parts.of(i)
        if len(own) < least:
            continue
        at = int(np.searchsorted(parts.starts[parts.cuts[i] : parts.cuts[i + 1]], seed))
        around = own[max(0, min(at, len(own) - 1) - least + 1) : at + least]
        enough = needed(around)
        own = np.unique(own)
        first = np.searchsorted(values, own)
        count = np.searchsorted(values, own, side="right") - first
        rare = np.argsort(count)[: max(0, len(own) - enough + 1)]
        first, count = first[rare], count[rare]
        hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(owner[hits], minlength=len(others))
        near = np.flatnonzero((common > 0) & (doc_ids[n:] < doc_ids[i]))
        for k in near[np.argsort(-common[near], kind="stable")]:
            if len(np.intersect1d(own, others[k], assume_unique=True)) < max(enough, needed_there[k]):
                continue
            passages = list(parts.matched(i, n + k, passage_words, similarity))
            found += [(doc_ids[i], *x[:3], doc_ids[n + k], *x[3:]) for x in passages]
            if any(x[0] <= seed < x[1] for x in passages):
                break
    return _rows(found)


def _among_members(
    scratch: Scratch, members: DataFrame, docs: DataFrame, found: DataFrame, passage_words: int, similarity: float
) -> DataFrame:
    """Passages that windows of equal signature share where ``found`` has none; ``members`` are these windows."""
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    members = (
        members.join(spans, "doc_id", "left")
        .withColumn("open", F.expr("NOT coalesce(exists(spans, x -> x.start <= seed AND seed < x.end), false)"))
        .select("signature", "doc_id", "seed", "first", "last", "long", "open")
    )
    members = scratch.table(members, "members")

    def most(side: F.Column) -> F.Column:
        return F.max(F.when(F.col("open"), side))

    groups = (
        members.groupBy("signature")
        .agg(
            F.min("doc_id").alias("lowest"),
            most(F.col("doc_id")).alias("highest"),
            most(F.col("seed") - F.col("first")).alias("before"),
            most(F.col("last") - F.col("seed")).alias("after"),
        )
        .where("lowest < highest")
    )
    placed = scratch.table(
        members.join(groups, "signature")
        .where("open OR doc_id < highest")
        .select(
            "signature", "doc_id", "seed", "open",
            F.greatest("first", F.col("seed") - _reach(F.col("before"), "long")).cast("int").alias("first"),
            F.least("last", F.col("seed") + _reach(F.col("after"), "long")).cast("int").alias("last"),
        ),
        "placed",
    )
    scratch.drop(members)
    size = F.col("last") - F.col("first")
    blocks = placed.groupBy("signature").agg(
        F.ceil(F.sum(size) / BLOCK_BYTES).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("open"), size)) / BLOCK_BYTES).alias("open_blocks"),
    )
    parts = (
        placed.join(blocks, "signature")
        .join(docs.hint("shuffle_hash"), "doc_id")
        .withColumn("part", _part("first", "last"))
        .drop("text", "last")
    )
    spread = F.xxhash64("doc_id", "seed")

    def side(rows: DataFrame, is_open: bool) -> DataFrame:
        own, other = ("open_blocks", "blocks") if is_open else ("blocks", "open_blocks")
        mine, every = F.pmod(spread, F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        rows = rows.select("signature", mine.alias("mine"), every.alias("every"), "doc_id", "seed", "first", "part")
        i, j = ("mine", "every") if is_open else ("every", "mine")
        return rows.select(
            "signature", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(is_open).alias("open"), "doc_id", "seed", "first", "part"
        )

    cells = side(parts.where("open"), True).union(side(parts, False))
    # Few bytes take long to compare: with its own choice, Spark would join them into very few tasks.
    tasks = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(tasks, "signature", "i", "j").groupBy("signature", "i", "j").applyInPandas(
        lambda frame: _compared_in_block(frame, passage_words, similarity), REPEATS
    )


def repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    similarity: float = SIMILARITY,
    hashes: int = HASHES,
) -> DataFrame:
    """The passages of ``docs`` (doc_id, text) that repeat a passage of a smaller doc_id.

    Returns doc_id, start, end (bytes of the UTF-8 text), n_words, the same for the
    source passage, and the similarity of the two (Jaccard, on shingles of five
    words).  The smallest document that holds a passage is only ever its source, so
    removing all passages returned leaves one copy of each.

    Texts that are null, empty or shorter than ``passage_words`` hold no passage.
    Rows without doc_id are left out.  Rows that repeat a doc_id count as one
    document and are not compared with each other.  An empty table gives an empty
    result; other columns are ignored.
    """
    scratch = Scratch(spark, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    windows = scratch.table(
        docs.mapInPandas(
            lambda frames: _windows(frames, passage_words, hashes),
            "signature long, doc_id long, seed int, first int, last int, long int",
        ),
        "windows",
    )
    shared = (
        windows.groupBy("signature")
        .agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("largest"))
        .where("source_doc_id < largest")
        .drop("largest")
    )
    met = scratch.table(windows.join(shared, "signature"), "met")
    scratch.drop(windows)
    sources = (
        met.where("doc_id = source_doc_id")
        .groupBy("signature")
        .agg(
            F.struct(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.min("seed").alias("seed"),
                F.max("seed").alias("last_seed"),
                F.max(F.col("seed") - F.col("first")).alias("before"),
                F.max(F.col("last") - F.col("seed")).alias("after"),
                F.max("long").alias("long"),
            ).alias("s")
        )
    )
    before = F.least(F.col("seed") - F.col("first"), F.col("s.before"))
    after = F.least(F.col("last") - F.col("seed"), F.col("s.after"))
    pairs = (
        met.where("doc_id > source_doc_id")
        .join(sources, "signature")
        .groupBy("doc_id", "source_doc_id")
        .agg(
            F.min(F.greatest("first", F.col("seed") - _reach(before, "long"))).alias("first"),
            F.max(F.least("last", F.col("seed") + _reach(after, "long"))).alias("last"),
            F.min(F.greatest("s.first", F.col("s.seed") - _reach(before, "s.long"))).alias("source_first"),
            F.max(F.least("s.last", F.col("s.last_seed") + _reach(after, "s.long"))).alias("source_last"),
        )
    )
    pairs = scratch.table(pairs, "pairs")
    found = (
        pairs.join(docs.withColumnRenamed("doc_id", "source_doc_id"), "source_doc_id")
        .withColumn("source_part", _part("source_first", "source_last"))
        .drop("text", "source_last")
        .join(docs, "doc_id")
        .withColumn("part", _part("first", "last"))
        .drop("text", "last")
        .mapInPandas(lambda frames: _compared(frames, passage_words, similarity), REPEATS)
    )
    found = scratch.table(found, "passages")
    members = met.where("doc_id > source_doc_id")
    more = _among_members(scratch, members, docs, found, passage_words, similarity)
    every = scratch.table(found.union(more).distinct(), "passages")
    scratch.drop(met, found)
    return every


def _part(first: str, last: str) -> F.Column:
    return F.expr(f"substring(cast(text AS binary), int({first}) + 1, int({last} - {first}))")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the bytes start to end of every row of ``passages`` cut from their texts.

    Columns other than text stay as they are, rows without passages too.  A document
    of which no word is left is dropped.
    """
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    whole = docs.join(spans, "doc_id", "left")
    rest = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(_cut("text", "__spans"))
    out = whole.withColumn("text", rest).where(r"__spans IS NULL OR text RLIKE '[^\\x20\\x09-\\x0D]'")
    return out.select(docs.columns)


@pandas_udf(T.StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, cuts in zip(texts, spans, strict=True):
        if text is None or cuts is None:
            out.append(text)
            continue
        raw, kept, at = text.encode(), [], 0
        for start, end in sorted((int(x["start"]), int(x["end"])) for x in cuts):
            if start > at:
                kept.append(raw[at:start])
            at = max(at, end)
        out.append(b"".join([*kept, raw[at:]]).decode("utf-8", "replace"))
    return pd.Series(out)
