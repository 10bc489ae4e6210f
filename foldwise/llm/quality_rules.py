"""Keep or reject documents by rules on their statistics.

Fixed rules reject very short and very repetitive texts.  All others are judged by
gradient-boosted trees over statistics of the whole text, trained on labelled
documents.  Trees are monotone in the features whose meaning is known: more symbols,
repeated lines or repeated words never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from foldwise.llm import boosting
from foldwise.llm.words import SHINGLE, WordList, mix, slices

#: Most labelled documents that the trees are trained on.
TRAINING_ROWS = 20_000
#: A document is rejected only where the trees give it a lower chance of being good.
LEAST_CHANCE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_capitals", "n_digits", "n_marks", "n_lines"]
#: Features of the trees, each with the direction in which it may move the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "capitals_share": -1,
    "digit_share": 0,
    "marks_per_word": -1,
    "words_per_line": 0,
}

_SYMBOL, _CAPITAL, _DIGIT, _MARK, _LATER = np.zeros((5, 256), bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_DIGIT[48:58] = True
_MARK[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_LATER[128:192] = True  # bytes after the first of a code point


def _repeated_lines(text: str | None) -> tuple[int, int]:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def document_statistics(texts: pd.Series) -> pd.DataFrame:
    """COUNTS and MORE_COUNTS of each text; a null text counts as one without words."""
    words = WordList(texts, lower=False)
    codes = np.frombuffer(words.buffer, np.uint8)

    def per_text(flags: np.ndarray, cuts: np.ndarray = words.text_starts) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[cuts])

    later = np.concatenate(([0], np.cumsum(_LATER[codes])))
    chars = words.ends - words.starts - (later[words.ends] - later[words.starts])
    hashes, at = words.windows()
    own = mix(hashes ^ mix(words.owners()[at].astype(np.uint64)))
    order = np.argsort(own)
    equal = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    covered = np.zeros(len(words.hashes), bool)
    for i in range(SHINGLE):
        covered[at[twice] + i] = True
    lines = np.array([_repeated_lines(t) for t in texts], np.int64).reshape(-1, 2)
    return pd.DataFrame(
        {
            "n_words": np.diff(words.offsets),
            "word_chars": per_text(chars, words.offsets),
            "n_symbols": per_text(_SYMBOL[codes]),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": per_text(covered, words.offsets),
            "n_capitals": per_text(_CAPITAL[codes]),
            "n_digits": per_text(_DIGIT[codes]),
            "n_marks": per_text(_MARK[codes]),
            "n_lines": lines[:, 0],
        },
        dtype=np.int64,
    )


def _features(stats: pd.DataFrame) -> np.ndarray:
    words, chars = np.maximum(stats.n_words, 1), np.maximum(stats.word_chars, 1)
    lines = np.maximum(stats.n_lines, 1)
    columns = {
        "log_words": np.log1p(stats.n_words),
        "word_length": stats.word_chars / words,
        "symbols_per_word": stats.n_symbols / words,
        "dup_line_share": stats.n_dup_lines / lines,
        "repeat_share": stats.n_repeat_words / words,
        "capitals_share": stats.n_capitals / chars,
        "digit_share": stats.n_digits / chars,
        "marks_per_word": stats.n_marks / words,
        "words_per_line": stats.n_words / lines,
    }
    return np.column_stack([columns[name] for name in FEATURES]).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> boosting.Trees | None:
    """Train on the documents of ``labels`` (doc_id, quality), at most ``most`` of them.

    The sample is drawn by a hash of doc_id, so it is the same in every run.  Without
    labelled documents of both classes there is nothing to learn: the result is None.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    schema = "quality double, " + ", ".join(f"{c} long" for c in COUNTS + MORE_COUNTS)

    def statistics(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield document_statistics(frame["text"]).assign(quality=frame["quality"].to_numpy(float))

    # The sample has two numbers for each of at most `most` rows, so it can be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(statistics, schema).toPandas()
    if rows.quality.nunique() < 2:
        return None
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return boosting.fit(_features(rows), rows.quality.to_numpy(), list(FEATURES.values()))


def quality_rules(docs: DataFrame, model: boosting.Trees | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): statistics of the text and the verdict.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words (words in five-word windows that occur twice or more), base_failed
    (under 10 words, or over 20 per cent of them repeated), kept, and chance, the
    model's estimate that the document is good.

    A null or empty text has no words and is rejected.  Without a model only the
    fixed rules decide.  Rows are judged one by one, so repeated rows get equal
    verdicts; an empty table gives an empty result; other columns are ignored.
    """

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            stats, failed, kept, chance = _verdict(frame["text"], model, least_chance)
            yield stats[COUNTS].assign(
                doc_id=frame["doc_id"].to_numpy(), base_failed=failed, kept=kept, chance=chance
            )

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        judged, f"doc_id long, {counts}, base_failed boolean, kept boolean, chance double"
    )


def with_good_quality(docs: DataFrame, model: boosting.Trees | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with all their columns."""

    @pandas_udf(T.BooleanType())
    def kept(texts: pd.Series) -> pd.Series:
        parts = [_verdict(frame["text"], model, least_chance)[2] for frame in slices(iter([texts.to_frame("text")]))]
        return pd.Series(np.concatenate([*parts, np.empty(0, bool)]))

    return docs.where(kept("text"))


def _verdict(
    texts: pd.Series, model: boosting.Trees | None, least_chance: float
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Statistics, whether the fixed rules fail, whether the text is kept, and its chance."""
    stats = document_statistics(texts)
    score = model.score(_features(stats)) if model else np.full(len(stats), np.inf)
    failed = ((stats.n_words < 10) | (100 * stats.n_repeat_words > 20 * stats.n_words)).to_numpy()
    chance = 1 / (1 + np.exp(-score))
    return stats, failed, ~failed & (chance >= least_chance), chance
