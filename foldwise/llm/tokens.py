"""Token ids of whole texts, and of huge texts chunk by chunk.

Encoding a huge document at once needs memory in proportion to it.  Here such a text
is cut into overlapping chunks.  Each chunk is encoded with the byte offsets of its
tokens, and two neighbours are spliced at an offset where both have a token boundary
that is proven to hold in the whole text.  Where an overlap has no such boundary, it
is widened.

A single space between two characters that are no white space is such a proof: byte-
level BPE never merges across it, as every piece of text that may be merged either
begins at that space or has ended before it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import slices

#: How byte-level BPE cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
TOKEN_LIMIT = 512

_STABLE = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Byte-level BPE from a file of ranks; ids equal those of the library `tokenizers`.

    The end-of-text marker has the id after the last rank, also where a text contains
    its string.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self._lengths = np.zeros(len(ranks) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._lengths[len(ranks)] = len(END_OF_TEXT)

    def whole(self, text: str) -> np.ndarray:
        """Ids of the text, encoded at once."""
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def chunks(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
        """Ids of consecutive parts of the text, which together are those of the whole."""
        start = 0
        while len(text) - start > chunk + overlap:
            reach = overlap
            while True:
                end = start + chunk + reach
                ids = self.whole(text[start:end])
                if end >= len(text):
                    yield ids
                    return
                splice = self._splice(text, start, start + chunk, end, ids)
                if splice:
                    break
                reach *= 2
            count, start = splice
            yield ids[:count]
        yield self.whole(text[start:])

    def _splice(self, text: str, start: int, again: int, end: int, ids: np.ndarray) -> tuple[int, int] | None:
        """Number of ids before the last common stable boundary of text[start:end] and text[again:], and its place."""
        offsets = np.cumsum(self._lengths[ids])
        other = np.cumsum(self._lengths[self.whole(text[again:end])])
        shift = len(text[start:again].encode("utf-8", "replace"))
        # The last characters are left out: what follows the chunk may still change their tokens.
        for space in reversed([m.start() for m in _STABLE.finditer(text, again, end - len(END_OF_TEXT))]):
            place = shift + len(text[again:space].encode("utf-8", "replace"))
            count = int(np.searchsorted(offsets, place)) + 1
            there = int(np.searchsorted(other, place - shift))
            if count <= len(offsets) and offsets[count - 1] == place and other[there] == place - shift:
                return count, space
        return None

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text of any length; a null text has none."""
        return np.concatenate([np.empty(0, np.uint32), *self.chunks(text or "")])

    def count(self, text: str | None) -> int:
        """Number of ids of a text of any length, which are never held all at once."""
        return sum(map(len, self.chunks(text or "")))


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> TextEncoder:
    """The encoder of a file, loaded once per Python process."""
    return TextEncoder(ranks_file)


def ranks_path(folder: str | None = None) -> str:
    """The ranks of the 50k vocabulary in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_counts(docs: DataFrame, ranks_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    ``ranks_file`` must be readable at that path on every executor.  A null text
    counts as empty and has 0 bytes and tokens.  Rows are counted one by one, so
    repeated rows get equal counts; an empty table gives an empty result; other
    columns are ignored.
    """

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(ranks_file)
        for frame in slices(frames):
            n_tokens = np.fromiter(map(tokens.count, frame["text"]), np.int64, len(frame))
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].to_numpy(),
                    "n_bytes": [len((t or "").encode("utf-8", "replace")) for t in frame["text"]],
                    "n_tokens": n_tokens,
                    "over_limit": n_tokens > limit,
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
