"""Pack documents into token sequences of equal capacity with little padding.

Multiway differencing after Karmarkar and Karp: every piece starts as a partition of
its own that fills one window and leaves the others empty.  The two partitions with
the largest imbalance are merged again and again, the fullest window of one with the
emptiest of the other, so that imbalances cancel out.  One partition with near-equal
windows is left.  If its fullest window exceeds the capacity, the number of windows
rises and the pieces are dealt again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.tokens import encoder
from foldwise.llm.words import slices

CAPACITY = 2048
#: The id that ends every document.
END_ID = 1
#: Pieces that are dealt into windows together.
BATCH_PIECES = 2048

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def near_equal_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, such that the sums of the windows are near equal."""
    count = len(sizes)
    # A partition: its number, and its non-empty windows' sums in falling order.
    sums: list[np.ndarray] = [np.array([size], np.int64) for size in sizes]
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        x, y = sums[a], sums[b]
        joint = np.zeros(min(windows, len(x) + len(y)), np.int64)
        joint[: len(x)] = x
        joint[len(joint) - len(y) :] += y[::-1]
        order = np.argsort(-joint, kind="stable")
        joint = joint[order]
        merges.append((a, b, order, len(x), len(y)))
        sums[a] = sums[b] = None
        sums.append(joint)
        least = joint[-1] if len(joint) == windows else 0
        heapq.heappush(heap, (int(least - joint[0]), len(sums) - 1))
    # Back from the last partition to the single pieces.
    place: dict[int, np.ndarray] = {len(sums) - 1: np.arange(min(windows, count))}
    for k in range(len(merges) - 1, -1, -1):
        a, b, order, n, m = merges[k]
        slot = np.empty(len(order), np.int64)
        slot[order] = place.pop(count + k)
        place[a], place[b] = slot[:n], slot[len(slot) - m :][::-1]
    return np.array([place[i][0] for i in range(count)], np.int64)


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, with as few windows as differencing fits into the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        dealt = near_equal_windows(sizes, windows)
        if np.bincount(dealt, sizes).max() <= capacity:
            return dealt
        windows += max(1, windows // 200)


def _pieces(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document of n ids: full windows, then thirds of a window at most.

    Windows of at least three pieces can be made near equal; longer pieces leave gaps.
    """
    full = n // capacity * capacity
    third = capacity // 3
    return [(i, capacity) for i in range(0, full, capacity)] + [
        (i, min(third, n - i)) for i in range(full, n, third)
    ]


def packed_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text) and their places in sequences of ``capacity`` ids.

    A document is the ids of its text and then END_ID; a null text counts as empty.
    Returns per piece doc_id, start (ids of the document before it), length, ids
    (unsigned 32-bit little-endian), doc_tokens (ids of the document), sequence_id and
    offset in the sequence.  Every id lies in exactly one piece and a sequence has no gaps.

    Each task packs its own rows, so nothing is shuffled; only a task's last sequences
    may have much padding.  Repeated rows are packed as often as they occur.  An empty
    table gives an empty result; other columns are ignored.
    """

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(ranks_file)
        next_id = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def placed(rows: list[tuple], windows: np.ndarray) -> pd.DataFrame:
            nonlocal next_id
            order = np.argsort(windows, kind="stable")
            out = pd.DataFrame([rows[i] for i in order], columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            out["sequence_id"] = windows[order] + next_id
            out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
            next_id += int(windows.max()) + 1
            return out.astype({"doc_id": "Int64"})

        for frame in slices(frames):
            full = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = np.append(tokens.encode(text), END_ID).astype("<u4")
                for start, length in _pieces(len(ids), capacity):
                    piece = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids))
                    (full if length == capacity else waiting).append(piece)
            if full:
                yield placed(full, np.arange(len(full)))
            while len(waiting) >= BATCH_PIECES:
                batch, waiting = waiting[:BATCH_PIECES], waiting[BATCH_PIECES:]
                yield placed(batch, pack(np.array([p[2] for p in batch]), capacity))
        if waiting:
            yield placed(waiting, pack(np.array([p[2] for p in waiting]), capacity))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(packed, PIECES)
