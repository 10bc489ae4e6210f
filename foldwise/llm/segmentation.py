"""The N best segmentations of texts into the pieces of a SentencePiece model.

All ways to cover a text with pieces form a lattice, and a segmentation scores the sum
of its pieces' scores.  A forward Viterbi pass gives every position the best score of
the text before it.  A backward A* search from the end uses these scores as its
heuristic; as they are exact, complete segmentations come out best first.

No piece has a space after another character, so the lattice falls apart at spaces
and every word is searched alone.  The N best segmentations of a text differ from the
best one only in the N - 1 words that lose least by their second-best choice.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import slices

SPACE = "▁"
BEST = 4
#: Words remembered per task with their best segmentation.
KNOWN_WORDS = 600_000
#: Words of up to so many characters are searched together.
SHORT_WORD = 64
INFINITE = float("inf")

SEGMENTATIONS = (
    "doc_id long, n_pieces long, ids binary, scores array<double>, "
    "changes array<struct<rank: int, start: int, length: int, ids: binary>>, decoded string"
)

Edge = tuple[int, float, tuple[int, ...]]


class PieceLattice:
    """Encoding and decoding with the pieces and scores of a model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self._scores: dict[str, tuple[float, int] | None] = {}
        self._bytes: dict[int, int] = {}
        self._texts: list[bytes] = [b""] * size
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._texts[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(SPACE, " ")
                self._scores[text] = (model.get_score(i), i)
                self._texts[i] = text.encode()
        # A character without a piece costs more than any piece and is spelled in bytes.
        self._spelled = min(s for s, _ in self._scores.values() if s > -1e8) - 10.0
        for piece in list(self._scores):
            for end in range(1, len(piece)):
                self._scores.setdefault(piece[:end], None)
        # The same as a tree: from a beginning and one more character to the longer beginning.
        numbers = {"": 0} | {text: i for i, text in enumerate(self._scores, 1)}
        steps = sorted((numbers[text[:-1]] << 21 | ord(text[-1]), i) for text, i in numbers.items() if text)
        self._steps, self._reached = np.array([*steps, (1 << 62, 0)], np.int64).T.copy()
        pieces = [(-INFINITE, -1), *(piece or (-INFINITE, -1) for piece in self._scores.values())]
        self._piece_scores, self._piece_ids = np.array([x for x, _ in pieces]), np.array([i for _, i in pieces])
        self._known: dict[str, tuple[float, float, bytes]] = {}

    def _lattice(self, word: str) -> tuple[list[list[Edge]], list[float]]:
        """For each position the pieces that end there, and the best score up to there."""
        n, scores = len(word), self._scores
        ending: list[list[Edge]] = [[] for _ in range(n + 1)]
        best = [0.0] + [-INFINITE] * n
        for i in range(n):
            before = best[i]
            single = False
            for j in range(i + 1, n + 1):
                found = scores.get(word[i:j], False)
                if found is False:
                    break
                if found:
                    single |= j == i + 1
                    ending[j].append((i, found[0], (found[1],)))
                    if before + found[0] > best[j]:
                        best[j] = before + found[0]
            if not single:
                ending[i + 1].append((i, self._spelled, self._bytes_of(word[i])))
                best[i + 1] = max(best[i + 1], before + self._spelled)
        return ending, best

    def best_of_word(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Score and ids of the ``n`` best segmentations of a word, best first."""
        ending, best = self._lattice(word)
        # Among equals, the search that is nearest to the start goes on.
        heap: list = [(-best[-1], len(word), 0, 0.0, None)]
        pushed, out = 0, []
        while heap and len(out) < n:
            _, at, _, behind, rest = heapq.heappop(heap)
            if at == 0:
                ids: list[int] = []
                while rest:
                    piece, rest = rest
                    ids += piece
                out.append((behind, tuple(ids)))
                continue
            for start, score, piece in ending[at]:
                pushed += 1
                total = behind + score
                heapq.heappush(heap, (-(best[start] + total), start, pushed, total, (piece, rest)))
        return out

    def _first(self, word: str) -> tuple[float, float, bytes]:
        """Best score of a word, what its second-best segmentation loses, and the best ids.

        The second-best segmentation is the best one through any piece off the best path.
        """
        scores, n = self._scores, len(word)
        best, behind = [-INFINITE] * (n + 1), [-INFINITE] * (n + 1)
        best[0] = behind[n] = 0.0
        last: list = [None] * (n + 1)
        edges = []
        for i in range(n):
            before, single = best[i], False
            for j in range(i + 1, n + 1):
                found = scores.get(word[i:j], False)
                if found:
                    single = single or j == i + 1
                    edge = (i, j, found)
                    edges.append(edge)
                    if before + found[0] > best[j]:
                        best[j], last[j] = before + found[0], edge
                elif found is False:
                    break
            if not single:
                edges.append((i, i + 1, (self._spelled, None)))
                if before + self._spelled > best[i + 1]:
                    best[i + 1], last[i + 1] = before + self._spelled, edges[-1]
        path, at = [], n
        while at:
            path.append(last[at])
            at = last[at][0]
        second, on_path = -INFINITE, {id(edge) for edge in path}
        for edge in reversed(edges):
            i, j, (score, _) = edge
            rest = score + behind[j]
            if rest > behind[i]:
                behind[i] = rest
            if best[i] + rest > second and id(edge) not in on_path:
                second = best[i] + rest
        ids = [x for i, _, (_, piece) in reversed(path) for x in (self._bytes_of(word[i]) if piece is None else (piece,))]
        known = (best[n], best[n] - second, struct.pack(f"<{len(ids)}I", *ids))
        if len(self._known) >= KNOWN_WORDS:
            self._known.clear()
        self._known[word] = known
        return known

    def _edges(self, codes: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, length, score and id of the pieces in words.

        ``codes`` are the words' characters and ``rest`` how many the word has from each on.
        Without an id, a character is spelled in bytes.
        """
        start, node = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        spelled, found, length = np.ones(len(codes), bool), [], 0
        while len(start):
            step = node << 21 | codes[start + length]
            at = np.searchsorted(self._steps, step)
            there = self._steps[at] == step
            start, node, length = start[there], self._reached[at[there]], length + 1
            whole = self._piece_ids[node] >= 0
            found.append((start[whole], np.full(whole.sum(), length), self._piece_scores[node[whole]], self._piece_ids[node[whole]]))
            if length == 1:
                spelled[start[whole]] = False
            more = rest[start] > length
            start, node = start[more], node[more]
        start = np.flatnonzero(spelled)
        found.append((start, np.ones(len(start), np.int64), np.full(len(start), self._spelled), np.full(len(start), -1)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Search all new short words of some texts, each a list of words, together, as :meth:`_first` does alone."""
        if len(self._known) >= KNOWN_WORDS:
            self._known.clear()
        words = [word for word in set().union(*texts).difference(self._known) if len(word) <= SHORT_WORD]
        if not words:
            return
        sizes = np.array([len(word) for word in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, length, score, piece = self._edges(codes, sizes[owner] - place)
        # A word has one position more than characters.
        word, depth = owner[start], place[start]
        opening = np.cumsum(sizes + 1) - sizes - 1
        left = opening[word] + depth
        right = left + length

        best, behind = np.zeros(len(codes) + len(words)), np.zeros(len(codes) + len(words))
        # By end, then start: of equal ways to a position, the first counts.
        order = np.argsort((depth + length) << 48 | right << 8 | depth)
        left, right, word, score, piece, depth, length = (x[order] for x in (left, right, word, score, piece, depth, length))
        total = np.empty(len(left))
        for a, b, first in _levels(depth + length, right):
            total[a:b] = best[left[a:b]] + score[a:b]
            best[right[a + first]] = np.maximum.reduceat(total[a:b], first)
        ways = np.flatnonzero(total == best[right])[::-1]
        last = np.zeros(len(best), np.int64)
        last[right[ways]] = ways

        order = np.argsort(depth << 48 | left)
        from_left, from_right, from_score, rest = left[order], right[order], score[order], np.empty(len(left))
        for a, b, first in reversed(_levels(depth[order], from_left)):
            rest[a:b] = from_score[a:b] + behind[from_right[a:b]]
            behind[from_left[a + first]] = np.maximum.reduceat(rest[a:b], first)
        through = np.empty(len(left))
        through[order] = best[from_left] + rest

        at, path = opening + sizes, []
        while len(at):
            path.append(last[at])
            at = left[path[-1]]
            at = at[depth[path[-1]] > 0]
        path = np.concatenate(path)
        through[path] = -INFINITE
        second = np.full(len(words), -INFINITE)
        np.maximum.at(second, word, through)
        path = path[np.argsort(left[path])]
        spelled = np.bincount(word[path], piece[path] < 0, len(words)) > 0
        ends = np.cumsum(np.bincount(word[path], minlength=len(words)))
        ids, depths, losses = piece[path].astype("<i4"), depth[path], best[opening + sizes] - second
        packed, begin = ids.tobytes(), 0
        for text, top, loss, end, odd in zip(
            words, best[opening + sizes].tolist(), losses.tolist(), ends.tolist(), spelled.tolist(), strict=True
        ):
            if odd:
                parts = zip(ids[begin:end].tolist(), depths[begin:end].tolist(), strict=True)
                own = [x for i, at in parts for x in (self._bytes_of(text[at]) if i < 0 else (i,))]
                self._known[text] = (top, loss, struct.pack(f"<{len(own)}I", *own))
            else:
                self._known[text] = (top, loss, packed[4 * begin : 4 * end])
            begin = end

    def _bytes_of(self, char: str) -> tuple[int, ...]:
        return tuple(self._bytes[b] for b in char.encode("utf-8", "replace"))

    def segment(self, text: str | None, n: int = BEST) -> tuple[bytes, list[float], list[dict]]:
        """Ids of the best segmentation, the scores of the ``n`` best, and where the others differ."""
        return self.segment_words(words_of(text), n)

    def segment_words(self, words: list[str], n: int = BEST) -> tuple[bytes, list[float], list[dict]]:
        """As :meth:`segment`, of the text's words."""
        if not words:
            return b"", [], []
        found = [*map(self._known.get, words)]
        if None in found:
            found = [known or self._first(word) for known, word in zip(found, words, strict=True)]
        scores, losses, ids = zip(*found, strict=True)
        total, losses = sum(scores), np.array(losses)
        open_words = np.arange(len(losses))
        if 1 < n <= len(losses):
            # Of equal losses, the first count.
            open_words = np.flatnonzero(losses <= np.partition(losses, n - 2)[n - 2])
        open_words = open_words[np.argsort(losses[open_words], kind="stable")][: n - 1]
        ranked: list[tuple[float, tuple[tuple[int, tuple[int, ...]], ...]]] = [(0.0, ())]
        for at in sorted(int(i) for i in open_words if np.isfinite(losses[i])):
            choices = self.best_of_word(words[at], n)
            top = choices[0][0]
            more = [
                (loss + top - score, (*changes, (at, other)))
                for loss, changes in ranked
                for score, other in choices[1:]
            ]
            ranked = sorted(ranked + more, key=lambda x: x[0])[:n]
        changes = [
            {
                "rank": rank,
                "start": sum(map(len, ids[:at])) // 4,
                "length": len(ids[at]) // 4,
                "ids": np.array(other, "<u4").tobytes(),
            }
            for rank, (_, changed) in enumerate(ranked)
            for at, other in changed
        ]
        return b"".join(ids), [total - loss for loss, _ in ranked], changes

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids."""
        texts = self._texts
        return b"".join([texts[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")[1:]


def _levels(level: np.ndarray, position: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Bounds of each run of equal levels, and where in it a new position begins."""
    bounds = np.flatnonzero(np.diff(level, prepend=-1, append=-1)).tolist()
    new = np.flatnonzero(np.diff(position, prepend=-1))
    cuts = np.searchsorted(new, bounds).tolist()
    return [(a, b, new[i:j] - a) for a, b, i, j in zip(bounds, bounds[1:], cuts, cuts[1:])]


def words_of(text: str | None) -> list[str]:
    """The text with a space before it, cut before every run of spaces; none without text."""
    if not text:
        return []
    parts = text.split(" ")
    if "" not in parts:
        return [" " + part for part in parts]
    out, spaces = [], " "
    for part in parts[:-1]:
        if part:
            out.append(spaces + part)
            spaces = " "
        else:
            spaces += " "
    return [*out, spaces + parts[-1]]


@lru_cache(maxsize=1)
def lattice(model_file: str) -> PieceLattice:
    """The lattice of a model file, loaded once per Python process."""
    return PieceLattice(model_file)


def segmentations(docs: DataFrame, model_file: str, n: int = BEST) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its ``n`` best segmentations.

    Returns doc_id, n_pieces and ids (unsigned 32-bit little-endian) of the best one,
    scores of all, best first, changes (for each other rank, counted from 1, the ids
    that replace ``length`` ids of the best one from ``start``), and decoded, the text
    that the ids give back.

    A null or empty text has no pieces, no scores and decodes to an empty text.  Ties
    keep the order of the search.  Repeated rows get equal results; an empty table
    gives an empty result; other columns are ignored.
    """

    def segmented(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = lattice(model_file)
        for frame in slices(frames):
            words = [words_of(text) for text in frame["text"]]
            pieces.learn(words)
            rows = [pieces.segment_words(own, n) for own in words]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].to_numpy(),
                    "n_pieces": [len(ids) // 4 for ids, _, _ in rows],
                    "ids": [ids for ids, _, _ in rows],
                    "scores": [scores for _, scores, _ in rows],
                    "changes": [changes for _, _, changes in rows],
                    "decoded": [pieces.decode(ids) for ids, _, _ in rows],
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(segmented, SEGMENTATIONS)
