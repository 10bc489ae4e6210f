"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from foldwise.llm import collocations as module
from foldwise.llm.collocations import collocations, tile_counts

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def _expected(rows, least, most_words, top):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang, text = "und" if row.lang is None else row.lang, (row.text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        found, covered = {}, set()
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= least:
                parts = ((n[phrase[:k]], n[phrase[k:]]) for k in range(1, len(phrase)))
                found[phrase] = min((10**6 * a * a // (left * r), k, left, r) for k, (left, r) in enumerate(parts))
                inner = (phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1))
                covered |= {p for p in inner if p != phrase and 100 * a >= 50 * n[p]}
        order = sorted((-s[0], -n[p], " ".join(p).encode(), s) for p, s in found.items() if p not in covered)
        for rank, (score, a, text, (_, _, left, r)) in enumerate(order[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrases(spark):
    """Made-up texts: few words in all orders, marks, several languages, nulls, repeated rows, one long word."""
    rng = np.random.default_rng(3)
    words = ["New", "York", "city", "é", "É", "a", "of\xa0", "the", "x" * 5000, "№", "12"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "?! "]
    share = 1 / np.arange(1, len(words) + 1)
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words, p=share / share.sum()) + rng.choice(ends) for _ in range(60))
        rows.append((i, text, rng.choice(["en", "de", "", None]), "clash", 7))
    rows += [(None, None, "en", None, None), (1, "", "fr", None, None), (2, " \n", None, None, None), rows[0], rows[0]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("most_words", "top"), [(3, 2000), (4, 7), (2, 2000)])
def test_equals_a_full_count(spark, phrases, most_words, top):
    found = collocations(spark, phrases, top=top, most_words=most_words)
    assert sorted(map(tuple, found.collect())) == _expected(phrases.collect(), 10, most_words, top)


def test_stored_documents_in_small_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(module, "SLICE_BYTES", 5000)
    monkeypatch.setattr(module, "BLOCK_WORDS", 3000)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = collocations(spark, docs, top=100)
    assert sorted(map(tuple, found.collect())) == _expected(docs.collect(), 10, 3, 100)


def test_words_of_equal_hash_get_a_new_seed(spark, phrases, monkeypatch):
    counts = module._word_counts

    def clashing(frames, seed):
        for frame in counts(frames, seed):
            yield frame.assign(w1=frame["w1"] % 2) if seed == 0 else frame

    monkeypatch.setattr(module, "_word_counts", clashing)
    found = collocations(spark, phrases, top=50)
    assert sorted(map(tuple, found.collect())) == _expected(phrases.collect(), 10, 3, 50)


def test_no_texts(spark, phrases):
    assert collocations(spark, phrases.limit(0)).collect() == []
    assert collocations(spark, phrases.where("text IS NULL")).collect() == []


def test_tiles_count_like_a_dictionary():
    rng = np.random.default_rng(0)
    left, right = (np.minimum(rng.geometric(0.05, 20_000) - 1, 90) for _ in range(2))
    number, places, counts = tile_counts(left, right, tile=16)
    want = Counter(zip(left.tolist(), right.tolist(), strict=True))
    pairs = list(zip(left[places].tolist(), right[places].tolist(), strict=True))
    assert dict(zip(pairs, counts.tolist(), strict=True)) == want and len(pairs) == len(want)
    assert (left[places][number] == left).all() and (right[places][number] == right).all()
