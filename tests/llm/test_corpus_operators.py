"""Corpus operators against brute-force versions on small made-up rows and on stored tables."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from foldwise.llm import boosting
from foldwise.llm.exact_duplicates import exact_duplicates
from foldwise.llm.near_duplicates import near_duplicates
from foldwise.llm.packing import END_ID, packed_documents
from foldwise.llm.quality_rules import fit_quality, quality_rules
from foldwise.llm.repeated_passages import matched_passages, repeated_passages, without_passages
from foldwise.llm.segmentation import SHORT_WORD, PieceLattice, segmentations, words_of
from foldwise.llm.sharding import even_tree, sharded
from foldwise.llm.tokens import encoder, ranks_path, token_counts
from foldwise.llm.tool_calls import _steps, linked_tool_calls
from foldwise.llm.url_filters import fit_url_model, labelled_by_terms, url_verdicts
from foldwise.session import Scratch

SCHEMA = "doc_id long, text string, lang string, key string, node long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: nulls, no words, few words, repeated rows, copies, edits, a very long text."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(5000)]
    base = list(rng.choice(words, 300))
    edited = base[:150] + ["new"] + base[151:]
    passage = list(rng.choice(words, 60))
    texts = {
        1: None,
        2: "",
        3: " \n\t ",
        4: "One two",
        5: "one TWO",
        6: " ".join(base),
        7: " ".join(edited),
        8: " ".join(base).upper(),
        9: " ".join([*rng.choice(words, 80), *passage, *rng.choice(words, 30)]),
        10: " ".join([*rng.choice(words, 20), *passage, *rng.choice(words, 90)]),
        11: " ".join(rng.choice(words, 60_000)),
        12: "same same same " * 40,
        13: "x" * 70_000,
        14: "a <|endoftext|> b  c\n\n 's it's é☃𝄞",
    }
    rows = [(i, t, None, "k", 1) for i, t in texts.items()] + [(6, texts[6], "en", "k", 2)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def _groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = _words(text)
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = near_duplicates(spark, odd_docs, percent=85).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.component_id for r in rows} == _groups(texts, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_a_large_family(spark):
    """Made-up copies with random edits, of which many are just below the threshold."""
    rng = np.random.default_rng(1)
    base, texts = [f"w{i}" for i in range(150)], {}
    for i in range(400):
        text = base.copy()
        for at in rng.choice(150, rng.integers(0, 5), replace=False):
            text[at] = f"e{rng.integers(1000)}"
        texts[i] = " ".join(text)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(spark, docs, percent=85).collect()}
    assert found == _groups(texts, 85)


@pytest.mark.parametrize("key", ["text_sha256", "left(text_sha256, 1)"])
def test_exact_duplicates(spark, odd_docs, key):
    """Also with a key so short that different texts clash."""
    docs = odd_docs.collect()
    texts = [(r.text or "").encode().lower() for r in docs]
    size = Counter(texts)
    keep = {t: max(r.doc_id for r, own in zip(docs, texts, strict=True) if own == t) for t in texts}
    want = sorted((r.doc_id, keep[t], size[t], r.doc_id == keep[t]) for r, t in zip(docs, texts, strict=True))
    found = exact_duplicates(spark, odd_docs, key).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == want


def test_repeated_passages(spark, odd_docs):
    found = repeated_passages(spark, odd_docs)
    pairs = {(r.doc_id, r.source_doc_id) for r in found.collect()}
    assert {(7, 6), (8, 6), (10, 9)} <= pairs
    assert not {4, 5, 11, 13, 14} & {x for pair in pairs for x in pair}
    shared = next(r for r in found.collect() if r.doc_id == 10)
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    assert text[10].encode()[shared.start : shared.end] == text[9].encode()[shared.source_start : shared.source_end]
    assert shared.n_words == 60
    rest = {r.doc_id: r.text for r in without_passages(odd_docs, found).collect()}
    assert 8 not in rest and rest[9] == text[9] and rest[1] is None
    assert len(rest[10].split()) == 110


def test_passages_that_the_smallest_document_lacks(spark):
    """Made-up documents: every phrase of the passage stands in document 0, but never the passage."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(100_000)]
    passage = list(rng.choice(words, 60))
    phrases = [w for i in range(0, 56, 4) for w in [*passage[i : i + 14], *rng.choice(words, 60)]]
    texts = {0: phrases, **{i: [*rng.choice(words, 70), *passage, *rng.choice(words, 70)] for i in (1, 2, 3)}}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = repeated_passages(spark, docs)
    assert {(r.doc_id, r.n_words) for r in found.collect()} == {(2, 60), (3, 60)}
    rest = {r.doc_id: r.text.split() for r in without_passages(docs, found).collect()}
    assert [len(rest[i]) for i in range(4)] == [len(phrases), 200, 140, 140]


@pytest.mark.parametrize("new", ["new", "x" * 3000])
def test_edited_passages_are_found(spark, new):
    """Made-up documents, two for each passage of 60 words, of which one word is replaced in the second."""
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(100_000)]
    texts = []
    for _ in range(150):
        passage = list(rng.choice(words, 60))
        edited = [*passage[:30], new, *passage[31:]]
        texts += [[*rng.choice(words, 40), *x, *rng.choice(words, 300)] for x in (passage, edited)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {(r.source_doc_id, r.doc_id) for r in repeated_passages(spark, docs).collect() if r.n_words == 60}
    want = {(i, i + 1) for i in range(0, 300, 2)}
    assert found <= want and len(found) >= 0.9 * len(want)


def test_passage_whose_opening_also_stands_earlier():
    """Made-up shingles: the passage's first 11 also stand further up in the source."""
    passage, other = np.arange(56, dtype=np.uint64), np.arange(1000, 1200, dtype=np.uint64)
    source = np.concatenate((other[:20], passage[:11], other[20:39], passage, other[39:60]))
    text = np.concatenate((other[100:130], passage, other[130:150]))
    assert matched_passages(text, source, 50, 0.8) == [(30, 85, 50, 105, 1.0)]
    text[60:65] += np.uint64(5000)
    (found,) = matched_passages(text, source, 50, 0.8)
    assert found[:4] == (30, 85, 50, 105)


def test_tokens_and_packing(spark, odd_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()}
    for r in token_counts(odd_docs, ranks_path()).collect():
        assert (r.n_tokens, r.over_limit) == (len(ids[r.doc_id]), len(ids[r.doc_id]) > 512)
    text = "ab<|endoftext|> c  d\n\n  e 'll" * 30 + "x" * 900 + " \n" * 40 + " of it" * 50
    parts = list(encoder(ranks_path()).chunks(text, chunk=100, overlap=8))
    assert np.concatenate(parts).tolist() == library.encode(text, add_special_tokens=False).ids and len(parts) > 5

    pieces = packed_documents(odd_docs.dropDuplicates(["doc_id"]), ranks_path()).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        got = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert got == [*ids[doc_id], END_ID] and (own["doc_tokens"] == len(got)).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()][:-1] and own["length"].sum() <= 2048


def test_segmentation_finds_the_best_of_all(spark, odd_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = PieceLattice(model)

    def scores(word):
        ending, _ = pieces._lattice(word)
        ways = {0: [0.0]}
        for end in range(1, len(word) + 1):
            ways[end] = [s + before for start, s, _ in ending[end] for before in ways[start]]
        return ways[len(word)]

    for text in ["the cat", "a b on", "é☃ x  of "]:
        every = sorted(map(sum, itertools.product(*map(scores, words_of(text)))), reverse=True)
        assert np.allclose(pieces.segment(text, 4)[1], every[:4])
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in segmentations(odd_docs, model).collect():
        assert r.decoded == (text[r.doc_id] or "") and r.scores == sorted(r.scores, reverse=True)


def test_words_searched_together_are_segmented_as_alone():
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    texts = ["".join(rng.choices("aeinrst  .é\n☃語", k=rng.randint(1, 90))) for _ in range(300)]
    together, alone = PieceLattice(model), PieceLattice(model)
    together.learn(map(words_of, [None, "", *texts]))
    short = {word for text in texts for word in words_of(text) if len(word) <= SHORT_WORD}
    assert together._known == {word: alone._first(word) for word in short}
    assert [together.segment(text) for text in texts] == [alone.segment(text) for text in texts]


def test_quality_rules(spark, odd_docs, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    learned = fit_quality(docs, labels.where("doc_id % 2 = 0"))
    held_out = quality_rules(docs, learned).join(labels.where("doc_id % 2 = 1"), "doc_id").where("NOT base_failed")
    rows = held_out.select("kept", "quality").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.97
    for r in quality_rules(odd_docs, None).collect():
        text = {x.doc_id: x.text for x in odd_docs.collect()}[r.doc_id]
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.kept == (len(words) >= 10 and 100 * len(covered) <= 20 * len(words))


def test_trees_are_monotone():
    rng = np.random.default_rng(0)
    rows = rng.random((2000, 3))
    labels = ((rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.2 * rng.standard_normal(2000)) > 0.6).astype(float)
    trees = boosting.fit(rows, labels, [1, 0, -1])
    assert np.mean((trees.score(rows) > 0) == labels) > 0.8
    grid = np.linspace(0, 1, 50)
    for other in rng.random((20, 3)):
        for feature, sign in ((0, 1), (2, -1)):
            line = np.tile(other, (50, 1))
            line[:, feature] = grid
            assert (sign * np.diff(trees.score(line)) >= -1e-9).all()


def test_url_rules_and_model(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    learned = labelled_by_terms(pages.where("url NOT LIKE '%casino%'"))
    model = fit_url_model(learned)
    # Made-up addresses; the casino's host was not in the training rows.
    cases = {
        "http://A.Example.NET/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://a.example.net/en/1?q=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.org/fr/#x": ("example.org", "/fr/", "org/fr/", "allow"),
        "http://casino-win.example.com/en/7": ("casino-win.example.com", "/en/7", None, "block"),
        "https://blog.tionsh.example.com/en/7080/": ("blog.tionsh.example.com", "/en/7080/", None, "allow"),
        "no address": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([*enumerate(cases), (None, None)], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts(rows, model).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert found[None][:3] == ("", "", None)


def test_shards(spark, odd_docs):
    many = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text").union(odd_docs.select("doc_id", "text"))
    rows = sharded(many, even_tree(8), even_tree(9)).toPandas()
    assert len(rows) == many.count()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own))) and 380 < len(own) < 630
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert (moved["grown_shard"] == 8).all() and 330 < len(moved) < 570
    assert rows[rows["text_crc32"] == zlib.crc32(b"17")]["size"].tolist() == [3]


def test_tool_calls(spark):
    """Made-up chat turns, with one fault each from the third call on."""
    call = '{{"tool_calls":[{{"id":"{}","name":"{}","arguments":{},"after":{}}}]}}'
    result = '{{"tool_call_id":"{}","content":{{"b":1,"a":[2, 3]}}}}'
    turns = [
        (1, 1, "assistant", call.format("x", "sum", '{"n": 2, "m": "é"}', "[]")),
        (1, 2, "tool", result.format("x")),
        (1, 2, "tool", result.format("x")),
        (1, 3, "assistant", call.format("y", "sum", '"{\\"n\\": 1}"', '["x"]')),
        (1, 4, "tool", result.format("y")),
        (1, 5, "assistant", call.format("z", "sum", '{"m": 1}', "[]")),
        (1, 6, "assistant", call.format("u", "none", "{}", "[]")),
        (1, 7, "assistant", call.format("v", "sum", '{"n": "2"}', "[]")),
        (1, 8, "assistant", call.format("w", "sum", '{"n": 2}', '["never"]')),
        (2, 1, "assistant", call.format("x", "sum", '{"n": 2}', "[]")),
        (2, None, "user", "not JSON"),
        (None, 3, None, None),
    ]
    tools = spark.sql("SELECT 'sum' name, map('n', 'integer', 'm', 'string') parameters, array('n') required")
    rows = linked_tool_calls(spark, spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), tools)
    found = {(r.conv_id, r.call_id): r for r in rows.collect()}
    assert {k: r.problem for k, r in found.items()} == {
        (1, "x"): None,
        (1, "y"): None,
        (1, "z"): "argument is missing: n",
        (1, "u"): "tool is unknown",
        (1, "v"): "argument does not fit: n",
        (1, "w"): "waits for a call that never comes",
        (2, "x"): "has no result",
    }
    assert found[1, "y"].step == 1
    assert found[1, "x"].message == '{"arguments":{"m":"é","n":2},"id":"x","name":"sum","result":{"a":[2,3],"b":1}}'


def test_long_chains_of_tool_calls_take_few_passes(spark):
    """Made-up calls: a long chain, needs of different depth, circles and a missing call."""
    after = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(100)}
    # The latest need of "late" is not the deepest.
    after |= {"x": [], "late": ["c70", "x"], "later": ["late", "c3"]}
    after |= {"a": ["b"], "b": ["a", "c1"], "out": ["c5", "a"], "lost": ["c1", "never"], "on": ["lost"]}
    rows = [(1, name, i, 0, needs) for i, (name, needs) in enumerate(after.items())]
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, turn int, place int, after array<string>")
    scratch = Scratch(spark, "chains")
    found = {r.call_id: r.step for r in _steps(scratch, calls).collect()}
    assert found == {f"c{i}": i for i in range(100)} | {"x": 0, "late": 71, "later": 72}
    assert scratch._count < 50


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert near_duplicates(spark, none).count() == 0
    assert exact_duplicates(spark, none).count() == 0
    assert repeated_passages(spark, none).count() == 0
    assert quality_rules(none, None).count() == 0
    assert token_counts(none, ranks_path()).count() == 0
    assert packed_documents(none, ranks_path()).count() == 0
    assert sharded(none, even_tree(8), even_tree(9)).count() == 0
