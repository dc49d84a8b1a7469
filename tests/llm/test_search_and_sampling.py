"""Ranked search, resampling and language identification against plain versions.

All texts below are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import language_id, lexical_search, resampling
from tests.llm.test_operators import DOCUMENTS, invented_texts, table, written

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(folded)


def ranked(texts: list[str | None], items: dict, top: int) -> set[tuple]:
    """Every item's best documents, by scoring every document."""
    terms = [Counter(plain_terms(t)) for t in texts]
    total = sum(t.total() for t in terms)
    able = sum(bool(t) for t in terms)
    holders = Counter(w for t in terms for w in t)
    found = set()
    for item, text in items.items():
        scores = []
        for doc_id, counts in enumerate(terms):
            score = 0
            for word in plain_terms(text):
                if word in counts:
                    weight = math.floor(1000 * math.log((2 * able + 2) / (2 * holders[word] + 1)))
                    m = 75 + 25 * counts.total() * able // total
                    score += weight * (10**9 * counts[word] // (1000 * counts[word] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_search_ranks_every_document(spark, block_bytes):
    texts = [*invented_texts(), "A b-C d", "a\x7fb_c 12 É é", "b " * 500, "zz " * 20_000 + "a"]
    texts += [texts[20]] * 12  # ties at every rank
    items = {1: texts[12], 2: texts[20], 3: "a A zz unknown", 4: None, 5: "", 6: "unknown", None: "b"}
    rows = [*items.items(), (1, texts[12])]
    queries = spark.createDataFrame(rows, "item_id long, text string")
    found = lexical_search.search(table(spark, texts), queries, top=7, block_bytes=block_bytes)
    assert {tuple(r) for r in found.collect()} == ranked(texts, items, 7)
    assert found.count() == len(ranked(texts, items, 7))


def test_benchmark_search_query(spark, tmp_path):
    texts = invented_texts(3)
    items = {i: texts[i] for i in range(8, 20)}
    written(spark, spark.createDataFrame(list(items.items()), "item_id long, text string"), tmp_path, "benchmark")
    found = lexical_search.benchmark_search(spark, written(spark, table(spark, texts), tmp_path))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert {tuple(r) for r in found.collect()} == ranked(texts, items, 20)


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    lost = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert lexical_search.search(table(spark, ["a b"]), none).count() == 0
    assert lexical_search.search(spark.createDataFrame([], DOCUMENTS), some).count() == 0
    assert lexical_search.search(lost, some).count() == 0


def plain_features(text: str | None) -> list[int]:
    words = plain_terms(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_crc_of_stretches():
    text = np.frombuffer(random.Random(1).randbytes(2000), np.uint8)
    rng = np.random.default_rng(1)
    starts, lengths = rng.integers(0, 1000, 300), rng.integers(0, 40, 300)
    lengths[:5] = [0, 1, 256, 257, 1000]
    found = resampling.crc32s(text, starts, lengths)
    assert found.tolist() == [zlib.crc32(text[s : s + n]) for s, n in zip(starts, lengths, strict=True)]
    assert resampling.crc32s(text, starts[:0], lengths[:0]).tolist() == []


def test_resampled_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE", 2000)  # so that texts fall into several slices
    texts = [*invented_texts(7, 150), "é" * 3000 + " a b", "w " * 50_000, *["same text " * 15] * 20]
    target = [(1, texts[12]), (2, texts[30]), (3, None), (4, "a")]
    written(spark, spark.createDataFrame(target, "item_id long, text string"), tmp_path, "benchmark")
    rows = {r.doc_id: r for r in resampling.benchmark_like_documents(
        spark, written(spark, table(spark, texts), tmp_path)).collect()}
    features = [plain_features(t) for t in texts]
    s, t = Counter(b for f in features for b in f), Counter(b for _, x in target for b in plain_features(x))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in s}
    able = []
    assert len(rows) == len(texts)
    for doc_id, found in enumerate(features):
        row, weight = rows[doc_id], sum(gain[b] for b in found)
        noise = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        assert (row.n_features, row.weight, row.score) == (len(found), weight, score)
        if len(plain_terms(texts[doc_id])) >= 20:
            able.append((-score, doc_id))
    drawn = {doc_id: i for i, (_, doc_id) in enumerate(sorted(able)[: 5 * len(able) // 100], 1)}
    assert drawn and {i: r["rank"] for i, r in rows.items() if r["rank"]} == drawn


def test_resampling_nothing_and_rows_without_ids(spark):
    target = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert resampling.resample(spark.createDataFrame([], DOCUMENTS), target).count() == 0
    lost = spark.createDataFrame([(None, "a " * 30)] * 40, "doc_id long, text string")
    assert {(r.score, r["rank"]) for r in resampling.resample(lost, target).collect()} == {(None, None)}


def test_gradients_match_small_changes():
    """Backpropagation through time against the slope of the loss itself."""
    rng = np.random.default_rng(4)
    model = language_id.LanguageModel.start(["x", "y", "z"])
    text, language = rng.integers(97, 100, (5, 4)).astype(np.uint8), np.array([0, 1, 2, 1])

    def loss() -> float:
        chances = model.label(text)[1].astype(np.float64)
        return -np.log(chances[:, np.arange(4), language]).mean()

    weights = [model.forwards.inputs, model.forwards.states, model.backwards.inputs, model.backwards.states]
    traces = ([], [])
    states, slope = model.label(text, traces)
    slope[:, np.arange(4), language] -= 1
    by_state = slope / text.size @ model.outputs[:-1].T
    half = language_id.STATES
    slopes = [*model.forwards.gradients(text, traces[0], by_state[:, :, :half]),
              *model.backwards.gradients(text[::-1], traces[1], by_state[::-1, :, half:])]
    for weight, found in zip(weights, slopes, strict=True):
        for _ in range(6):
            at = (97 if len(weight) == 256 else 3, rng.integers(weight.shape[1]))
            before = weight[at]
            weight[at] = before + 0.01
            above = loss()
            weight[at] = before - 0.01
            assert found[at] == pytest.approx((above - loss()) / 0.02, abs=2e-4)
            weight[at] = before


def invented_languages(count: int, seed: int = 3) -> list[tuple]:
    """(doc_id, text, lang): sentences of made-up words, three kinds."""
    rng = random.Random(seed)
    parts = {"aa": ["the", "ing", "wh", "ly"], "bb": ["ung", "sch", "ö", "pf"], "cc": ["eau", "ç", "ê", "oi"]}
    rows = []
    for doc_id in range(count):
        lang = rng.choice(list(parts))
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        rows.append((doc_id, " ".join(words).capitalize(), lang))
    return rows


def test_languages_of_held_out_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 80)
    monkeypatch.setattr(language_id, "TEXTS_PER_LANGUAGE", 100)
    rows = invented_languages(600)
    odd = [(9000, None, "aa"), (9001, "", None), (9002, " 12 !", "bb"), (9003, "UNG SCHÖ PFUNG", None),
           (9004, "schung ö " * 20_000, None), (None, "eau çoi êeau", "cc")]
    documents = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string").repartition(3)
    found = language_id.predicted_languages(spark, written(spark, documents, tmp_path)).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    held = [(by_id[i].lang_pred, lang) for i, _, lang in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(by_id[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows)
    assert len(held) > 150 and sum(a == b for a, b in held) >= 0.97 * len(held)
    assert [by_id[i].lang_pred for i in (9000, 9001, 9002)] == ["und"] * 3
    assert by_id[9003].lang_pred == by_id[9004].lang_pred == "bb" and by_id[None].held_out
    assert all(0 <= r.score <= 1 for r in found)


def test_languages_without_anything_to_learn(spark, tmp_path):
    documents = spark.createDataFrame([(0, "some words", None)], "doc_id long, text string, lang string")
    found = language_id.predicted_languages(spark, written(spark, documents, tmp_path)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)]
