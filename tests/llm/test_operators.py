"""Each operator against a brute-force version, on rows made up here.

All texts, chats, labels and credentials below are invented for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import string
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm import (
    bpe,
    chats,
    components,
    decontamination,
    embeddings,
    language_model,
    secrets,
    sharding,
    simhash,
    substrings,
    toxicity,
)

DOCUMENTS = "doc_id long, text string, source string, n_chars long, overlap int, severity string"


def invented_texts(seed: int = 5, count: int = 60) -> list[str | None]:
    """Random sentences, with shared passages, copies and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    passage = rng.choices(words, k=40)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "a b c", "x " * 3000, "\x1c odd\x00 ▁ text 😀"]
    for _ in range(count):
        text = rng.choices(words, k=rng.randint(5, 120))
        if rng.random() < 0.4:
            cut = rng.randint(0, 20)
            text[rng.randint(0, len(text)) : 0] = passage[cut : cut + rng.randint(10, 20)]
        texts.append(" ".join(text))
    return texts + texts[10:20]


def table(spark, texts):
    """Documents whose extra columns clash with names the operators use."""
    rows = [(i, t, "a/b", len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def written(spark, df, tmp_path, name="documents"):
    df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def sha(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def test_bpe_matches_tiktoken_and_decodes_exactly(spark, tmp_path):
    texts = [*invented_texts(), "don't  stop\n\n now\t!", "a" * 4000 + "   "]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.token_digests(spark, written(spark, table(spark, texts), tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha(" ".join(map(str, ids)).encode())
        assert row.decoded_sha256 == sha(text.encode())


def smallest_of_components(nodes, linked):
    """Component of each node by repeated passes over all pairs."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (200, 201)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    expected = smallest_of_components({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found.collect()} == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups(spark, monkeypatch):
    texts = invented_texts()
    texts += [t.replace(" a ", " b ", 1) + " end" for t in texts if t and len(t) > 400]
    monkeypatch.setattr(simhash, "CROWDED_ROWS", 4)  # so that groups divide
    found = {r.id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {i: r.fp % 2**64 for i, r in found.items()} == prints
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component for i, r in found.items()} == smallest_of_components(prints, near)


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 150, np.uint64)
    values[75:] = values[:75] ^ (np.uint64(1) << rng.integers(0, 63, 75, np.uint64))
    for radius in (1, 3, 5):
        found = {(i, j) for i, later in simhash.within_radius(values, radius) for j in later.tolist()}
        near = np.bitwise_count(values[:, None] ^ values) <= radius
        assert found == {(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i < j}


def test_crowded_benchmark_phrases_take_little_memory():
    """Items that share a phrase, and texts of one word, against marks made one
    window at a time."""
    shared = b"what is the right answer to the question below about the number of things in"
    questions = b" ".join(b"q%d %s" % (i, shared) for i in range(100))
    crowd = [(str(i), b"x%d " % i + shared) for i in range(14_000)]
    for text, items, hit, named in [
        (questions, crowd, 1500, 14_000), (b"w " * 4000, [("a", b"w " * 2000)], 4000, 1),
        (b"w " * 20_000, [("a", b"w " * 2000), ("b", b"w w"), ("c", b"v")], 20_000, 2),
    ]:
        block = decontamination.BenchmarkBlock.build(items)
        tracemalloc.start()
        found = decontamination._probed(text, None, block)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert sum(found["ends"]) - sum(found["starts"]) == hit and len(found["items"]) == named
        assert peak < 50 << 20


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_contaminated_words(spark, block_bytes):
    texts = invented_texts()
    items = [(1, texts[12]), (2, texts[13]), (2, texts[13]), (3, "a b c"), (4, None), (5, "!"), (None, texts[14]), (10, texts[30])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found, name = decontamination.benchmark_overlap(table(spark, texts), benchmark, block_bytes=block_bytes)
    assert name != "overlap"
    split = decontamination._TO_WORDS
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = (text or "").encode().translate(split).split()
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add("null" if item is None else str(item))
    for row in found.collect():
        words, hit, names = (texts[row.doc_id] or "").encode().translate(split).split(), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= owners
        spans = row[name]
        assert {k for a, b in zip(spans.starts, spans.ends, strict=True) for k in range(a, b)} == hit
        assert (spans.n_words, spans["items"]) == (len(words), sorted(names))


@pytest.mark.parametrize("block_bytes, shard_words", [(2000, 300), (1 << 20, 1 << 20)])
def test_repeated_passages_go(spark, monkeypatch, block_bytes, shard_words):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substrings, "SHARD_WORDS", shard_words)
    texts, first = invented_texts(), {}
    found = {r.doc_id: r for r in substrings.remove_repeats(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit = (text or "").encode().split(), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                hit |= set(range(k, k + 13))
        kept = b" ".join(w for k, w in enumerate(words) if k not in hit).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(words), len(hit), kept)


def test_a_common_phrase_goes_to_many_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(substrings, "ANCHORED_WORDS", 2000)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(5000)]
    # The phrase of the smallest hash, which every window around it is sent by.
    phrases = [rng.choices(words, k=5) for _ in range(20_000)]
    phrase = min(phrases, key=lambda p: substrings.gram_hashes(substrings.hash_words([w.encode() for w in p]), 5)[0])
    texts = [" ".join(rng.choices(words, k=10) + phrase + rng.choices(words, k=10)) for _ in range(600)]
    texts += [text + " end" for text in texts[:50]]
    docs = table(spark, texts)
    blocks = substrings.corpus_blocks(docs)
    sent = substrings.sent_stretches(blocks, substrings.shared_anchors(blocks, 16), 16)
    sizes = [r[1] for r in sent.groupBy("shard").agg(F.sum("text_bytes")).collect()]
    assert len(sizes) == 16 and max(sizes) < sum(sizes) / 8
    monkeypatch.setattr(substrings, "SHARD_WORDS", 1000)
    removed = {r.doc_id: r.n_removed for r in substrings.remove_repeats(docs).collect()}
    assert removed == {i: 25 * (i >= 600) for i in range(650)}


def test_documents_without_an_id_keep_their_passages(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (3, text), (0, text), (None, text), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(docs).collect()]
    kept = [(None, 20, 0, text)] * 2 + [(None, 0, 0, ""), (0, 20, 0, text), (3, 20, 20, "")]
    assert Counter(found) == Counter(kept)


@pytest.mark.parametrize("size", [2000, 1 << 22])
def test_language_model_scores(spark, monkeypatch, size):
    monkeypatch.setattr(language_model, "PART_BYTES", size // 4)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
    texts = invented_texts(count=200)
    docs = table(spark, texts)
    scored, learned = language_model.score_texts(docs, F.col("doc_id") % 5 > 0)
    counts, tokens = Counter(), [(t or "").encode().lower().split() + [None] for t in texts]
    for i, text in enumerate(tokens):
        counts.update(text if i % 5 else ())
    total = sum(counts.values())
    assert learned == total
    pairs = Counter(p for i, t in enumerate(tokens) if i % 5 for p in zip([None, *t], t, strict=False))
    wrong = 0
    for row in scored.collect():
        mine = tokens[row.doc_id]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in mine)
        assert (row.n_tokens, row.n_known) == (len(mine), sum(counts[t] > 0 for t in mine))
        assert row.base_score == pytest.approx(base)
        assert row.score < 0
        score = 0.0
        for pair in zip([None, *mine], mine, strict=False):
            level = 2.0 ** math.floor(math.log2(pairs[pair])) if pairs[pair] else 0
            own = (counts[pair[1]] + 0.1) / (total + 0.1 * (len(counts) + 1))
            score += math.log10((level + 2 * own) / (max(counts[pair[0]], level) + 2))
        assert row.score > score - 1e-6
        wrong += row.score != pytest.approx(score)
    assert wrong < len(texts) / 10  # the filter may read a few pairs too high


def test_filter_never_reads_too_low():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1 << 63, 20_000, np.uint64))
    rng.shuffle(pairs)
    counts = rng.zipf(1.5, len(pairs)).clip(1, 1 << 30)
    known = slice(0, len(pairs) // 2)
    bits = language_model.build_filter(pairs[known], counts[known])
    levels = language_model.read_levels(pairs, bits)
    expected = np.floor(np.log2(counts[known])) + 1
    assert (levels[known] >= expected).all() and (levels[known] == expected).mean() > 0.99
    assert (levels[len(pairs) // 2 :] == 0).mean() > 0.99


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain, insults = [f"w{i}" for i in range(200)], ["oaf", "dolt", "knave"]
    rows = []
    for i in range(900):
        text = rng.choices(plain, k=30) + (rng.choices(insults, k=3) if i % 4 == 0 else [])
        rows.append((i, " ".join(text)))
    docs = table(spark, [t for _, t in rows])
    labels = [(i, i % 8 // 4, int(i % 4 == 0)) for i in range(600)] + [(None, 1, 1), (5000, None, None)]
    model = toxicity.fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert (np.diff(model.thresholds) >= 0).all()
    scored = docs.select("doc_id", toxicity.severity(spark, model, F.col("text")).alias("s")).where("doc_id >= 600")
    assert all((r.s.grade > 0) == (r.doc_id % 4 == 0) for r in scored.collect())
    odd = table(spark, [None, "", "?"])
    unlabelled = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(odd, unlabelled).columns == odd.columns
    assert toxicity.drop_toxic(odd, unlabelled).count() == 3


def test_secrets_are_told_from_numbers_and_hashes(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, ""]
    for i in range(200):
        code = "".join(rng.choices("0123456789abcdef", k=40))
        number = "".join(rng.choices("0123456789", k=18))
        texts.append([f'é token = "{code}" of', f"commit sha1 {code} of", f"call {number} now"][i % 3])
    docs = table(spark, texts)
    clean = secrets.redact_secrets(docs)
    assert clean.columns == docs.columns
    for row in clean.collect():
        text = texts[row.doc_id]
        if row.doc_id > 1 and (row.doc_id - 2) % 3 == 0:
            assert row.text == 'é token = "[SECRET]" of' and row.n_chars == len(row.text)
        else:
            assert row.text == text


def test_credentials_of_any_length_and_signs(spark, monkeypatch):
    monkeypatch.setattr(secrets, "DICTIONARY_WORDS", 20)
    rng = random.Random(8)
    # Made-up credentials, each with the text that stays around it.
    given = [
        ('password = "', "Tr0ub4dor3", '" here'),
        ("passwd: ", "p@ss!w0rd&x;9", ", then"),
        ("password=", "e3b3ed3cc8548923d6", " das"),
        ("see db://app:", "p@s5:w0rd", "@host/db now"),
        ("api_key='", "wJalrXUtnFEMIKbPxRfiCY", "' is"),
        ("u?token=", "a1B2c3", "&page=2"),
        ("{'secret_key': '", "k3 y!9 x", "'}"),
        ("password         = \"", "Tr0ub4dor3", '"'),
        ("the_password_of_the_database_that_the_reports_are_read_from = ", "Tr0ub4dor3", ""),
        ('pwd = "', "Tr0ub4dor3", '"'),
        ("<password>", "Tr0ub4dor3", "</password>"),
        ("login --password ", "Tr0ub4dor3", " --now"),
    ]
    plain = ["The secret: words of a story", "token = words", "at 10:30 see http://host:80/a@b", "x" * 30, "max_tokens = 4096"]
    for start, value, end in given:
        text = (start + value + end).encode()
        assert [text[a:b].decode() for a, b, _ in secrets.candidates_in(text)] == [value]
    texts, clean = [], []
    for _ in range(30):
        for start, value, end in given:
            kinds = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
            other = "".join(next((rng.choice(k) for k in kinds if c in k), c) for c in value)
            texts.append(start + other + end)
            clean.append(start + secrets.PLACEHOLDER + end)
        texts += plain
        clean += plain
        code = "".join(rng.choices("0123456789abcdef", k=40))
        texts.append(f"words of a story commit {code}")
        clean.append(texts[-1])
        texts.append("then AKIA" + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16)) + " or")
        clean.append(f"then {secrets.PLACEHOLDER} or")
    found = {r.doc_id: r.text for r in secrets.redact_secrets(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == clean


def test_long_runs_of_names_take_no_longer_than_other_text():
    started = time.perf_counter()
    for text in (b"token" * 100_000, b"token " * 100_000, b"token" + b" " * 500_000, b"--pwd" * 100_000):
        assert len(secrets.candidates_in(text)) <= 1
    assert time.perf_counter() - started < 10


def test_many_equal_findings_leave_both_labels_in_the_sample(spark):
    # Made-up features: few distinct numbers, many distinct credentials.
    number = [16.0, 0.0, 1.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    credential = [40.0, 0.5, 0.6, 0.4, 0.0, 1.0, 0.0, 1.0, 0.0, 1.0]
    rows = [(number, False, i) for i in range(3000)]
    rows += [([*credential[:3], i / 3000, *credential[4:]], True, i << 20) for i in range(3000)]
    findings = spark.createDataFrame(rows, "features array<double>, secret boolean, id long")
    findings = findings.select("features", "secret", F.xxhash64("id").alias("draw"))
    forest = secrets.train_forest(findings, rows=200)
    assert (forest.probabilities(np.array([number, credential])) >= 0.5).tolist() == [False, True]


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "INTERVAL_ROWS", 16)
    rng = np.random.default_rng(4)
    rows = [list(v) for v in rng.normal(size=(60, 8))]
    rows += [list(np.array(rows[i % 20]) * 2 + rng.normal(size=8) * 0.15) for i in range(60)] + rows[:5]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0]]
    vectors = [None if v is None else [None if x is None else float(x) for x in v] for v in rows + odd]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(3)
    found = {r.id: (r.links, r.component) for r in embeddings.near_duplicates(df).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    groups = smallest_of_components(range(len(vectors)), list(zip(*np.nonzero(near), strict=True)))
    assert near.sum() > 50
    assert found == {i: (int(near[i].sum()) if i < len(rows) else 0, groups[i]) for i in range(len(vectors))}


def test_intervals_are_sent_once_for_each_part(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PARTS", 3)
    dealt = embeddings.dealt_intervals(spark.range(40).withColumnRenamed("id", "interval")).collect()
    assert len(dealt) == 3 * 40
    meetings = {}
    for row in dealt:
        meetings.setdefault((row["first"], row["second"]), set()).add(row["interval"])
    met = {(a, b) for group in meetings.values() for a in group for b in group}
    assert len(met) == 40 * 40


def test_shards_have_equal_bytes(spark):
    rng = random.Random(6)
    texts = [None, *("t" * rng.randint(0, 50) + str(rng.randint(0, 300)) for _ in range(2000)), *["copy"] * 1000]
    placed, name = sharding.shard_by_bytes(table(spark, texts), shards=7)
    rows = placed.select("doc_id", "text", f"{name}.*").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes: Counter = Counter()
    for row in rows:
        assert row["size"] == len(row.text or "") + 16
        sizes[row.shard] += row["size"]
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 2 * 70
    for shard in sizes:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(table(spark, []))[0].count() == 0


def test_snapshots_collapse(spark):
    long = [("user", "hi"), ("assistant", None), ("user", "more")]
    logged = {1: long[:1], 2: long, 3: long[:2], 4: [("user", "hi"), ("assistant", "other")], 5: long}
    rows = [(c, t, *turn) for c, turns in logged.items() for t, turn in enumerate(turns)]
    rows += [rows[1], (None, 0, "user", "lost")]
    found = chats.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.copies, r.n_turns) for r in found.collect()} == {(2, 2, 3), (4, 1, 2)}
    text = found.where("conv_id = 2").first().text
    assert text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")


def test_empty_documents(spark):
    empty = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.keep_one_of_each(empty).count() == 0
    assert substrings.remove_repeats(empty).count() == 0
    assert decontamination.drop_contaminated(empty, benchmark).columns == empty.columns
    assert secrets.redact_secrets(empty).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert language_model.score_texts(empty, F.lit(True))[0].count() == 0
