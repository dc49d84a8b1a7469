"""The whole corpus pipeline on documents made up here."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def write_inputs(spark, folder, documents, labels, benchmark):
    rows = [(i, t, "en", "web/a", len(t or "")) for i, t in documents]
    for name, data, schema in [
        ("documents", rows, DOCUMENTS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark, "item_id string, text string"),
    ]:
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))) for _ in range(2000)]
    insults = ["oaf", "dolt", "knave"]

    def sentence(n=60):
        return " ".join(rng.choices(words, k=n))

    # Every fourth document is an insult; ids from 400 on have no label.
    texts = {i: sentence() + (" " + " ".join(rng.choices(insults, k=3)) if i % 4 == 0 else "") for i in range(480)}
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    question = sentence(20)
    texts[481] = texts[1]  # an exact copy
    texts[482] = f"{sentence(30)} {question} {sentence(30)}"
    texts[483] = None
    texts[485] = ""
    codes = {}
    for i in range(500, 540):  # invented credentials
        codes[i] = "".join(rng.choices("0123456789abcdef", k=40))
        texts[i] = f'{sentence(40)} token = "{codes[i]}" {sentence(20)}'
    write_inputs(spark, tmp_path, texts.items(), labels, [("q1", question), ("q2", None)])

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "source", "ids", "n_tokens"]
    decoded = bpe.ByteBpe(spark, bpe.ranks_file()).decode(F.col("ids")).cast("string")
    kept = {r.doc_id: r.text for r in encoded.select("doc_id", decoded.alias("text")).collect()}

    assert encoded.count() == len(kept)
    clean = {i for i in range(480) if i % 4} | set(codes)
    assert clean - {1} <= set(kept)
    assert len({1, 481} & set(kept)) == 1
    assert len({483, 485} & set(kept)) == 1  # both have no words, so they are copies
    assert set(kept) <= clean | {481, 483, 485}
    assert all(kept[i] == texts[i].replace(codes[i], "[SECRET]") for i in codes)
    assert all(kept[i] == texts[i] for i in clean - {1} - set(codes))


def test_an_empty_corpus_stays_empty(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
