"""Language identification by a recurrent network over bytes.

Two gated recurrent layers read a stretch of text, one forwards and one
backwards, and every byte gets a probability for each language from both states.
A document's probabilities are the averages over all its bytes.  The network is
trained by backpropagation through time on a bounded sample of labelled texts,
the same number for each language.

Texts are lower-cased and read whole, in stretches of ``STRETCH`` bytes.  Null
texts and texts without a letter are ``und`` (undetermined) with score 0, as is
everything when there is nothing to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from ledgerloom.llm.words import slices

UNDETERMINED = "und"
STRETCH = 64
STATES = 16
# Labelled texts to learn from, for each language, and stretches of each of them.
TEXTS_PER_LANGUAGE = 1000
STRETCHES_PER_TEXT = 4
# The most frequent languages are learned, at most so many.
LANGUAGES = 200
STEPS = 250
BATCH = 128
RATE = 0.01
# Stretches that are read side by side, and characters of text held for them.
SIDE_BY_SIDE = 1024
SLICE = 1 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Gru:
    """One gated recurrent layer.  Columns hold the update gate, the reset gate
    and the candidate state, in this order."""

    inputs: np.ndarray  # a row for each byte value
    states: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator) -> Gru:
        return cls(*(rng.normal(0, 0.2, (n, 3 * STATES)).astype(np.float32) for n in (256, STATES)))

    def run(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states after each byte of ``text`` (place, stretch), by place."""
        state = np.zeros((text.shape[1], STATES), np.float32)
        found = np.empty((*text.shape, STATES), np.float32)
        for place, column in enumerate(text):
            seen, kept = self.inputs.take(column, axis=0), state @ self.states
            gates = _sigmoid(seen[:, : 2 * STATES] + kept[:, : 2 * STATES])
            update, reset = gates[:, :STATES], gates[:, STATES:]
            candidate = np.tanh(seen[:, 2 * STATES :] + reset * kept[:, 2 * STATES :])
            if trace is not None:
                trace.append((state, kept[:, 2 * STATES :], update, reset, candidate))
            state = candidate + update * (state - candidate)
            found[place] = state
        return found

    def gradients(self, text: np.ndarray, trace: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of the loss by ``inputs`` and ``states``, from those by the
        states after each byte."""
        by_input = np.empty((*text.shape, 3 * STATES), np.float32)
        by_states = np.zeros_like(self.states)
        later = np.zeros_like(slopes[0])
        for place in range(len(text) - 1, -1, -1):
            state, kept, update, reset, candidate = trace[place]
            slope = slopes[place] + later
            of_candidate = slope * (1 - update) * (1 - candidate**2)
            of_update = slope * (state - candidate) * update * (1 - update)
            of_reset = of_candidate * kept * reset * (1 - reset)
            by_input[place] = np.hstack([of_update, of_reset, of_candidate])
            of_kept = np.hstack([of_update, of_reset, of_candidate * reset])
            by_states += state.T @ of_kept
            later = slope * update + of_kept @ self.states.T
        # Add up the slopes of equal bytes.
        order = np.argsort(text, axis=None, kind="stable")
        seen, first = np.unique(text.ravel()[order], return_index=True)
        by_byte = np.zeros_like(self.inputs)
        by_byte[seen] = np.add.reduceat(by_input.reshape(text.size, -1)[order], first)
        return [by_byte, by_states]


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Gru
    backwards: Gru
    outputs: np.ndarray  # a row for each state, and one for none
    _moments: dict[int, list[np.ndarray]] = field(default_factory=dict, repr=False)

    @classmethod
    def start(cls, languages: list[str], seed: int = 1) -> LanguageModel:
        rng = np.random.default_rng(seed)
        outputs = rng.normal(0, 0.2, (2 * STATES + 1, len(languages))).astype(np.float32)
        return cls(languages, Gru.start(rng), Gru.start(rng), outputs)

    def label(self, text: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(states, probabilities of each language) for every byte of ``text``
        (place, stretch)."""
        ahead, back = traces or (None, None)
        states = np.concatenate([self.forwards.run(text, ahead), self.backwards.run(text[::-1], back)[::-1]], axis=2)
        chances = np.exp(states @ self.outputs[:-1] + self.outputs[-1])
        return states, chances / chances.sum(axis=2, keepdims=True)

    def learn(self, text: np.ndarray, language: np.ndarray, step: int) -> None:
        """One step towards giving every byte its text's language."""
        traces = ([], [])
        states, slope = self.label(text, traces)
        slope[:, np.arange(text.shape[1]), language] -= 1
        slope /= text.size
        by_state = slope @ self.outputs[:-1].T
        flat = slope.reshape(text.size, -1)
        by_output = np.vstack([states.reshape(text.size, -1).T @ flat, flat.sum(axis=0)])
        slopes = [
            by_output,
            *self.forwards.gradients(text, traces[0], by_state[:, :, :STATES]),
            *self.backwards.gradients(text[::-1], traces[1], by_state[::-1, :, STATES:]),
        ]
        weights = [self.outputs, self.forwards.inputs, self.forwards.states, self.backwards.inputs, self.backwards.states]
        for number, (weight, slope) in enumerate(zip(weights, slopes, strict=True)):
            mean, square = self._moments.setdefault(number, [np.zeros_like(weight), np.zeros_like(weight)])
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """Each text's probability of each language, averaged over its bytes."""
        coded = [(t or "").lower().encode() for t in texts]
        sizes = np.array([len(c) for c in coded])
        rows = -(-sizes // STRETCH)
        joined = b"".join(c.ljust(n * STRETCH) for c, n in zip(coded, rows.tolist(), strict=True))
        stretches = np.frombuffer(joined, np.uint8).reshape(-1, STRETCH)
        owner = np.repeat(np.arange(len(texts)), rows)
        inside = np.minimum(sizes[owner] - (np.arange(len(owner)) - (np.cumsum(rows) - rows)[owner]) * STRETCH, STRETCH)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(stretches), SIDE_BY_SIDE):
            block = slice(at, at + SIDE_BY_SIDE)
            _, found = self.label(np.ascontiguousarray(stretches[block].T))
            found *= (np.arange(STRETCH)[:, None] < inside[block])[:, :, None]
            np.add.at(total, owner[block], found.sum(axis=0, dtype=np.float64))
        return total / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Learn from stretches of at most ``STRETCH`` bytes and their languages."""
    names = sorted(set(languages))
    number = {name: i for i, name in enumerate(names)}
    rows = np.frombuffer(b"".join(t.ljust(STRETCH) for t in texts), np.uint8).reshape(-1, STRETCH)
    known = np.array([number[name] for name in languages])
    of_each = [np.flatnonzero(known == i) for i in range(len(names))]
    model, rng = LanguageModel.start(names), np.random.default_rng(2)
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        language = rng.integers(0, len(names), BATCH)
        chosen = np.array([of_each[i][rng.integers(len(of_each[i]))] for i in language])
        model.learn(np.ascontiguousarray(rows[chosen].T), language, step)
    model._moments.clear()
    return model


@F.arrow_udf(ArrayType(BinaryType()))
def _stretches(texts: pa.Array) -> pa.Array:
    """A few stretches of each text, spread evenly over all of it."""
    found = []
    for text in texts:
        coded = text.as_py().lower().encode()
        last = max(len(coded) - STRETCH, 0)
        starts = {last * i // (STRETCHES_PER_TEXT - 1) for i in range(STRETCHES_PER_TEXT)}
        found.append([coded[s : s + STRETCH] for s in sorted(starts)])
    return pa.array(found, pa.list_(pa.binary()))


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Train on ``labelled`` (doc_id, text, lang), at most ``TEXTS_PER_LANGUAGE``
    texts with letters for each language, chosen by a hash of the id.  None if
    there are none."""
    spark = labelled.sparkSession
    able = labelled.where(_has_letters(F.col("text")) & F.col("lang").isNotNull())
    counted = able.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not counted:
        return None
    # Most rows fall away before they are ranked: a language keeps about twice
    # the texts that it needs.
    shares = [(r["lang"], min(1.0, 2.0 * TEXTS_PER_LANGUAGE / r["count"])) for r in counted]
    shares = spark.createDataFrame(shares, "lang string, share double")
    drawn = F.xxhash64(F.lit("language"), "doc_id")
    chosen = able.join(F.broadcast(shares), "lang").where(
        F.pmod(drawn, F.lit(1 << 30)) < F.col("share") * (1 << 30)
    )
    first = Window.partitionBy("lang").orderBy(drawn, "doc_id")
    chosen = chosen.withColumn("place", F.row_number().over(first)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    sample = chosen.select("lang", "doc_id", F.explode(_stretches("text")).alias("stretch")).toPandas()
    sample = sample.sort_values(["lang", "doc_id", "stretch"])
    return train([bytes(s) for s in sample["stretch"]], sample["lang"].tolist())


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """Struct of a text's likeliest ``language`` and its probability, ``score``."""
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def read(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(texts, SLICE):
            chances = shared.value.chances(part)
            names += [shared.value.languages[i] for i in chances.argmax(axis=1)]
            scores += chances.max(axis=1).clip(0, 1).tolist()
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    return F.when(_has_letters(text), read(text)).otherwise(unknown)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents; the
    others are marked as held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    model = fit(documents.where(~held_out).select("doc_id", "text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), predict(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )
