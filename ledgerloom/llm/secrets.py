"""Secret scanning with a random forest that removes false positives.

Patterns find candidates: values of any length and signs that are assigned to
the name of a credential, passwords in URLs, and long runs of key characters.  A
random forest, trained from labelled findings, then judges each by its length,
its changes between letters, digits and signs, how much of it dictionary words
cover, the path of its text and the words before it.

Null and empty texts have no candidates; a null path tells nothing.  Other
columns may have any name.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import free_name
from ledgerloom.session import materialise, new_work_folder

KEY_RUN = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
# Names that a credential is assigned to, and words that announce other codes.
NAMES = rb"token|secret|passw|passphrase|pwd|api.?key|credential|bearer|private.?key"
CREDENTIAL_NAMES, LOWER_NAMES = re.compile(NAMES, re.I), re.compile(NAMES)
NAME_SIGNS = frozenset(string.ascii_lowercase + string.digits + "_.-")
_QUOTED = rb"\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'"
# What follows a name in lower-case text: a quoted value, an unbroken one up to the
# next parameter of a URL, or the text between the name's tags.
NAME_REST = re.compile(rb"[\w.-]*+")
NAMED_VALUE = re.compile(
    rb"(?:[\"'\])]*+\s*+(?::=|=>|[:=])\s*+(?:" + _QUOTED + rb"|(?P<bare>(?:(?!&[\w.-]+=)[^\s\"'])+))|>([^<>\n]+)</)"
)
# The value after a command's option.
OPTION_VALUE = re.compile(rb"\s++(?:" + _QUOTED + rb"|(?P<bare>[^\s\"'-][^\s\"']*))")
# How well-known services begin the keys that they issue.
ISSUED = re.compile(rb"A[KS]IA[A-Z0-9]{16}|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_")
URL_PASSWORD = re.compile(rb"://[^\s/:@]*:([^\s/]+)@")
# What closes a sentence or a list after an unquoted value.
CLOSING = b".,;)]}>"
OTHER_CODES = re.compile(rb"commit|sha\d*|md5|hash|digest|checksum|uuid|version|build|phone|card|iban", re.I)
ASSIGNED = re.compile(rb"[:=]\s*[\"']?$")
TRIAL_PATHS = re.compile(rb"test|example|sample|fixture|doc", re.I)
# Text before a candidate that counts as its neighbourhood.
NEIGHBOURHOOD_BYTES = 40
# Labelled findings that the forest is trained on, at most.
TRAINING_FINDINGS = 20_000
TRAINING_PARTS = 4
# Steps in which a share of the findings is drawn.
DRAWS = 1 << 40
DICTIONARY_WORDS = 50_000
TREES, DEPTH = 15, 5
PLACEHOLDER = "[SECRET]"
FINDINGS = "array<struct<start:int,length:int,probability:double>>"


@dataclass
class Dictionary:
    """Common words and their lengths, which are few."""

    words: frozenset[bytes]
    lengths: list[int]


def describe(text: bytes, start: int, end: int, named: bool, path: bytes, dictionary: Dictionary) -> list[float]:
    """The features of the candidate at ``start`` to ``end``; ``named`` if its
    place or its beginning is a credential's."""
    value, before = text[start:end], text[max(0, start - NEIGHBOURHOOD_BYTES) : start]
    kinds = [0 if c in b"0123456789" else 1 if 97 <= c <= 122 else 2 if 65 <= c <= 90 else 3 for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    covered = sum(len(run) for run in re.findall(rb"[a-z]+", value.lower()) if _is_words(run, dictionary))
    return [
        float(len(value)),
        changes / len(value),
        kinds.count(0) / len(value),
        len(set(value)) / min(len(value), 64),
        covered / len(value),
        float(named or bool(CREDENTIAL_NAMES.search(before))),
        float(bool(OTHER_CODES.search(before))),
        float(named or bool(ASSIGNED.search(before))),
        float(bool(TRIAL_PATHS.search(path))),
        float(path.count(b"/")),
    ]


def _is_words(run: bytes, dictionary: Dictionary) -> bool:
    """Whether a run of letters is a chain of dictionary words."""
    reached = [True] + [False] * len(run)
    for end in range(3, len(run) + 1):
        for n in dictionary.lengths:
            if n > end:
                break
            if reached[end - n] and run[end - n : end] in dictionary.words:
                reached[end] = True
                break
    return reached[-1]


@dataclass
class Forest:
    """The trees as arrays over nodes; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    vote: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """The share of trees that call each row a secret."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        for _ in range(DEPTH):
            value = np.take_along_axis(rows, self.feature[at], axis=1)
            at = np.where(value <= self.threshold[at], self.below[at], self.above[at])
        return self.vote[at].mean(axis=1)


def _flatten(trees: list) -> Forest:
    """A trained Spark forest as arrays, to be applied where the texts are."""
    nodes, roots = [], []

    def add(node) -> int:
        place = len(nodes)
        nodes.append([0, 0.0, place, place, node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            nodes[place][:2] = split.featureIndex(), split.threshold()
            nodes[place][2:4] = add(node.leftChild()), add(node.rightChild())
        return place

    for tree in trees:
        roots.append(add(tree._java_obj.rootNode()))
    return Forest(np.array(roots), *(np.array(column) for column in zip(*nodes, strict=True)))


def train_forest(findings: DataFrame, rows: int = TRAINING_FINDINGS) -> Forest:
    """Train on about ``rows`` labelled findings (features, secret, draw) at most.

    Each label has half of them, drawn by the hash ``draw``, and weighs as much as
    all of its findings, so a large corpus is learnt like a small one.  Findings
    of one kind only give a forest that always says so."""
    findings = materialise(findings, new_work_folder(findings.sparkSession, "secrets"))
    counts = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    if len(counts) < 2:
        leaf = np.zeros(1, np.int64)
        return Forest(leaf, leaf, np.zeros(1), leaf, leaf, np.array([*map(float, counts), 0.0][:1]))
    shares = {secret: min(1.0, rows / 2 / count) for secret, count in counts.items()}
    share = F.when(F.col("secret"), shares[True]).otherwise(shares[False])
    sample = findings.where(F.pmod("draw", F.lit(DRAWS)) < share * DRAWS).select(
        array_to_vector("features").alias("features"), F.col("secret").cast("double").alias("label"), (1 / share).alias("weight"), "draw"
    )
    # The same trees on any cluster.
    sample = sample.repartition(TRAINING_PARTS, "draw").sortWithinPartitions("draw")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(sample)
    return _flatten(forest.trees)


def common_words(documents: DataFrame, text_column: str = "text") -> Dictionary:
    """The words of at least three letters that occur in the most texts."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_column), F.lit("[a-z]{3,}"), F.lit(0)))
    counted = documents.select(F.explode(words).alias("word")).groupBy("word").count()
    # Written first: collected at once, every partition would send its own selection to the driver.
    top = counted.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    top = materialise(top, new_work_folder(documents.sparkSession, "dictionary"))
    words = frozenset(r["word"].encode() for r in top.collect())
    return Dictionary(words, sorted(set(map(len, words))))


def _named_values(text: bytes) -> Iterator[tuple[int, int, int]]:
    """For each value given to a credential's name, where the name begins and where
    the value starts and ends.  Each name is read once, however long it is."""
    folded, at = text.lower(), 0
    for word in LOWER_NAMES.finditer(folded):
        begin = word.start()
        if begin < at:
            continue
        while begin > at and chr(folded[begin - 1]) in NAME_SIGNS:
            begin -= 1
        at = NAME_REST.match(folded, word.end()).end()
        found = NAMED_VALUE.match(folded, at)
        if not found and folded.startswith(b"--", begin) and not folded[max(begin - 1, 0) : begin].strip():
            found = OPTION_VALUE.match(folded, at)
        if found:
            start, end = found.span(found.lastindex)
            if found.lastgroup == "bare":
                end = start + len(text[start:end].rstrip(CLOSING))
            at = found.end()
            yield begin, start, end


def candidates_in(text: bytes | None) -> list[tuple[int, int, bool]]:
    """Start, end and whether it stands where a credential is given or begins
    as issued keys do, for each candidate in order; none overlap."""
    text = text or b""
    given = []
    in_urls = ((m.start(), *m.span(1)) for m in URL_PASSWORD.finditer(text))
    for before, start, end in sorted([*in_urls, *_named_values(text)]):
        if start < end and (not given or before >= given[-1][2]):
            given.append((before, start, end))
    found, at = [], 0
    for before, start, end in [*given, (len(text), 0, 0)]:
        found += [(*run.span(), bool(ISSUED.match(run[0]))) for run in KEY_RUN.finditer(text, at, before)]
        found += [(start, end, True)] if end else []
        at = end
    return found


def label_sure_findings(documents: DataFrame, dictionary: Dictionary, path_column: str) -> DataFrame:
    """Findings (features, secret, draw) that need no reviewer: a value of letters and
    digits assigned to a credential name is a secret; a plain number, a chain of
    words or a value announced as another code is none."""

    @F.arrow_udf("array<array<double>>")
    def described(texts: pa.Array, paths: pa.Array) -> pa.Array:
        rows = []
        for text, path in zip(texts, paths, strict=True):
            text, path = text.as_py(), path.as_py() or b""
            rows.append([describe(text, *found, path, dictionary) for found in candidates_in(text)])
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    found = documents.select(
        F.xxhash64("doc_id", "text").alias("document"),
        F.posexplode(described(F.col("text").cast("binary"), F.col(path_column).cast("binary"))).alias("place", "features"),
    ).select("features", F.xxhash64("document", "place").alias("draw"))
    changes, digits, words, named, other, assigned = (F.col("features")[i] for i in (1, 2, 4, 5, 6, 7))
    secret = F.when((named == 1) & (assigned == 1) & (digits > 0) & (changes > 0.1) & (words < 0.3), True)
    return found.withColumn("secret", secret.when((digits == 1) | (words > 0.6) | (other == 1), False)).dropna()


class SecretScanner:
    """Finds secrets in text columns with a trained forest."""

    def __init__(self, spark: SparkSession, forest: Forest, dictionary: Dictionary):
        shared = spark.sparkContext.broadcast((forest, dictionary))  # a few thousand short rows

        def judged(text: bytes | None, path: bytes) -> list[tuple[int, int, float]]:
            forest, dictionary = shared.value
            spans = candidates_in(text)
            if not spans:
                return []
            rows = np.array([describe(text, *span, path, dictionary) for span in spans])
            return [(a, b - a, float(p)) for (a, b, _), p in zip(spans, forest.probabilities(rows), strict=True)]

        @F.arrow_udf(FINDINGS)
        def find(texts: pa.Array, paths: pa.Array) -> pa.Array:
            kind = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("probability", pa.float64())])
            rows = [judged(t.as_py(), p.as_py() or b"") for t, p in zip(texts, paths, strict=True)]
            return pa.array([[dict(zip(("start", "length", "probability"), f, strict=True)) for f in r] for r in rows], pa.list_(kind))

        @F.arrow_udf("string")
        def redact(texts: pa.Array, paths: pa.Array) -> pa.Array:
            rows = []
            for text, path in zip(texts, paths, strict=True):
                text = text.as_py()
                for start, length, probability in reversed(judged(text, path.as_py() or b"")):
                    if probability >= 0.5:
                        text = text[:start] + PLACEHOLDER.encode() + text[start + length :]
                rows.append(None if text is None else text.decode(errors="replace"))
            return pa.array(rows, pa.string())

        self._find, self._redact = find, redact

    def find(self, text: Column, path: Column) -> Column:
        """All candidates: start and length in bytes, probability of a secret."""
        return self._find(text.cast("binary"), path.cast("binary"))

    def redact(self, text: Column, path: Column) -> Column:
        """The text with a placeholder for each secret."""
        return self._redact(text.cast("binary"), path.cast("binary"))


def trained_scanner(documents: DataFrame, path_column: str = "source") -> SecretScanner:
    """A scanner trained on the findings in ``documents`` that are sure."""
    dictionary = common_words(documents)
    forest = train_forest(label_sure_findings(documents, dictionary, path_column))
    return SecretScanner(documents.sparkSession, forest, dictionary)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with a placeholder for every secret in their texts;
    n_chars follows the new text where it differs."""
    scanner, name = trained_scanner(documents), free_name(documents, "redacted")
    clean = documents.withColumn(name, scanner.redact(F.col("text"), F.col("source")))
    length = F.when(F.col(name) != F.col("text"), F.length(name).cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumns({"n_chars": length, "text": F.col(name)}).drop(name)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found: its document, place and probability."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scanner = trained_scanner(documents)
    found = documents.select("doc_id", F.explode(scanner.find(F.col("text"), F.col("source"))).alias("finding"))
    return found.select("doc_id", "finding.*").where("probability >= 0.5")
