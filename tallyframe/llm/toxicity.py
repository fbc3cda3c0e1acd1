"""Toxicity scoring: a factorization machine over hashed terms.

Terms are a text's words and their beginnings. Next to a weight per term, the
machine learns a short vector per term; the product of two vectors adds to the
score when both terms occur, so that a pair can be toxic where neither is alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tallyframe.llm.text import WordMemo, text_parts

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 7)
SAMPLE_ROWS = 20_000
FACTORS = 4

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¡¿"


def _word_buckets(word: str) -> list[int]:
    core = word.strip(_EDGES).lower()
    if not core:
        return []
    terms = [core + "$", *[core[:n] for n in PREFIXES if len(core) >= n]]
    return [zlib.crc32(t.encode("utf-8", "surrogatepass")) % BUCKETS for t in terms]


def _packed(numbers: list[int]) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def _numbers_of(text: str | None, memo: WordMemo) -> np.ndarray:
    """Sorted distinct numbers that ``memo`` gives the words of a whole text."""
    return np.unique(np.frombuffer(b"".join(map(memo.__getitem__, set((text or "").split()))), "<u4"))


def term_memo() -> WordMemo:
    """Per word, the buckets of its terms."""
    return WordMemo(lambda word: _packed(_word_buckets(word)))


def slot_memo(slots: dict[int, int]) -> WordMemo:
    """Per word, the ``slots`` of its terms. Most words have none."""
    return WordMemo(lambda word: _packed([slots[b] for b in _word_buckets(word) if b in slots]))


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights and factors of the chosen terms; ``slots`` gives a bucket's row in them."""

    slots: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[str | None], memo: WordMemo) -> np.ndarray:
        """The probability that each text is toxic."""
        found = [_numbers_of(text, memo) for text in texts]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        slots = np.concatenate(found) if found else np.empty(0, np.int64)
        return _sigmoid(_raw(rows, slots, len(found), self.bias, self.weights, self.factors)[0])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _raw(rows: np.ndarray, slots: np.ndarray, n: int, bias: float, weights: np.ndarray, factors: np.ndarray):
    """Score before the sigmoid, and each row's sum of factors."""
    z = bias + np.bincount(rows, weights[slots], n)
    sums = np.empty((n, factors.shape[1]))
    for f in range(factors.shape[1]):
        v = factors[slots, f]
        sums[:, f] = np.bincount(rows, v, n)
        z += 0.5 * (sums[:, f] ** 2 - np.bincount(rows, v * v, n))
    return z, sums


def choose_terms(seen: np.ndarray, hits: np.ndarray, n: float, toxic: float) -> np.ndarray:
    """The buckets that get weights, in order: all whose frequency clearly differs between the classes.

    ``seen`` and ``hits`` count, per bucket, the texts and the toxic texts that hold
    it, out of ``n`` and ``toxic``. Terms found in fewer than four texts are never chosen.
    """
    share = toxic / max(n, 1)
    spread = np.sqrt(np.maximum(seen * share * (1 - share) * (1 - seen / max(n, 1)), 1e-9))
    contrast = np.where(seen >= 4, np.abs(hits - seen * share) / spread, 0)
    return np.flatnonzero(contrast >= 4)


def fit_machine(chosen: np.ndarray, slot_sets: list[np.ndarray], labels: np.ndarray, epochs: int = 60,
                rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batch gradient steps with a step size per weight.

    ``slot_sets`` holds, per text, the places in ``chosen`` of its terms. Toxic texts
    count more, by the root of the classes' ratio, because they are few.
    """
    n, toxic = len(labels), float(labels.sum())
    rows = np.repeat(np.arange(n), [len(s) for s in slot_sets])
    slots = np.concatenate(slot_sets).astype(np.int64) if n else np.empty(0, np.int64)

    rng = np.random.default_rng(seed)
    size = len(chosen)
    importance = np.where(labels > 0, np.sqrt((n - toxic + 1) / (toxic + 1)), 1.0)
    bias = float(np.log((toxic + 0.5) / (n - toxic + 1)))
    weights, factors = np.zeros(size), rng.normal(0, 0.05, (size, FACTORS))
    bias_steps, weight_steps, factor_steps = 1e-6, np.full(size, 1e-6), np.full((size, FACTORS), 1e-6)
    first = np.searchsorted(rows, np.arange(n + 1))
    for _ in range(epochs):
        order = rng.permutation(n)
        for at in range(0, n, 256):
            batch = order[at:at + 256]
            take = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            r = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            s = slots[take]
            z, sums = _raw(r, s, len(batch), bias, weights, factors)
            error = importance[batch] * (_sigmoid(z) - labels[batch]) / len(batch)
            used, where = np.unique(s, return_inverse=True)
            g = np.bincount(where, error[r], len(used)) + decay * weights[used] / len(batch)
            weight_steps[used] += g * g
            weights[used] -= rate * g / np.sqrt(weight_steps[used])
            for f in range(FACTORS):
                v = factors[s, f]
                g = np.bincount(where, error[r] * (sums[r, f] - v), len(used)) + decay * factors[used, f] / len(batch)
                factor_steps[used, f] += g * g
                factors[used, f] -= 0.2 * rate * g / np.sqrt(factor_steps[used, f])
            bias_steps += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_steps)
    return FactorizationMachine({int(b): k for k, b in enumerate(chosen)}, bias, weights, factors)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                       id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Learn from the whole texts of at most ``sample_rows`` labelled documents.

    The sample is the same on every run: the labelled ids with the smallest
    hashes. Tasks count its terms and then look up the chosen ones, so that the
    driver gets one count per bucket and a few numbers per text. Rows with a null
    label and labels without a document are left out. With none left, the model
    finds nothing toxic.
    """
    chosen_rows = (
        labels.filter(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    )
    # The sample has at most sample_rows rows of two numbers, so it may be broadcast.
    sample = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen_rows), "doc_id").select(F.col("doc_id").cast("string"), "label", "text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts and toxic texts per bucket; bucket -1 counts all texts."""
        seen, hits = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        memo = term_memo()
        for whole in batches:
            for batch in text_parts(whole, "text"):
                for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                    at = np.append(_numbers_of(text, memo).astype(np.int64), -1)
                    seen[at] += 1
                    hits[at] += label
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(used == BUCKETS, -1, used), pa.int32()), pa.array(seen[used]), pa.array(hits[used])],
            names=["bucket", "seen", "hits"])

    counts = (
        sample.mapInArrow(count, "bucket int, seen double, hits double")
        .groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits"))
        .filter("seen >= 4 or bucket = -1").toArrow()
    )
    seen, hits = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    bucket = counts.column("bucket").to_numpy()
    seen[bucket], hits[bucket] = counts.column("seen").to_numpy(), counts.column("hits").to_numpy()
    chosen = choose_terms(seen[:-1], hits[:-1], seen[-1], hits[-1])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = slot_memo({int(b): k for k, b in enumerate(chosen)})
        for whole in batches:
            for batch in text_parts(whole, "text"):
                slots = [_numbers_of(text, memo).tobytes() for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("label"), pa.array(slots, pa.binary())], names=["doc_id", "label", "slots"])

    found = sample.mapInArrow(look_up, "doc_id string, label double, slots binary").toArrow().to_pandas()
    found = found.sort_values(["doc_id", "label", "slots"], kind="stable")
    return fit_machine(chosen, [np.frombuffer(s, "<u4") for s in found["slots"]], found["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1) and ``toxic_pred`` (1 from a score of 0.5) from the text alone.

    A null or empty text has no terms and gets the score of such a text. Columns
    of the same names are replaced; all others pass through unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxic_score", "toxic_pred")
    schema = StructType([*kept.schema.fields, StructField("toxic_score", DoubleType()),
                         StructField("toxic_pred", IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = slot_memo(shared.value.slots)
        for whole in batches:
            for batch in text_parts(whole, text_col):
                found = shared.value.score(batch.column(text_col).to_pylist(), memo)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(found, pa.float64()), pa.array(found >= 0.5).cast(pa.int32())],
                    names=schema.names)

    return kept.mapInArrow(score, schema)
