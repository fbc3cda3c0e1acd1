"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyframe.llm.text import text_parts

BUCKETS = 1 << 16
MAX_ORDER = 4
MAX_LANGUAGES = 512
UNDETERMINED = "und"

_BOUNDARY = 32
_MIX = np.uint32(0x9E3779B1)


@cache
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or a space for anything but a letter."""
    table = np.full(0x110000, _BOUNDARY, np.uint32)
    for cp in range(0x110000):
        char = chr(cp)
        if char.isalpha():
            low = char.lower()
            table[cp] = ord(low) if len(low) == 1 else cp
    return table


def _gram_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, the bucket of every n-gram and the row it belongs to.

    Texts are cut to letters with single spaces between words; n-grams of two or
    more characters see the spaces, so they know where words begin and end.
    """
    joined = "\n".join(t or "" for t in texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
    row = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    chars = _letters()[codes]
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != _BOUNDARY) | (chars[:-1] != _BOUNDARY) | (row[1:] != row[:-1])
    chars, row = chars[keep], row[keep]
    rolling = np.zeros(len(chars), np.uint32)
    for order in range(1, MAX_ORDER + 1):
        end = len(chars) - order + 1
        if end <= 0:
            return
        rolling = (rolling[:end] + chars[order - 1:] + np.uint32(order)) * _MIX
        rolling ^= rolling >> np.uint32(15)
        if order == 1:
            whole = chars != _BOUNDARY
        else:
            whole = row[:end] == row[order - 1:]
        yield rolling[whole] & np.uint32(BUCKETS - 1), row[:end][whole]


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities per bucket and language; its size depends on the languages only."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_gram: np.ndarray  # languages x buckets

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability; ``und`` and 0 for none.

        The orders overlap, so their summed evidence is divided by their number.
        """
        n = len(texts)
        if not self.languages:
            return [UNDETERMINED] * n, np.zeros(n)
        total = np.zeros((n, len(self.languages)))
        letters = np.zeros(n, np.int64)
        for order, (buckets, row) in enumerate(_gram_buckets(texts), 1):
            if order == 1:
                letters = np.bincount(row, minlength=n)
            if len(row):
                starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                for k, weights in enumerate(self.log_gram):
                    total[row[starts], k] += np.add.reduceat(weights.take(buckets), starts)
        total = total / MAX_ORDER + self.log_prior
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, posterior, 0.0)


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``docs`` whose text and language are not null.

    Tasks count n-grams per language; only one count per language and bucket
    reaches the driver. With nothing to learn from, the model knows no language.
    Raises ValueError when there are more than ``MAX_LANGUAGES`` languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for whole in batches:
            for batch in text_parts(whole, "text"):
                langs = np.array(batch.column("lang").to_pylist(), object)
                names, code = np.unique(langs.astype(str), return_inverse=True)
                found = np.zeros(len(names) * BUCKETS, np.int64)
                for buckets, row in _gram_buckets(batch.column("text").to_pylist()):
                    found += np.bincount(code[row] * BUCKETS + buckets, minlength=len(found))
                for k, name in enumerate(names):
                    part = found[k * BUCKETS:(k + 1) * BUCKETS]
                    grams[name] = grams[name] + part if name in grams else part
                    rows[name] = rows.get(name, 0) + int((code == k).sum())
        for name, counts in grams.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([name] * (len(used) + 1), pa.string()),
                "bucket": pa.array(np.r_[used, -1], pa.int32()),
                "n": pa.array(np.r_[counts[used], rows[name]], pa.int64()),
            })

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = (
        labelled.filter("text is not null and lang is not null")
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    # One row per language first, so that a wrong column cannot flood the driver.
    languages = [r.lang for r in labelled.filter("text is not null and lang is not null")
                 .select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()]
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, BUCKETS)))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {lang_col!r}")
    languages.sort()
    table = counts.toArrow().to_pandas()
    column = table["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    bucket, n = table["bucket"].to_numpy(), table["n"].to_numpy(np.float64)
    grams = np.full((BUCKETS, len(languages)), smoothing)
    is_gram = bucket >= 0
    grams[bucket[is_gram], column[is_gram]] += n[is_gram]
    rows = np.zeros(len(languages))
    rows[column[~is_gram]] = n[~is_gram]
    return LanguageModel(
        tuple(languages),
        np.log(rows / rows.sum()),
        np.ascontiguousarray((np.log(grams) - np.log(grams.sum(axis=0))).T),
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` from the text alone.

    A null text or one without a letter gives ``und`` and score 0. Columns of the
    same names are replaced; all others pass through unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()),
                         StructField("lang_score", DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_parts(whole, text_col):
                names, scores = shared.value.score(batch.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=schema.names,
                )

    return kept.mapInArrow(predict, schema)
