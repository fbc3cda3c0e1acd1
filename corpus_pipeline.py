"""Prepares the table ``documents`` for training, stage by stage.

Every stage gets the documents that the one before kept, written as Parquet, and
returns the documents it keeps with all their columns. The last one returns the
packed sequences.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm import jaccard, language, packing, pii, toxicity
from tallyframe.llm.jobs import surrogate_key
from tallyframe.llm.store import stored
from tallyframe.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language, and fill in a missing ``lang``.

    A text without a single letter has no language. All others stay, also short
    ones whose language is a close call.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learned from ``labels`` finds toxic."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).filter("toxic_pred = 0").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with ``row_key``, a number that stays the same on every read.

    It is made of the row's file and its position there. Rows kept with the session
    instead of in files are numbered by partition.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    try:
        placed = docs.select(row, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return docs.select(row, F.monotonically_increasing_id().alias("row_key"))
    number = (F.row_number().over(Window.orderBy("file")) - 1).cast("long").alias("number")
    files = stored(placed.select("file").distinct().select("file", number), "document-files")
    return placed.join(files, "file").select("doc", (F.shiftleft("number", 40) + F.col("place")).alias("row_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near duplicates.

    Ids may repeat or be null: every row counts by itself.
    """
    keyed = with_row_keys(docs)
    groups = jaccard.near_duplicates(keyed.select("row_key", "doc.text"), id_col="row_key")
    groups = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "document-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    ids = keyed.select("row_key", "doc.doc_id")
    kept = ids.join(groups, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    dropped = stored(groups.select("row_key").join(kept, "row_key", "left_anti"), "duplicates")
    return keyed.join(dropped, "row_key", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates and bring ``n_chars`` up to date."""
    return pii.replace_personal_data(docs, surrogate_key()).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("PII surrogates", replace_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
