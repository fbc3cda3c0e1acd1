"""The operators applied to the tables ``documents``, ``labels`` and ``embeddings``.

Each job takes ``(spark, tables_dir)``. Tokenizer files come from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (bitslices, jaccard, language, licenses, mixing, packing, pii, pivots, segmentation, suffix_tree,
                            toxicity)
from tallyframe.llm.text import id_fold
from tallyframe.sources.tables import read_table

#: Holds the secret key of the surrogates, which differ from key to key.
KEY_VARIABLE = "TALLYFRAME_PII_KEY"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _passing_key() -> str:
    return secrets.token_hex(32)


def surrogate_key() -> str:
    """The key that is set, or a random one that only this process knows."""
    return os.environ.get(KEY_VARIABLE) or _passing_key()


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with personal data replaced by surrogates."""
    return pii.replace_personal_data(read_table(spark, tables_dir, "documents"), surrogate_key())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in ``documents``, with its place and wording differences."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_fold("doc_id", 4) == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every document, decoded again.

    ``lossless`` tells whether decoding gives the text's exact bytes.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = _tokenizer("piece_bpe_32k.model")
    encoded = segmentation.encode_sampled(docs, model, keep_text=True)
    decoded = segmentation.decode_pieces(encoded, model, text_col="decoded")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them is held out of learning."""
    return suffix_tree.score_texts(read_table(spark, tables_dir, "documents"), id_fold("doc_id", 5) == 1)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def top_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return bitslices.top_matches(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among the vectors of each label."""
    return pivots.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity_model(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"), F.col("toxic_pred").alias("predicted"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mix of all sources by weight."""
    return mixing.mix_documents(read_table(spark, tables_dir, "documents"))
