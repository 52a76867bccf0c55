"""One job per operator of this subpackage over a folder of input tables.

Each takes a session and the folder that holds ``documents``, ``labels`` and ``embeddings``
as Parquet tables, and returns one row per row of its table. Texts are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm import (
    alignment, bpe, fingerprints, mixing, packing, passages, ppm, quality, shingle_join, surrogates, toxicity, vector_neighbours,
    whitening,
)
from tallyclean.llm.byte_tokens import read_tokenizer
from tallyclean.sources.tables import read_table


def bucket_of(doc_id: str, buckets: int) -> Column:
    """A fixed share of the documents: crc32 of the id as text, modulo ``buckets``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(buckets))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from each document because they repeat elsewhere, and a digest of the rest."""
    found = passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, and whether it is kept (0.5 or more)."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.score_quality(docs, read_table(spark, root, "labels"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), count="n_replaced")


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of the embeddings."""
    return vector_neighbours.near_vectors(read_table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a byte model and under word frequencies, both
    learned from the documents that are not held out. All languages share one byte model: it
    needs half the room of one model per language, for about 2% more bits on held-out text."""
    docs = read_table(spark, root, "documents")
    held_out = bucket_of("doc_id", 7) == 2
    scores = ppm.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents that are not in the held-out quarter."""
    labels = read_table(spark, root, "labels").where(bucket_of("doc_id", 4) != 2)
    return toxicity.train_toxicity(read_table(spark, root, "documents"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, and the prediction at 0.3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, root))
    return scored.select("doc_id", (bucket_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80% or more."""
    return shingle_join.similar_documents(read_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, root, "documents"))


def tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the decoded text."""
    found = bpe.encode_and_decode(read_table(spark, root, "documents"), bpe.read_definition(tokenizer_dir))
    return bpe.digests(found)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four directions of largest variance, scaled to unit variance."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's byte-level tokens line up with its word pieces, and how common the
    linked id pairs are in the corpus."""
    files = [read_tokenizer(tokenizer_dir, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    found = alignment.align_tokenizers(read_table(spark, root, "documents"), *files, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents' tokens packed into sequences of at most 1024."""
    return packing.pack_documents(read_table(spark, root, "documents"), read_tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))
