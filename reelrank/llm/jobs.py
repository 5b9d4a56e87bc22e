"""Whole corpus jobs: each applies one operator, with its production settings, to its whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontamination, jaccard_join, language, packing, phrases, pii, quality, source_mix, substring_dedup, token_counts, toxicity, vector_codes, vector_search
from reelrank.session import read_table

QUERY_STEP = 20


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination(documents, benchmark).drop("text_key")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-scored other vectors for every vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return vector_search.exact_top_k(embeddings, embeddings.where(F.col("vec_id") % QUERY_STEP == 0).select("vec_id"), k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that an earlier one already has are gone."""
    return substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and how many documents are like it."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    documents = read_table(spark, data_dir, "documents")
    return pii.find_personal_data(documents, pii.fit_candidate_trees(documents))


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document as it is, and with its personal data replaced by its kind."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in pii.KINDS))
    # Of overlapping spans the first is replaced.
    found = documents.withColumn("spans", pii.base_spans(F.coalesce("text", F.lit("")), apart=True))
    edits = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.get(names, s["kind"]).alias("new")))
    return token_counts.token_counts(found.withColumn("edits", edits))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network fitted on the labelled ones."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is kept, by a model fitted on the rated ones."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality.fit_quality_model(documents, quality.grades(labels))
    return quality.grade_documents(documents.select("doc_id", "text"), model).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    return language.identify_languages(documents, language.fit_language_model(documents))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, documents rated good being likelier."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return source_mix.mix_sources(documents, source_mix.rating_weights(labels)).drop("source")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-byte code for every vector, and what it loses."""
    return vector_codes.encode_vectors(read_table(spark, data_dir, "embeddings"))
