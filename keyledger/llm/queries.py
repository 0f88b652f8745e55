"""The training-data jobs over a folder of tables, with production settings.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, reads the whole table it is about, and returns one row per
document or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm import (
    alignment, languages, mixing, near_duplicates, near_vectors, packing, quality, repeats, resharding, surrogates,
    toxicity,
)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The key of surrogates: a session setting, so that it stays out of code."""
    return spark.conf.get("spark.keyledger.surrogateKey", "no key was set")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; a row per
    piece, with its place and the checksum of its tokens."""
    return packing.pack_documents(documents(spark, base_dir), keep_ids=False, read_marks=True).drop("ids")


def surrogate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return surrogates.replace_entities(documents(spark, base_dir), surrogate_key(spark))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language with models trained on two thirds of
    the labelled documents; ``held_out`` marks the other third."""
    docs = documents(spark, base_dir)
    held_out = languages.held_out(F.col("doc_id"), folds=3, fold=1)
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy",
                        "rejected")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2, 1 in turn: the words taken
    from each document."""
    return mixing.mix(documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by 0.8 or more."""
    return near_duplicates.near_duplicate_groups(documents(spark, base_dir))


def labelled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return documents(spark, base_dir).select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four fifths of
    the labelled documents; ``held_out`` marks the other fifth."""
    held_out = languages.held_out(F.col("doc_id"), folds=5, fold=0)
    model = toxicity.train(labelled_documents(spark, base_dir).where(~held_out))
    found = toxicity.score(documents(spark, base_dir), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted", "hits")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier; a digest of what
    stays of each document."""
    left = repeats.without_repeats(documents(spark, base_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by rules and by their likeness to the documents
    labelled as good."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return quality.judge(documents(spark, base_dir), labels.where("quality = 1"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all embeddings of equal label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))


def resharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of nearly equal bytes, moving the fewest
    bytes from their present files; a row per document, read from its shard."""
    text = F.col("document.text")
    return resharding.reshard(documents(spark, base_dir)).select(
        "document.doc_id", resharding.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers over all documents; a digest of each
    document's groups and links."""
    return alignment.align_documents(documents(spark, base_dir))
