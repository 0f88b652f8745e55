"""A training corpus from raw documents, stage by stage.

Each stage takes the session, the rows its predecessor kept and the folder of
input tables, and returns a DataFrame.  ``run`` writes every stage's result
under the session's work folder and reads it back, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm import languages, mixing, near_duplicates, packing, surrogates
from keyledger.llm.queries import documents, surrogate_key
from keyledger.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that no language model trained on ``docs`` accepts."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    labels = languages.identify(rows, languages.train(docs), ("document",))
    return labels.where("not rejected").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets; ``n_chars`` follows the new text."""
    clean = surrogates.replace_entities(docs, surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return clean
    length = F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return clean.withColumn("n_chars", length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave documents until the sources have their weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences of at most 1024 tokens
    and 64 documents each, token ids included."""
    return packing.pack_documents(docs, max_pieces=64)


STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("PII", replace_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
