"""From raw documents to packed training sequences, in stages that are stored one after another.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlog.llm.language import keep_identified
from hitlog.llm.mixing import mix_sources
from hitlog.llm.packing import pack_documents
from hitlog.llm.quality import keep_good
from hitlog.llm.queries import vocabulary_path
from hitlog.llm.similar_texts import drop_similar
from hitlog.sources.tables import read_table, stored


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs)


def judge(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to their source's weight and shuffle them."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", identify),
    ("quality", judge),
    ("near_copies", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each one's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
