"""One question per function over a folder of Parquet tables, answered with the operators beside it."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.chat import format_conversations, read_turns, unescape
from hitlog.llm.collocations import find_collocations
from hitlog.llm.contamination import find_contamination
from hitlog.llm.conversation_repair import repair_conversations
from hitlog.llm.language import with_language
from hitlog.llm.main_text import extract_pages
from hitlog.llm.masked_scoring import score_documents
from hitlog.llm.mixing import mix_sources
from hitlog.llm.packing import pack_documents
from hitlog.llm.quality import with_quality
from hitlog.llm.similar_texts import similar_texts
from hitlog.llm.top_vectors import top_vectors, whole_numbers
from hitlog.sources.tables import read_table


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, repeated so that small sources gain weight, in a random order."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 embeddings most alike to every fiftieth one, by exact inner product."""
    rows = read_table(spark, sf_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_vectors(rows, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return with_language(read_table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near copies and how many documents are at least 0.8 similar to it."""
    return similar_texts(read_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "links", "copies")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is good, and which ones the classifier rejects."""
    return with_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 1024 tokens."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read turns and loss mask back from the output, and digest both."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, found in zip(formatted, spans):
            turns = read_turns(whole)
            loss = "".join(unescape(whole[s["start"] : s["end"]]) for s in found if s["loss"])
            every = "".join(f"{role}\n{text}\n" for role, text in turns)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (every, loss)]
            rows.append((len(turns), digests[0], len(loss), digests[1]))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    made = format_conversations(conversations)
    found = read_back.asNondeterministic()("formatted", "spans").alias("found")
    made = made.select("conv_id", found, F.length("formatted").cast("long").alias("formatted_chars"))
    return made.select("conv_id", "found.*", "formatted_chars")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well a masked language model of the corpus predicts every document."""
    return score_documents(read_table(spark, sf_dir, "documents"), vocabulary_path())


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    found = find_collocations(read_table(spark, sf_dir, "documents"), min_count=100, longest=5, top=2000)
    return found.select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """What is broken in each conversation, the edits that mend it, and a digest of the result."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    digest = F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    return repair_conversations(conversations).select("*", digest).drop("repaired")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items those are."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
