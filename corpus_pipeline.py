"""A corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes all documents that the stage before it kept. Results are written as Parquet
tables in the shared scratch folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from turnscribe.llm.chunked_bpe import RANKS_FILE, load_encoding, round_trip
from turnscribe.llm.language_vectors import in_learned_language
from turnscribe.llm.personal_data import without_personal_data
from turnscribe.llm.simhash_groups import without_near_duplicates
from turnscribe.llm.source_mixing import mixed_documents
from turnscribe.session import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or in none of the languages that the corpus is labelled with."""
    return in_learned_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every near-duplicate group."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins documents so that the sources meet their shares."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests that show the ids decode to the text."""
    return round_trip(docs, load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
