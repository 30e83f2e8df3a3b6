"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and stores its result, so a stage is worked out once
and a lost machine costs no earlier one. ``run`` applies all stages to the table ``documents`` of a
folder; ``labels`` beside it marks good and bad documents for the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixturecast.llm.arrow import filter_slices
from fixturecast.llm.packing import pack_texts
from fixturecast.llm.quality import statistics, text_statistics
from fixturecast.llm.queries import WORD_VOCABULARY, language_model, quality_model, read_table, vocabulary_file
from fixturecast.llm.simhash import drop_near_duplicates
from fixturecast.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is under one half."""
    model = quality_model(stored(statistics(docs), "statistics"), read_table(spark, sf_dir, "labels"))
    return filter_slices(docs, "text", lambda texts: model.scores(text_statistics(texts)) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, and those unlike every language of the corpus."""
    model = language_model(docs)
    return filter_slices(docs, "text", lambda texts: ~model.judge(texts)[3])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=3, most_bits=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens, one row for each piece."""
    return pack_texts(docs, vocabulary_file(WORD_VOCABULARY), end_id=1)


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
