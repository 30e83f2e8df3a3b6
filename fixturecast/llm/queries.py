"""The corpus operators with their production settings, each over the whole of its table.

Every function takes the session and the folder that holds the tables. Vocabulary files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.llm.byte_codec import decode_ids, encode_texts
from fixturecast.llm.centroids import cluster_vectors
from fixturecast.llm.exact_search import exact_top_k
from fixturecast.llm.language import LanguageModel, fit_languages, identify_languages
from fixturecast.llm.main_text import extract_main_text
from fixturecast.llm.mixing import mix_sources, repeating_weights
from fixturecast.llm.near_search import near_top_k
from fixturecast.llm.packing import pack_texts
from fixturecast.llm.quality import QualityModel, fit_quality, score_quality, statistics
from fixturecast.llm.resampling import resample
from fixturecast.llm.simhash import near_duplicates
from fixturecast.llm.stored import stored
from fixturecast.llm.token_counts import count_tokens
from fixturecast.llm.token_files import read_token_files, write_token_files
from fixturecast.llm.vectors import usable
from fixturecast.session import ensure_checkpoint_dir

WORD_VOCABULARY, PIECE_MODEL, BYTE_RANKS = "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    pieces = pack_texts(read_table(spark, folder, "documents"), vocabulary_file(WORD_VOCABULARY), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary_file(PIECE_MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = vocabulary_file(BYTE_RANKS)
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in the token files, read back from them."""
    documents = read_table(spark, folder, "documents")
    store = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token_files"
    files = write_token_files(documents, store, vocabulary_file(WORD_VOCABULARY), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the least doc_id of its group of near-duplicates."""
    groups = near_duplicates(read_table(spark, folder, "documents"), words=3, most_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def _share(column: str, parts: int) -> Column:
    """A fixed part of 0 to ``parts`` - 1 for each id, to hold rows out of training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % parts, F.lit(0))


def quality_model(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Learns from two thirds of the labelled documents."""
    known = labels.where(_share("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), "quality")
    return fit_quality(described.join(known, "id"), "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it was held out of training."""
    described = stored(statistics(read_table(spark, folder, "documents")), "statistics")
    model = quality_model(described, read_table(spark, folder, "labels"))
    return score_quality(described, model).select(
        F.col("id").alias("doc_id"),
        (_share("id", 3) == 1).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def language_model(documents: DataFrame) -> LanguageModel:
    """Learns from a bounded sample of four fifths of the documents that name their language."""
    return fit_languages(documents.where(_share("doc_id", 5) != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, and whether the document was held out of training."""
    documents = read_table(spark, folder, "documents")
    found = identify_languages(documents, language_model(documents))
    return found.select("doc_id", (_share("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "bits_per_letter", "rejected")


def closest_quantised(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest integer inner products for every hundredth embedding, over all others."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    vectors = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select("vec_id", steps.alias("steps"))
    found = exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), 10, "vec_id", "steps")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one, over all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = near_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20, id_column="vec_id", vector_column="embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2 and 3 in turn."""
    documents = read_table(spark, folder, "documents")
    mix = mix_sources(documents, repeating_weights(documents, (1, 2, 3)), most=3.0)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place in a draw of 5 % by likeness."""
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=5, least_words=20)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 40, after 5 rounds of moving the centroids."""
    return cluster_vectors(read_table(spark, folder, "embeddings"), k=40, rounds=5)
