"""Corpus preprocessing pipeline: language filtering, document and passage deduplication, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wattweave.llm import (
    byte_bpe,
    language_id,
    mixing,
    near_duplicates,
    repeated_passages,
)
from wattweave.llm.groups import materialize
from wattweave.llm.queries import BYTE_RANKS_FILE, read_corpus
from wattweave.llm.vocabularies import vocabulary_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the labelled rows, then drop any row whose text has no letters or an ambiguous language."""
    return language_id.filter_unambiguous_language(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are retained."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of at least 100 bytes, drop documents left empty, and update ``n_chars``."""
    return repeated_passages.drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, keeping its id, to match the source weights. Texts with no words are dropped."""
    return mixing.sample_mixture(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null text) and flag whether they decode to the original text."""
    tokens = byte_bpe.encode_and_decode("text", vocabulary_path(BYTE_RANKS_FILE))
    return docs.select(
        "doc_id", "lang", "source", "text", tokens.alias("tokens")
    ).select(
        "doc_id",
        "lang",
        "source",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
