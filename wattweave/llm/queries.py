"""Queries that run the corpus operators with production parameters, given a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from wattweave.llm import (
    byte_bpe,
    embedding_duplicates,
    language_id,
    mixing,
    near_duplicates,
    prefix_counts,
    pseudo_likelihood,
    repeated_passages,
    url_filter,
)
from wattweave.llm.vocabularies import vocabulary_path
from wattweave.sources.inputs import table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.fit_language_model(docs.filter(~col("held_out")))
    predictions = docs.withColumn("found", language_id.identify_language("text", model))
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with SHA-256 digests of the token ids and the decoded bytes."""
    tokens = byte_bpe.encode_and_decode("text", vocabulary_path(BYTE_RANKS_FILE))
    encoded = read_corpus(spark, data_dir).select("doc_id", tokens.alias("tokens"))
    return encoded.select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict (allow by default)."""
    rule_index = url_filter.build_rule_index(
        spark.createDataFrame(
            list(URL_RULES), "host string, path string, verdict string"
        )
    )
    decisions = read_corpus(spark, data_dir, "pages").select(
        "page_id",
        url_filter.url_host("url").alias("host"),
        url_filter.url_path("url").alias("path"),
        url_filter.match_url_rule("url", rule_index).alias("decision"),
    )
    return decisions.select("page_id", "host", "path", "decision.*")


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating repeated 100-byte substrings removes from each document, with a digest of the rest."""
    docs_with_spans = repeated_passages.with_repeat_spans(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return docs_with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("repeats.kept")).alias("n_removed"),
        size("repeats.spans").cast("long").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (shingle similarity >= 0.8) and whether the document is kept."""
    return near_duplicates.find_duplicate_clusters(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights 3, 1, 2, ..., a 150% budget and at most two copies."""
    docs = read_corpus(spark, data_dir)
    return mixing.plan_mixture(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and pseudo-perplexity under a masked model trained on the corpus."""
    docs = read_corpus(spark, data_dir)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.fit_masked_model(docs)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds ``TOKEN_LIMIT``, and how many characters fit the limit."""
    counts = prefix_counts.prefix_token_counts(
        "text", vocabulary_path(WORD_TOKENIZER_FILE)
    )
    return (
        read_corpus(spark, data_dir)
        .select("doc_id", "text", counts.alias("counts"))
        .select(
            "doc_id",
            zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
            prefix_counts.total_tokens("counts").alias("n_tokens"),
            (prefix_counts.total_tokens("counts") > TOKEN_LIMIT).alias("over_limit"),
            prefix_counts.max_chars_within_budget("counts", TOKEN_LIMIT).alias(
                "chars_within_limit"
            ),
        )
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9), its connected component and whether it is kept."""
    return embedding_duplicates.find_duplicate_components(
        read_corpus(spark, data_dir, "embeddings")
    )
