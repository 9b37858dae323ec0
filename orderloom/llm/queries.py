"""Queries that run each operator, with its production settings, over the full tables in a data directory.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`. Each job reads only the tables it needs.
"""

from __future__ import annotations

import hashlib
import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    bpe,
    exact_dedup,
    lm_scoring,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    url_filter,
)
from orderloom.llm.segmentation import train_unigram
from orderloom.llm.tasks import make_arrow_udf
from orderloom.llm.url_filter import ALLOW, BLOCK, Rule
from orderloom.session import ensure_min_partitions

log = logging.getLogger(__name__)

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 1024, 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
QUERY_EVERY, NEIGHBOURS = 20, 20
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Spark redacts a config value from its logs when the key contains "secret".
KEY_SETTING = "spark.orderloom.pii.secret"
TRIAL_KEY = "for trial runs only"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it if it has fewer input splits than there are cores."""
    return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key configured in `KEY_SETTING`, or log a warning and fall back to the public `TRIAL_KEY`."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set: these pseudonyms can be undone by anyone", KEY_SETTING
        )
    return key or TRIAL_KEY


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in `data_dir`, holding out one fifth of them."""
    labels = _read_labels(spark, data_dir, "quality").filter(~is_in_fold(5, 0))
    return quality.train_quality_model(
        spark.read.parquet(f"{data_dir}/documents.parquet"), labels
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with its token ids replaced by a checksum."""
    pieces = (
        _pieces(docs, tokenizer_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS).pieces


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the packed training sequences, each with its token ids and source documents."""
    return packing.assemble_sequences(
        packing.pack_pieces(_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS).pieces
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    vocab_path = bpe.vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    encoded = bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), vocab_path
    )
    return bpe.decode_ids(encoded, vocab_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(spark, _id_digests, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier trained on the rule-labelled URLs.

    `rules_path` points to a Parquet table of (verdict, host, path), of any size, that overrides `URL_RULES`.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = spark.read.parquet(rules_path) if rules_path else URL_RULES
    unigram = train_unigram(
        ensure_min_partitions(pages.select(F.col("html").alias("text"))),
        url_filter.UNWANTED_WORDS,
    )
    classifier = url_filter.train_url_classifier(
        url_filter.apply_rules(pages, rules), unigram
    )
    return url_filter.classify_urls(pages, rules, classifier)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, along with the type and span of each replacement."""
    pseudonymised = pii.pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 80% of the corpus and return full-model and unigram log10 probabilities per doc."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(5, 1)
    scores = lm_scoring.score_texts(
        docs, lm_scoring.train_language_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and bin-pack them into 1,024-token sequences, returning one row per piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 of all embeddings by inner product."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained with one third of the labels held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(3, 1)
    model = toxicity.train_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return how many documents have identical text and which of them is kept."""
    return exact_dedup.find_exact_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a weighted vote of its nearest labelled neighbours."""
    scored = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, is_in_fold(5, 0), QUALITY_THRESHOLD)


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.split_into_pieces(
        docs,
        bpe.vocabulary_path(BYTE_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _id_digests(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
