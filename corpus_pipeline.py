"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and is materialized to shared
storage before the next one reads it. All stages but the last preserve their input columns, including any extra ones.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cli import main
from orderloom.llm import exact_dedup, pii, quality, queries, simhash
from orderloom.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts using a classifier trained on the labelled documents in `sf_dir`."""
    return quality.drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping a single row with the largest doc_id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each SimHash near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and adjust n_chars to match. No rows are dropped, and null text stays null."""
    pseudonymised_df = pii.pseudonymise(
        docs.select("text", F.struct("*").alias("row")),
        queries.get_pseudonym_key(spark),
        None,
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.col("row.n_chars") + F.length("text") - F.length("row.text")
        )
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text becomes a single end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing assignment of each cleaned chunk."""
    return _apply_stages(STAGES, spark, sf_dir)


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the filtered, deduplicated and pseudonymised documents, before packing."""
    return _apply_stages(STAGES[:-1], spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned corpus as training input, with one row of token ids per packed sequence."""
    return queries.token_sequences(clean_documents(spark, sf_dir))


def _apply_stages(
    stages: list[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    sys.exit(
        main(
            offered={
                job.__name__: job for job in (run, clean_documents, training_sequences)
            }
        )
    )
