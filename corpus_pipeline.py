"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.llm import bpe, mixing, near_duplicates, quality_rules, secret_scan
from graphkiln.llm.queries import MIX_BLOCK_SIZE, load_vocabulary
from graphkiln.llm.tables import text_or_empty
from graphkiln.queries.tables import read
from graphkiln.storage import Workspace


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Null and empty texts are dropped; duplicates get the same result."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and by five-word shingle similarity (threshold 0.8), keeping the lowest id in each cluster.

    Rows with a null id or no words are not clustered and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs, Workspace(spark))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped; null text stays null and gets a null length."""
    model = secret_scan.train_token_model(secret_scan.generate_labelled_tokens(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights, downsampling large ones. Null counts as a separate source."""
    shares = mixing.compute_temperature_shares(docs, block_size=MIX_BLOCK_SIZE)
    return mixing.mix_sources(docs, shares, Workspace(spark), block_size=MIX_BLOCK_SIZE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and whether they decode back to the original text. Null text has no tokens."""
    return bpe.round_trip(docs, load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising intermediate results in shared storage."""
    workspace = Workspace(spark)
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    docs = workspace.save(first_stage(spark, read(spark, sf_dir, "documents"), sf_dir))
    for _, stage in middle_stages:
        docs = workspace.advance(docs, stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
