"""Queries that run each operator with its production settings on a directory of corpus tables.

==========  ==========================================
documents   ``doc_id, text, lang, source, n_chars``
labels      ``doc_id, quality``, for some documents
pages       ``page_id, url, html``
embeddings  ``vec_id, embedding``
==========  ==========================================

Intermediate tables stay in the shared directory until the process exits, because the results are read from them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphkiln.llm import (
    bpe,
    html_text,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    secret_scan,
)
from graphkiln.llm import top_k, url_filter, warc
from graphkiln.llm.minhash import SimilarityConfig
from graphkiln.queries.tables import read
from graphkiln.storage import Workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_BLOCK_SIZE = 4
SITE_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the corpus tokenizer's vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC, returning each page's record type and its full payload's size and digest."""
    workspace = Workspace(spark)
    warc.write_warc(
        read(spark, data_dir, "pages"), workspace.child("archives"), workspace
    )
    records = warc.read_warc(spark, workspace.child("archives"), workspace).select(
        "record_type",
        "record_id",
        "refers_to",
        F.col("key").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        workspace.save(records), ["page_id", "payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id",
        *[
            F.coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, whether it passes all rules, and which it fails."""
    evaluated = quality_rules.apply_rules(read(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(read(spark, data_dir, "documents"), load_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posterior probability of being high quality.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read(spark, data_dir, "documents")
    model = quality_classifier.train_quality_model(
        docs, read(spark, data_dir, "labels")
    )
    return quality_classifier.classify_quality(
        docs, model, Workspace(spark), host="source", path="lang"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five others with the highest quantized inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantized(F.col("embedding")).alias("vector")
    )
    matches = top_k.top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5, Workspace(spark)
    )
    return matches.withColumnRenamed("match_id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the site rules, falling back to the common patterns."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, url_filter.build_rule_table(spark, SITE_RULES), Workspace(spark)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning per-pattern counts, a digest of the pattern spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    model = secret_scan.train_token_model(secret_scan.generate_labelled_tokens(docs))
    scanned = secret_scan.find_secrets(docs, model, with_names=True)
    pattern_kinds = secret_scan.SECRET_KINDS[:-1]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    docs = read(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, Workspace(spark), SimilarityConfig(threshold=0.85)
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream that down-weights large sources, and whether it is included."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source")
    shares = mixing.compute_temperature_shares(docs, block_size=MIX_BLOCK_SIZE)
    return mixing.schedule_sources(
        docs, shares, Workspace(spark), block_size=MIX_BLOCK_SIZE
    )
