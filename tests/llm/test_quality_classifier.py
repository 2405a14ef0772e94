"""Tests for text model accuracy on held-out labels and site-level shrinkage on a synthetic crawl."""

import random

import pytest
from pyspark.sql import functions as F

from graphkiln.llm import queries
from graphkiln.llm.quality_classifier import (
    QualityModel,
    classify_quality,
    extract_site_columns,
    train_quality_model,
)
from graphkiln.queries.tables import read
from tests.llm.support import index_by_first_column, generate_text, read_sample_rows
from tests.support import collect_rows

# Length is the only feature used: 60 words score high, 6 score low, and 20 fall on the decision boundary.
LENGTH_ONLY_MODEL = QualityModel((3.0, *[0.0] * 8), -9.1336, 0.5)
GOOD = generate_text(1, 60)
UNDECIDED = generate_text(1, 20)
BAD = generate_text(1, 6)


def make_crawl_df(spark, texts_by_site: dict):
    pages = [
        (f"http://{site}/page", text)
        for site, texts in texts_by_site.items()
        for text in texts
    ]
    docs_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)],
        "doc_id long, url string, text string",
    )
    return docs_df.withColumns(extract_site_columns(F.col("url")))


def classify_borderline_docs(spark, work, texts_by_site: dict) -> dict:
    docs_df = make_crawl_df(
        spark, {site: [*texts, UNDECIDED] for site, texts in texts_by_site.items()}
    )
    classified_df = classify_quality(docs_df, LENGTH_ONLY_MODEL, work)
    return {
        f"{row.host}/{row.path}": row
        for row in classified_df.collect()
        if abs(row.text_score - 0.5) < 0.01
    }


def test_site_prior_shifts_borderline_docs_by_strength_of_evidence(
    spark, work, either_scale
):
    texts_by_site = {
        "good.org/a": [GOOD] * 45 + [BAD] * 5,
        "good.org/b": [GOOD] * 45 + [BAD] * 5,
        "good.org/forum": [GOOD] * 8 + [BAD] * 32,
        "good.org/new": [],
        "bad.org/a": [GOOD] * 5 + [BAD] * 60,
        "bad.org/new": [],
        "sparse.org/a": [GOOD],
        "unknown.org/a": [],
    }
    quality = {
        site: row.quality
        for site, row in classify_borderline_docs(spark, work, texts_by_site).items()
    }
    assert quality["unknown.org/a"] == pytest.approx(0.5, abs=0.02)
    assert quality["good.org/a"] > quality["sparse.org/a"] > quality["unknown.org/a"]
    assert quality["good.org/new"] > 0.6 and quality["bad.org/new"] < 0.2
    assert quality["good.org/forum"] < 0.35


def test_sampling_noise_between_sites_has_little_effect(spark, work):
    rng = random.Random(9)
    texts_by_site = {
        f"host{i}.org/{path}": rng.choices([GOOD, BAD], k=4)
        for i in range(150)
        for path in "ab"
    }
    borderline_rows = classify_borderline_docs(spark, work, texts_by_site).values()
    assert all(row.quality == pytest.approx(0.5, abs=0.1) for row in borderline_rows)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, work):
    input_rows = [
        (1, None, None, None, "x"),
        (2, " ", "h", None, "x"),
        (None, generate_text(2, 50_000), None, "p", None),
    ]
    input_rows += [(3, GOOD, "h", "p", "x")] * 2
    docs_df = spark.createDataFrame(
        input_rows, "doc_id long, text string, host string, path string, quality string"
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (2, 0), (3, 1), (3, 1), (None, 1), (3, None)],
        "doc_id int, quality int",
    )
    rows = (
        classify_quality(docs_df, LENGTH_ONLY_MODEL, work).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.kept) for row in rows] == [
        (None, True),
        (1, False),
        (2, False),
        (3, True),
        (3, True),
    ]
    assert rows[3] == rows[4]
    assert train_quality_model(docs_df, labels_df).base_rate == 2 / 5
    untrained_model = train_quality_model(docs_df.limit(0), labels_df)
    assert untrained_model == train_quality_model(
        docs_df, labels_df.limit(0)
    ) and not any(untrained_model.weights)
    assert collect_rows(classify_quality(docs_df.limit(0), untrained_model, work)) == []


def test_model_meets_per_class_recall_on_held_out_labels(spark, work, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.001", "sf0.01")
    docs_df = read(spark, larger_sample_dir, "documents")
    labels_df = read(spark, larger_sample_dir, "labels")
    model = train_quality_model(
        docs_df, labels_df.filter(F.col("doc_id") % 2 == 0), max_rows=180
    )
    rows_by_id = index_by_first_column(
        classify_quality(docs_df, model, work, host="source", path="lang")
    )
    held_out = [
        label
        for label in read_sample_rows(larger_sample_dir, "labels")
        if label["doc_id"] % 2
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.75)):
        is_correct = [
            rows_by_id[label["doc_id"]].kept == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_classifies_every_sample_document(spark, sample_dir):
    rows_by_id = index_by_first_column(queries.quality_posteriors(spark, sample_dir))
    assert sorted(rows_by_id) == sorted(
        doc["doc_id"] for doc in read_sample_rows(sample_dir, "documents")
    )
    assert all(
        0 < row.quality < 1 and row.kept == (row.quality >= 0.5)
        for row in rows_by_id.values()
    )
