"""End-to-end pipeline tests on a small corpus that exercises every stage."""

from collections import Counter

import numpy as np

import corpus_pipeline
from graphkiln.llm.bpe import Decoder
from graphkiln.llm.queries import load_vocabulary
from tests.llm.support import index_by_first_column, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, position int"
# This is a dummy token, not a real credential.
TEXT_WITH_SECRET = generate_text(3) + ' token = "0123456789abcdef0123"'


def run_on(spark, data_dir, docs):
    docs_df = spark.createDataFrame(
        [(doc_id, text, None, source, None, "x", 0) for doc_id, text, source in docs],
        SCHEMA,
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run_pipeline(spark, str(data_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    docs = [
        (1, generate_text(1), "small"),
        (1, generate_text(1), "small"),
        (2, generate_text(1) + " again", "small"),
    ]
    docs += [
        (3, TEXT_WITH_SECRET, "small"),
        (4, None, "small"),
        (5, "", "small"),
        (6, generate_text(6).upper(), "small"),
    ]
    docs += [(None, generate_text(7, 50_000), None)]
    docs += [(doc_id, generate_text(doc_id), "large") for doc_id in range(100, 300)]
    docs += [(doc_id, generate_text(doc_id), "medium") for doc_id in range(300, 340)]
    rows_by_id = index_by_first_column(run_on(spark, tmp_path, docs))

    source_counts = Counter(row.source for row in rows_by_id.values())
    assert set(rows_by_id) - set(range(100, 340)) == {1, 3, None}
    assert source_counts["medium"] == 40 and 140 < source_counts["large"] < 180
    decode = Decoder(load_vocabulary())
    assert decode(np.array(rows_by_id[1].token_ids)) == generate_text(1)
    assert (
        decode(np.array(rows_by_id[3].token_ids))
        == generate_text(3) + ' token = "[REDACTED]"'
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in rows_by_id.values()
    )


def test_filter_stages_preserve_schema_of_empty_corpus(spark, work):
    docs_df = spark.createDataFrame([], SCHEMA)
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = work.save(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
    assert final_stage(spark, docs_df, "").isEmpty()
