"""Tests for the invariants of queries whose results are approximate or implementation-defined."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from graphkiln.queries import (
    audits,
    audits_sql,
    derived,
    derived_sql,
    loads,
    loads_sql,
    tables_sql,
)
from tests import model
from tests.support import assert_same_table, collect_rows, run_sql


def read_listed_pairs(data_dir):
    return collect_rows(run_sql(f"FROM {tables_sql.EDGE_LIST_PAIRS}", data_dir))


def assert_tag_positions(records, tag_id):
    next_pos = Counter()
    for part, pos, key_hex, vid, *_ in sorted(records, key=lambda record: record[2]):
        assert (part, pos, key_hex) == (
            model.partition(vid),
            next_pos[part],
            model.vertex_key(vid, tag_id).hex().upper(),
        )
        next_pos[part] += 1


def test_strict_loads_fail_with_error_message_or_load_all_rows(spark, data_dir):
    result = loads.bulk_load_edges_strict(spark, data_dir)
    assert_same_table(
        result.drop("error"), run_sql(loads_sql.STRICT_LOAD_COUNTS, data_dir)
    )
    assert all(bool(row.error) == (row.outcome == "failed") for row in result.collect())


def test_manifest_lists_every_file(spark, data_dir):
    result = loads.export_manifest(spark, data_dir)
    assert_same_table(
        result.drop("file_bytes", "file_size"),
        run_sql(loads_sql.PENDING_EXPORT_SIZES, data_dir),
    )
    for size, formatted_size in collect_rows(result.select("file_bytes", "file_size")):
        number, unit = formatted_size.split()
        assert (
            float(number) * {"B": 1, "kB": 1024}[unit] == pytest.approx(size, abs=1)
            and size > 0
        )


def test_range_split_files_are_balanced_and_disjoint(spark, data_dir):
    records = collect_rows(loads.range_split_export(spark, data_dir))
    expected = run_sql(loads_sql.PENDING_EXPORT, data_dir).select(
        ["key_hex", "value_hex", "part"]
    )
    assert sorted(record[:3] for record in records) == sorted(collect_rows(expected))
    positions_by_part = defaultdict(list)
    for _, _, part, file_no, pos in sorted(records):
        positions_by_part[part].append((file_no, pos))
    for positions in positions_by_part.values():
        rows_per_file = Counter(file_no for file_no, _ in positions)
        assert positions == [
            (file_no, pos)
            for file_no in range(4)
            for pos in range(rows_per_file[file_no])
        ]
        assert max(rows_per_file.values()) <= 0.3 * len(positions) + 2


def test_size_estimates_are_within_five_percent(spark, data_dir):
    estimated = sorted(collect_rows(audits.estimate_export_size(spark, data_dir)))
    exact = sorted(collect_rows(run_sql(audits_sql.EXACT_PARTITION_COUNTS, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_degree_quantiles_are_within_rank_tolerance(spark, data_dir):
    degrees_by_type = dict(collect_rows(run_sql(audits_sql.SORTED_DEGREES, data_dir)))
    result = collect_rows(audits.approx_degree_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == [
        (t, p) for t in sorted(degrees_by_type) for p in (500, 900, 990, 999)
    ]
    for edge_type, permille, vertex_count, max_degree, degree in result:
        degrees = degrees_by_type[edge_type]
        min_rank = max(1, math.floor((permille - 0.5) / 1000 * vertex_count))
        max_rank = math.ceil((permille + 0.5) / 1000 * vertex_count) + 1
        assert (vertex_count, max_degree) == (len(degrees), degrees[-1])
        assert degree in degrees[min_rank - 1 : max_rank]


def test_forecast_matches_least_squares_fit(spark, data_dir):
    result = audits.forecast_shard_bytes(spark, data_dir)
    counts_df = result.select("shard", "edge_records", "vertex_records")
    assert_same_table(counts_df, run_sql(audits_sql.INCOMING_SHARD_RECORDS, data_dir))
    file_stats = np.array(
        collect_rows(run_sql(audits_sql.STORED_FILE_SIZES, data_dir)), dtype=float
    ).reshape(-1, 3)
    coefficients = np.linalg.lstsq(file_stats[:, :2], file_stats[:, 2], rcond=None)[0]
    for _, edge_count, vertex_count, *estimates in collect_rows(result):
        assert estimates == pytest.approx(
            [*coefficients, coefficients @ (edge_count, vertex_count)]
        )


def test_sample_contains_all_records_for_ten_percent_of_pairs(spark, data_dir):
    def get_pair(record):
        return (
            (record["src"], record["dst"])
            if record["edge_type"] > 0
            else (record["dst"], record["src"])
        )

    sample = derived.sample_graph_export(spark, data_dir).drop("pos").toArrow()
    full = (
        run_sql(loads_sql.VERSIONED_EDGE_EXPORT, data_dir)
        .select(sample.column_names)
        .sort_by("key_hex")
    )
    sampled_pairs = {get_pair(row) for row in sample.to_pylist()}
    all_pairs = {get_pair(row) for row in full.to_pylist()}
    assert sample.sort_by("key_hex").to_pylist() == [
        row for row in full.to_pylist() if get_pair(row) in sampled_pairs
    ]
    assert (
        abs(len(sampled_pairs) - len(all_pairs) / 10)
        <= 1.5 * math.sqrt(len(all_pairs)) + 2
    )


def test_component_tags_match_reference_implementation(spark, data_dir):
    records = collect_rows(derived.load_component_tags(spark, data_dir))
    assert {record[3]: record[4:] for record in records} == model.connected_components(
        read_listed_pairs(data_dir)
    )
    assert_tag_positions(records, derived.COMPONENT_TAG)


def test_pagerank_tags_match_power_iteration(spark, data_dir):
    records = collect_rows(derived.load_pagerank_tags(spark, data_dir))
    expected = model.pagerank(read_listed_pairs(data_dir), iterations=20)
    assert {record[3]: record[4] for record in records} == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert_tag_positions(records, derived.PAGERANK_TAG)


def test_each_natural_key_gets_one_dense_id(spark, data_dir):
    id_rows = collect_rows(derived.assign_dense_ids(spark, data_dir))
    assert sorted(row[:2] for row in id_rows) == sorted(
        set(collect_rows(run_sql(derived_sql.NATURAL_KEY_USES, data_dir)))
    )
    assert sorted(row[2:] for row in id_rows) == [
        (vid, vid % 100 + 1) for vid in range(1, len(id_rows) + 1)
    ]


def test_extend_dense_ids_preserves_existing_ids_and_appends_new_ones(spark, data_dir):
    old_ids = {
        row[:2]: row[2]
        for row in collect_rows(
            run_sql("SELECT kind, hex(natural_key), vid FROM id_dictionary", data_dir)
        )
    }
    new_keys = set(collect_rows(run_sql(derived_sql.NATURAL_KEY_USES, data_dir))) - set(
        old_ids
    )
    max_id = max(old_ids.values(), default=0)
    id_rows = collect_rows(derived.extend_dense_ids(spark, data_dir))
    assert sorted(row[:2] for row in id_rows) == sorted({*old_ids, *new_keys})
    assert all(
        row[2] == old_ids.get(row[:2]) in (None, row[3]) and row[4] == row[3] % 100 + 1
        for row in id_rows
    )
    assert sorted(row[3] for row in id_rows if row[:2] in new_keys) == list(
        range(max_id + 1, max_id + len(new_keys) + 1)
    )


def test_relabelling_is_one_to_one_and_balanced(spark, data_dir):
    id_rows = collect_rows(derived.relabel_for_locality(spark, data_dir))
    assert sorted(row[0] for row in id_rows) == sorted(
        {vid for pair in read_listed_pairs(data_dir) for vid in pair}
    )
    assert len({row[1] for row in id_rows}) == len(id_rows)
    assert all(
        (part, old_part) == (model.partition(new_vid), model.partition(vid))
        for vid, new_vid, part, old_part in id_rows
    )
    assert all(
        size <= math.ceil(1.05 * len(id_rows) / 100)
        for size in Counter(r[2] for r in id_rows).values()
    )
