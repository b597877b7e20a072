"""Each query with reference SQL returns the same rows as DuckDB over the sf0.01 tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from kstable import oracle
from kstable.plans import datasets, partitions
from tests.compare import duck_rows, normalized

QUERY_FUNCS = {
    "current_partitions": partitions.current_partitions,
    "consensus_matrix": partitions.consensus_matrix,
    "ambiguity_score": partitions.ambiguity_score,
    "mean_consensus": partitions.mean_consensus,
    "consensus_cdf": partitions.consensus_cdf,
    "cosampling_report": partitions.cosampling_report,
    "inclusion_frequency": partitions.inclusion_frequency,
    "connectivity_density": partitions.connectivity_density,
    "cluster_members": partitions.cluster_members,
    "sample_overlap": partitions.sample_overlap,
    "clean_vector_points": datasets.clean_vector_points,
    "late_points_report": datasets.late_points_report,
    "point_count": datasets.point_count,
    "subsample_points": datasets.subsample_points,
    "duplicate_vectors": datasets.duplicate_vectors,
    "validate_centre_sets": datasets.validate_centre_sets,
    "parse_vector_lines": datasets.parse_vector_lines,
    "ingest_vector_lines": datasets.ingest_vector_lines,
    "quarantine_vector_lines": datasets.quarantine_vector_lines,
    "label_history": partitions.label_history,
    "connectivity_pairs": partitions.connectivity_pairs,
    "literal_score": partitions.literal_score,
    "consensus_scores_partitions": partitions.consensus_scores,
    "select_k_partitions": partitions.select_k,
}

TABLES = ["vector_sets", "vector_lines", "vector_points", "sweep_requests", "centre_sets", "partitions", "embeddings"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    if not os.path.isdir(base):
        pytest.skip(f"no tables at {base}")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("name", sorted(oracle.QUERIES))
def test_matches_reference_sql(spark, tables, name):
    base, con = tables
    df = QUERY_FUNCS[name](spark, base)
    got = normalized(df.collect())
    want = normalized(duck_rows(con, oracle.QUERIES[name], df.columns))
    assert len(got) == len(want)
    assert got == want
