"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables as views named after them.  The statements
live beside the code of their queries; this module gathers them by name.
"""

from __future__ import annotations

from kstable.plans import datasets, partitions

QUERIES: dict[str, str] = {
    "current_partitions": partitions.CURRENT_LABELS_SQL,
    "consensus_matrix": partitions.CONSENSUS_MATRIX_SQL,
    "ambiguity_score": partitions.AMBIGUITY_SCORE_SQL,
    "mean_consensus": partitions.MEAN_CONSENSUS_SQL,
    "consensus_cdf": partitions.CONSENSUS_CDF_SQL,
    "cosampling_report": partitions.COSAMPLING_REPORT_SQL,
    "inclusion_frequency": partitions.INCLUSION_FREQUENCY_SQL,
    "connectivity_density": partitions.CONNECTIVITY_DENSITY_SQL,
    "cluster_members": partitions.CLUSTER_MEMBERS_SQL,
    "sample_overlap": partitions.SAMPLE_OVERLAP_SQL,
    "clean_vector_points": datasets.CLEAN_VECTOR_POINTS_SQL,
    "late_points_report": datasets.LATE_POINTS_REPORT_SQL,
    "point_count": datasets.POINT_COUNT_SQL,
    "subsample_points": datasets.SUBSAMPLE_POINTS_SQL,
    "duplicate_vectors": datasets.DUPLICATE_VECTORS_SQL,
    "validate_centre_sets": datasets.VALIDATE_CENTRE_SETS_SQL,
    "parse_vector_lines": datasets.PARSE_VECTOR_LINES_SQL,
    "ingest_vector_lines": datasets.INGEST_VECTOR_LINES_SQL,
    "quarantine_vector_lines": datasets.QUARANTINE_VECTOR_LINES_SQL,
    "label_history": partitions.LABEL_HISTORY_SQL,
    "connectivity_pairs": partitions.CONNECTIVITY_PAIRS_SQL,
    "literal_score": partitions.literal_score_sql(datasets.CLEAN_VECTOR_POINTS_SQL),
    "consensus_scores_partitions": partitions.consensus_scores_sql(datasets.CLEAN_VECTOR_POINTS_SQL),
    "select_k_partitions": partitions.select_k_sql(datasets.CLEAN_VECTOR_POINTS_SQL),
}
