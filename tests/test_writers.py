"""Writing jobs: resumable request batches and per-model centre text folders."""

from __future__ import annotations

import glob
import os

import pytest
from kstable.session import read_table


def test_clean_point_tables_account_for_every_point(spark, data_dir, tmp_out):
    from kstable.sources import points as point_source

    base = os.path.join(data_dir, "odd")
    raw, sets = read_table(spark, base, "vector_points"), read_table(spark, base, "vector_sets")
    paths = point_source.write_clean_points(raw, sets, os.path.join(tmp_out, "points"))
    clean = spark.read.parquet(paths["clean"])
    quarantine = spark.read.parquet(paths["quarantine"])
    assert clean.count() == point_source.clean_vector_points(raw, sets).count()
    assert clean.count() + quarantine.count() == raw.select("point_id").distinct().count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null_vector", "empty", "non_finite", "ragged"}
    assert glob.glob(os.path.join(paths["clean"], "dataset_id=*"))
