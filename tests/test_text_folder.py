"""Folders of text files, which the tests write."""

from __future__ import annotations

import gzip
import random

import pytest

from kstable.plans import sweep
from kstable.plans.text_folder import consensus_kmeans_folder
from kstable.sources import text_folder
from kstable.sources.text_folder import read_text_folder


def _lines() -> list[str]:
    rng = random.Random(5)
    blobs = [(0, 0), (60, 0), (30, 50)]
    return [f"{x + rng.randint(-3, 3)} {y + rng.randint(-3, 3)}.5" for x, y in blobs for _ in range(30)]


def test_ids_do_not_depend_on_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_folder, "_CHUNK", 3)
    one, other = tmp_path / "one", tmp_path / "other"
    (one / "deeper").mkdir(parents=True)
    other.mkdir()
    lines = ["1 2", "1 2 ", "3 4d", *["5 6"] * 10, "x y", "", "7", "NaN 1"]
    (one / "a.txt").write_text("\n".join(lines[:5]) + "\n")
    (one / "deeper" / "b.csv").write_text("\r\n".join(lines[5:]))
    with gzip.open(other / "z.gz", "wt") as f:
        f.write("\n".join(reversed(lines)))
    points = [sorted(map(tuple, read_text_folder(spark, str(folder)).points.collect())) for folder in (one, other)]
    want = [("0:1 2", [1.0, 2.0]), ("1:1 2", [1.0, 2.0]), ("0:3 4d", [3.0, 4.0])] + [(f"{n}:5 6", [5.0, 6.0]) for n in range(10)]
    assert points[0] == points[1] == sorted(want)
    rejected = {r.line: r.reason for r in read_text_folder(spark, str(one)).rejected.collect()}
    assert rejected == {"x y": "format", "": "format", "7": "ragged", "NaN 1": "non_finite"}
    with pytest.raises(ValueError, match="can't be used"):
        read_text_folder(spark, str(one), strict=True)


def test_whole_method_on_a_folder(spark, tmp_path):
    lines = _lines()
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    (source / "all").write_text("\n".join([*lines, "no numbers here"]))
    with pytest.raises(ValueError, match="largest K"):
        consensus_kmeans_folder(spark, str(source), [2, 6], 5, 4)
    result = consensus_kmeans_folder(spark, str(source), [2, 3, 4], 0.8, 6, out_dir=out)
    ambiguity = {r.k: r.ambiguity for r in spark.read.parquet(f"{out}/scores").collect()}
    chosen = spark.read.parquet(f"{out}/chosen_k").first()["k"]
    assert ambiguity.keys() == {2, 3, 4} and chosen == min(ambiguity, key=lambda k: (ambiguity[k], k))
    sizes = [r["size"] for r in spark.read.parquet(f"{out}/centres").collect()]
    assert len(sizes) == chosen and sum(sizes) == len(lines)
    assert spark.read.parquet(f"{out}/partition").select("point_id").distinct().count() == len(lines)
    assert [r.reason for r in spark.read.parquet(f"{out}/rejected").collect()] == ["format"]


def test_many_points_are_scored_on_sampled_pairs(spark, tmp_path, monkeypatch):
    (tmp_path / "all").write_text("\n".join(f"{i % 7} {i * i % 11} {i % 400}" for i in range(1200)))
    exact, estimated = ([], [])
    for limit, scores in ((1200, exact), (1199, estimated)):
        monkeypatch.setattr(sweep, "EXACT_POINTS", limit)
        result = consensus_kmeans_folder(spark, str(tmp_path), [2, 3], 0.8, 5, tolerance=0.01)
        assert dict(result.sweep.labels.dtypes)["id"] == "bigint"
        scores += result.sweep.scores.orderBy("k").collect()
    for want, got in zip(exact, estimated, strict=True):
        assert abs(got.ambiguity - want.ambiguity) <= 0.01 and got.n_pairs < want.n_pairs
