"""Cases where a job once stopped early, kept rounding noise, or met leftovers of an interrupted run."""

from __future__ import annotations

import numpy as np
import pytest

from homelens import session
from homelens.operators import chart_data, profiling
from homelens.sources import files


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(k), None if k == 3 else k * 2.0) for k in range(50)], "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in profiling.correlation_pairs(df, ["a", "b", "c"]).collect()}
    assert r[("b", "a")] is None and r[("c", "a")] is None and r[("c", "b")] == pytest.approx(1)


def test_scatter_of_no_rows_has_the_usual_columns(spark):
    rows = spark.createDataFrame([(1, 1.0, 2.0, 3.0)], "f int, x double, y double, v double")
    full, none = (chart_data.scatter_bins(d, "x", "y", "v", "f") for d in (rows, rows.limit(0)))
    assert none.columns == full.columns and none.count() == 0


def test_partial_copy_is_computed_anew(spark, tmp_path):
    path = tmp_path / "stored"
    path.mkdir()
    (path / "part-00000.parquet").write_bytes(b"cut off")
    runs = []

    def compute():
        runs.append(1)
        return spark.range(5)

    assert [files.cached_table(spark, str(path), compute).count() for _ in range(2)] == [5, 5]
    assert len(runs) == 1 and (path / "part-00000.parquet").exists()


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(Session())
