"""Streams that keep stored tables current, against the same results from all records at once."""

from __future__ import annotations

import os
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from homelens.plans import housing
from homelens.sources.tables import read_table, table_path
from homelens.streaming.county_month import run_county_month_stream
from homelens.streaming.keyed_table import KeyedTable
from homelens.streaming.latest import LATEST_SCHEMA
from homelens.streaming.refresh import run_extract_refresh


def record_files(spark, root: str, folder: str, low: float, high: float, files: int) -> None:
    """Add the estimate-error records between two shares of the id range as ``files`` files in id order."""
    records = spark.read.parquet(table_path(root, "predictions_2017"))
    least, most = records.agg(F.min("id"), F.max("id")).first()
    place = (F.col("id") - least) / (most - least + 1)
    part = records.where((place >= low) & (place < high))
    part.repartitionByRange(files, "id").write.mode("append").parquet(folder)


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k long, v string", "k", buckets=8)
    rows = spark.createDataFrame([(k, "old") for k in range(40)] + [(None, "old")], table.schema)
    assert table.read().count() == 0
    table.replace(table.touched_by(rows), rows, 0)
    assert sorted(table.read().collect(), key=str) == sorted(rows.collect(), key=str)
    one = spark.createDataFrame([(7, "new")], table.schema)
    touched = table.touched_by(one)
    assert len(touched) == 1 and 0 < table.read(touched).count() < 41
    table.replace(touched, one, 1)
    assert [d for d in os.listdir(tmp_path / "t" / "v_000000000001") if "=" in d] == [f"bucket_of_8={touched[0]}"]
    assert table.read(touched).collect() == one.collect()
    assert table.read(before=1).count() == 41 and table.holds(1) and not table.holds(2)
    table.replace(touched, one.limit(0), 2)  # a bucket that loses all its rows
    assert table.read(touched).count() == 0 and table.read().where("k = 7").count() == 0
    with pytest.raises(ValueError, match="bucket_of_8"):
        KeyedTable(spark, table.root, table.schema, "k", buckets=4).read()


@pytest.mark.parametrize("files", [1, 3])
def test_refreshed_extract_equals_the_whole_one_also_after_a_stop(spark, odd_dir, tmp_path, files):
    source, state, checkpoint = (str(tmp_path / d) for d in ("source", "state", "checkpoint"))
    record_files(spark, odd_dir, source, 0, 0.6, files)
    first = run_extract_refresh(spark, odd_dir, source, state, checkpoint, buckets=4).count()
    record_files(spark, odd_dir, source, 0.6, 1, files)
    got = run_extract_refresh(spark, odd_dir, source, state, checkpoint, buckets=4)
    expected = housing.property_extract(spark, odd_dir)
    assert got.columns == expected.columns and 0 < first < expected.count()
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_a_batch_stores_only_the_rows_that_it_changes(spark, odd_dir, tmp_path):
    source, state, checkpoint = (str(tmp_path / d) for d in ("source", "state", "checkpoint"))
    record_files(spark, odd_dir, source, 0, 1, 1)
    first = run_extract_refresh(spark, odd_dir, source, state, checkpoint, buckets=4)
    before, old = first.count(), first.orderBy("id", "prediction_id").first()
    # A later correction of one record, made up for the test.
    corrected = (old["prediction_id"], old["parcelid"], 0.5, date(2030, 1, 1))
    spark.createDataFrame([corrected], LATEST_SCHEMA).write.mode("append").parquet(source)
    rows = run_extract_refresh(spark, odd_dir, source, state, checkpoint, buckets=4).where(F.col("parcelid") == old["parcelid"])
    new = [(r["prediction_id"], r["parcelid"], r["logerror"], r["transactiondate"]) for r in rows.collect()]
    assert new and set(new) == {corrected}
    assert spark.read.parquet(f"{state}/extract/v_*").count() == before + len(new)


def test_county_month_stream_equals_pandas(spark, odd_dir, tmp_path):
    source, table, checkpoint = (str(tmp_path / d) for d in ("source", "table", "checkpoint"))
    properties = read_table(spark, odd_dir, "properties_2017")
    for low, high in ((0, 0.5), (0.5, 1)):
        record_files(spark, odd_dir, source, low, high, 2)
        result = run_county_month_stream(spark, source, properties, table, checkpoint)
    records = read_table(spark, odd_dir, "predictions_2017").toPandas().dropna(subset=["parcelid", "transactiondate"])
    homes = properties.select("id", "parcelid", "fips").toPandas().dropna(subset=["parcelid"])
    counties = homes.sort_values("id").groupby("parcelid").tail(1)[["parcelid", "fips"]]
    joined = records.drop_duplicates("id").merge(counties, on="parcelid")
    joined["month"] = pd.to_datetime(joined["transactiondate"]).dt.to_period("M").dt.to_timestamp().dt.date
    expected = {(None if pd.isna(f) else int(f), m): (len(g), g["logerror"].mean())
                for (f, m), g in joined.groupby(["fips", "month"], dropna=False)}
    got = {(r["fips"], r["month"]): (r["rows"], r["mean_logerror"]) for r in result.collect()}
    assert set(got) == set(expected)
    assert all(got[key] == pytest.approx(expected[key]) for key in got)


def test_county_month_stream_divides_its_state_into_few_parts(spark, odd_dir, tmp_path):
    source, table, checkpoint = (str(tmp_path / d) for d in ("source", "table", "checkpoint"))
    record_files(spark, odd_dir, source, 0, 1, 1)
    properties, before = read_table(spark, odd_dir, "properties_2017"), dict(spark.conf.getAll)
    run_county_month_stream(spark, source, properties, table, checkpoint, state_parts=3)
    assert dict(spark.conf.getAll) == before
    for operator in ("0", "1"):
        assert sorted(d for d in os.listdir(f"{checkpoint}/state/{operator}") if d.isdigit()) == ["0", "1", "2"]
