"""Run files read from a folder, among files and folders of other kinds."""

import os

import pytest

from rows import assert_same_rows, spark_rows
from tables import run_body, write_tables
from terrasift.plans import runs
from terrasift.sources.runs import read_run_files


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_every_json_file_of_the_folder_and_no_other(spark, scratch):
    names = ["a b+c%20.json", "_begun.JSON", ".hidden.Json", "_x=1.json", "copy-1.json", "é.json"]
    for name in names:
        write(scratch, name, f"{name}\n  second line\n")
    for name in ["notes.txt", "_SUCCESS", ".a.json.crc", "sub/inner.json", "fraction=0.1/model.json/part-0.json", "_dir.json/x.json"]:
        write(scratch, name, "{}")
    got = {r.file_name: r.body for r in read_run_files(spark, scratch).collect()}
    assert got == {name: f"{name}\n  second line\n" for name in names}


def test_series_from_a_folder(spark, scratch):
    root, folder = scratch + "/tables", scratch + "/results"
    bodies = {"a.json": run_body(4, t_load=7.0), "_b.json": run_body(start_time="2026-01-06 10:00:00", t_load=8.0),  # later, so it wins
              "c.JSON": run_body(4, sample_fraction=0.2), "broken.json": run_body(4)[:40]}
    for name, body in bodies.items():
        write(folder, name, body)
    write_tables(spark, root, labels=[("16E/16G/2C", "Sixteen small")])
    got = runs.run_folder_series(spark, root, folder, scratch + "/unusable").collect()
    assert {r.label for r in got} == {"Sixteen small"} and {r.fraction_pct for r in got} == {10}
    assert len(got) == 5 and next(r.value for r in got if r.metric == "t_load") == 8.0
    assert [tuple(r)[:2] for r in spark.read.parquet(scratch + "/unusable").collect()] == [("broken.json", "malformed")]


def test_folder_and_table_choose_the_same_clusters(spark, small, scratch):
    for row in spark.read.parquet(small + "/run_files.parquet").collect():
        write(scratch, row.file_name, row.body)
    assert_same_rows(spark_rows(runs.cluster_choice(spark, small, scratch)), spark_rows(runs.cluster_choice(spark, small)))


def test_forecast_lies_on_the_line(spark, scratch):
    line = [run_body(sample_fraction=f, t_overall=20 + 300 * f) for f in (0.01, 0.05, 0.1)]
    single = [run_body(sample_fraction=0.1, t_overall=t, num_executors=8, data_path=None) for t in (5.0, 6.0)]
    files = [(f"{i}.json", body, None) for i, body in enumerate(line + line[:1] + single + [run_body(t_overall=None)])]
    write_tables(spark, scratch, run_files=files)
    got = {r.data_path: tuple(r)[1:] for r in runs.full_data_forecast(spark, scratch).collect()}
    assert got[None] == ("8E/16G/2C", 2, 0.1, None, None)
    assert got["survey/data"] == ("16E/16G/2C", 3, 0.1, pytest.approx(320), pytest.approx(320 * 32 / 3600))
