"""The command-line runner runs a job on the session it finds."""

from __future__ import annotations

from stationwx.__main__ import main


def test_runner_prints_row_count(spark, small, capsys):
    main(["count_stations", small])
    out = capsys.readouterr().out
    assert "count_stations: 1 rows" in out


def test_runner_cleans_raw_files(spark, tiny, scratch, capsys):
    spark.read.parquet(f"{tiny}/observations.parquet").write.option("header", True).csv(f"{scratch}/csv")
    spark.read.parquet(f"{tiny}/station_lines.parquet").write.text(f"{scratch}/stations")
    main(["clean_observations_from_files", f"{scratch}/csv", f"{scratch}/out", "--stations", f"{scratch}/stations"])
    assert "clean_observations_from_files: " in capsys.readouterr().out
