"""End-to-end tests for the CLI commands."""

import logging

import pytest
from pyspark.errors import AnalysisException

from kerbcount.catalog import jobs
from kerbcount.cli import main
from kerbcount.sources.storage import persistent_folder
from kerbcount.streaming import live
from tests.support import HEADER, history_line, rows, read_folder_text


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def history_file(tmp_path):
    def write_history(*readings):
        lines = [
            history_line(w, f"2012-10-02 {hour}:00:00", v) for hour, w, v in readings
        ]
        path = tmp_path / "history.csv"
        path.write_bytes("\r\n".join([HEADER, *lines]).encode())
        return path

    return write_history


def test_hourly_report_writes_single_sorted_file(command, history_file, tmp_path):
    source = history_file(
        ("10", "Clouds", 4516), ("09", "Clouds", 5545), ("11", "Clouds", 4767)
    )
    command("hourly-report", source, tmp_path / "out")
    assert len(list((tmp_path / "out").glob("part-*"))) == 1
    assert read_folder_text(tmp_path / "out") == (
        "09\t5545\n"
        "10\t4516\n"
        "11\t4767\n"
        "PEAK_HOUR\t09  (avg = 5545 vehicles/hour)\n"
        "LOWEST_HOUR\t10  (avg = 4516 vehicles/hour)\n"
    )


def test_min_max_use_truncated_means_and_break_ties_by_first_key(
    command, history_file, tmp_path
):
    volumes = [("01", 10), ("02", 10), ("02", 11), ("03", -3), ("04", -3), ("04", -4)]
    source = history_file(*[(hour, "Fog", volume) for hour, volume in volumes])
    command("hourly-report", source, tmp_path / "out")
    assert read_folder_text(tmp_path / "out").splitlines()[-2:] == [
        "PEAK_HOUR\t01  (avg = 10 vehicles/hour)",
        "LOWEST_HOUR\t03  (avg = -3 vehicles/hour)",
    ]


def test_single_weather_is_both_min_and_max_without_sum_overflow(
    command, history_file, tmp_path
):
    source = history_file(("06", "Rain", 2**31 - 1), ("07", "Rain", 2**31 - 1))
    command("weather-report", source, tmp_path / "out")
    assert read_folder_text(tmp_path / "out") == (
        "Rain\t2147483647\n"
        "HIGHEST_WEATHER\tRain  (avg = 2147483647 vehicles/hour)\n"
        "LOWEST_WEATHER\tRain  (avg = 2147483647 vehicles/hour)\n"
    )


@pytest.mark.parametrize("name", ["hourly-report", "weather-report", "export-wire"])
def test_fails_if_output_folder_exists(command, history_file, tmp_path, name):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-earlier").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command(name, history_file(("09", "Fog", 1)), tmp_path / "out")
    assert read_folder_text(tmp_path / "out") == "kept"


@pytest.mark.parametrize("paths", [[], ["in"], ["in", "out", "more"]])
def test_report_requires_exactly_two_paths(command, paths):
    with pytest.raises(SystemExit) as exc_info:
        command("hourly-report", *paths)
    assert exc_info.value.code == 2


def test_refresh_overwrites_existing_and_partial_output(
    command, history_file, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    command("refresh-reports", history_file(("01", "Fog", 1)), output_dir)
    (output_dir / "hourly" / "_temporary").mkdir()
    (output_dir / "hourly" / "_temporary" / "part-unfinished").write_text(
        "left by a stopped run"
    )
    command("refresh-reports", history_file(("05", "Snow", 9)), output_dir)

    assert read_folder_text(output_dir / "hourly").splitlines()[0] == "05\t9"
    assert read_folder_text(output_dir / "weather").splitlines()[0] == "Snow\t9"
    assert len(read_folder_text(output_dir).splitlines()) == 6
    assert "== weather ==\nSnow\t9\n" in capsys.readouterr().out


def test_refresh_fails_on_missing_input_and_keeps_existing_output(
    command, history_file, tmp_path
):
    command("refresh-reports", history_file(("01", "Fog", 1)), tmp_path / "out")
    original_output = read_folder_text(tmp_path / "out")
    with pytest.raises(AnalysisException):
        command("refresh-reports", tmp_path / "missing.csv", tmp_path / "out")
    assert read_folder_text(tmp_path / "out") == original_output


def test_ingest_parses_valid_lines_and_quarantines_invalid(
    spark, command, history_file, tmp_path
):
    command(
        "ingest", history_file(("09", "Fog", " 7"), ("10", "Fog", "")), tmp_path / "out"
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "lines" / "verdict=loaded"))
    assert rows(loaded_df.select("temp", "weather_main", "traffic_volume")) == [
        (280.0, "Fog", 7)
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "lines" / "verdict=quarantine")
    )
    reason = quarantine_df.first().reason
    assert reason.startswith("Expected 9 comma-separated fields, got 8 in: None,280")


def test_export_writes_valid_records_and_logs_count(
    command, history_file, tmp_path, caplog
):
    source = history_file(("09", " Grésil ", "+007"), ("10", "Fog", "many"))
    with caplog.at_level(logging.INFO, "kerbcount"):
        command("export-wire", source, tmp_path / "out")
    assert read_folder_text(tmp_path / "out") == "2012-10-02 09:00:00,Grésil,7\n"
    assert "Wrote 1 records" in caplog.text


def test_submitted_entries_are_appended_to_feed_or_quarantined(
    spark, command, tmp_path
):
    (tmp_path / "typed.txt").write_text(" t,Rain,8500 \n# note\n\nt,Rain\n")
    for _ in range(2):
        command(
            "submit-entries",
            tmp_path / "typed.txt",
            tmp_path / "feed",
            tmp_path / "rejects",
        )
    assert read_folder_text(tmp_path / "feed") == "t,Rain,8500\n" * 2
    rejected_row = ("t,Rain", "Expected 3 comma-separated fields, got 2 in: t,Rain")
    assert rows(spark.read.parquet(str(tmp_path / "rejects"))) == [rejected_row] * 2


def test_history_replay_prints_messages_and_exits(
    command, history_file, tmp_path, capsys, caplog
):
    source = history_file(
        ("09", "Fog", 7000), ("10", "Fog", "n/a"), ("11", "Fog", 1001)
    )
    with caplog.at_level(logging.INFO, "kerbcount"):
        command("replay-history", source, tmp_path / "out", "--print")
    stdout = capsys.readouterr().out
    assert stdout.count("CONGESTION ALERT") == 1
    assert stdout.count("  Fog                  -> 8001 vehicles\n") == 6
    assert "4000 vehicles/hour  (total processed: 2 records)" in stdout
    assert "2 records were sent" in caplog.text


def test_monitor_defaults_to_persistent_folder_and_no_echo(
    spark, command, monkeypatch, tmp_path
):
    apps = []
    monkeypatch.setattr(live, "run_live", lambda app, *_: apps.append(app))
    command("monitor", "--folder", tmp_path)
    assert (apps[0].folder, apps[0].echo) == (persistent_folder(spark, "monitor"), None)


@pytest.mark.parametrize("job", ["hourly_average", "history_ingest", "running_average"])
def test_run_writes_result_for_each_job_type(spark, command, sample_dir, tmp_path, job):
    command(
        "run",
        job,
        sample_dir,
        "--folder",
        tmp_path / "kept",
        "--result",
        tmp_path / "result",
    )
    assert (tmp_path / "kept").exists() == (job != "hourly_average")
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_lists_every_job_with_description(command, capsys):
    command("jobs")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(jobs())
