"""Tests that batch jobs which maintain tables are idempotent and support incremental loads."""

from datetime import date, datetime

from pyspark.sql import functions as F

from kerbcount.definitions import definition
from kerbcount.plans.history.archive import Archive, archive_upsert
from kerbcount.plans.history.incremental import refresh_totals
from kerbcount.plans.history.ingest import history_ingest
from kerbcount.plans.volumes.totals import daily_station_totals
from kerbcount.sources.tables import read_table
from tests.support import assert_same_table, history_line, query, rows, write_tables


def test_ingest_overwrites_previous_load_and_accounts_for_every_line(
    spark, sample_dir, awkward_dir, tmp_path
):
    history_ingest(spark, sample_dir, str(tmp_path))
    loaded = history_ingest(spark, awkward_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "lines" / "verdict=quarantine"))
    lines = read_table(spark, awkward_dir, "history_lines")
    skipped = lines.filter(F.col("value").startswith("holiday"))

    line_id_groups = [
        rows(df.select("line_id")) for df in (loaded, quarantined, skipped)
    ]
    assert all(line_id_groups)
    assert sorted(sum(line_id_groups, [])) == rows(lines.select("line_id"))
    assert quarantined.filter("reason IS NULL OR file_id IS NULL").isEmpty()


def test_archive_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    archive_upsert(spark, awkward_dir, str(tmp_path))
    rerun_df = archive_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_table(rerun_df, query(awkward_dir, definition("archive_upsert")))
    assert {row[-1] for row in rows(rerun_df)} == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }


def test_merging_older_upload_does_not_overwrite_newer_record(spark, tmp_path):
    ts = datetime(2024, 5, 1, 8)

    def make_uploads_df(day, *lines):
        metadata = {"file_id": day, "uploaded_ts": datetime(2025, 1, day)}
        records = [
            metadata | {"line_id": n, "station_id": station, "value": text}
            for n, (station, text) in enumerate(lines)
        ]
        data_dir = write_tables(tmp_path / f"day{day}", history_lines=records)
        return read_table(spark, data_dir, "history_lines")

    reading = {
        "station_id": 1,
        "date_time": ts,
        "weather_main": "Fog",
        "traffic_volume": 10,
    }
    archive = Archive(spark, str(tmp_path / "archive"))
    initial_data_dir = write_tables(tmp_path / "old", readings=[reading])
    archive.create(read_table(spark, initial_data_dir, "readings"))
    archive.merge(make_uploads_df(3, (1, history_line("Fog", ts, 30))))
    invalid_lines = [
        (None, history_line("Fog", ts, 1)),
        (1, history_line("Fog", "soon", 1)),
    ]
    archive.merge(make_uploads_df(2, (1, history_line("Fog", ts, 20)), *invalid_lines))

    assert rows(archive.read()) == [(1, ts, "Fog", 30, "updated")]
    assert rows(
        spark.read.parquet(str(tmp_path / "archive" / "quarantine")).select("reason")
    ) == [
        ("The upload names no station",),
        ("date_time is not a real date and time",),
    ]


def test_incremental_refresh_resumes_from_partial_month_without_older_uploads(
    spark, awkward_dir, tmp_path
):
    uploads = read_table(spark, awkward_dir, "history_lines")
    month = F.date_format(F.col("uploaded_ts").cast("date"), "yyyy-MM")
    is_initial_load = (month < "2025-02") | (
        (month == "2025-02") & (F.col("file_id") == 1)
    )
    refresh_totals(uploads.filter(is_initial_load), str(tmp_path))
    for _ in range(2):
        totals_df = refresh_totals(uploads.filter(month >= "2025-02"), str(tmp_path))
        assert_same_table(
            totals_df, query(awkward_dir, definition("incremental_report_refresh"))
        )


def test_daily_totals_overwrite_only_reprocessed_dates(spark, tmp_path):
    def run_daily_totals(name, volumes):
        readings = [
            {
                "station_id": station,
                "date_time": datetime(2024, *day),
                "traffic_volume": volume,
            }
            for station, day, volume in volumes
        ]
        data_dir = write_tables(tmp_path / name, readings=readings)
        totals_df = daily_station_totals(spark, data_dir, str(tmp_path / "totals"))
        return rows(totals_df.select("station_id", "count_date", "total_volume"))

    run_daily_totals(
        "first", [(1, (1, 31), 10), (1, (2, 1), 20), (1, (2, 2), 30), (2, (2, 2), 40)]
    )
    assert run_daily_totals("recount", [(1, (2, 2), 35)]) == [
        (1, date(2024, 1, 31), 10),
        (1, date(2024, 2, 1), 20),
        (1, date(2024, 2, 2), 35),
    ]
