"""End-to-end CLI tests, from landing files to dashboard panels."""

import pytest

from tests.rows import create_polls_df, readings, values
from wattledger.cli import main
from wattledger.schema import CHANGES, RECORDS
from wattledger.sources.database import DatabaseTable, embedded_database
from wattledger.sources.landing import write_landing_files
from wattledger.sources.table import Table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to a temporary directory and returns stdout."""

    def run_command(command: str, *extra_args: str) -> str:
        main([*command.replace("~", str(tmp_path)).split(), *extra_args], spark)
        return capsys.readouterr().out

    return run_command


def test_polls_to_daily_panel_end_to_end(spark, tmp_path, run):
    counters = {3600: 1, 7200: 3, 90000: 4, 93600: 9}
    payloads = [(ts, f'[{{"tm":{ts},"p1":{p1}}}]') for ts, p1 in counters.items()]
    write_landing_files(
        create_polls_df(spark, "seq body", *payloads), f"{tmp_path}/landing", "json"
    )

    assert "1970-01-02 02:00:00" in run(
        "ingest ~/landing ~/data/meter_readings --dry-run"
    )
    run("ingest ~/landing ~/data/meter_readings --dry-run --out ~/preview")
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 4
    run("create ~/data/meter_readings --folders day")
    run("summary build day ~/data ~/days")
    run("ingest ~/landing ~/data/meter_readings --checkpoint ~/checkpoint")
    assert "true" in run("summary check day ~/data ~/days")
    run("summary check day ~/data ~/days --out ~/stale")
    assert values(spark.read.parquet(f"{tmp_path}/stale"), "meter_id") == [(1,)]
    run(
        "summary refresh day ~/data ~/days --now 1970-01-02T12:00 --start-offset",
        "3 days",
    )
    run("panel day ~/data ~/days --zone UTC --now 1970-01-02T12:00 --out ~/panel")

    panel_df = spark.read.parquet(f"{tmp_path}/panel")
    assert values(panel_df, "time from_net") == [("1970-01-01", 2), ("1970-01-02", 5)]
    assert "5.000" in run("query today_usage ~/data --now 1970-01-02T12:00 --zone UTC")
    assert run("query last_14_days ~/data --days 3").count("|1 ") == 3
    power_output = run(
        "query average_power_panel ~/data --start 1970-01-01 --every", "1 day"
    )
    assert power_output.count("|1 ") == 2
    assert "row_count" in run("query duplicate_reading_ids ~/data")

    run("create ~/replica/meter_readings")
    run("add-key ~/replica/meter_readings")
    assert run("sync ~/data ~/replica") == "processed 4, inserted 4, skipped 0\n"
    assert (
        Table(spark, f"{tmp_path}/replica/meter_readings")
        .read()
        .filter("id > 0")
        .count()
        == 4
    )


def test_sync_and_maintenance_commands(spark, tmp_path, run):
    readings_df = readings(
        spark, "tm", ("2024-01-01",), ("2024-01-01",), ("2024-01-02",)
    )
    readings_df.write.parquet(f"{tmp_path}/old/meter_readings.parquet")
    run("create ~/new/meter_readings")
    assert run("sync ~/old ~/new") == "processed 3, inserted 2, skipped 1\n"
    run("compact ~/new/meter_readings")
    run("consolidate ~/new/meter_readings")
    assert "repeated_ids=0" in run("add-key ~/new/meter_readings --prefix B")
    assert "tm_month=2024-01-01" in run("unused-folders ~/new/meter_readings")
    run("create ~/third")
    assert "third: inserted 2" in run("sync-both ~/new/meter_readings ~/third")
    run("export ~/new ~/export")
    assert spark.read.parquet(f"{tmp_path}/export").filter("uid LIKE 'B%'").count() == 2


def test_copy_migrates_single_meter_database(spark, tmp_path, run):
    source_df = readings(
        spark, "tm net", ("2024-01-01", 1.5), ("2024-01-01", 1.5), (None, 2)
    )
    with embedded_database(spark) as url:
        DatabaseTable(spark, url, "old", connections=2).append(
            source_df.select("tm", "net")
        )
        command = f"copy {url} ~/data --database-table old --meter-id 9"
        run(command)
        with pytest.raises(FileExistsError):
            run(command)
    target_df = (
        Table(spark, f"{tmp_path}/data/meter_readings")
        .read()
        .filter("loaded_at IS NOT NULL")
    )
    assert values(target_df, "meter_id tm net") == [
        (9, *row) for row in values(source_df, "tm net")
    ]


def test_polls_to_database_panels_end_to_end(spark, tmp_path, run):
    payloads = [(ts, f'[{{"tm":{ts},"p1":{ts}}}]') for ts in (60, 67)]
    write_landing_files(
        create_polls_df(spark, "seq body", *payloads), f"{tmp_path}/landing", "json"
    )
    with embedded_database(spark) as url:
        for _ in range(2):
            run(f"ingest ~/landing {url} --state ~/ingest --load-id monday")
        assert DatabaseTable(spark, url, "meter_readings").read().count() == 2
        assert "7.000" in run(f"query today_usage {url} --now 1970-01-01T12:00")
        run(f"publish {url} ~/summaries --now 1970-01-01T12:00")
        assert "7.000" in run(
            f"panel day {url} ~/summaries/day_summary --now 1970-01-01T12:00"
        )


def test_mirror_backfill_and_archive_commands(spark, tmp_path, run):
    timestamps = [(f"1970-01-01 00:0{minute}",) for minute in (1, 2, 3)]
    write_landing_files(readings(spark, "tm", *timestamps), f"{tmp_path}/published")
    write_landing_files(
        create_polls_df(spark, "seq body", (1, '[{"tm":120,"wtr":4}]')),
        f"{tmp_path}/polls",
        "json",
    )
    run("mirror ~/published ~/copy --checkpoint ~/checkpoint")
    run("add-column ~/copy litres int --derived-as wtr*1000")
    assert run("backfill ~/polls ~/copy --fields wtr") == "1 readings gained a value\n"
    run("archive ~/copy ~/cold --before 1971-01-01")
    assert values(Table(spark, f"{tmp_path}/cold").rows(), "litres copies") == [
        (4000, 1)
    ]


def test_query_rejects_unsupported_option(run):
    with pytest.raises(SystemExit, match="does not take --zone"):
        run("query reading_gaps ~ --zone UTC")
