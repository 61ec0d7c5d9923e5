"""End-to-end CLI tests, from arguments to printed output. All personal data is fictional."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook import application
from rollbook.cli import main
from rollbook.jobs import JOBS
from rollbook.sources.feeds import SCHEMAS
from tests.support import arrow_table, assert_rows_equal, utc


@pytest.fixture
def rollbook(home, capsys):
    """Provide a function that runs a CLI command against the test location and returns its output lines."""

    def run(*args, status=0):
        assert main([*args, "--location", home.path]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).splitlines()

    return run


def test_jobs_command_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    )
    assert descriptions.keys() == JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_first_visit_is_inserted_after_seed_row(home):
    assert application.log_visit(home, "box", utc(2025, 1, 2, 3, 4, 5, 60_000)) == [
        "Вставлена запись: id=2, message='Hello from container box', at=2025-01-02 03:04:05.060000+00:00",
        "Всего записей в таблице visits: 2",
        "Последние 5 записей:",
        "  #2  Hello from container box  (2025-01-02 03:04:05.060000+00:00)",
        "  #1  База данных инициализирована  (2025-01-02 03:04:05.060000+00:00)",
    ]


def test_each_visit_adds_a_row(rollbook):
    rollbook("visit", "--host", "box")
    assert rollbook("visit", "--host", "box")[1] == "Всего записей в таблице visits: 3"
    assert rollbook("tables") == ["visits\t3"]
    assert "|  6|" in rollbook("sql", "SELECT sum(id) AS ids FROM visits")
    assert rollbook("compact") == []


def test_users_are_registered_reported_and_published(rollbook, home):
    assert rollbook(
        "users",
        "Орлова Вера,vera@example.test,31",
        "Again,vera@example.test,1",
        "Lee, Kim,kim,",
    ) == [
        "SELECT вернул 2 записей из таблицы users:",
        "-" * 55,
        " id  full_name            email                  age",
        "-" * 55,
        "  1  Орлова Вера          vera@example.test       31",
        "  3  Lee, Kim             kim                       ",
        "-" * 55,
        "Всего пользователей: 2",
    ]
    assert rollbook("pages")[0].endswith("site/pages: 1")
    assert "<td>Lee, Kim</td>" in Path(
        home.child("site/pages/0000/page-00000001.html")
    ).read_text("utf-8")


def test_failed_command_prints_error_and_exits_nonzero(rollbook):
    assert "There is no table" in rollbook("pages", status=1)[-1]
    assert any(
        "cannot be found" in line
        for line in rollbook("sql", "SELECT * FROM absent", status=1)
    )
    assert (
        rollbook("users", f"a,a,{2**31}", status=1)[-1]
        == "Nothing was loaded into users (age out_of_range: 1)."
    )


def test_job_uses_given_load_time_and_writes_output(spark, rollbook, awkward, tmp_path):
    output_dir = str(tmp_path / "result")
    now = "2026-01-01T03:00:00+03:00"
    rollbook(
        "run",
        "user_load_with_quarantine",
        "--data",
        awkward.path,
        "--now",
        now,
        "--output",
        output_dir,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("created_at").distinct(),
        [(utc(2026, 1, 1),)],
    )


def test_read_only_job_rejects_location_option(rollbook, empty, capsys):
    with pytest.raises(SystemExit):
        rollbook("run", "latest_visits", "--data", empty.path)
    assert "takes no --location" in capsys.readouterr().err


def test_application_starts_and_ingests_inbox_files(rollbook, home, empty):
    rollbook("start", "--data", empty.path)
    inbox = Path(home.child("inbox/visit_runs"))
    inbox.mkdir(parents=True)
    pq.write_table(
        arrow_table([(1, "box", "v1", None, utc(2025, 1, 1))], SCHEMAS["visit_runs"]),
        inbox / "a.parquet",
    )
    rollbook("follow", "visit_log", "--once")
    assert rollbook("tables") == ["users\t0", "visits\t2"]
