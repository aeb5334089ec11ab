"""End-to-end tests for the warehouse CLI."""

import re
from pathlib import Path

from tallyhouse.cli import QUERIES, main
from tests.builders import EXPORT_SCHEMAS, utc_time, day, rate, transaction, write_table
from tests.compare import assert_rows


def test_commands_load_repair_and_report(spark, tmp_path, files, topic, capsys):
    root = str(tmp_path / "warehouse")
    landing = str(files.root)
    recording = str(topic.folder)
    files.put_users(1)
    files.put(
        "exchange_rates/day=2026-05-01/rates.jsonl",
        rate(utc_time("05-01"), punk=2, rub=4),
    )
    files.put_slot("10-00", transaction(1, currency="PUNK"), transaction(2, user_id=2))
    # Synthetic truncated JSON line.
    files.put_slot("10-10", '{"transaction_id":')
    topic.send(transaction(3, currency="RUB"))
    updates_path = tmp_path / "updates.parquet"
    write_table(
        updates_path,
        EXPORT_SCHEMAS["user_updates"],
        [(1, 2, "u", 0, utc_time("05-02"))],
    )

    assert main(["init", root]) == 0
    assert main(["validate", landing]) == 0
    assert "failed" in capsys.readouterr().out
    assert main(["load-daily", root, landing, "--first", "2026-05-01"]) == 0
    assert main(["load-slots", root, landing, "--last", "2026-05-01T10:00"]) == 0
    assert main(["load-slots", root, landing]) == 1
    assert main(["stream", root, "--recording", recording]) == 0
    assert main(["update-users", root, str(updates_path)]) == 0
    assert main(["compact", root]) == 0

    capsys.readouterr()
    assert main(["sql", root, "SELECT revenue_tgrk FROM mart_revenue_daily"]) == 0
    assert "175.0" in capsys.readouterr().out
    output_path = str(tmp_path / "report")
    assert main(["report", "mart_revenue_daily", root, "--output", output_path]) == 0
    assert_rows(spark.read.parquet(output_path), [(day("05-01"), 3, 175.0)])


def test_every_named_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == list(QUERIES)
