"""End-to-end CLI tests, from ingesting raw payloads to running a search."""

import json
from datetime import datetime

import pytest

from tests.builders import KEYWORDS, NESTED_BOARD, collect_sorted, fetch, page
from vacancylake.cli import main
from vacancylake.sources.editions import get_current_snapshot_path


def test_ingests_json_lines_and_runs_search(spark, tmp_path, capsys):
    payloads = {"listings": [page(1, [1, 2])], "details": [fetch(1)], "attachments": []}
    for name, rows in payloads.items():
        lines = (json.dumps(row, default=datetime.isoformat) for row in rows)
        (tmp_path / name).write_text("\n".join(lines))
    (tmp_path / "keywords").write_text(json.dumps(KEYWORDS))
    store_arg = f"--store={tmp_path}/store"
    now_arg = "--now=2024-02-01"
    output_path = str(tmp_path / "found")
    landing_args = [
        "--file-format=json",
        *(f"--{name}={tmp_path / name}" for name in payloads),
    ]

    main(["register", store_arg, *landing_args])
    main(
        ["cycle", store_arg, now_arg, *landing_args, f"--taxonomy={tmp_path}/keywords"]
    )
    assert "inserted" in capsys.readouterr().out
    main(["check", store_arg])
    filter_args = ["--no-remote-job", "--max-age=30"]
    main(
        [
            "search",
            NESTED_BOARD,
            store_arg,
            now_arg,
            *filter_args,
            "--output",
            output_path,
        ]
    )

    result_df = spark.read.parquet(get_current_snapshot_path(spark, output_path))
    assert collect_sorted(result_df.select("vacancy_web_id", "title")) == [
        ("1", "Python developer")
    ]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", "anywhere"])
    assert "search_vacancies" in capsys.readouterr().err


def test_rejects_directory_without_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["check", f"--store={tmp_path}"])
