"""Test starting, stopping and resuming the refresh, mostly through the CLI."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from creelhouse.cli import main
from tests.support.failures import read_all_files


@pytest.mark.parametrize(
    "options",
    [
        ["--from-ods", "--from-warehouse"],
        ["--from-json", "files", "--from-marts"],
        ["--from-marts", "--no-report"],
        ["--retention", "-1"],
        ["--date", "30/06/2026"],
    ],
)
def test_invalid_options_exit_with_code_2(options, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        main(["refresh", str(tmp_path), *options])
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "start",
    [
        [],
        ["--from-json", "lost"],
        ["--from-ods"],
        ["--from-warehouse"],
        ["--from-marts"],
    ],
)
def test_missing_input_exits_with_code_1(spark, start, tmp_path):
    assert main(["refresh", str(tmp_path), *start]) == 1
    assert not read_all_files(tmp_path)


def test_query_publishes_to_root_and_validates_root_option(spark, sample, target):
    assert (
        main(["query", "active_campaigns_export", sample, "--root", target.path]) == 0
    )
    assert Path(target.require().path, "campagnes_actives.csv").is_file()
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "finance_by_year", sample, "--root", target.path])
    assert exc_info.value.code == 2
    with pytest.raises(SystemExit) as exc_info:
        main(["query", "active_campaigns_export", sample])
    assert exc_info.value.code == 2
