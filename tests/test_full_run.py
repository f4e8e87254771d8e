"""End-to-end tests for the resumable pipeline from raw events to recommendations and its CLI."""

from pathlib import Path

import pandas as pd
import pytest

from offerloom import cli
from tests.support import settings, write_table

pytestmark = pytest.mark.usefixtures("small_forests")


def _list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_cli_passes_options_and_saves_results(spark, small_data, tmp_path):
    path_args = ["--data-dir", small_data, "--save-in", str(tmp_path)]
    cli.main(["top_prospects", *path_args, "--limit", "2"])
    saved_pdf = pd.concat(
        map(pd.read_csv, _list_part_files(tmp_path / "top_prospects_result"))
    )
    assert set(saved_pdf.position) == {1, 2}
