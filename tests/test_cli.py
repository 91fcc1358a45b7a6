"""The command-line job runs end to end on a folder of tables."""

import os
import tempfile

from rollcall.__main__ import main
from tests.conftest import data_dir


def test_cli_from_pages_with_snapshots(spark, capsys):
    tables = data_dir() / "sf0.001"
    out = tempfile.mkdtemp(prefix="rollcall-test-")
    args = [
        "--feed", str(tables / "feed_pages.parquet"), "--feed-format", "pages",
        "--registry", str(tables / "registry_people.parquet"),
        "--export", f"{out}/export", "--snapshots", f"{out}/snapshots", "--cache",
    ]
    main(args)
    main(args)
    printed = capsys.readouterr().out
    assert "pct_different_keys" in printed
    assert len([f for f in os.listdir(f"{out}/export") if f.startswith("part-")]) == 1
    assert os.path.exists(f"{out}/snapshots/left/_SUCCESS") and os.path.exists(f"{out}/snapshots/right/_SUCCESS")
