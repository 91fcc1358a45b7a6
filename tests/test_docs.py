"""The README lists every job of ``rollcall.plans`` with its first docstring line."""

import inspect
from pathlib import Path

from rollcall.plans import feed_jobs, people_jobs, pipeline_jobs, recrawl_jobs, roster_jobs

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_every_job_is_listed():
    for module in (roster_jobs, people_jobs, feed_jobs, recrawl_jobs, pipeline_jobs):
        short = module.__name__.rsplit(".", 1)[-1]
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name == "ingest_pages":
                continue
            first = (fn.__doc__ or "").strip().splitlines()[0]
            assert f"| `{short}.{name}` | {first} |" in README, name
