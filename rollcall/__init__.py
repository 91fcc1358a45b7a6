"""rollcall: reconcile two rosters of the same people with Spark.

The library aligns a left roster (an HTTP feed) with a right roster (a
database table) on a person key, reports which keys are shared or one-sided,
measures how often an attribute such as the job title disagrees, and builds
per-key JSON profiles.  Every public function maps DataFrames to lazy
DataFrames; sinks are separate calls.
"""

from rollcall.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
