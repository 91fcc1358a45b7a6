"""The whole reconciliation job: load, align, measure, profile, export.

``reconcile`` builds the lazy results from two rosters; ``run`` adds the
job around it: sources read through snapshots, optional trial caps, and the
profile export.  No result is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import align, compare, profiles, shape
from rollcall.schema import LEFT_PREFIX, PREVIEW_ORDER
from rollcall.session import work_dir
from rollcall.sinks.files import write_parquet, write_single_csv
from rollcall.sources.snapshot import snapshot

@dataclass
class Reconciliation:
    """Lazy results of one reconciliation."""

    metrics: DataFrame
    profile: DataFrame
    same_job_preview: DataFrame
    aligned: DataFrame


def reconcile(
    left: DataFrame,
    right: DataFrame,
    attribute: str = "job",
    multiplicity: str = "pairs",
    preview_rows: int = 20,
    prefix: str = LEFT_PREFIX,
) -> Reconciliation:
    """Results for a prefixed left roster and a plain right roster, keyed on ``emd5``."""
    keys = dict(left_key=prefix + "emd5", right_key="emd5")
    metrics = compare.metrics(left, right, attribute, left_attribute=prefix + attribute, **keys)
    profile = profiles.profile(
        left, right, multiplicity, left_job=prefix + "job", left_company=prefix + "company", **keys
    )
    preview = align.preview_same_attribute(left, right, PREVIEW_ORDER, preview_rows, attribute, prefix=prefix)
    return Reconciliation(metrics, profile, preview, align.align(left, right, prefix=prefix))


def trial_sample(df: DataFrame, n: int, order_by: Sequence[str] | None) -> DataFrame:
    """``df`` capped at ``n`` rows (arbitrary, or first by ``order_by``), fixed for the whole run."""
    if n == 0:
        return df
    # An arbitrary sample must be the same sample for every output of the run,
    # so it is materialised once in the shared checkpoint folder.
    work_dir(df.sparkSession)
    return shape.cap(df, n, order_by).checkpoint()


def run(
    spark: SparkSession,
    load_left: Callable[[], DataFrame],
    load_right: Callable[[], DataFrame],
    export_path: str,
    snapshot_dir: str | None = None,
    cache: bool = False,
    refresh: bool = False,
    limit: int = 0,
    left_order: Sequence[str] | None = None,
    right_order: Sequence[str] | None = None,
    preview_path: str | None = None,
    multiplicity: str = "pairs",
    export_files: int = 1,
    attribute: str = "job",
) -> Reconciliation:
    """Run the batch job and return its results.

    ``load_left`` gives the left roster unprefixed; it is prefixed before it
    is snapshotted, so the left snapshot is stored prefixed.  With ``cache``
    each source is read through its snapshot under ``snapshot_dir``.  With
    ``limit`` each source is capped before any matching, at arbitrary rows or
    at the first rows of ``left_order`` / ``right_order``.  The pairs profile
    is written as one headerless CSV file at ``export_path``, replacing the
    previous export (``export_files`` part files for a large export), and the
    same-job preview to ``preview_path`` when given.  ``attribute`` is the
    compared column of the metrics and the preview (the job title by default).
    """
    if cache and not snapshot_dir:
        raise ValueError("caching needs a snapshot folder")
    base = (snapshot_dir or "").rstrip("/")
    # The two sources are independent, and so are the two outputs: each pair
    # runs as concurrent Spark jobs, sharing the cluster's task slots.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lf = pool.submit(snapshot, spark, lambda: shape.prefix_columns(load_left()), f"{base}/left", cache, refresh)
        rf = pool.submit(snapshot, spark, load_right, f"{base}/right", cache, refresh)
        left = trial_sample(lf.result(), limit, [LEFT_PREFIX + c for c in left_order] if left_order else None)
        right = trial_sample(rf.result(), limit, right_order)
        result = reconcile(left, right, attribute=attribute, multiplicity=multiplicity)
        outputs = [pool.submit(write_single_csv, result.profile, export_path, ["emd5"], export_files)]
        if preview_path:
            outputs.append(pool.submit(write_parquet, result.same_job_preview, preview_path, "overwrite"))
        for f in outputs:
            f.result()
    return result
