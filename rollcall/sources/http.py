"""Executor-side HTTP ingestion of a table of URLs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def _fetch_batches(url_column: str, timeout: float, concurrency: int):
    # The task function refers to nothing of this package, so executors need
    # only the standard library and pyarrow to run it.
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import urllib.error
        import urllib.request
        from concurrent.futures import ThreadPoolExecutor

        class FetchError(RuntimeError):
            """A URL could not be fetched, or answered with an HTTP error status."""

        def get(url: str) -> str:
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    status = getattr(resp, "status", None)
                    if status is not None and status >= 400:
                        raise FetchError(f"HTTP {status} from {url}")
                    return resp.read().decode("utf-8")
            except (urllib.error.URLError, OSError, ValueError) as exc:
                raise FetchError(f"cannot fetch {url}: {exc}") from exc

        # Requests wait on the network, so each task keeps several in flight, and
        # passes these on before it asks for more: it never holds more bodies.
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                for at in range(0, batch.num_rows, concurrency):
                    part = batch.slice(at, concurrency)
                    bodies = list(pool.map(get, part.column(url_column).to_pylist()))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(bodies, pa.string())], names=[*part.schema.names, "body"]
                    )

    return fetch


def fetch_urls(
    urls: DataFrame,
    url_column: str = "url",
    partitions: int | None = None,
    timeout: float = 60.0,
    concurrency: int = 8,
) -> DataFrame:
    """One row per listed URL with its response body, fetched on the executors.

    The URL table is spread over ``partitions`` tasks (default: as it comes),
    and each task fetches its URLs in Arrow batches with ``concurrency``
    requests in flight.  An unreachable URL or an HTTP error status fails the
    task, and so the job, instead of giving a row.  A retried task fetches
    its URLs again, so snapshot the result when several outputs use it.
    """
    df = urls.repartition(partitions) if partitions else urls
    schema = StructType([*df.schema.fields, StructField("body", StringType(), True)])
    return df.mapInArrow(_fetch_batches(url_column, timeout, concurrency), schema)
