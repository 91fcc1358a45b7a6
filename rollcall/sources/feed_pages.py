"""Ingestion of the feed's raw paged HTTP responses.

A good response has status 200 and a body that is one JSON object whose
member ``rows`` is an array of objects, for example
``{"rows":[{"id":1,"job":"Chef"}],"num_rows":1}``; member order, white space
and ``num_rows`` do not matter.  Every other fetch is set aside with a reason
instead of silently giving no records.

Bodies are parsed on the executors by Spark's own JSON reader, of any size,
into a map for each record; fields are then taken by exact name, so a record
may lack fields or carry extra ones.  A retried URL is read once: its latest good
fetch wins, chosen by an aggregate on the URL (partially aggregated, so a URL
fetched many times costs one row per task); the others are removed by their
unique fetch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.schema import FEED_FIELDS, LEFT_PREFIX
from rollcall.session import fresh_path

# Reasons a fetch cannot be ingested, in the order they are tested.
REASONS = ("http_status", "empty_body", "malformed", "no_rows")


def _blank(body: Column) -> Column:
    """NULL, or nothing but JSON white space (space, tab, line feed, carriage return)."""
    return body.isNull() | body.rlike("^[ \t\n\r]*$")


# A number in JSON text, and the escape that marks numbers which stand in quotes for the parser only.
_NUMBER = r"-?[0-9]++(?:\.[0-9]++(?:[eE][-+]?[0-9]++)?|[eE][-+]?[0-9]++)"
_MARK, _MARK_ESCAPE = "\1", "\\u0001"

# Spark's JSON reader takes single quotes for double ones unless told not to.
_STRICT = {"allowSingleQuotes": "false"}


def _with_exact_numbers(body: Column) -> Column:
    """The body with numbers like 1.50 or 1e3 marked and in quotes, as their digits would be rewritten otherwise.

    Control characters can't stand in JSON text as such, so they can mark
    escapes and quotes on the way.
    """
    escaped = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\2")), F.lit('\\"'), F.lit("\3"))
    quoted = F.regexp_replace(escaped, f'("[^"]*+")|({_NUMBER})', "$1\1$2\4")
    for found, meant in (("\1\4", ""), ("\1", f'"{_MARK_ESCAPE}'), ("\4", '"'), ("\3", '\\"'), ("\2", "\\\\")):
        quoted = F.replace(quoted, F.lit(found), F.lit(meant))
    return F.when(body.rlike(r"[:,\[]\s*-?[0-9]+[.eE]"), quoted).otherwise(body)


def field(record: Column | str, name: str) -> Column:
    """A record's member ``name``: NULL if missing or null, strings unescaped, anything else as its JSON text."""
    value = F.try_element_at(record, F.lit(name))
    own = F.regexp_replace(value, f"^{_MARK}({_NUMBER})$", "$1")
    inner = F.regexp_replace(own, f'"\\\\u0001({_NUMBER})"', "$1")
    return F.when(value.contains(_MARK) | value.contains(_MARK_ESCAPE), inner).otherwise(value)


def parse_fetches(pages: DataFrame) -> DataFrame:
    """The fetches with their parse: ``reason`` (NULL when good), ``rows`` and ``num_rows``.

    ``rows`` is the array of records (``array<map<string,string>>``) of a good
    fetch, to be read with ``field``; ``num_rows`` is the stated count when it is an
    integer.  The body is parsed only for status-200 fetches with a non-blank body.
    """
    status, body = F.col("status"), F.col("body")
    parse = (status == 200) & ~_blank(body)
    # A body holding exactly one value is an array of length 1 in brackets, and
    # of length 2 with another value after it.  Trailing text breaks one of the
    # two, also a bracket that closes the array early.
    single_value = F.expr("json_array_length(concat('[', body, ']')) = 1 and json_array_length(concat('[', body, ',0]')) = 2")
    single_value = single_value & ~body.rlike("[\1-\4]")  # never valid, and used as marks
    doc = F.when(parse & single_value, F.from_json(_with_exact_numbers(body), "rows array<map<string,string>>, num_rows bigint", _STRICT))
    # The parse is produced by a generator, which the optimizer cannot inline
    # into the filters and projections above it; a plain projection would be
    # copied into every condition that tests the parse.
    with_doc = pages.select(*pages.columns, F.inline(F.array(F.struct(doc.alias("__doc"), (parse & single_value).alias("__single")))))
    rows = F.col("__doc.rows")
    # Without rows, the body may still break a rule that the length tests don't know.
    valid = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string", _STRICT)["v"].isNotNull() | body.rlike("^[ \t\n\r]*null[ \t\n\r]*$")
    reason = (
        F.when(status != 200, F.lit("http_status"))
        .when(_blank(body), F.lit("empty_body"))
        .when(~F.coalesce("__single", F.lit(False)), F.lit("malformed"))
        .when(rows.isNull() & ~valid, F.lit("malformed"))
        .when(rows.isNull() | F.exists(rows, lambda x: x.isNull()), F.lit("no_rows"))
    )
    out = with_doc.withColumn("reason", reason)
    return out.select(
        *[c for c in pages.columns],
        "reason",
        F.when(F.col("reason").isNull(), rows).alias("rows"),
        F.when(F.col("reason").isNull(), F.col("__doc.num_rows")).alias("num_rows"),
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Every fetch that cannot be ingested, with the first reason that applies."""
    return bad_of(parse_fetches(pages.select("fetch_id", "url", "status", "fetched_at", "body")))


def good_fetches(pages: DataFrame) -> DataFrame:
    """The good fetches, with their ``rows`` and stated ``num_rows``."""
    return good_of(parse_fetches(pages.select("fetch_id", "url", "status", "fetched_at", "body")))


def bad_of(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of a ``parse_fetches`` frame."""
    return parsed.where(F.col("reason").isNotNull()).select("fetch_id", "url", "status", "fetched_at", "reason")


def good_of(parsed: DataFrame) -> DataFrame:
    """The good fetches of a ``parse_fetches`` frame."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "body")


def records(fetches: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """One row per record of each good fetch: ``fetch_id``, 0-based ``position``, the fields.

    A missing field or JSON null gives NULL; a number or boolean gives its
    JSON text; strings come back unescaped and otherwise exactly as sent.
    """
    exploded = fetches.select("fetch_id", F.posexplode("rows").alias("position", "__rec"))
    return exploded.select(
        "fetch_id",
        F.col("position").cast("int"),
        *[field("__rec", f).alias(f) for f in fields],
    )


def unwrap_envelopes(pages: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Records of every good fetch, retries included, with their position in the page."""
    return records(good_fetches(pages), fields)


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """Per URL with a good fetch: the latest good one (ties: larger fetch id) and the good count."""
    return latest_of(good_fetches(pages))


def latest_of(good: DataFrame) -> DataFrame:
    """``latest_fetch_per_url`` of fetches known to be good."""
    latest = good.groupBy("url").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("__m"), F.count("*").alias("n_good")
    )
    return latest.select("url", F.col("__m.fetch_id").alias("fetch_id"), F.col("__m.fetched_at").alias("fetched_at"), "n_good")


def envelope_row_count_check(pages: DataFrame) -> DataFrame:
    """Good fetches whose stated ``num_rows`` is missing, not an integer or wrong."""
    good = good_fetches(pages).select("fetch_id", "url", "num_rows", F.size("rows").cast("bigint").alias("row_count"))
    return good.where(F.col("num_rows").isNull() | (F.col("num_rows") != F.col("row_count")))


def classified(pages: DataFrame) -> DataFrame:
    """Every fetch with its ``reason`` (NULL when good), without the body; written once, so that bodies are judged once."""
    judged = parse_fetches(pages.select("fetch_id", "url", "status", "fetched_at", "body")).drop("body", "rows", "num_rows")
    path = fresh_path(pages.sparkSession, "classified")
    judged.write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def current_pages(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """Each URL's latest good fetch with its ``rows``, from ``judged``, the result of ``classified``.

    The few fetches that are bad or superseded are removed, which needs no
    shuffle of the bodies as long as their ids are few enough to broadcast.
    """
    good = judged.where("reason is null")
    latest = latest_of(good).select("url", F.col("fetch_id").alias("latest"))
    superseded = good.join(latest, "url").where("fetch_id <> latest")
    unused = judged.where("reason is not null").select("fetch_id").union(superseded.select("fetch_id"))
    return good_fetches(pages.join(unused, "fetch_id", "left_anti"))


def ingest(pages: DataFrame, fields: Sequence[str] = FEED_FIELDS, prefix: str = LEFT_PREFIX, judged: DataFrame | None = None) -> DataFrame:
    """The prefixed left roster: every record of each URL's latest good fetch.

    ``judged`` is the result of ``classified``, if it is there already.
    """
    recs = records(current_pages(pages, judged or classified(pages)), fields)
    return recs.select(*[F.col(f).alias(prefix + f) for f in fields])
