"""Profile entries: one ``{job: company}`` JSON object per record.

All helpers return JVM-side column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_entry(name: Column | str, value: Column | str) -> Column:
    """``{"<name>":"<value>"}`` as compact, correctly escaped JSON.

    The member name is data.  Quotes, backslashes and control characters are
    escaped; slash and non-ASCII characters are written as they are.  The
    entry is NULL when either input is NULL, because a JSON object cannot have
    a NULL member name and the profile skips records with a missing value.
    """
    name, value = _col(name), _col(value)
    return F.when(name.isNotNull() & value.isNotNull(), F.to_json(F.create_map(name, value)))


def raw_entry(name: Column | str, value: Column | str) -> Column:
    """The same entry built by plain concatenation, without any escaping.

    This reproduces the text of legacy exports, where a
    quote or backslash in the data is copied as it is; ``concat`` gives NULL
    when either input is NULL.
    """
    return F.concat(F.lit('{"'), _col(name), F.lit('":"'), _col(value), F.lit('"}'))


def json_array(entries: Column | str) -> Column:
    """Wrap an array of JSON texts as one JSON array text; ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(_col(entries), ","), F.lit("]"))
