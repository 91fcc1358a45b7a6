"""Column names of the two rosters and the feed's record schema."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Field names of one feed record, in the order the feed's record schema lists them.
FEED_FIELDS = ("address", "birthdate", "company", "emd5", "id", "job", "name", "sex")

# Prefix given to every left (feed) column before the two rosters are joined.
LEFT_PREFIX = "left_"

# Columns carried through the alignment, key first, taken from each side.
ALIGN_COLUMNS = ("emd5", "name", "job", "company")

# Display order of same-job pair previews: key, then the left and right values.
PREVIEW_ORDER = ("emd5", "left_job", "left_name", "left_company", "name", "company")

# Attributes compared between the two rosters.
COMPARED_ATTRIBUTES = ("name", "job", "company")


def all_text_schema(fields=FEED_FIELDS) -> StructType:
    """A nullable, all-string schema built from a list of field names."""
    return StructType([StructField(name, StringType(), True) for name in fields])
