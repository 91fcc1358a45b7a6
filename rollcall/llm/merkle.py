"""Fingerprints of documents as Merkle trees over their paragraphs.

A text is cut into paragraphs, at line ends and sentence ends and at most 80
characters long.  A section is a run of paragraphs that ends where a
paragraph's hash says so, hence an edit moves no section but its own.  The
fingerprint is text::

    root|section=leaf,leaf,...;section=leaf,...

Equal roots mean equal texts; otherwise only the sections that differ have to
be compared leaf by leaf.  All of it is Spark SQL on single rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARAGRAPH = r"[^\n.!?]{1,80}(?:[\n.!?]+|(?<=\s)|$)|[^\n.!?]{1,80}|[\n.!?]+"
# Leaves are hexadecimal; one in eight ends a section.
_SECTION_END = r"(?<=[02],)"


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text; together they are the text again."""
    return F.regexp_extract_all(text, F.lit(_PARAGRAPH), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; that of a null text is the one of an empty text."""
    leaves = F.transform(paragraphs(F.coalesce(text, F.lit(""))), lambda p: F.concat(F.hex(F.xxhash64(p)), F.lit(",")))
    sections = F.transform(F.split(F.array_join(leaves, ""), _SECTION_END), lambda s: F.concat(F.hex(F.xxhash64(s)), F.lit("="), s))
    return F.transform(F.array(F.array_join(sections, ";")), lambda tree: F.concat(F.sha2(tree, 256), F.lit("|"), tree))[0]


def root(fingerprint_: Column) -> Column:
    return F.substring_index(fingerprint_, "|", 1)


def _sections(fingerprint_: Column) -> Column:
    return F.split(F.substring_index(fingerprint_, "|", -1), ";")


def _leaves(sections: Column) -> Column:
    """The leaves of some sections."""
    return F.filter(F.flatten(F.transform(sections, lambda s: F.split(F.substring_index(s, "=", -1), ","))), lambda leaf: leaf != "")


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is the same, 0 to 1: twice the shared paragraphs over all paragraphs.

    Repeated paragraphs count once.  Two equal texts, empty ones included, have 1.
    """

    def compare(both: Column) -> Column:
        a, b = _leaves(both["one"]), _leaves(both["other"])
        shared = F.size(F.array_intersect(a, b))
        return F.try_divide(2.0 * shared, F.size(F.array_distinct(a)) + F.size(F.array_distinct(b)))

    compared = F.transform(F.array(F.struct(_sections(one).alias("one"), _sections(other).alias("other"))), compare)[0]
    return F.when(root(one) == root(other), 1.0).otherwise(F.coalesce(compared, F.lit(0.0)))


def changed_paragraphs(text: Column, own: Column, other: Column) -> Column:
    """The paragraphs of ``text`` (with fingerprint ``own``) that the text of ``other`` lacks.

    Sections that both trees have are passed over as a whole.
    """

    def new(sections: Column) -> Column:
        return F.array_except(_leaves(F.array_except(sections["own"], sections["other"])), _leaves(F.array_except(sections["other"], sections["own"])))

    leaves = F.transform(F.array(F.struct(_sections(own).alias("own"), _sections(other).alias("other"))), new)[0]
    found = F.transform(F.array(leaves), lambda new: F.filter(paragraphs(text), lambda p: F.array_contains(new, F.hex(F.xxhash64(p)))))[0]
    return F.when(root(own) == root(other), F.array().cast("array<string>")).otherwise(found)


def _following(numbers: DataFrame, width: int = 1 << 20) -> DataFrame:
    """For each distinct ``n`` but the last, the next larger one as ``following``.

    Numbers are compared within ranges of ``width``, then the ranges among each
    other, so no task sorts more than ``width`` of them.
    """
    ranges = numbers.withColumn("range", F.floor(F.col("n") / width))
    within = ranges.withColumn("following", F.lead("n").over(Window.partitionBy("range").orderBy("n")))
    firsts = ranges.groupBy("range").agg(F.min("n").alias("first"))
    # Two more levels hold any 64-bit number of a range of documents.
    upper = firsts.withColumn("top", F.floor(F.col("range") / width))
    by_top = upper.withColumn("next_first", F.lead("first").over(Window.partitionBy("top").orderBy("range")))
    tops = upper.groupBy("top").agg(F.min("first").alias("top_first"))
    tops = tops.withColumn("next_top", F.lead("top_first").over(Window.orderBy("top"))).select("top", "next_top")
    after = by_top.join(tops, "top").select("range", F.coalesce("next_first", "next_top").alias("next_range"))
    return within.join(after, "range").select("n", F.coalesce("following", "next_range").alias("following")).where("following is not null")


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", together: int = 512) -> DataFrame:
    """``id``, ``text`` and ``next_text``, the text of the next larger integer id; the last is followed by the first.

    Texts are shuffled once, into ranges of ``together`` ids, and only the first
    text of a range is sent to the range before it.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("range", F.coalesce(F.floor(F.col("id") / together), F.lit(-(1 << 62))))
    firsts = rows.groupBy("range").agg(F.min_by("text", F.coalesce("id", F.lit(0))).alias("first_text"))
    numbers = rows.select(F.col("range").alias("n")).distinct()
    ends = numbers.agg(F.max("n").alias("n"), F.min("n").alias("following")).where("n is not null")
    after = _following(numbers).unionByName(ends)
    after = after.join(firsts, after["following"] == firsts["range"]).select(F.col("n").alias("range"), "first_text")
    within = rows.withColumn("next_text", F.lead("text").over(Window.partitionBy("range").orderBy("id")))
    return within.join(after, "range", "left").select("id", "text", F.coalesce("next_text", "first_text").alias("next_text"))
