"""Quality rules that judge a document line by line.

Everything here is a Spark SQL expression on one document, so nothing is
shuffled and no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# Punctuation of any script, other than what counts as a symbol or a separator.
SENTENCE_MARK = r"[\p{Po}&&[^#*$%&|<>^~_=\\{}»›•·@/\"']]"

# Phrases of page furniture rather than prose.  Only short lines are held
# against them: an article may well write about cookies.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies|"
    r"enable javascript|javascript is disabled|sign (in|up)|log ?in|subscribe( now)?|click here|read more|"
    r"share (this|on)|skip to (main )?content|back to top|powered by)\b"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing the value once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that the document has twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("at")))

        def repeats(ordered: Column) -> Column:
            same = lambda x, i: (i >= 0) & (i < F.size(ordered)) & (F.get(ordered, i)["window"] == x["window"])
            again = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["at"], x["at"] + (width - 1))))))

        # Equal windows stand side by side once they are sorted.
        found = _let(F.sort_array(placed), repeats)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(found)

    def windows_of(words: Column) -> Column:
        last = F.size(words) - width
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    return _let(_let(words, windows_of), covered)


def is_prose(line: Column) -> Column:
    """Whether a line passes every rule.

    * punctuation: at most ``1/8`` of its characters other than blanks are
      symbols or exclamation marks, and a line of more than ten words has some
      sentence punctuation;
    * navigation: fewer than three separators, or twelve words for each;
    * boilerplate: a line of at most twenty words has no phrase of page furniture.
    """

    def rules(dense: Column) -> Column:
        characters = F.length(dense)
        blanks = F.length(line) - characters
        marks = F.regexp_count(line, F.lit(r"[#*$%&|<>!^~_=\\{}]"))
        separators = F.regexp_count(line, F.lit("[|»›•·]"))
        return (
            (8 * marks <= characters)
            & ((blanks < 10) | F.rlike(line, F.lit(SENTENCE_MARK)))
            & ((separators < 3) | (12 * separators <= blanks))
            & ((blanks >= 20) | ~F.rlike(line, F.lit(BOILERPLATE)))
        )

    return _let(F.replace(line, F.lit(" "), F.lit("")), rules)


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_lost: float = 0.3, fewest_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Removes lines that are not prose, and rejects documents that lose too much.

    Each line is judged by ``is_prose``.  A document is kept if
    at most ``most_lost`` of its characters other than spaces stood in removed
    lines.  Documents of fewer than ``fewest_words`` words, or with more than
    ``most_repeated`` of their words in repeated three-word windows, fail
    beforehand (``base_failed``).

    Returns a row per document: ``id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``lost`` (the removed share) and ``clean_text``, the text without its
    removed lines.  A null text counts as an empty one and fails; repeated rows
    and null ids give a row each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    parts = docs.select("id", "text", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    counted = parts.select(
        "id",
        "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _let(F.filter("lines", lambda line: F.rlike(line, F.lit(WORD))), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.filter("lines", is_prose).alias("prose"),
    )
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    clean = F.array_join("prose", "\n")
    left = F.length(F.regexp_replace(clean, SPACE, ""))
    lost = F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(0.0)
    return (
        counted.withColumn("clean_text", clean)
        .withColumn("lost", lost)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))
        .select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost", "clean_text")
    )
