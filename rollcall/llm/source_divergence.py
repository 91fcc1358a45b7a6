"""How much the sources of each language differ in the words they use."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.long_texts import word_lists
from rollcall.session import saved

# Letters A-Z become a-z, a-z and all bytes of non-ASCII characters stay, and the rest parts terms.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Shares of a group's terms are whole numbers of billionths, so that all results are exact.
SHARE = 1_000_000_000


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language once: ``lang``, ``text`` and ``sources``, how many documents of each source have it.

    Texts are told apart by their SHA-256.  Both counting and choosing the text
    start before the shuffle, so a text that fills much of a table is sent once by
    each task; ``sources`` has at most one entry for each source.
    """
    hashed = docs.select("lang", "source", "text", F.sha2("text", 256).alias("digest"))
    copies = hashed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = hashed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def term_counts(texts: DataFrame, held: int = 1_000_000) -> DataFrame:
    """``lang, source, term, count, documents`` for ``collapsed_texts``; each text is split into terms once.

    A task adds up to ``held`` entries in memory before it passes them on.  All
    rows of a language's term come to the same partition.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                terms = pa.array(list(found), pa.binary()).cast(pa.string())
                same = [pa.array([x] * len(found), pa.string()) for x in (lang, source)]
                numbers = [pa.array(c.values(), pa.int64()) for c in (found, documents[lang, source])]
                yield pa.RecordBatch.from_arrays([*same, terms, *numbers], ["lang", "source", "term", "count", "documents"])
            counts.clear()
            documents.clear()

        entries = 0
        for batch in batches:
            for lang, text, sources in zip(batch.column("lang").to_pylist(), batch.column("text"), batch.column("sources").to_pylist(), strict=True):
                found = Counter()
                for words in word_lists(text.as_py().encode().translate(_TERM_BYTES)):
                    found.update(words)
                for source in sources:
                    total, having, n = counts[lang, source["source"]], documents[lang, source["source"]], source["copies"]
                    entries -= len(total)
                    for term, times in found.items():
                        total[term] += n * times
                        having[term] += n
                    entries += len(total)
                if entries > held:
                    yield from rows()
                    entries = 0
        yield from rows()

    found = texts.mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all ``total`` occurrences of ``terms`` terms, in billionths, never 0."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(20,0)") * SHARE, F.nullif(total + 2 * terms, F.lit(0)))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    top: int = 10,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How far each source of a language is from the others, and which terms set it apart.

    Terms are runs of letters A-Z, taken as a-z, and of non-ASCII characters.  Each
    language keeps those in at least ``min_documents`` of its documents.  Every
    source, and the language as a whole, gives each kept term a smoothed ``share``.
    Two shares ``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``, rounded down.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, ``item``
    is each other source and ``value`` the difference summed over all kept terms, 0
    if there are none.  In part ``term``, ``item`` is one of the ``top`` terms that the
    source uses more than the language does, and ``value`` its difference.
    Larger values come first, then smaller items by code point.

    Null texts, languages and sources count as empty text, which is a
    language and a source like any other.

    Most terms are missing in most sources.  So a pair starts from the value it would
    have without any term in either.  To this comes what each source's own terms
    change, once for each number of occurrences, and then what terms in both change.
    """
    names = {"lang": lang_column, "source": source_column, "text": text_column}
    docs = docs.select(*(F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in names.items()))
    in_lang = Window.partitionBy("lang", "term")  # at most one row for each source
    counts = term_counts(collapsed_texts(docs)).select(
        "lang",
        "source",
        "term",
        "count",
        F.sum("count").over(in_lang).alias("lang_count"),
        F.sum("documents").over(in_lang).alias("documents"),
        (F.col("source") == F.min("source").over(in_lang)).alias("leads"),
    )
    kept = saved(counts.where(F.col("documents") >= min_documents).drop("documents"), "kept_terms")

    langs = kept.where("leads").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    absent = share(F.lit(0), F.col("total"), F.col("terms"))
    sources = saved(sources.fillna(0, ["total", "terms", "lang_total"]).withColumn("absent", absent), "sources")

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))
    in_lang_share = share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    typical = shares.withColumn("lang_share", in_lang_share).where("share > lang_share")
    typical = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("share"), F.col("lang_share")).alias("value"))

    one, other = (sources.select("lang", F.col("source").alias(side), F.col("absent").alias(f"{side}_absent"), "terms") for side in ("one", "other"))
    pairs = one.join(other.drop("terms"), "lang").where("one <> other")
    neither = difference(F.col("one_absent"), F.col("other_absent"))
    base = pairs.select("lang", "one", "other", (F.col("terms") * neither).alias("value"))

    alike = shares.groupBy("lang", F.col("source").alias("one"), "share").agg(F.count("*").alias("times"))
    change = F.col("times") * (difference(F.col("share"), F.col("other_absent")) - neither)
    own = pairs.join(alike, ["lang", "one"]).select("lang", "one", "other", change.alias("value"))
    turned = own.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value")

    left, right = (shares.select("lang", "term", F.col("source").alias(side), F.col("share").alias(f"{side}_share"), F.col("absent").alias(f"{side}_absent")) for side in ("one", "other"))
    p, q, p0, q0 = (F.col(c) for c in ("one_share", "other_share", "one_absent", "other_absent"))
    change = difference(p, q) - difference(p, q0) - difference(p0, q) + difference(p0, q0)
    both = left.join(right, ["lang", "term"]).where("one <> other").select("lang", "one", "other", change.alias("value"))

    value = F.coalesce(F.sum("value"), F.lit(0)).alias("value")
    apart = base.union(own).union(turned).union(both).groupBy("lang", "one", "other").agg(value)
    apart = apart.select("lang", F.col("one").alias("source"), F.lit("pair").alias("part"), F.col("other").alias("item"), "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", place).union(typical.withColumn("rank", place).where(F.col("rank") <= top))
