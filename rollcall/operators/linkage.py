"""Which records belong to one person when the key alone can't tell.

``resolve_people`` follows certain evidence, equal keys and equal names with birth
dates, through any number of records.  ``link_by_evidence`` weighs uncertain
evidence, learning what each attribute proves from people that the key matches.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.align import join_keys
from rollcall.operators.compare import feed_date
from rollcall.operators.components import connected_components
from rollcall.operators.people import ATTRIBUTES, KEY, compared_name, names_somebody
from rollcall.session import saved

# A candidate pair agrees on at least two of these.
IDENTIFYING = ("name", "birthdate", "address")


def _records(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record with its ``key`` and its name and birth date (``who``), NULL where it has none.

    Each starts with a letter that keeps the two apart and sorts keys first.
    """
    sides = (("left", feed, "id", feed_date()), ("right", registry, "person_id", F.col("birthdate")))
    rows = [
        df.select(
            F.lit(side).alias("side"),
            F.col(record_id).cast("string").alias("record_id"),
            KEY,
            F.when(names_somebody(), F.concat(F.lit("k"), KEY)).alias("key"),
            F.concat(F.lit("n"), compared_name(), F.lit(" "), born.cast("string")).alias("who"),
        )
        for side, df, record_id, born in sides
    ]
    return rows[0].unionByName(rows[1])


def resolve_people(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """The person of every record of both rosters: ``side, record_id, emd5, person``.

    Records with an equal key are one person's, as are records with the same
    ``compared_name`` and birth date, and all that a chain of such records
    connects.  ``person`` is the smallest key among the person's records, or the
    compared name and the date if none has a key.  Repeated records stay;
    records with neither are left out (see ``unresolvable``).

    Most names with date stand beside one key only and connect nothing.  Links are
    followed only where one has several keys, so a roster costs little more than
    grouping its names.
    """
    records = _records(feed, registry)
    keyed, keyless = records.where("key is not null"), records.where("key is null and who is not null")
    names = records.where("who is not null").groupBy("who").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.bool_or(F.col("key").isNull()).alias("keyless"))
    names = saved(names.where("first <> last or (keyless and first is not null)"), "names")
    people = connected_components(keyed.join(names.where("first <> last"), "who", "left_semi").select(F.col("key").alias("a"), F.col("who").alias("b")))

    columns = ("side", "record_id", KEY)
    nodes = keyless.join(names, "who", "left").select(*columns, F.coalesce("first", "who").alias("node"))
    nodes = keyed.select(*columns, F.col("key").alias("node")).union(nodes)
    person = F.substring(F.coalesce("component", "node"), 2, 2**31 - 1)
    return nodes.join(people, "node", "left").select(*columns, person.alias("person"))


def unresolvable(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """The records with neither a key nor a usable name and birth date: ``side, record_id, emd5``."""
    return _records(feed, registry).where("key is null and who is null").select("side", "record_id", KEY)


def _compared(born: Column) -> dict[str, Column]:
    """Each attribute as text to compare; NULL where it is missing or unusable."""
    special = {"name": compared_name(), "birthdate": born.cast("string")}
    return {a: special.get(a, F.nullif(F.col(a), F.lit(""))) for a in ATTRIBUTES}


def attribute_evidence(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """What agreement on each attribute proves: ``attribute, m, u, agree_weight, differ_weight``.

    ``m`` is the share of agreeing pairs among feed and registry records of one key,
    ``u`` the share among all pairs; both count only pairs where neither value is
    missing, plus one agreeing and one differing pair.  The weights are
    ``log2(m / u)`` and ``log2((1 - m) / (1 - u))``.

    No pair is formed: the numbers of pairs follow from how many records of each
    roster hold a value, for each key and in all.  Equal values of one key are
    brought together by an MD5 digest of both, which is shorter than they are.
    """
    sides = (("l", feed, feed_date()), ("r", registry, F.col("birthdate")))
    held = [
        df.select(F.when(names_somebody(), F.col(KEY)).alias("key"), *(v.alias(a) for a, v in _compared(born).items()), *(F.lit(int(side == s)).alias(s) for s in "lr"))
        for side, df, born in sides
    ]
    records = saved(held[0].unionByName(held[1]), "compared")
    both = [F.sum(s).alias(s) for s in "lr"]
    # Products of counts outgrow 64 bits.
    product = lambda l, r: F.col(l).cast("decimal(19,0)") * F.col(r).cast("decimal(19,0)")

    each = F.inline(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES)))
    values = records.select("key", each, "l", "r").where("value is not null")
    by_value = values.groupBy("attribute", "value").agg(*both)
    every = by_value.groupBy("attribute").agg(*both, F.sum(product("l", "r")).alias("a_all")).withColumn("n_all", product("l", "r"))

    # The key's length parts it from the value.
    digest = F.unhex(F.md5(F.concat(F.length("key").cast("string"), F.lit(" "), "key", "value")))
    of_key = values.where("key is not null").groupBy("attribute", digest.alias("digest")).agg(*both)
    agreeing = of_key.groupBy("attribute").agg(F.sum(product("l", "r")).alias("a_key"))
    counts = [F.sum(F.when(F.col(a).isNotNull(), F.col(s))).alias(f"{s}_{a}") for a in ATTRIBUTES for s in "lr"]
    by_key = records.where("key is not null").groupBy("key").agg(*counts)
    sums = by_key.agg(*(F.sum(product(f"l_{a}", f"r_{a}")).alias(a) for a in ATTRIBUTES))
    matched = sums.select(F.inline(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("n_key")) for a in ATTRIBUTES)))).join(agreeing, "attribute", "left")

    share = lambda a, n: (F.coalesce(F.col(a).cast("double"), F.lit(0.0)) + 1) / (F.coalesce(F.col(n).cast("double"), F.lit(0.0)) + 2)
    attributes = feed.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ATTRIBUTES))).alias("attribute"))
    shares = attributes.join(matched, "attribute", "left").join(every, "attribute", "left")
    shares = shares.select("attribute", share("a_key", "n_key").alias("m"), share("a_all", "n_all").alias("u"))
    return shares.select("*", F.log2(F.col("m") / F.col("u")).alias("agree_weight"), F.log2((1 - F.col("m")) / (1 - F.col("u"))).alias("differ_weight"))


def _by_two(df: DataFrame) -> DataFrame:
    """Every record once for each two identifying attributes that it has (``two``), with their hash."""
    twos = [F.struct(F.lit(k).alias("two"), F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.xxhash64(F.lit(k), a, b)).alias("hash")) for k, (a, b) in enumerate(combinations(IDENTIFYING, 2))]
    return df.select("*", F.inline(F.array(*twos))).where("hash is not null")


def link_by_evidence(feed: DataFrame, registry: DataFrame, evidence: DataFrame) -> DataFrame:
    """Registry candidates of the feed records that the key can't match: ``left_id, left_emd5, person_id, score``.

    Candidates agree on at least two of name, birth date and address, so one
    of them may be wrong.  ``score`` adds up the weights of ``evidence`` (see
    ``attribute_evidence``; its few rows are read at once): of agreement, of difference, or
    0 where a value is missing.  Each ``left_id``, ``left_emd5`` and ``person_id``
    comes once, with its highest score.

    A pair meets once for each two attributes it agrees on, and is kept where the first two do.
    Registry records meet by their hashes alone; only those that do are compared.
    """
    weights = {row["attribute"]: row for row in evidence.collect()}
    unmatched = feed.join(join_keys(registry.where(names_somebody()), KEY), F.col(KEY) == F.col("__key"), "left_anti")
    values = lambda born: [v.alias(a) for a, v in _compared(born).items()]
    left = _by_two(unmatched.select(F.col("id").alias("left_id"), F.col(KEY).alias("left_emd5"), *values(feed_date())).distinct()).alias("l")
    right = registry.select("person_id", *values(F.col("birthdate"))).alias("r")
    near = left.join(_by_two(right).select(F.col("person_id").alias("near"), F.col("hash").alias("near_hash")), F.col("l.hash") == F.col("near_hash"))

    same = {a: F.col(f"l.{a}") == F.col(f"r.{a}") for a in ATTRIBUTES}
    first = F.coalesce(*(F.when(same[a] & same[b], F.lit(k)) for k, (a, b) in enumerate(combinations(IDENTIFYING, 2))))
    pairs = near.join(right, (F.col("near") == F.col("r.person_id")) & (F.col("l.two") == first))
    weighed = (F.when(same[a], F.lit(weights[a]["agree_weight"])).when(~same[a], F.lit(weights[a]["differ_weight"])).otherwise(0.0) for a in ATTRIBUTES)
    return pairs.select("left_id", "left_emd5", "person_id", reduce(add, weighed).alias("score")).groupBy("left_id", "left_emd5", "person_id").agg(F.max("score").alias("score"))
