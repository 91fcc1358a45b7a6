"""People rather than records: one master record for each, and finding them without their key.

Attributes are chosen, and names compared, by aggregates and joins that Spark
can split; no person's records are gathered into a list, so a person with any
number of records is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.align import join_keys
from rollcall.operators.compare import feed_date

KEY = "emd5"

# The digest of an empty mail address, which records without an address carry.
EMPTY_MAIL = "d41d8cd98f00b204e9800998ecf8427e"

# What a master record holds beside its key; the birth date is a date, the others are text.
ATTRIBUTES = ("name", "job", "company", "address", "birthdate", "sex")


def names_somebody(key: str = KEY) -> Column:
    """Whether a record's key stands for one person."""
    return F.coalesce(F.col(key) != EMPTY_MAIL, F.lit(False))


def nameless(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """The records that name nobody, with their ``roster`` (``left`` or ``right``) and ``record_id``."""
    sides = (("left", feed, "id", feed_date()), ("right", registry, "person_id", F.col("birthdate")))
    rows = [
        df.where(~names_somebody()).select(
            F.lit(side).alias("roster"),
            F.col(record_id).cast("string").alias("record_id"),
            KEY,
            *(born.alias(a) if a == "birthdate" else F.col(a) for a in ATTRIBUTES),
        )
        for side, df, record_id, born in sides
    ]
    return rows[0].unionByName(rows[1])


def unify_people(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """One master record for each person of either roster.

    Each attribute is chosen on its own; NULL and empty text count as missing.
    The person's registry record with the latest ``updated_at`` that has the
    attribute decides (NULL is oldest; ties: the larger ``person_id``).  If none has
    it, the value that most of the person's feed records hold is taken (ties: the
    smallest by code point).  ``in_left`` and ``in_right`` tell which rosters have
    the key.  Records that name nobody (see ``nameless``) are left out.
    """
    feed = feed.where(names_somebody()).withColumn("birthdate", feed_date().cast("string"))
    registry = registry.where(names_somebody()).withColumn("birthdate", F.col("birthdate").cast("string"))

    changed = F.struct("updated_at", "person_id")
    latest = [F.max_by(F.col(a), F.when(F.col(a) != "", changed)).alias(a) for a in ATTRIBUTES]
    right = registry.groupBy(KEY).agg(F.lit(True).alias("in_right"), *latest)

    each = F.inline(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES)))
    counted = feed.select(KEY, each).groupBy(KEY, "attribute", "value").agg(F.count("*").alias("rows"))
    # Rows without the attribute stay, so that a person with none at all is kept.
    held = F.when(F.col("value") != "", F.struct(-F.col("rows"), F.col("value")))
    most = [F.min(F.when(F.col("attribute") == a, held))["value"].alias(a) for a in ATTRIBUTES]
    left = counted.groupBy(KEY).agg(F.lit(True).alias("in_left"), *most)

    both = left.alias("l").join(right.alias("r"), KEY, "full")
    chosen = {a: F.coalesce(F.nullif(F.col(f"r.{a}"), F.lit("")), F.col(f"l.{a}")) for a in ATTRIBUTES}
    chosen["birthdate"] = chosen["birthdate"].cast("date")
    sides = [F.coalesce(side, F.lit(False)).alias(side) for side in ("in_left", "in_right")]
    return both.select(KEY, *(c.alias(a) for a, c in chosen.items()), *sides)


def compared_name(name: str = "name") -> Column:
    """A name's words in lower case, parted by one space; NULL if none is left.

    Words of one letter, with or without a full stop, are middle initials and left out.
    """
    words = F.filter(F.split(F.lower(F.col(name)), r"(?U)\s+"), lambda w: (w != "") & ~w.rlike(r"^\p{L}\p{M}*\.?$"))
    return F.nullif(F.array_join(words, " "), F.lit(""))


def match_without_key(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry records that may be people whom the key can't match, by name and birth date.

    A feed record is unmatched if its key is NULL or no registry record has it.  It
    is paired with every registry record of the same ``compared_name`` and birth
    date; a missing or unusable name or date matches nothing.  Returns one row for
    each distinct ``left_id``, ``left_emd5`` and ``person_id``, with ``right_emd5``.

    Repeated feed records are taken together before the join.  A very common name
    and date is a skewed join key, which adaptive execution splits.
    """
    wanted = feed.join(join_keys(registry, KEY), F.col(KEY) == F.col("__key"), "left_anti")
    wanted = wanted.select(F.col("id").alias("left_id"), F.col(KEY).alias("left_emd5"), compared_name().alias("who"), feed_date().alias("born"))
    wanted = wanted.where("who is not null and born is not null").distinct()
    known = registry.select("person_id", F.col(KEY).alias("right_emd5"), compared_name().alias("known_who"), F.col("birthdate").alias("known_born"))
    pairs = wanted.join(known, (F.col("who") == F.col("known_who")) & (F.col("born") == F.col("known_born")))
    return pairs.select("left_id", "left_emd5", "person_id", "right_emd5")


def title_crosswalk(feed: DataFrame, registry: DataFrame, attribute: str = "job") -> DataFrame:
    """Which registry titles go with each feed title among shared people: ``left_job, right_job, n_people, share``.

    A person counts once in every pair of a title that their feed records hold and
    one that their registry records hold.  ``share`` is ``n_people`` divided by the
    people with the feed title and any registry title.  Titles are compared exactly;
    NULL is none.

    Titles are made distinct for each person before they are paired, so someone with
    many records gives no more pairs than titles.
    """
    titles = [df.select(KEY, F.col(attribute).alias(side)).where(f"{KEY} is not null and {side} is not null").distinct() for df, side in ((feed, "left_job"), (registry, "right_job"))]
    pairs = titles[0].join(titles[1], KEY).groupBy("left_job", "right_job").agg(F.count("*").alias("n_people"))
    base = titles[0].join(titles[1].select(KEY).distinct(), KEY, "left_semi").groupBy("left_job").agg(F.count("*").alias("of"))
    return pairs.join(base, "left_job").select("left_job", "right_job", "n_people", (F.col("n_people") / F.col("of")).alias("share"))
