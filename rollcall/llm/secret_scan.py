"""Finding credentials in texts, with a random forest against false alarms.

Candidates are found by form.  A forest, trained on the candidates whose
nature is certain, judges all of them by their characters, their neighbours
and the path they are from.  The trained forest is turned into a Spark SQL
expression, so a text is searched and redacted within its own row: no join, no
shuffle, no Python.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import fresh_path

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"

# Forms that services give to their keys.
KEY_FORMS = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9\-]{10,}|sk_(live|test)_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_\-]{35}|glpat-[A-Za-z0-9_\-]{20})$"
# What a candidate holds besides: a digit, or the start of a known form.
TELLING = r"[0-9]|AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk_(live|test)_|AIza|glpat-"
# "pass" and "auth" count as whole words only: compass and author are no secrets.
SECRET_NAME = r"(?i)(pass(word|wd|phrase)|(?<!\p{L})pass(?!\p{L})|pwd|secret|token|api[_\-]?key|access[_\-]?key|private[_\-]?key|auth(?!or)|credential)"
# Such a name with the sign that assigns a value, and then the value: in quotes, or up to a space or the next assignment.
ASSIGNS = SECRET_NAME + r"[\\\"']*\s*[=:]+>?\s*"
ASSIGNED = r"(?=(" + ASSIGNS + r"""("[^"\n]+(?=")|'[^'\n]+(?=')|[\\"']*[^\s"'][^\s"'&;,]*+(?:[&;,](?![\w.\-]+[=:])[^\s"'&;,]*+)*+)))"""
# What stands there instead of a secret: variables, types, masks, and words that explain.
PLACEHOLDER = (
    r"(?i)^([<$%{\[(*].*|.*[(\[{].*|x+|\W+|none|null|nil|undefined|true|false|str(ing)?|text|int|bytes|bool(ean)?|optional|required|missing|invalid|hidden|"
    r"(self|this|os|process|config|settings|args|env)\..*|(\w+_)?(pass(word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)|"
    r"\w{1,3}|please|enter|must|should|this|that|what|when|with|your|they|there|from|here|basic|bearer)$"
)
PLAIN_WORD = r"^(\p{Lu}?\p{Ll}+|\p{Lu}+|[0-9]+)$"
HARMLESS_NAME = r"(?i)\b(sha\d*|md5|commit|checksum|digest|etag|integrity|uuid|guid|revision|card|phone|isbn|order|invoice|build)\b"
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
# Words that names, paths and placeholders are made of.
DICTIONARY = (
    r"(?i)(example|sample|test|dummy|placeholder|change|your|default|user|name|file|image|index|page|data|table|value|version|"
    r"config|client|server|local|public|static|assets|content|download|upload|update|release|module|package|service|the|and|for|with)"
)
COMMON_PAIRS = r"(?i)(th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|ea|ra|ce)"

# Invented values after a secret's name.  Corpora have few short ones whose nature is certain.
# Those that are plain words are only secret where code assigns them, not after a colon in prose.
SECRETS = (
    "hunter2secret", "Tr0ub4dor&3", "CorrectHorseBatteryStaple", "correct horse battery staple", "letmein", "qwerty", "sunshine", "swordfish", "Dragonfly",
    "12345678", "471147", "s3cr3t!", "P@ssw0rd", "Summer2031!", "xK9#mQ2v", "monkey-23", "a8f3k2", "Blue/Sky/42", "iloveyou", "trustnobody", "TIGERLILY",
)
NO_SECRETS = (
    "required", "optional", "None", "null", "true", "string", "str", "password", "user_password", "token", "<password>", "${DB_PASSWORD}", "$PASSWORD", "{{ secret }}",
    "********", "xxxxxxxx", "%s", "self.password", "getpass()", "os.environ[KEY]", "the", "is", "der", "les", "please", "enter", "must", "your", "args.token",
)
IN_CODE, IN_TEXT = ("password=", 'token = "', 'secret": "', "api_key="), ("pwd: ", "password: ", "secret: ", "pass: ")
# Words that ordinary names, titles and addresses are made of here.
ORDINARY = (
    "how to bake bread at home the long road chapter final garden north by west winter report annual meeting notes river bridge history of music "
    "photo album travel guide spring recipe market price station library school children story weather morning user account list view index image style main"
).split()


def made_up_findings(seed: int, rounds: int = 80) -> list[tuple[str, str, str, float]]:
    """Invented candidates with their neighbours, path and label, about half of them secret.

    Corpora label hardly any ordinary long strings.  So titles in addresses, names
    of files and functions, and digests are put together here as harmless, beside random
    keys, and digests and passwords after a secret's name.
    """
    rng = random.Random(seed)
    letters = string.ascii_letters + string.digits
    found = []
    for _ in range(rounds):
        words = rng.choices(ORDINARY, k=rng.randint(4, 9))
        dated = [*words]
        dated.insert(rng.randrange(len(words)), rng.choice([str(rng.randint(1, 2040)), f"{rng.randint(1990, 2040)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"]))
        digest = rng.randbytes(rng.choice([8, 9, 16, 20, 32])).hex()
        key = "".join(rng.choices(letters + "+/_-" * rng.randint(0, 1), k=rng.randint(20, 44)))
        # Keys that a service hands out may look like words.
        start, size = rng.choice([("ghp_", 36), ("AIza", 35), ("glpat-", 20), ("sk_live_", 24)])
        known = start + "".join(rng.choices(rng.choice([letters, string.ascii_lowercase]), k=size))
        beside = lambda: rng.choice(["", f"{rng.choice(words)} the . {rng.choice(words)}", "https://www.", f"see {rng.choice(words)}"])
        found += [
            (rng.choice("-_/").join(dated), beside(), 0.0),
            ("".join(w.capitalize() for w in dated).replace("-", ""), beside(), 0.0),
            (digest, rng.choice(["", "commit fixed", "in revision", f"{rng.choice(words)} is {rng.choice(words)}"]), 0.0),
            (rng.choice(words), rng.choice(IN_TEXT), 0.0),
            (rng.choice(NO_SECRETS), rng.choice(IN_CODE + IN_TEXT), 0.0),
            (key, rng.choice([beside(), rng.choice(IN_CODE + IN_TEXT)]), 1.0),
            (known, beside(), 1.0),
            (key[: rng.randint(6, 12)] + str(rng.randint(0, 9)), rng.choice(IN_CODE + IN_TEXT), 1.0),
            (digest, f"{rng.choice(words)} {rng.choice(IN_CODE + IN_TEXT)}", 1.0),
            (rng.choice(SECRETS), rng.choice(IN_CODE), 1.0),
            (rng.choice([v for v in SECRETS if not re.fullmatch("[A-Za-z]?[a-z]+|[A-Z]+", v)]), rng.choice(IN_TEXT), 1.0),
        ]
    return [(value, near, "", label) for value, near, label in found]


def _features(found: Column) -> dict[str, Column]:
    value, near, path = found["value"], found["near"], found["path"]
    length = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    holds = lambda text, pattern: F.rlike(text, F.lit(pattern)).cast("double")
    return {
        "length": length.cast("double"),
        "transitions": share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "common_pairs": share(COMMON_PAIRS),
        "digits": share("[0-9]"),
        "word_parts": 1 - F.length(F.regexp_replace(value, r"[A-Za-z][a-z]{2,}|(?<![A-Za-z])[a-z]{1,2}(?![A-Za-z])", "")) / length,
        "digest": holds(value, r"^([0-9a-f]{16,}|[0-9A-F]{16,})$"),
        "known_form": holds(value, KEY_FORMS),
        "plain_word": holds(value, PLAIN_WORD),
        "in_code": holds(near, r"[=\"']"),
        "capitals": share("[A-Z]"),
        "dictionary": 1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / length,
        "test_path": holds(path, r"(?i)(test|example|sample|fixture|doc|mock)"),
        "listing_path": holds(path, r"(?i)(lock|sum|manifest|min\.js|\.svg|\.csv)"),
        "secret_name": holds(near, SECRET_NAME),
        "harmless_name": holds(near, HARMLESS_NAME),
        "assigned": holds(near, r"[=:]"),
        "placeholder": holds(value, PLACEHOLDER),
    }


def candidates(text: Column, path: Column) -> Column:
    """The strings of a text that could be credentials, each with the words beside it.

    These are long strings with a digit or a known start, and whatever is
    assigned to a name like `password`.  An array of ``value``, ``near`` (two
    words before, the rest of its own word and one after, or the name that it is
    assigned to), ``path`` and ``before``.  The last is the text before a value
    that is too common to be told from other words without it, else empty.
    """
    path = F.coalesce(path, F.lit(""))

    def find(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when((F.length(w) >= 16) & F.rlike(w, F.lit(TELLING)) & F.rlike(w, F.lit(CANDIDATE)), i)), lambda i: i.isNotNull())

        def at(i: Column) -> Column:
            word = F.get(words, i)
            beside = F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1), F.regexp_replace(word, CANDIDATE, ""), F.get(words, i + 1))
            # A name joined to its value, as in password=..., is not part of the value.
            return F.transform(F.filter(F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)), lambda v: F.rlike(v, F.lit(TELLING))), lambda v: F.struct(v.alias("value"), beside.alias("near"), path.alias("path"), F.lit("").alias("before")))

        return F.flatten(F.transform(places, at))

    def assigned(match: Column) -> Column:
        rest = F.regexp_replace(match, "^" + ASSIGNS, "")
        quoted = F.rlike(rest, F.lit("^[\"']"))
        value = F.when(quoted, F.regexp_replace(rest, "^[\"']+", "")).otherwise(F.regexp_replace(rest, r"^[\\\"']+|[.,;:)\]}>\\]+$", ""))
        near = F.regexp_extract(match, "^" + ASSIGNS + r"[\\\"']*", 0)
        common = (F.length(value) < 8) | F.rlike(value, F.lit(PLAIN_WORD))
        return F.struct(value.alias("value"), near.alias("near"), path.alias("path"), F.when(common, near).otherwise("").alias("before"))

    text = F.coalesce(text, F.lit(""))
    named = F.filter(F.transform(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)), assigned), lambda x: x["value"] != "")
    long = F.transform(F.array(F.split(text, r"\s+")), find)[0]
    return F.transform(F.array(long), lambda known: F.concat(known, F.filter(named, lambda x: ~F.exists(known, lambda k: k["value"] == x["value"]))))[0]


def certain_label(found: Column) -> Column:
    """1 for a candidate that surely is a credential, 0 for one that surely isn't, else null.

    Sure are the known key forms and values assigned to a name like `password`,
    other than single words and short numbers; long numbers, UUIDs, placeholders
    and values called a checksum or the like are not secret.
    """
    return (
        F.when(F.rlike(found["value"], F.lit(KEY_FORMS)), 1.0)
        .when(F.rlike(found["value"], F.lit(r"^[0-9\-]{16,}$")) | F.rlike(found["value"], F.lit(UUID)) | F.rlike(found["near"], F.lit(HARMLESS_NAME)) | F.rlike(found["value"], F.lit(PLACEHOLDER)), 0.0)
        .when(F.rlike(found["value"], F.lit(PLAIN_WORD)), None)
        .when(F.rlike(found["near"], F.lit(SECRET_NAME + r"[\"']?\s*[=:]")), 1.0)
    )


def labelled_findings(docs: DataFrame, text_column: str = "text", path_column: str = "source") -> DataFrame:
    """Candidates of ``docs`` with a certain ``label``, as training data for ``train_forest``.

    Known key forms also come once without their neighbours, from which the forest
    learns to judge by characters alone where neighbours say nothing.
    """
    found = docs.select(F.explode(candidates(F.col(text_column), F.col(path_column).cast("string"))).alias("found"))
    sure = found.withColumn("label", certain_label(F.col("found"))).where("label is not null").select("found.*", "label")
    alone = sure.where(F.rlike("value", F.lit(KEY_FORMS))).withColumn("near", F.lit(""))
    return sure.union(alone)


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 7, seed: int = 7) -> str:
    """Trains on labelled findings (``value``, ``near``, ``path``, ``label``); returns the forest as Spark SQL.

    The expression gives the share of trees that call a candidate a secret,
    from a struct ``f`` of features.  Half of the weight is on ``made_up_findings``.
    Without findings, the forest is the constant 0.
    """
    found = F.struct("value", "near", "path")
    columns = _features(found)
    path = fresh_path(findings.sparkSession, "findings")
    findings.select("label", *[c.alias(name) for name, c in columns.items()]).write.parquet(path)
    rows = findings.sparkSession.read.parquet(path)
    n = rows.count()
    if not n:
        return "0.0"
    examples = made_up_findings(seed)
    made_up = findings.sparkSession.createDataFrame(examples, "value string, near string, path string, label double").select("label", *[c.alias(name) for name, c in columns.items()])
    rows = rows.withColumn("weight", F.lit(1.0)).unionByName(made_up.withColumn("weight", F.lit(n / len(examples))))
    rows = VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="sqrt", weightCol="weight").fit(rows.select("label", "features", "weight"))
    votes = " + ".join(_as_sql(tree.toDebugString, list(columns)) for tree in forest.trees)
    return f"({votes}) / {trees}"


def _as_sql(tree: str, names: list[str]) -> str:
    """A decision tree, as MLlib prints it, as nested CASE expressions."""
    lines = iter(tree.splitlines()[1:])

    def node() -> str:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return line.split()[-1]
        feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        next(lines)  # the matching "Else"
        return f"case when f.{names[int(feature)]} <= {bound}D then {below} else {node()} end"

    return node()


def scan_secrets(docs: DataFrame, forest: str, text_column: str = "text", path_column: str = "source", replacement: str = "[SECRET]", at_least: float = 0.5) -> DataFrame:
    """Adds ``findings`` and ``redacted`` to the rows of ``docs``; columns of these names are replaced.

    ``findings`` has each candidate's ``value`` and ``score``, the share of trees
    that call it a secret.  In ``redacted``, values with ``at_least`` that score
    are replaced, common words only where they are assigned.  A null text has no findings and stays null; without findings a text stays as it is.
    """
    text = F.col(text_column)

    def judge(found: Column) -> Column:
        features = F.struct(*[c.alias(name) for name, c in _features(found).items()])
        return F.struct(found["value"].alias("value"), found["before"].alias("before"), features.alias("f"))

    found = docs.withColumn("findings", F.transform(candidates(text, F.col(path_column).cast("string")), judge))
    found = found.withColumn("findings", F.expr(f"transform(findings, x -> struct(x.value as value, x.before as before, cast({re.sub(r'\bf\.', 'x.f.', forest)} as double) as score))"))
    secrets = F.filter("findings", lambda x: x["score"] >= at_least)
    # Longer values first, so that none is cut by one that it contains.
    longest = F.sort_array(F.transform(secrets, lambda x: F.struct(F.length(x["value"]).alias("n"), x["value"].alias("value"), x["before"].alias("before"))), asc=False)
    redacted = F.aggregate(longest, text, lambda t, x: F.replace(t, F.concat(x["before"], x["value"]), F.concat(x["before"], F.lit(replacement))))
    return found.withColumn("redacted", redacted).withColumn("findings", F.transform("findings", lambda x: F.struct(x["value"].alias("value"), x["score"].alias("score"))))
