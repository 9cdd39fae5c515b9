"""Find and mask secrets in texts, in column expressions only.

A broad pattern proposes candidates. A random forest, trained from labelled findings, then
removes the false positives among them. Its trees are written out as column expressions,
so scanning needs no join and no second pass over the texts.
"""

from __future__ import annotations

import random
import re
import string
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import between, joined, matches

# A run of token characters with a digit in it, or any value given to a credential's name. "=" only
# belongs to it as padding at the end, so that in NAME=value the value stands apart from its name.
NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|client[_-]?secret|authorization|bearer|credential"
# JSON web tokens have three parts, and the password of a URL stands between ":" and "@".
WEB_TOKEN = r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"
CANDIDATE = (rf"(?<![A-Za-z0-9_+/-])(?:{WEB_TOKEN}|(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{{16,}}+(?:={{1,2}}(?![A-Za-z0-9_+/=-]))?)"
             r"|(?<=[\s\"':=])(?:"  # a separator rules most places out before anything else is looked for
             r"(?<=:)(?=[^\s@/:]{6,}+@)(?<=://[^\s@/:]{1,255}:)[^\s@/:]++"
             r"|(?<=[:=]\s?[\"']?)"
             r"(?<=(?i:password|passwd|secret|token|pwd|(?:api|access|private|secret)[_-]?key)[\"']?\s?[:=]\s?[\"']?)"
             # The next parameter of a URL isn't part of the value.
             r"(?=(?:[^\s\"'&]|&(?![\w-]{1,40}=)){8})[^\s\"'&]*+(?:&(?![\w-]{1,40}=)[^\s\"'&]*+)*+)")
# Keys that their issuers mark with a prefix are secrets wherever they stand.
ISSUED = (r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[opsur]_[A-Za-z0-9]{30}|github_pat_[A-Za-z0-9_]{30}|glpat-[A-Za-z0-9_-]{20}"
          r"|xox[abeoprs]-[A-Za-z0-9-]{10}|[rs]k_(?:live|test)_[A-Za-z0-9]{16}|sk-[A-Za-z0-9_-]{32}|AIza[A-Za-z0-9_-]{35}|npm_[A-Za-z0-9]{36}|hf_[A-Za-z0-9]{30}|"
          rf"{WEB_TOKEN})")
# What prose puts behind "secret:" has no digit and no capital inside a word.
NOT_WORDS = "[0-9]|[a-z][A-Z]"
BESIDE = 40  # characters on either side that count as neighbouring words
HARMLESS = "commit|sha|md5|checksum|digest|uuid|guid|isbn|order|invoice|version|revision|build|id|ref|card|phone|tracking"
# Words that name things in paths, identifiers and examples.
DICTIONARY = ("admin app archive backup bin build cache client config data default demo docs example file final group home "
              "http https image index internal item json lib local log main name node order page path placeholder product "
              "public release report sample script server service session share source src static table temp test tmp "
              "user usr value var version view www your").split()
FEATURES = ("length", "transitions", "dictionary", "path", "named", "harmless", "digits", "variety", "issued", "assigned", "words_only")
TREES, DEPTH = 15, 5
MASK = "[secret]"


def candidates(text: Column) -> Column:
    """Array of ``(before, found, after)`` for each candidate in a text."""
    # The text around all candidates is cut out once. A name with a digit in it can be a
    # candidate too, so what stands before a candidate includes the one before it.
    parts, found = between(text, CANDIDATE), matches(text, CANDIDATE)
    led = F.zip_with(F.concat(F.array(F.lit("")), found), parts, lambda f, p: F.concat(F.substring(f, -BESIDE, BESIDE), F.substring(p, -BESIDE, BESIDE)))
    open_ended = F.zip_with(led, found, lambda b, m: F.struct(F.substring(b, -BESIDE, BESIDE).alias("before"), m.alias("found")))
    placed = F.zip_with(open_ended, F.slice(parts, 2, F.size(parts)), lambda c, after: F.struct(
        c.before.alias("before"), c.found.alias("found"), F.substring(after, 1, BESIDE).alias("after")))
    return F.filter(placed, lambda c: c.found.isNotNull())


def features(before: Column, found: Column, after: Column) -> list[Column]:
    """The numbers in FEATURES for one candidate and its surroundings."""
    size = F.greatest(F.length(found), F.lit(1)).cast("double")
    runs = found
    for kind, mark in (("[a-z]+", "a"), ("[0-9]+", "0"), ("[A-Z]+", "A")):
        runs = F.regexp_replace(runs, kind, mark)
    words = F.regexp_replace(F.lower(found), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    near = F.lower(F.concat(before, F.lit(" "), F.substring(after, 1, BESIDE)))
    return [size, F.length(runs) / size, 1 - F.length(words) / size,
            (F.length(found) - F.length(F.regexp_replace(found, "[/.]", ""))).cast("double") + F.when(before.rlike(r"[/.\\]$"), 1.0).otherwise(0.0),
            F.when(F.lower(before).rlike(rf"({NAMES})[\w-]*[\"']?\s*[:=]?\s*[\"']?$"), 1.0).otherwise(0.0),
            F.when(near.rlike(rf"\b({HARMLESS})\b"), 1.0).otherwise(0.0),
            F.length(F.regexp_replace(found, "[^0-9]", "")) / size,
            F.size(F.array_distinct(F.split(found, ""))) / size,
            F.when(found.rlike(ISSUED), 1.0).otherwise(0.0),
            F.when(before.rlike(r"(=\s?[\"']?|[:=]\s?[\"']|://[^\s/]+:)$"), 1.0).otherwise(0.0),
            F.when(found.rlike(NOT_WORDS), 0.0).otherwise(1.0)]


def starter_findings(spark: SparkSession, n: int = 4000) -> DataFrame:
    """Made-up labelled findings (``before, found, after, is_secret``) to train from until
    reviewed findings of one's own exist: random values behind credential names and keys with
    known prefixes anywhere, against hashes, ids, numbers, names and paths in their usual places. They
    are cut out of ``n`` whole lines in the same way as candidates are cut out of texts."""
    rng = random.Random(7)
    hexes = lambda size: "".join(rng.choices("0123456789abcdef", k=size))
    mixed = lambda size, more="": "".join(rng.choices(string.ascii_letters + string.digits + more, k=size))
    number = lambda size: "".join(rng.choices(string.digits, k=size))
    words = lambda mark, count: mark.join(rng.choices(DICTIONARY, k=count))
    issued = [lambda: "AKIA" + hexes(16).upper(), *[lambda prefix=prefix, size=size: prefix + mixed(size) for prefix, size in (
        ("ghp_", 36), ("github_pat_", 60), ("glpat-", 20), ("xoxb-", 40), ("sk_live_", 24), ("sk-", 48), ("AIza", 35), ("npm_", 36), ("hf_", 34))]]
    secret = [lambda: hexes(40), lambda: hexes(32), lambda: hexes(64), lambda: mixed(40, "+/"), lambda: mixed(24, "+/"), lambda: rng.choice(issued)()]
    harmless = [lambda: hexes(40), lambda: hexes(64), lambda: "-".join(map(hexes, (8, 4, 4, 4, 12))), lambda: number(16), lambda: number(20),
                lambda: f"{words('_', 3)}_{number(4)}", lambda: f"{words('_', 3)}_{number(4)}".upper(), lambda: f"/{words('/', 3)}{number(4)}", lambda: f"{words('-', 2)}-2024-{words('-', 1)}"]
    named = ['token = "', "token: ", "password=", 'api_key = "', "SECRET_KEY=", "Authorization: Bearer ", 'client_secret: "', "access_key = ",
             "export AWS_SECRET_ACCESS_KEY=", "API_KEY=", "https://example.com/call?token=", "GET /v1/list?page=2&api_key="]
    plain = ["commit ", "sha256:", "md5 ", "id=", "order ", "see ", "version ", "uuid: ", "in the ", "checksum ", "call ", "file ", "https://example.com/list?page=", "BUILD="]
    # Prose, type hints and forms name credentials too, and people choose words with a few
    # digits and signs as passwords.
    syllables = "ba con de ery in ly man no per re sta ti ver wo".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(3, 6)))
    spoken = ["the secret: ", "reset your password: ", "token: ", "Password: ", "his secret: ", "access key: "]
    typed = [lambda: word(), lambda: word().capitalize(), lambda: f"{word().capitalize()}[str]", lambda: word() + rng.choice(",.;:!?)"), lambda: f"{word()}-{word()}"]
    given = ['"password": "', "password = '", "password=", "pwd: ", 'PASSWORD="', '"secret": "', f"postgres://{word()}:", f"https://{word()}:"]
    chosen = lambda: word()[:rng.randint(5, 10)] + number(rng.randint(1, 4)) + rng.choice(["!", "!x", "#", "", "$", "Q"])
    mangled = lambda: "".join(rng.choice([c, c.upper(), rng.choice(string.digits)]) for c in word())[:14] + number(1)
    made = []
    for i in range(n // 4):
        made.append((rng.choice(spoken) + (value := rng.choice(typed)()) + " and so on", value, 0.0))
        before, value = rng.choice(given), rng.choice([chosen, mangled])()
        made.append((before + value + ("@db.example.com/x" if "://" in before else rng.choice(['"', "'", "\n", " "])), value, 1.0))
        made.append((f"token={word()[:6]}&{word()[:5]}", "", 1.0) if i % 8 == 0 else ("see " + rng.choice(harmless)() + " there", "", 0.0))
    for i in range(n):
        if i % 6 == 0:
            before, value, after = rng.choice(plain), rng.choice(issued)(), rng.choice(['"', " ", "\n", " and"])
        elif i % 2 == 0:
            before, value, after = rng.choice(named), rng.choice(secret)(), rng.choice(['"', " ", "\n", "&page=2"])
        elif i % 10 == 1:
            before, value, after = rng.choice(named), f"{words('-', 4)}-{number(2)}", '"'
        else:
            before, value, after = rng.choice(plain), rng.choice(harmless)(), rng.choice([" and", '="', "=1"])
        made.append((before + value + after, value, float(i % 2 == 0)))
    lines = spark.createDataFrame(made, "text string, value string, is_secret double")
    return lines.select(F.explode(candidates(F.col("text"))).alias("c"), "value", "is_secret").select(
        "c.*", F.when(F.col("c.found").contains(F.col("value")), F.col("is_secret")).otherwise(0.0).alias("is_secret"))


def _tree(lines: list[str], values: Column) -> Column:
    """One tree of a printed forest as a column: its vote, 0 or 1. Consumes ``lines``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, values)
    lines.pop(0)  # the Else of the same test
    return F.when(values[int(feature)] <= float(limit), low).otherwise(_tree(lines, values))


class SecretForest:
    """A trained forest; ``score`` is the part of its trees that call a candidate a secret."""

    def __init__(self, printed: str):
        self.trees = [part.splitlines()[1:] for part in re.split(r"\n\s*Tree \d+", printed)[1:]]

    def score(self, values: Column) -> Column:
        votes = [_tree([x for x in tree if x.strip()], values) for tree in self.trees]
        return reduce(lambda a, b: a + b, votes) / len(votes)


def train_forest(findings: DataFrame) -> SecretForest:
    """Train from ``before, found, after, is_secret``; rows with a null are left out. A fixed
    seed makes equal findings give an equal forest."""
    rows = findings.na.drop(subset=["before", "found", "after", "is_secret"])
    values = features(F.col("before"), F.col("found"), F.col("after"))
    table = rows.select(F.col("is_secret").cast("double").alias("label"), *[v.cast("double").alias(n) for n, v in zip(FEATURES, values)])
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    return SecretForest(RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7).fit(table).toDebugString)


def judged(text: Column, forest: SecretForest) -> Column:
    """Array of ``(found, score)`` for each candidate in a text; null where there is none."""
    values = F.transform(candidates(text), lambda c: F.struct(
        c.found.alias("found"), F.array(*[v.cast("double") for v in features(c.before, c.found, c.after)]).alias("values")))
    return F.when(text.rlike(CANDIDATE), F.transform(values, lambda c: F.struct(c.found.alias("found"), forest.score(c["values"]).alias("score"))))


def secret_findings(docs: DataFrame, forest: SecretForest, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per candidate: the document's id, ``position`` (from 0, in reading order),
    ``preview`` (first four characters), ``n_chars``, ``score`` and ``is_secret``.

    Null and empty texts have no candidates; repeated documents are reported each time."""
    found = docs.where(F.col(text_column).rlike(CANDIDATE)).select(F.col(id_column), judged(F.col(text_column), forest).alias("found"))
    return found.select(id_column, F.posexplode("found").alias("position", "c")).select(
        id_column, "position", F.substring("c.found", 1, 4).alias("preview"), F.length("c.found").alias("n_chars"),
        F.col("c.score").alias("score"), (F.col("c.score") > 0.5).alias("is_secret"))


def without_secrets(docs: DataFrame, forest: SecretForest, text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; all rows and columns
    stay, and texts without a secret are unchanged."""
    text = F.col(text_column)
    found = docs.withColumn("__found", judged(text, forest))
    masked = F.transform("__found", lambda c: F.when(c.score > 0.5, F.lit(MASK)).otherwise(c.found))
    return found.withColumn(text_column, F.when(F.exists("__found", lambda c: c.score > 0.5), joined(between(text, CANDIDATE), masked)).otherwise(text)).drop("__found")
