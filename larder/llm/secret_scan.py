"""Secrets in texts: pattern candidates, filtered by a random forest.

A pattern finds strings that could be a secret. Most are not: host names, file
paths, identifiers. A forest judges each one by its length, how often it changes
between kinds of characters, how much of it looks like words or is in the
dictionary of the texts, whether it is part of a path, and what stands beside
it, such as the name that it is given to. It learns from labelled findings. The forest is applied as a plain
SQL expression, so scanning is a single pass without a shuffle.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import saved
from larder.llm.secret_examples import labelled_examples

_BODY = r"[A-Za-z0-9_+/=~.\-]"
CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential|bearer"
_BREAK = r"(?:\s|\\[nr])*+"
#: A private key from its first line to its last, or as far as it goes.
KEY_BLOCK = (r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
             rf"(?:{_BREAK}[A-Za-z-]++: [^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)*+"
             rf"(?:{_BREAK}[A-Za-z0-9+/=]*+{_BREAK}-----END [A-Z0-9 ]*-----)?")
#: A name that says what its value is, up to the value.
_NAMING = rf"(?i:{CREDENTIAL_WORDS})[\w\-]*+[\"']?\s*+(?:=>|=|:)\s*+[\"']?"
#: What is given to such a name, however short.
_NAMED = rf"(?<![\w.\-])([\w.\-]*?{_NAMING})([^\s\"'<>,;(){{}}\[\]]{{4,}}+)(?![\w(])"
#: At least 16 characters of keys and tokens, one of them a digit.
_LONG = rf"(?<!{_BODY})(?=[A-Za-z_+/=~.\-]*+[0-9]){_BODY}{{16,}}"
CANDIDATE = rf"({KEY_BLOCK})|{_NAMED}|({_LONG})"
#: A value given to a name that says what it is.
ASSIGNED = rf"{_NAMING}$"
FEATURES = ("length", "transitions", "coverage", "wordlike", "path", "named", "quoted", "word_before", "word_after")
#: Characters kept beside a candidate; the name that it is given to is kept whole.
CONTEXT = 40
_OPEN, _CLOSE, _NAME = "\x01", "\x02", "\x07"


def _candidates(text: Column) -> Column:
    """Array of (value, before, after) for each candidate in a text."""
    plain = F.translate(F.coalesce(text, F.lit("")), _OPEN + _CLOSE + _NAME, "   ")
    parts = F.split(F.regexp_replace(plain, CANDIDATE, f"{_NAME}$2{_OPEN}$1$3$4{_CLOSE}"), _OPEN)
    found = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda part, i: F.struct(
            F.substring_index(part, _CLOSE, 1).alias("value"),
            F.right(F.translate(parts[i], _CLOSE + _NAME, ""), F.greatest(
                F.lit(CONTEXT), F.length(F.substring_index(parts[i], _NAME, -1)))).alias("before"),
            F.left(F.translate(F.substring_index(part, _CLOSE, -1), _NAME, ""), F.lit(CONTEXT)).alias("after")))
    return F.when(text.rlike(CANDIDATE), found).otherwise(F.array().cast(
        "array<struct<value:string,before:string,after:string>>"))


def _features(found: Column, dictionary: str) -> dict[str, Column]:
    value, before, after = found["value"], found["before"], found["after"]
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        F.regexp_replace(value, "[a-z]+", "\x03"), "[A-Z]+", "\x04"), "[0-9]+", "\x05"), r"[^\x03-\x05]+", "\x06")
    length = F.length(value).cast("double")
    return {
        "length": length,
        "transitions": F.length(kinds) / length,
        "coverage": 1 - F.length(F.regexp_replace(F.lower(value), dictionary, "")) / length,
        "wordlike": 1 - F.length(F.regexp_replace(value, "[A-Z]?[a-z]{3,}|[A-Z]{4,}", "")) / length,
        "named": (before.rlike(ASSIGNED) | before.rlike(r"(?i)\bbearer\s+$")).cast("double"),
        "path": (value.rlike(r"[./]") | before.rlike(r"[/\\@]$")).cast("double"),
        "quoted": (before.rlike("[\"'`]$") & after.rlike("^[\"'`]")).cast("double"),
        "word_before": before.rlike(r"\p{L}\s*$").cast("double"),
        "word_after": after.rlike(r"^\s*\p{L}").cast("double"),
    }


def learn_dictionary(texts: DataFrame, words: int = 300) -> str:
    """The commonest words of 3 letters and more in all texts, as one pattern."""
    common = (texts.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
              .where(F.length("word") >= 3).groupBy("word").count()
              .orderBy(F.desc("count"), "word").limit(words))
    found = [r["word"] for r in common.collect()]
    return "|".join(sorted(found, key=lambda w: (-len(w), w))) or r"(?!)"


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 5, seed: int = 7):
    """Fit a forest on labelled findings: the feature columns and ``label``."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(findings)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)


def forest_score(model, features: Column) -> Column:
    """Share of the forest's trees that call a finding a secret, as an expression."""
    def vote(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        at = features[FEATURES[split.featureIndex()]]
        return F.when(at <= split.threshold(), vote(node.leftChild())).otherwise(vote(node.rightChild()))

    trees = [vote(tree._call_java("rootNode")) for tree in model.trees]
    return sum(trees[1:], trees[0]) / len(trees)


def scan_column(docs: DataFrame, labelled: DataFrame | None = None, max_findings: int = 20000,
                text: str = "text") -> Column:
    """Array of (value, before, score) for the candidates of each text.

    ``labelled`` holds findings as (value, before, after, label); without it the
    forest learns from ``secret_examples``. Of many findings it takes at most
    ``max_findings`` different ones, half of them from each label where there
    are enough, in hash order. The dictionary comes from all texts of ``docs``.
    """
    if labelled is None:
        names = ("value", "before", "after", "label")
        examples = F.lit(json.dumps([dict(zip(names, row)) for row in labelled_examples()]))
        labelled = docs.sparkSession.range(1).select(F.inline(F.from_json(
            examples, "array<struct<value: string, before: string, after: string, label: double>>")))
    different = saved(labelled.select("value", "before", "after", "label").distinct())
    secret, other = (different.where(is_secret).orderBy(F.xxhash64("value", "before", "after")).limit(max_findings // 2)
                     for is_secret in (F.col("label") > 0, F.col("label") <= 0))
    sample = saved(secret.unionByName(other))
    dictionary = learn_dictionary(docs.select(F.col(text).alias("text")))
    found = F.struct("value", "before", "after")
    rows = sample.select("label", *[c.alias(n) for n, c in _features(found, dictionary).items()])
    labels = [r[0] for r in rows.select("label").distinct().collect()]
    if len(labels) == 2:
        model = train_forest(rows)

        def score(features: Column) -> Column:
            return forest_score(model, features)
    else:  # nothing to tell apart: every finding gets the one label there is
        only = float(labels[0]) if labels else 0.0

        def score(features: Column) -> Column:
            return F.lit(only)

    with_features = F.transform(_candidates(F.col(text)), lambda c: F.struct(
        c["value"].alias("value"), c["before"].alias("before"),
        F.struct(*[x.alias(n) for n, x in _features(c, dictionary).items()]).alias("features")))
    return F.transform(with_features, lambda c: F.struct(
        c["value"].alias("value"), c["before"].alias("before"), score(c["features"]).alias("score")))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: (key, number, value, score, is_secret), numbered from 0 in each text.

    Texts without candidates, null and empty ones included, give no rows. Other
    columns are left out, whatever their names.
    """
    found = scan_column(docs, labelled, text=text)
    return (docs.select(F.col(key), F.posexplode(found).alias("number", "found"))
            .select(key, "number", "found.value", "found.score", (F.col("found.score") >= threshold).alias("is_secret")))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
                   mark: str = "<secret>", text: str = "text") -> DataFrame:
    """Put a mark in place of every secret in a text; other columns and texts stay as they are."""
    secrets = F.filter(scan_column(docs, labelled, text=text), lambda c: c["score"] >= threshold)
    # A short value may be part of other words, so it is replaced only after its name; long ones go first.
    places = F.array_sort(F.transform(secrets, lambda c: F.struct(
        (-F.length(c["value"])).alias("order"), c["value"].alias("value"),
        F.when(F.length(c["value"]) < 16, F.regexp_extract(c["before"], ASSIGNED, 0)).otherwise("").alias("name"))))
    cleaned = F.aggregate(places, F.col(text), lambda t, c: F.replace(
        t, F.concat(c["name"], c["value"]), F.concat(c["name"], F.lit(mark))))
    return docs.withColumn(text, F.when(F.col(text).rlike(CANDIDATE), cleaned).otherwise(F.col(text)))
