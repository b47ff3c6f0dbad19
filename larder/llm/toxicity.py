"""Toxicity scores from two class-conditional Kneser-Ney models.

One model reads words, letter by letter, as toxic documents use them and one as
ordinary documents do. Both discount their own counts and give the rest to one
model of shared counts, so an expression that either class hardly shows is
judged alike by both and only well-supported differences remain. A document is
judged by length-normalised log-likelihood ratios: of its words on average, and
of the few words that lean most towards the toxic model, since a long text may
hold little of what makes it toxic. A logistic curve fitted on documents that
the compared models had not seen turns these into a score.

Letters are counted and chances worked out in Spark over all labelled texts. A
gram that neither class shows more often than the discount is judged like any
unseen letter after its context, so only the other grams make up the model.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.components import saved
from larder.llm.documents import attach
from larder.session import fresh_location

ORDER = 7
SHARED_DISCOUNT = 0.75
CLASS_DISCOUNT = 2.0
STRONGEST = 3
#: Words a Python worker remembers with their ratios or counts; only bounds its memory.
MAX_WORDS = 500_000
#: Texts whose new words are looked up together.
TEXTS_AT_ONCE = 50
_START, _END = "\x02", "\x03"
#: One odd factor for each letter of a gram; the sum of the products is the gram's code.
_FACTORS = np.random.default_rng(7).integers(1 << 63, size=ORDER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The models: of the second half of the labelled texts, of the first half, of both.
_MODELS = ((1,), (0,), (0, 1))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each word by half and class, summed over many texts at a time."""
    def handed_on(counts: dict[tuple[int, int], Counter]) -> pd.DataFrame:
        rows = [(word, *kind, n) for kind, words in counts.items() for word, n in words.items()]
        return pd.DataFrame(rows, columns=["word", "half", "toxic", "n"])

    counts = defaultdict(Counter)
    for batch in batches:
        for text, half, toxic in zip(batch["text"], batch["half"], batch["toxic"]):
            counts[half, toxic].update(text.lower().split())
        if sum(map(len, counts.values())) > MAX_WORDS:
            yield handed_on(counts)
            counts.clear()
    if counts:
        yield handed_on(counts)


def _count_grams(rows: DataFrame) -> DataFrame:
    """(gram, n{m}{y}): how often each gram stands in the texts of each model and class.

    Words are summed over all texts first, so each different word is taken apart once.
    """
    words = rows.select("text", "half", F.col("toxic").cast("int").alias("toxic")).mapInPandas(
        _count_words, "word string, half int, toxic int, n long")
    kinds = [(half, y) for half in (0, 1) for y in (0, 1)]
    words = words.groupBy("word").agg(*[
        F.sum(F.when((F.col("half") == half) & (F.col("toxic") == y), F.col("n")).otherwise(0)).alias(f"c{half}{y}")
        for half, y in kinds])
    padded = F.concat(F.lit(_START * (ORDER - 1)), "word", F.lit(_END))
    places = F.sequence(F.lit(1), F.length("word") + 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("gram"),
                         *[f"c{half}{y}" for half, y in kinds])
    return grams.groupBy("gram").agg(*[
        sum((F.sum(f"c{half}{y}") for half in halves[1:]), F.sum(f"c{halves[0]}{y}")).alias(f"n{m}{y}")
        for m, halves in enumerate(_MODELS) for y in (0, 1)])


def _shared_chances(grams: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney chance ``low{m}`` of every gram by the counts ``n{m}`` of each model."""
    names = range(len(_MODELS))
    levels = [grams]  # below the top order, a letter counts once for each context it ends
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy(F.substring("gram", 2, size).alias("gram")).agg(
            *[F.count_if(F.col(f"n{m}") > 0).alias(f"n{m}") for m in names]))
    chances = levels[-1].agg(F.lit("").alias("rest"), *[
        (1 / F.greatest(F.count_if(F.col(f"n{m}") > 0), F.lit(1))).alias(f"low{m}") for m in names])
    for size, level in enumerate(reversed(levels), start=1):
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        known = level.withColumn("rest", F.substring("gram", 2, size - 1)).withColumns(
            {f"total{m}": F.sum(f"n{m}").over(context) for m in names}
            | {f"kinds{m}": F.count_if(F.col(f"n{m}") > 0).over(context) for m in names})
        chances = known.join(chances, "rest").select("gram", *[
            F.when(F.col(f"n{m}") > 0, (F.greatest(F.col(f"n{m}") - SHARED_DISCOUNT, F.lit(0.0)) + SHARED_DISCOUNT
                                        * F.col(f"kinds{m}") * F.col(f"low{m}")) / F.col(f"total{m}")).alias(f"low{m}")
            for m in names]).withColumnRenamed("gram", "rest")
    return chances.withColumnRenamed("rest", "gram")


def _learn(rows: DataFrame) -> list[RatioModel]:
    """The models of labelled texts (text, half, toxic), in the order of ``_MODELS``."""
    names = range(len(_MODELS))
    counts = saved(_count_grams(rows))
    shared = _shared_chances(counts.select("gram", *[(F.col(f"n{m}0") + F.col(f"n{m}1")).alias(f"n{m}") for m in names]))
    context = Window.partitionBy(F.substring("gram", 1, ORDER - 1))
    known = counts.withColumns({
        f"{name}{m}{y}": F.sum(value).over(context) for m in names for y in (0, 1)
        for name, value in (("total", F.col(f"n{m}{y}")), ("freed", F.least(F.col(f"n{m}{y}"), F.lit(CLASS_DISCOUNT))))})
    often = F.greatest(*[f"n{m}{y}" for m in names for y in (0, 1)]) > CLASS_DISCOUNT
    columns = []
    for m in names:
        back_off, chance = [], []
        for y in (0, 1):
            total, low = F.col(f"total{m}{y}"), F.col(f"low{m}")
            back_off.append(F.when(total > 0, F.col(f"freed{m}{y}") / total).otherwise(1.0))
            own = F.greatest(F.col(f"n{m}{y}") - CLASS_DISCOUNT, F.lit(0.0))
            chance.append(F.when(total > 0, own / total + back_off[y] * low).otherwise(low))
        # An unseen letter after a known context differs between the classes only in what they free.
        columns += [F.log(chance[1] / chance[0]).cast("float").alias(f"seen{m}"),
                    F.log(back_off[1] / back_off[0]).cast("float").alias(f"unseen{m}")]
    table = known.where(often).join(shared, "gram").select("gram", *columns).toArrow()
    letters = np.frombuffer("".join(table["gram"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
    contexts = letters[:, :-1].astype(np.uint64) @ _FACTORS[:-1]
    grams = contexts + letters[:, -1] * _FACTORS[-1]
    return [RatioModel(grams, table[f"seen{m}"].to_numpy(), contexts, table[f"unseen{m}"].to_numpy()) for m in names]


class RatioModel:
    """Log-likelihood ratio of words under the toxic and the ordinary model."""

    def __init__(self, grams: np.ndarray, seen: np.ndarray, contexts: np.ndarray, unseen: np.ndarray):
        known = ~np.isnan(seen)
        order = np.argsort(grams[known])
        self.grams, self.seen = grams[known][order], seen[known][order]
        self.contexts, first = np.unique(contexts, return_index=True)
        self.unseen = unseen[first]

    @staticmethod
    def _find(codes: np.ndarray, known: np.ndarray, values: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        if not len(known):
            return np.zeros(len(codes)) + otherwise
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return np.where(known[at] == codes, values[at], otherwise)

    def ratios(self, words: list[str]) -> np.ndarray:
        """Log of how much likelier the toxic model makes each word."""
        if not words:
            return np.zeros(0)
        padding = ORDER - 1
        letters = np.frombuffer("".join(f"{_START * padding}{word}{_END}" for word in words).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1  # grams of each word
        ends = np.cumsum(sizes)
        starts = ends - sizes
        at = np.arange(ends[-1]) + np.repeat(np.arange(len(words)) * padding, sizes)
        contexts = np.zeros(len(at), np.uint64)
        for i in range(padding):
            contexts += letters[at + i] * _FACTORS[i]
        grams = contexts + letters[at + padding] * _FACTORS[padding]
        unseen = self._find(contexts, self.contexts, self.unseen, 0.0)
        return np.add.reduceat(self._find(grams, self.grams, self.seen, unseen), starts)


#: Ratios that this Python process has worked out, by model.
_KNOWN: dict[int, dict[str, float]] = {}


def _evidence(texts: list[str], model: RatioModel, known: dict[str, float]) -> list[tuple[float, float, float]]:
    """Of each text: mean ratio of the strongest words, mean ratio of all words, log of the number of words."""
    split = [text.lower().split() for text in texts]
    new = list(set().union(*split).difference(known))
    known.update(zip(new, model.ratios(new).tolist()))
    rows = []
    for words in split:
        if not words:
            rows.append((0.0, 0.0, 0.0))
            continue
        ratios = np.fromiter(map(known.__getitem__, words), float, len(words))
        top = np.partition(ratios, -STRONGEST)[-STRONGEST:] if len(ratios) > STRONGEST else ratios
        rows.append((float(top.sum()) / STRONGEST, float(ratios.mean()), float(np.log1p(len(words)))))
    return rows


def _evidence_column(models: Broadcast, text: Column, which: Column) -> Column:
    @F.pandas_udf("strong double, mean double, size double")
    def evidence(texts: pd.Series, which: pd.Series) -> pd.DataFrame:
        own, out = models.value, np.zeros((len(texts), 3))
        texts, which = texts.fillna("").to_numpy(), which.to_numpy()
        for i, (tag, model) in enumerate(own):
            known, rows = _KNOWN.setdefault(tag, {}), np.flatnonzero(which == i)
            for first in range(0, len(rows), TEXTS_AT_ONCE):
                if len(known) > MAX_WORDS:
                    known.clear()
                some = rows[first:first + TEXTS_AT_ONCE]
                out[some] = _evidence(texts[some].tolist(), model, known)
        return pd.DataFrame(out, columns=["strong", "mean", "size"])

    return evidence(text, which)


def _fit_logistic(x: np.ndarray, y: np.ndarray, counts_as: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic curve, the constant last, by Newton's method; a row counts as so many."""
    x = np.c_[x, np.ones(len(x))]
    weights, penalty = np.zeros(x.shape[1]), ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts_as * (p - y)) + penalty @ weights
        step = np.linalg.solve((x * (counts_as * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _curve_sample(rows: DataFrame, most: int) -> tuple[DataFrame, dict[int, float]]:
    """Up to ``most`` different texts, half of them from each class, and how many a text of each class stands for."""
    kinds = rows.select("order", "toxic").distinct()
    there = {r["toxic"]: r["count"] for r in kinds.groupBy("toxic").count().collect()}
    chosen = F.lit(False)
    for y in there:
        last = kinds.where(F.col("toxic") == y).orderBy("order").limit(max(1, most // 2)).agg(F.max("order")).first()[0]
        chosen = chosen | ((F.col("toxic") == y) & (F.col("order") <= last))
    return (rows.where(chosen).dropDuplicates(["order", "toxic"]),
            {y: n / min(n, max(1, most // 2)) for y, n in there.items()})


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = 3000,
                   threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and ``predicted``, 1 from the threshold on.

    ``labelled`` has columns ``text`` and ``toxic`` (0 or 1). The models learn
    from all of its rows. Only the curve with its four weights is fitted on a
    sample: at most ``max_labelled`` different texts, as many of either class
    where there are enough, weighted by the classes' shares. Every row of
    ``docs`` is scored in full. Null and empty texts get the score of a text
    without evidence. If the labels hold only one class, that class is every
    text's score.
    """
    spark = docs.sparkSession
    path = fresh_location(spark, "labelled-texts")  # as Parquet, texts take far less room than in a checkpoint
    (labelled.where("text is not null and toxic is not null").select("text", "toxic", F.xxhash64("text").alias("order"))
     .withColumn("half", F.pmod(F.col("order"), F.lit(2)).cast("int")).write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    sample, stands_for = _curve_sample(rows, max_labelled)
    if len(stands_for) < 2:
        constant = float(next(iter(stands_for), 0))
        return docs.withColumn("score", F.lit(constant)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    *halves, whole = _learn(rows)
    tag = int(np.random.default_rng().integers(1 << 62))
    # Each half is judged by the model of the other, as unseen documents will be.
    judges = spark.sparkContext.broadcast([(tag + h, model) for h, model in enumerate(halves)])
    seen_as = attach(sample, _evidence_column(judges, F.col("text"), F.col("half")),
                     {"strong": "strong", "mean": "mean", "size": "size"})
    table = seen_as.select("strong", "mean", "size", "toxic").toPandas().to_numpy(float)
    counts_as = np.array([stands_for[y] for y in table[:, 3]])
    weights = _fit_logistic(table[:, :3], table[:, 3], counts_as / counts_as.mean()).tolist()
    judges.destroy()
    del judges, halves
    whole = spark.sparkContext.broadcast([(tag + 2, whole)])
    held = "__evidence"
    out = docs.withColumn(held, _evidence_column(whole, F.col(text), F.lit(0)))
    logit = sum((F.lit(w) * F.col(held)[name] for w, name in zip(weights, ("strong", "mean", "size"))), F.lit(weights[3]))
    return (out.withColumn("score", 1 / (1 + F.exp(-logit))).drop(held)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
