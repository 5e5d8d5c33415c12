"""Toxicity scores from boosted trees over a few dense text features."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Insults in English, German, French and Spanish, in lower case.
INSULTS = (
    "idiot idiots idiotic stupid moron morons moronic loser losers pathetic worthless disgusting trash scum clown clowns "
    "dumb fool fools jerk jerks imbecile garbage filth vermin "
    "dumm dummkopf trottel versager abschaum vollidiot widerlich "
    "crétin débile imbécile connard ordure minable "
    "idiota imbécil estúpido estúpida basura payaso perdedor asqueroso"
).split()
#: Words that address the reader, in the same languages.
ADDRESSES = "you your you're youre u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted eres".split()
#: Letters that tell apart which words need a closer look, and the longest learned word beginning.
HEAD, LONGEST = 4, 8
FEATURES = ("insults", "insult_count", "insult_variety", "addressed_insults", "learned", "learned_count", "disguised", "capitals", "exclamations", "signs")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Words in lower case, cut at white space and ASCII marks but @."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-?\[-`{-\x7F]+"), "")


def _any_of(words: Sequence[str]) -> str:
    return "|".join(re.escape(w) for w in words)


def learned_beginnings(texts: DataFrame, least_share: float = 0.01, odds: float = 20, most: int = 200) -> list[str]:
    """Beginnings of words that set toxic texts (label 1) apart from the others (label 0).

    A beginning counts if at least `least_share` of the toxic texts (3 at least) have it, at `odds` times the
    rate of the others. Equal texts count once. Beginnings that continue a shorter one of the list are left out.
    """
    distinct = texts.groupBy(F.xxhash64("text").alias("text_hash")).agg(F.max("label").alias("label"), F.first("text").alias("text")).persist()
    n = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    starts = F.array_distinct(
        F.flatten(F.transform(F.array_distinct(_words(F.col("text"))), lambda w: F.transform(F.sequence(F.lit(HEAD), F.lit(LONGEST)), lambda k: F.substring(w, 1, k))))
    )
    counts = distinct.select("label", F.explode(starts).alias("start")).where(F.length("start") >= HEAD).groupBy("start")
    toxic, other = F.col("toxic") + 0.5, F.col("n") - F.col("toxic") + 0.5
    found = (
        counts.agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .where((F.col("toxic") >= max(3, least_share * n.get(1.0, 0))) & (toxic / max(1, n.get(1.0, 0)) >= odds * other / max(1, n.get(0.0, 0))))
        .orderBy(F.desc("toxic"), F.length("start"), "start")
        .limit(most * (LONGEST - HEAD + 1))
        .collect()
    )
    distinct.unpersist()
    kept: list[str] = []
    for start in (r["start"] for r in found):
        if len(kept) < most and not any(start.startswith(k) for k in kept):
            kept.append(start)
    return kept


def toxicity_features(text: Column, beginnings: Sequence[str] = ()) -> Column:
    """Densities and rates of one text, as a struct of doubles (null text: like an empty one)."""
    heads = sorted({w[:HEAD] for w in (*INSULTS, *beginnings)})
    text = F.coalesce(text, F.lit(""))
    addressed = rf"(?<!\p{{L}})(?:{_any_of(ADDRESSES)})(?:[^\p{{L}}.!?]+\p{{L}}+){{0,3}}[^\p{{L}}.!?]+(?:{_any_of(INSULTS)})(?!\p{{L}})"

    def measured(parts: Column) -> Column:
        n, size = F.greatest(parts["n"], F.lit(1)), F.greatest(F.length(text), F.lit(1))
        plain = F.filter(parts["hits"], lambda w: w.isin(INSULTS))
        learned = F.filter(parts["hits"], lambda w: w.rlike(f"^(?:{_any_of(beginnings)})")) if beginnings else F.array().cast("array<string>")
        rates = (
            F.size(plain) / n,
            F.log1p(F.size(plain)),
            F.size(F.array_distinct(plain)),
            F.when(F.size(plain) > 0, F.log1p(F.regexp_count(F.lower(text), F.lit(addressed)))).otherwise(0),
            F.size(learned) / n,
            F.log1p(F.size(learned)),
            F.regexp_count(text, F.lit("[A-Za-z][@$*!0-9]+[A-Za-z]")) / n,
            F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
            F.regexp_count(text, F.lit("[!?]")) / size,
            F.regexp_count(text, F.lit("[@#$%*&]")) / size,
        )
        return F.struct(*(rate.cast("double").alias(name) for name, rate in zip(FEATURES, rates, strict=True)))

    near = _with(_words(text), lambda words: F.struct(F.size(words).alias("n"), F.filter(words, lambda w: F.substring(w, 1, HEAD).isin(heads)).alias("hits")))
    return _with(near, measured)


def toxicity_scores(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, trees: int = 20, depth: int = 4, seed: int = 5) -> DataFrame:
    """Learn from `labels` (doc_id, toxic 0 or 1) and score every whole text from 0 to 1.

    At most `most_rows` labelled documents, drawn by a hash of their id, are used. They are parted into two
    halves with equal shares of toxic ones. Each half tells which word beginnings mark toxic texts for the
    other half, and trees grown on each half are tried on the other, so every label helps to fit the isotonic
    curve from the trees' output to the share of toxic documents. The trees that score grow on both halves.
    Labels that are null or without a document are ignored. Without labels of both kinds there is nothing to
    learn, and the score is the share of known insults among the words, 1 from a twentieth on.

    Returns doc_id and score for each row of `documents`; null and empty texts are scored like any other, and
    texts of any length are read whole.
    """
    drawn = (
        labels.where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(most_rows)
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    # The number of drawn rows is bounded, so they fit a broadcast and a few partitions. Equal texts share a half.
    half = F.dense_rank().over(Window.partitionBy("label").orderBy(F.xxhash64("text"))) % 2
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label", half.alias("half")).persist()
    to_score = documents.select("doc_id", "text")
    toxic, known = texts.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if not 0 < toxic < known:
        texts.unpersist()
        return to_score.select("doc_id", F.least(F.lit(1.0), 20 * toxicity_features(F.col("text"))["insults"]).alias("score"))

    def with_features(rows: DataFrame, beginnings: Sequence[str], *others: str) -> DataFrame:
        measured = rows.select(*others, toxicity_features(F.col("text"), beginnings).alias("f"))
        return vectors.transform(measured.select(*others, "f.*")).select(*others, "features")

    halves = [with_features(texts.where(F.col("half") == k), learned_beginnings(texts.where(F.col("half") != k)), "label").coalesce(6).persist() for k in (0, 1)]
    trees_of = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=max(1, min(5, int(toxic) // 8)), seed=seed)

    def raw(model: GBTClassificationModel, rows: DataFrame, *others: str) -> DataFrame:
        return model.transform(rows).select(*others, vector_to_array("probability")[1].alias("raw"))

    tried = [raw(trees_of.fit(own), other, "label") for own, other in (halves, halves[::-1]) if own.select("label").distinct().count() == 2]
    model = trees_of.fit(halves[0].union(halves[1]))
    if not tried:
        tried = [raw(model, own, "label") for own in halves]
    curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(reduce(DataFrame.union, tried))
    beginnings = learned_beginnings(texts)
    for rows in (texts, *halves):
        rows.unpersist()
    scored = curve.transform(raw(model, with_features(to_score, beginnings, "doc_id"), "doc_id"))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
