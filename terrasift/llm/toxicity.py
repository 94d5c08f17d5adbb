"""Toxicity scores: boosted trees over a few dense figures of each text, calibrated to probabilities.

The figures are densities of insults, insults near a word for "you", capitals,
punctuation and disguised spellings. Insults are a short list of known words, and word
beginnings that labelled texts show to be typical of toxic ones, whatever their language.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from terrasift.llm.tables import map_texts, stored
from terrasift.operators.joins import sized
from terrasift.session import read_table

#: Insults in English, German, French and Spanish, in lower case.
INSULTS = frozenset("""
asshole bastard bitch clown coward creep cretin crap disgusting dumb dumbass fool freak garbage hate idiot
idiotic idiots imbecile jerk kill liar loser losers lunatic moron morons pathetic pig psycho rat retard scum
scumbag shit shut stupid trash ugly useless vermin vile worthless
abschaum arschloch dreckig dumm dummkopf hässlich idioten scheiße trottel versager wertlos widerlich
abruti connard crétin débile imbécile merde minable ordure pourri salaud stupide
asqueroso basura cabrón estúpido idiota imbécil inútil mierda patético tonto
""".split())
#: Words that address the reader, in the same languages.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

SAMPLE = 20_000  # labelled texts used at most, those whose ids hash lowest
STEMS = 1_000  # learned word beginnings at most
SUPPORT = 4  # toxic texts that must hold a word beginning
ODDS = 20  # times as frequent as in other texts
NEAR = 5  # words between an insult and a word for "you"
WORD = re.compile(r"[^\W_](?:[\w@$!*'-]*[^\W_])?")
FIGURES = ["insults", "stems", "any", "at_you", "capitals", "marks", "disguised"]


class Model(NamedTuple):
    """A fitted scorer; without both kinds of labels `trees` is None and every text scores `prior`."""

    stems: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float


def beginnings(word: str) -> list[str]:
    """The first 4 to 8 letters of a word, and the whole word, marked as such."""
    return [word[:n] for n in range(4, min(8, len(word)) + 1)] + [word + "$"]


def figures(stems: frozenset[str]) -> Callable[[str | None], tuple[float, ...]]:
    """The function from a text to its `FIGURES`; all are 0 for NULL and texts without words."""
    def convert(text: str | None) -> tuple[float, ...]:
        text = text or ""
        spoken = WORD.findall(text)
        if not spoken:
            return (0.0,) * len(FIGURES)
        insults, learned, disguised, hits, addressed = 0, 0, 0, [], []
        for at, word in enumerate(spoken):
            plain = word.lower()
            if not word.isalpha():
                plain = plain.translate(DISGUISE)
                disguised += not word.isdigit() and plain.isalpha()
            known = plain in INSULTS
            found = plain + "$" in stems or any(plain[:n] in stems for n in range(4, min(8, len(plain)) + 1))
            insults += known
            learned += found
            if known or found:
                hits.append(at)
            elif plain in YOU:
                addressed.append(at)
        near = sum(bisect_left(addressed, hit - NEAR) < bisect_right(addressed, hit + NEAR) for hit in hits)
        letters = sum(map(str.isupper, text)) / len(text)
        marks = (text.count("!") + text.count("?") + text.count("*")) / len(text)
        count = len(spoken)
        return (100 * insults / count, 100 * learned / count, math.log1p(len(hits)), 100 * near / count,
                letters, marks, disguised / count)
    return convert


def with_figures(documents: DataFrame, stems: frozenset[str], text: str) -> DataFrame:
    """Add the array column `_figures` of each text."""
    return map_texts(documents, text, [StructField("_figures", ArrayType(DoubleType()))],
                     lambda: lambda value, convert=figures(stems): (convert(value),))


def learned_stems(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings far more frequent in toxic texts than in others."""
    def prepare():
        return lambda text: (list({b for w in set(WORD.findall((text or "").lower())) for b in beginnings(w)}),)

    found = map_texts(labelled, "text", [StructField("stems", ArrayType(StringType()))], prepare, drop=["text"])
    totals = labelled.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    counts = (found.select("label", F.explode("stems").alias("stem")).groupBy("stem")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    odds = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / max(clean, 1))
    rows = counts.where((F.col("toxic") >= SUPPORT) & (odds >= ODDS)).orderBy(F.desc(odds), "stem").limit(STEMS)
    return frozenset(row.stem for row in rows.collect())


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on rows of (id, text, label), label 1 for toxic; rows with NULL there are left out.

    At most `sample` rows are used. By their hashed ids, half of them teach word
    beginnings, a third the trees, and the rest the calibration.
    """
    rows = labelled.select("id", "text", F.col("label").cast("int").alias("label")).dropna()
    rows = stored(rows.orderBy(F.xxhash64("id"), "id").limit(sample).withColumn("part", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(6))),
                  "labelled")
    stems = learned_stems(rows.where("part < 3").repartition("id"))
    ready = stored(_assembled(with_figures(rows.where("part >= 3"), stems, "text")).select("label", "part", "_vector"), "figures")
    teaching = ready.where("part < 5").coalesce(1).cache()
    kinds = {row.label: row["count"] for row in teaching.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return Model(stems, None, None, float(next(iter(kinds), 0)))
    learner = GBTClassifier(featuresCol="_vector", labelCol="label", predictionCol="_class", maxIter=15, maxDepth=3,
                            minInstancesPerNode=3, seed=42)
    trees = learner.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(teaching)
    teaching.unpersist()
    judged = trees.transform(ready.where("part = 5").coalesce(1)).select(_chance(), F.col("label").cast("double").alias("label"))
    # Certain scores keep their meaning where few texts are left to judge them.
    certain = ready.sparkSession.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "_chance double, label double")
    calibration = IsotonicRegression(featuresCol="_chance", labelCol="label", predictionCol="_score").fit(judged.union(certain).coalesce(1))
    return Model(stems, trees, calibration, kinds.get(1, 0) / sum(kinds.values()))


def _chance() -> Column:
    """The trees' own estimate that a text is toxic."""
    return vector_to_array("_probability")[1].alias("_chance")


def _assembled(documents: DataFrame) -> DataFrame:
    split = documents.withColumns({f"_{name}": F.col("_figures")[i] for i, name in enumerate(FIGURES)})
    return VectorAssembler(inputCols=[f"_{name}" for name in FIGURES], outputCol="_vector").transform(split)


def score(documents: DataFrame, model: Model, text: str = "text", column: str = "score") -> DataFrame:
    """Add `column`, the probability that each whole text is toxic. NULL and empty texts are scored as texts without words."""
    if model.trees is None:
        return documents.withColumn(column, F.lit(model.prior))
    kept = [c for c in documents.columns if c.lower() != column.lower()]
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    judged = model.trees.transform(_assembled(with_figures(packed, model.stems, "text")))
    scored = model.calibration.transform(judged.select("row", _chance()))
    return scored.select(*[F.col("row")[c].alias(c) for c in kept], F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias(column))


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def corpus_model(spark: SparkSession, root: str, documents: DataFrame) -> Model:
    """A model fitted on the `labels` under `root` that are not held out.

    The sample is chosen by ids alone, so only the texts it needs are moved.
    """
    labels = read_table(spark, root, "labels").where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    chosen = sized(labels.dropna().orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    return fit(texts.join(chosen, "id"))


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(documents, corpus_model(spark, root, documents))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
