"""Toxicity classifier: boosted trees over dense features, then calibration.

A document becomes six numbers: densities of two learned lexicons (whole words
and word beginnings, which catch inflected and compounded insults), how often
a lexicon word stands near a second-person pronoun, and the rates of capitals,
punctuation and obfuscated words.  Spark ML fits the trees on a bounded sample
of labelled rows and an isotonic curve turns their margin into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import held_out, read_table, settled, training_rows

FEATURES = ["word_density", "stem_density", "longest_hits", "near_you", "capitals", "punctuation",
            "obfuscated", "log_words"]
WORD = re.compile(r"[^\W\d_]+")
OBFUSCATED = re.compile(r"[^\W\d_]+[0-9@$*!]+[^\W\d_]+")
PUNCTUATION = re.compile(r"[^\w\s]")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
#: Second-person pronouns of English, German, French and Spanish.
YOU = frozenset("you your yours du dich dir dein ihr euch tu te toi ton vous votre tú ti usted".split())
NEAR = 5
STEM_LENGTHS = range(5, 9)


def learn_lexicon(sample: DataFrame, max_terms: int = 2000,
                  min_docs: int = 5) -> tuple[frozenset[str], frozenset[str]]:
    """Words and word beginnings that mark toxic texts in the labelled sample.

    A term qualifies when it occurs in ``min_docs`` toxic documents or more and
    at least four fifths of its documents are toxic.  At most ``max_terms`` of
    each kind reach the driver.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.filter(F.array(*[F.lit(n) for n in STEM_LENGTHS]), lambda n: n < F.length(w)),
        lambda n: F.substr(w, F.lit(1), n)))))
    terms = F.concat(F.transform(words, lambda w: F.struct(F.lit("word").alias("kind"), w.alias("term"))),
                     F.transform(stems, lambda w: F.struct(F.lit("stem").alias("kind"), w.alias("term"))))
    counted = (sample.select("label", F.explode(terms).alias("t")).groupBy("t.kind", "t.term")
               .agg(F.sum("label").alias("toxic"), F.count("*").alias("docs"))
               .where((F.col("toxic") >= min_docs) & (F.col("toxic") >= 0.8 * F.col("docs"))))
    found = {kind: frozenset(r["term"] for r in counted.where(F.col("kind") == kind)
                             .orderBy(F.desc("toxic"), "term").limit(max_terms).collect())
             for kind in ("word", "stem")}
    return found["word"], found["stem"]


def text_features(text: str | None, words: frozenset[str], stems: frozenset[str]) -> tuple[float, ...]:
    """The dense features of one whole text; all zero for an empty one."""
    text = text or ""
    tokens = WORD.findall(text.lower())
    n = max(len(tokens), 1)
    hits = [i for i, w in enumerate(tokens) if w in words]
    stem_hits = sum(1 for w in set(tokens) if len(w) > 5
                    and any(w[:k] in stems for k in STEM_LENGTHS if k < len(w)))
    near = sum(1 for i in hits if not YOU.isdisjoint(tokens[max(0, i - NEAR):i + NEAR + 1]))
    size = max(len(text), 1)
    return (len(hits) / n, stem_hits / n, float(min(len(hits), 20)), near / n,
            len(CAPITAL.findall(text)) / size, len(PUNCTUATION.findall(text)) / size,
            len(OBFUSCATED.findall(text)) / n, float(n).__pow__(0.25))


def featurize(docs: DataFrame, lexicon: tuple[frozenset[str], frozenset[str]],
              keep: Iterable[str] = ()) -> DataFrame:
    """doc_id, ``keep`` and the features of each row's whole text."""
    keep = ["doc_id", *keep]
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, stems = sent.value
        for batch in batches:
            made = pd.DataFrame([text_features(t, words, stems) for t in batch["text"]],
                                columns=FEATURES, index=batch.index, dtype="float64")
            yield pd.concat([batch[keep], made], axis=1)

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in keep] + [f"{c} double" for c in FEATURES])
    return docs.select(*keep, "text").mapInPandas(rows, schema)


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                   max_training_rows: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: doc_id and the calibrated ``score``.

    Learns from at most about ``max_training_rows`` labelled rows outside the
    held-out fifth.  Null texts count as empty and get the score of a text
    without any sign.  Without toxic and clean labels every score is 0.
    """
    sample = settled(spark, training_rows(docs, labels, "toxic", max_training_rows))
    if sample.select("label").distinct().count() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    lexicon = learn_lexicon(sample)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    train = settled(spark, assemble.transform(featurize(sample, lexicon, ["label"]))
                    .select("doc_id", "label", "features"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    trees = GBTClassifier(maxIter=15, maxDepth=3, maxBins=64, seed=7, stepSize=0.3)
    model = trees.fit(train.where(~fold).coalesce(4))
    margin = vector_to_array(F.col("rawPrediction"))[1].alias("margin")
    curve = IsotonicRegression(featuresCol="margin").fit(
        model.transform(train.where(fold)).select("label", margin).coalesce(4))
    scored = model.transform(assemble.transform(featurize(docs, lexicon))).select("doc_id", margin)
    return curve.transform(scored).select(
        "doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_toxicity(spark, read_table(spark, data_dir, "documents"),
                            read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
