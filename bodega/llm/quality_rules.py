"""Rule-based quality filter whose cutoffs carry a statistical guarantee.

Every document gets a few counts from its whole text.  Fixed floor rules drop
text that is too short or mostly repeats itself.  The remaining rules compare
a rate (symbols, repeated lines, repeated words, word length) with a cutoff,
and the cutoffs are chosen per language so that, with confidence
``1 - delta`` over all of them together, the rules drop no more than
``max_false_rejection`` of the good documents.  Everything is DataFrame
functions; texts never leave the JVM and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.llm.tables import WORD_SPACE, WORD_SPLIT, read_table, settled

WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Candidate cutoffs of each rate, fixed before any label is seen.
CUTOFFS = {
    "symbol_rate": [0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.4],
    "dup_line_rate": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9],
    "repeat_rate": [0.02, 0.05, 0.1, 0.15, 0.2, 0.25],
    "word_length": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 40.0],
}

#: All cutoffs from lax to strict.  Word length comes last: languages without spaces fail it at once.
STEPS = [(rule, CUTOFFS[rule][-1 - i]) for i in range(max(map(len, CUTOFFS.values())))
         for rule in CUTOFFS if rule != "word_length" and i < len(CUTOFFS[rule])]
STEPS += [("word_length", c) for c in reversed(CUTOFFS["word_length"])]


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words lying in a window of eight that occurs at least twice in ``words``."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("at"))))

        def twins(rows: Column) -> Column:
            return F.filter(rows, lambda r, i: (F.get(rows, i - 1)["h"] == r["h"])
                            | (F.get(rows, i + 1)["h"] == r["h"]))

        starts = F.array_sort(F.transform(_bind(ordered, twins), lambda r: r["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
            lambda a, s: F.struct((s + WINDOW).alias("end"),
                                  (a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n")),
            lambda a: a["n"])

    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1),
                              lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, F.lit(0).cast("long")).otherwise(_bind(
            windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h),
                                      F.lit(0).cast("long")).otherwise(covered(h))))

    return _bind(words, count)


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, lang and the counts the rules work on.

    A null text counts as an empty one, a null language as ``unknown``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.translate(text, WORD_SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WORD_SPACE, "")) > 0)
    words = F.array_remove(F.split(text, WORD_SPLIT), "")
    lang = F.coalesce(F.col("lang"), F.lit("unknown")) if "lang" in docs.columns else F.lit("all")
    return docs.select(
        "doc_id", lang.alias("stratum"),
        F.size(words).cast("long").alias("n_words"),
        F.length(solid).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        _bind(lines, F.size).cast("long").alias("n_lines"),
        repeated_words(words).alias("n_repeat_words"))


def with_rates(counts: DataFrame) -> DataFrame:
    some = lambda c: F.greatest(F.col(c), F.lit(1))
    return counts.withColumns({
        "base_failed": (F.col("n_words") < 20)
        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "symbol_rate": F.col("n_symbols") / some("word_chars"),
        "dup_line_rate": F.col("n_dup_lines") / some("n_lines"),
        "repeat_rate": F.col("n_repeat_words") / some("n_words"),
        "word_length": F.col("word_chars") / some("n_words")})


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """ln P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    odds = F.lit(p / (1 - p))
    first = n * F.log(F.lit(1 - p))
    return F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("sum")),
        lambda a, i: F.transform(F.array(a["term"] + F.log((n - i + 1) / i * odds)), lambda t: F.struct(
            t.alias("term"),
            (F.greatest(t, a["sum"]) + F.log1p(F.exp(-F.abs(t - a["sum"])))).alias("sum")))[0],
        lambda a: a["sum"])


def safe_cutoffs(rated: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                 delta: float = 0.05) -> DataFrame:
    """Strictest safe cutoff of each rule per stratum.

    ``STEPS`` adds one cutoff after the other, and each step tests the verdict
    of all cutoffs so far on the labelled good documents of a stratum.  It is
    safe when seeing so few rejections would have probability at most ``delta``
    / strata if the true false-rejection rate were above the limit (exact
    binomial tail, Bonferroni over strata).  A later step rejects at least as
    many, so it can only pass after all earlier ones did, and no further
    correction is due.
    A stratum without enough labels gets no cutoff and rejects nothing.
    """
    good = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    failed = F.least(*[F.when(F.col(rule) > c, i).otherwise(len(STEPS)) for i, (rule, c) in enumerate(STEPS)])
    seen = (rated.where("not base_failed").join(good, "doc_id").withColumn("failed", failed)
            .groupBy("stratum").agg(F.count("*").alias("n"), F.array(*[
                F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"),
                         F.count_if(F.col("failed") <= i).alias("k"))
                for i, (rule, c) in enumerate(STEPS)]).alias("tests")))
    strata = seen.groupBy().agg(F.count("*").alias("strata"))
    passed = (seen.crossJoin(strata).select("stratum", "n", "strata", F.inline("tests"))
              .where((F.col("k") < F.col("n") * max_false_rejection)
                     & (log_binomial_cdf(F.col("k"), F.col("n"), max_false_rejection)
                        <= F.log(F.lit(delta) / F.col("strata")))))
    return passed.groupBy("stratum").agg(*[
        F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"max_{rule}") for rule in CUTOFFS])


def filter_by_rules(spark: SparkSession, docs: DataFrame, labels: DataFrame,
                    max_false_rejection: float = 0.02, delta: float = 0.05) -> DataFrame:
    """One row per row of ``docs`` with its counts and the verdict ``kept``.

    Empty and null texts have no words and fail the floor rules.  Repeated
    rows get equal verdicts.  Other columns of the inputs are ignored.
    """
    rated = settled(spark, with_rates(text_counts(docs)))
    cutoffs = safe_cutoffs(rated, labels, max_false_rejection, delta)
    within = F.lit(True)
    for rule in CUTOFFS:
        within &= F.coalesce(F.col(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return rated.join(cutoffs, "stratum", "left").withColumn("kept", ~F.col("base_failed") & within)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    judged = filter_by_rules(spark, read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")
