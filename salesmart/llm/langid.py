"""Identify the language of a text by character language models.

Each language has an interpolated Kneser-Ney model of four-character grams.
A text goes to the language whose model gives it the lowest cross-entropy per
character. The models keep every gram of their text, as tables in Spark.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.chargrams import GramModels, codes, gram_counts, grams


def _kneser_ney(n: Column, total: Column, kinds: Column, discount: float = 0.75) -> tuple[Column, Column]:
    return (n - discount) / total, discount * kinds / total


class LanguageModels:
    """Interpolated Kneser-Ney models of all languages. Shorter grams are
    counted by how many different characters precede them."""

    def __init__(self, counts: DataFrame):
        self.grams = GramModels(counts, _kneser_ney, F.count("*"), lambda known: 1 / (known + 1))
        self.names = self.grams.labels
        # What a language's own text costs per character, and how much that varies.
        own = F.get("p", F.array_position(F.array(*map(F.lit, self.names)), F.col("label")).cast("int") - 1)
        costs = counts.join(self.grams.probabilities(counts.select("gram")), "gram").withColumn("bits", -F.log2(own))
        mean = F.sum(F.col("n") * F.col("bits")) / F.sum("n")
        square = F.sum(F.col("n") * F.col("bits") ** 2) / F.sum("n")
        found = {r[0]: r[1:] for r in costs.groupBy("label").agg(mean, square).collect()} if self.names else {}
        self.usual = np.array([found[name][0] for name in self.names])
        self.spread = np.sqrt(np.maximum(0, np.array([found[name][1] for name in self.names]) - self.usual**2))


def learn_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models from all rows of ``labelled`` (``text``, ``lang``) that have both;
    None when no row has letters and a language."""
    counts = gram_counts(labelled.withColumnRenamed("lang", "label"), True)
    return None if counts.isEmpty() else LanguageModels(counts)


def identify(documents: DataFrame, models: LanguageModels | None, tolerance: float = 12.0) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` (the probability of that
    language against the others), ``cross_entropy`` (bits per character) and
    ``accepted``.

    ``accepted`` is false when the text costs more than the language's own
    text usually does, by ``tolerance`` standard errors and one bit. A text
    without letters, or any text without models, is ``und`` with score 0 and
    not accepted. Only the text is looked at. Ties go to the first language
    in code point order. Columns of these names are replaced.
    """
    results = [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("cross_entropy", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
    ]
    own = documents.drop(*[f.name for f in results])
    if not models:
        values = ("und", 0.0, None, False)
        return own.withColumns({f.name: F.lit(v).cast(f.dataType) for f, v in zip(results, values)})

    def of_top(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("_top"))

    read = models.grams.with_likelihoods(own, "text", lambda text: grams(codes(text or "", True)))
    # NULL without letters, as are then the costs.
    size = F.nullif("_size", F.lit(0))
    costs = F.transform("_logs", lambda log: -log / math.log(2) / size)
    lowest = F.col("cross_entropy")
    odds = F.aggregate(
        "_costs", F.lit(0.0), lambda total, cost: total + F.pow(F.lit(2.0), F.least(F.lit(0.0), (lowest - cost) * size))
    )
    limit = of_top(models.usual.tolist()) + 1 + tolerance * of_top(models.spread.tolist()) / F.sqrt(size)
    return (
        read.withColumn("_costs", costs)
        .withColumn("cross_entropy", F.array_min("_costs"))
        .withColumn("_top", (F.array_position("_costs", lowest) - 1).cast("int"))
        .select(
            *[F.col(f"`{name}`") for name in own.columns],
            F.coalesce(of_top(models.names), F.lit("und")).alias("lang_pred"),
            F.when(size.isNotNull(), 1 / odds).otherwise(0.0).alias("score"),
            "cross_entropy",
            F.coalesce(lowest <= limit, F.lit(False)).alias("accepted"),
        )
    )
