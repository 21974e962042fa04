"""Character n-gram models that are trained on a whole table and kept in Spark.

A gram is four characters packed into 64 bits, the last one lowest. Python
tasks count the grams of their own rows with sorted arrays; Spark adds the
counts up. Lower orders are derived from the four-character grams.

Every gram counts, so models grow with their text and stay distributed
tables. Tasks score texts where they read them, with a table of the most
frequent grams; only the other grams of a text are joined with the models.
Texts are neither stored nor shuffled for that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize

ORDER = 4
BITS = 16
#: Numbers in the table of frequent grams, which has one per gram and label.
TABLE = 8_000_000

#: One bit per code point: whether it is a letter.
LETTERS = np.packbits(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))


def _is_letter(points: np.ndarray) -> np.ndarray:
    return (LETTERS[points >> 3] >> (7 - (points & 7)).astype(np.uint8) & 1).astype(bool)


def codes(text: str, letters_only: bool) -> np.ndarray:
    """The text's characters in lower case; with ``letters_only`` every run of
    other characters becomes one space. Empty when nothing is left."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if letters_only:
        letter = _is_letter(points)
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        points = np.where(letter, points, 32)[keep] if letter.any() else points[:0]
    return points.astype(np.uint64) & np.uint64(0xFFFF)


def grams(points: np.ndarray) -> np.ndarray:
    """One gram per character; the text is taken to start after spaces."""
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint64), points])
    n = len(points)
    packed = padded[:n]
    for i in range(1, ORDER):
        packed = packed << np.uint64(BITS) | padded[i : i + n]
    return packed


def gram_counts(rows: DataFrame, letters_only: bool) -> DataFrame:
    """``label``, ``gram`` and ``n``, over all ``rows`` (``label``, ``text``)
    with a label and a text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                found = [grams(codes(t, letters_only)) for t in texts]
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"label": label, "gram": gram.view(np.int64), "n": n})

    return materialize(
        rows.select("label", "text")
        .dropna()
        .mapInPandas(count, "label string, gram long, n long")
        .groupBy("label", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _suffix(gram: str, order: int) -> Column:
    """The last ``order`` characters of a gram."""
    return F.col(gram).bitwiseAND(F.lit((1 << (BITS * order)) - 1 if order < ORDER else -1))


class GramModels:
    """For each label, the probability of a gram's last character after the
    ones before it: a share for the gram itself, and what its context leaves
    over times the probability after a shorter context.

    ``weigh`` gives both shares from a gram's count, its context's total and
    the context's number of different grams. ``shorter`` counts a gram that
    is one character shorter from those it ends. ``unseen`` is the
    probability of a new character, from the number of known ones.
    """

    def __init__(
        self,
        counts: DataFrame,
        weigh: Callable[[Column, Column, Column], tuple[Column, Column]],
        shorter: Column,
        unseen: Callable[[int], float],
    ):
        self.levels = []
        for order in range(ORDER, 0, -1):
            after = W.partitionBy("label", "context")
            every = counts.withColumn("context", F.shiftrightunsigned("gram", BITS)).withColumns(
                {"total": F.sum("n").over(after), "kinds": F.count("*").over(after)}
            )
            own, left = weigh(F.col("n"), F.col("total"), F.col("kinds"))
            level = materialize(every.withColumns({"own": own, "left": left}).drop("total"))
            self.levels.insert(0, level)
            counts = level.groupBy("label", _suffix("gram", order - 1).alias("gram")).agg(shorter.alias("n"))
        known = dict(self.levels[0].groupBy("label").agg(F.max("kinds")).collect())
        self.labels = sorted(known)
        self.unseen = [unseen(known[label]) for label in self.labels]

    def _by_label(self, level: DataFrame, key: str, share: str) -> DataFrame:
        each = [F.max(F.when(F.col("label") == label, F.col(share))) for label in self.labels]
        return level.groupBy(key).agg(F.array(*each).alias(share))

    def probabilities(self, wanted: DataFrame) -> DataFrame:
        """``gram`` and ``p``, an array in the order of ``labels``, for each distinct gram."""
        found = None
        for order, level in enumerate(self.levels, 1):
            asked = wanted.select(_suffix("gram", order).alias("gram")).distinct()
            asked = (
                asked.withColumn("context", F.shiftrightunsigned("gram", BITS))
                .join(self._by_label(level, "gram", "own"), "gram", "left")
                .join(self._by_label(level, "context", "left"), "context", "left")
            )
            if found is None:
                asked = asked.withColumn("p", F.array(*map(F.lit, self.unseen)))
            else:
                asked = asked.withColumn("_short", _suffix("gram", order - 1)).join(
                    found.withColumnRenamed("gram", "_short"), "_short"
                )
            p = [
                F.coalesce(F.get("own", F.lit(i)), F.lit(0.0))
                + F.coalesce(F.get("left", F.lit(i)), F.lit(1.0)) * F.get("p", F.lit(i))
                for i in range(len(self.labels))
            ]
            found = asked.select("gram", F.array(*p).alias("p"))
        return found

    def _frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """The most frequent grams that fit :data:`TABLE`, and the logarithms of
        their probabilities, one row per label. A last column of zeros is for
        any other gram."""
        # Eight steps for every doubling of the count: few rows, however many grams.
        step = F.floor(F.log2(F.sum("n")) * 8).alias("step")
        counted = self.levels[-1].groupBy("gram").agg(step)
        least, room = None, TABLE // len(self.labels)
        for row in counted.groupBy("step").agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
            room -= row["n"]
            if room < 0:
                break
            least = row["step"]
        table = self.probabilities(materialize(counted.filter(F.col("step") >= F.lit(least)).select("gram"))).toArrow()
        logs = np.zeros((len(self.labels), table.num_rows + 1))
        p = [chunk.flatten().to_numpy() for chunk in table["p"].chunks]
        logs[:, :-1] = np.log(np.concatenate([np.empty(0), *p])).reshape(-1, len(self.labels)).T
        return table["gram"].to_numpy(), logs

    def with_likelihoods(
        self, rows: DataFrame, column: str, read: Callable[[str | None], np.ndarray]
    ) -> DataFrame:
        """The rows with ``_size``, the number of grams that ``read`` finds in
        the text in ``column``, and ``_logs``, the natural logarithm of the
        text's probability for each label.

        Results find their rows by the digest of the text, so a column that
        the caller drops afterwards is not shuffled.
        """
        labels = len(self.labels)
        shared = rows.sparkSession.sparkContext.broadcast(self._frequent())

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, logs = shared.value
            places = pd.Index(keys)
            for whole in batches:
                for start in range(0, whole.num_rows, 500):
                    batch = whole.slice(start, 500)
                    found = [read(t.as_py()) for t in batch.column(1)]
                    sizes = np.array([len(f) for f in found])
                    ends, some = np.cumsum(sizes), sizes > 0
                    every = np.concatenate(found).view(np.int64)
                    place = places.get_indexer(every)  # -1, the last column, when not in the table
                    sums = np.zeros((len(sizes), labels))
                    if some.any():
                        for i in range(labels):
                            sums[some, i] = np.add.reduceat(logs[i][place], (ends - sizes)[some])
                    rare = np.r_[0, np.cumsum(place < 0)][np.r_[0, ends]]
                    width = np.arange(len(sizes) + 1) * labels
                    columns = [
                        batch.column(0),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(width, pa.int32()), pa.array(sums.ravel())),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(every[place < 0])),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["_digest", "_size", "_logs", "_rare"])

        text = F.col(f"`{column}`")
        digest = F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))
        measured = materialize(
            rows.select(digest.alias("_digest"), text)
            .mapInArrow(look_up, "_digest binary, _size long, _logs array<double>, _rare array<long>")
            .dropDuplicates(["_digest"])
            .withColumn("_id", F.monotonically_increasing_id())
        )
        asked = measured.select("_id", F.explode("_rare").alias("gram"))
        sums = [F.sum(F.ln(F.get("p", F.lit(i)))) for i in range(labels)]
        others = (
            asked.join(self.probabilities(asked.select("gram")), "gram")
            .groupBy("_id")
            .agg(F.array(*sums).alias("_others"))
        )
        both = F.zip_with("_logs", "_others", lambda a, b: a + b)
        scored = measured.join(others, "_id", "left").select(
            "_digest", "_size", F.coalesce(both, "_logs").alias("_logs")
        )
        return rows.withColumn("_digest", digest).join(scored, "_digest", "left").drop("_digest")
