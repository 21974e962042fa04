"""Find documents whose five-word shingles overlap by a Jaccard similarity of 0.8 or more.

Banded MinHash LSH proposes pairs: texts that agree in the first minimum hashes
of any of 16 bands are candidates. All texts use the same number of hashes, the
largest at which similar texts meet with the target recall. Each candidate is
then verified on its full shingle sets.

Large groups never become all their pairs. Exact copies count as one text. In
a bucket every text is compared with the bucket's smallest text only. Where
one of them is unlike it, as with documents that quote the same passage, the
bucket's texts meet again by their rarest shingles: of two similar texts, one
in five of the shingles, rarest first, must include a common one. There, too,
each text first meets the smallest one; those that this leaves outside the
largest class are compared with all texts that have the rare shingle. Verified
links join texts to classes. Link counts
use that Jaccard distance is a metric: texts within 0.1 of the same text are
within 0.2 of each other, so only the others are compared with their class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.llm.rolling import RollingHash

TREES = 16
DEPTH = 8
#: Texts of a group that one task compares with the group's outlying texts.
BLOCK = 256


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix at which texts of that similarity still meet in some
    tree with probability ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(text: bytes, rolling: RollingHash, words: int = 5) -> tuple[np.ndarray, int]:
    """Distinct hashes of every ``words`` consecutive words, sorted, and a hash
    of all words in order. Words are what white space parts, in lower case; a
    text with fewer words is one shingle, one without words has none."""
    values = np.frombuffer(text, np.uint8)
    space = np.r_[True, (values == 32) | ((values >= 9) & (values <= 13)), True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64), 0
    rolling(values, 1)  # makes the powers long enough
    sums = np.r_[np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * rolling.up[: len(values)])]
    hashes = (sums[end] - sums[start]) * rolling.down[start]
    whole = int(rolling(hashes, len(hashes))[0])
    return np.unique(rolling(hashes, min(words, len(hashes)))), whole


def _signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One minimum per factor."""
    least = np.full(len(factors), np.uint64(2**64 - 1))
    for at in range(0, len(found), 512):
        mixed = found[at : at + 512, None] * factors
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(31))).min(axis=0))
    return least


def _signed(keyed: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, ``body`` (hash of the words, NULL without words) and
    ``signature`` (``TREES`` times ``DEPTH`` minima) of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        factors = np.random.default_rng(7).integers(0, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            bodies, signatures = [], []
            for text in batch.column(2):
                found, whole = shingles((text.as_py() or "").lower().encode(), rolling)
                bodies.append(whole - (1 << 63) if len(found) else None)
                signatures.append((_signature(found, factors) >> np.uint64(33)).astype(np.int32))
            ends = np.arange(0, len(bodies) * TREES * DEPTH + 1, TREES * DEPTH, dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(signatures)))
            columns = [*batch.columns[:2], pa.array(bodies, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "body", "signature"])

    schema = f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, key long, body long, signature array<int>"
    return keyed.select("doc_id", "key", "text").mapInArrow(sign, schema)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """``body`` and its shingles as 32-bit hashes, for each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            both = [shingles(t.as_py().lower().encode(), rolling) for t in batch.column(0)]
            bodies = pa.array([whole - (1 << 63) for _, whole in both], pa.int64())
            found = [np.unique((f >> np.uint64(32)).astype(np.uint32)) for f, _ in both]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view(np.int32)))
            yield pa.RecordBatch.from_arrays([bodies, lists], ["body", "shingles"])

    return texts.select("text").mapInArrow(read, "body long, shingles array<int>")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``similarity`` to pairs (``body``, ``hub``)."""
    hubs = sets.select(F.col("body").alias("hub"), F.col("shingles").alias("_hub"))
    both = pairs.join(sets, "body").join(hubs, "hub")
    common = F.size(F.array_intersect("shingles", "_hub"))
    every = F.size("shingles") + F.size("_hub") - common
    return both.select("body", "hub", (common / every).alias("similarity"))


def _to_hubs(placed: DataFrame) -> DataFrame:
    """Each ``body`` beside the smallest body of its ``bucket``, as ``hub``."""
    hubs = placed.groupBy("bucket").agg(F.min("body").alias("hub"), F.count("*").alias("n"))
    return placed.join(hubs.filter("n > 1").drop("n"), "bucket").filter("body <> hub")


def _links(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Verified links (``body``, ``hub``) that join all similar texts, from the
    texts' places in the bands (``body``, ``bucket``)."""
    near = materialize(_to_hubs(placed).select("body", "hub", "bucket"))
    tried = materialize(_verified(near.select("body", "hub").distinct(), sets))

    # Texts of a bucket in which one was unlike the hub may still be like each
    # other. Those that are must share one of their rarest shingles.
    unlike = tried.filter(F.col("similarity") < similarity).select("body", "hub")
    mixed = near.join(unlike, ["body", "hub"], "left_semi").select("bucket").distinct()
    again = placed.join(mixed, "bucket").select("body").distinct()
    each = materialize(
        sets.join(again, "body").select(
            "body", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket")
        )
    )
    known = each.groupBy("bucket").agg(F.count("*").alias("n"))
    rarest = F.row_number().over(W.partitionBy("body").orderBy("n", "bucket"))
    prefix = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1
    rare = each.join(known, "bucket").withColumn("place", rarest)
    rare = rare.filter((F.col("place") <= prefix) & (F.col("n") > 1)).select("body", "bucket", "size", "place")
    beside = materialize(_to_hubs(materialize(rare)))
    more = beside.select("body", "hub").distinct()
    more = _verified(more.join(tried, ["body", "hub"], "left_anti"), sets)
    found = tried.unionByName(more).filter(F.col("similarity") >= similarity)
    labels = _classes(materialize(found.select("body", "hub")))
    joined = labels.filter("body <> label").select("body", F.col("label").alias("hub"))
    return materialize(joined.unionByName(_outlying_links(beside, labels, sets, similarity)))


def _outlying_links(beside: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links that join the classes ``labels`` where similar texts share a rare
    shingle (``bucket``) but neither is its hub.

    Texts of a bucket's largest class are joined already, so only the others
    ask, and each asks every block of the bucket's texts.
    """
    label = F.coalesce("label", "body").alias("label")
    known = materialize(beside.join(labels, "body", "left").select("bucket", "body", "size", "place", label))
    classes = known.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = classes.groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"),
        F.ceil(F.sum("n") / BLOCK).alias("parts"),
        F.count("*").alias("classes"),
    )
    texts = known.join(mixed.filter("classes > 1"), "bucket")
    own = texts.withColumn("part", F.pmod("body", "parts")).withColumn("asks", F.lit(False))
    asking = texts.filter("label <> largest").withColumn("asks", F.lit(True))
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["bucket", "part", "asks", "body", "label", "size", "place"]
    blocks = own.select(*columns).unionByName(asking.select(*columns)).join(sets, "body")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last = _Block(similarity), None
        for batch in batches:
            links = []
            found = [np.asarray(x.values) for x in batch.column("shingles")]
            for row, own in zip(batch.drop_columns(["shingles"]).to_pylist(), found):
                if (row["bucket"], row["part"]) != last:
                    block, last = _Block(similarity), (row["bucket"], row["part"])
                if row["asks"]:
                    links += [(row["body"], hub) for hub in block.join(row, own)]
                else:
                    block.add(row, own)
            body, hub = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(body, pa.int64()), pa.array(hub, pa.int64())], ["body", "hub"])

    return (
        blocks.repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part", "asks")
        .mapInArrow(run, "body long, hub long")
    )


class _Block:
    """Texts that share a shingle, and the classes they belong to so far."""

    def __init__(self, similarity: float):
        self.similarity = similarity
        self.rows: list[tuple[int, int, int, int]] = []  # body, label, size, places from the shingle on
        self.sets: list[np.ndarray] = []
        self.columns: list[np.ndarray] = []

    def add(self, row: dict, found: np.ndarray) -> None:
        self.rows.append((row["body"], row["label"], row["size"], row["size"] - row["place"] + 1))
        self.sets.append(found)

    def join(self, row: dict, found: np.ndarray) -> list[int]:
        """One similar text of each other class; the classes become one."""
        if not self.rows:
            return []
        if not self.columns:
            self.columns = [np.array(c) for c in zip(*self.rows)]
        bodies, labels, sizes, left = self.columns
        # Where two texts meet first, all they share is still to come in both.
        most = np.minimum(left, row["size"] - row["place"] + 1)
        least = self.similarity / (1 + self.similarity) * (sizes + row["size"]) - 1e-6
        tried = np.flatnonzero((labels != row["label"]) & (most >= least))
        if not len(tried):
            return []
        lengths = sizes[tried]
        flat = np.concatenate([self.sets[i] for i in tried])
        common = np.add.reduceat(np.isin(flat, found), np.cumsum(lengths) - lengths, dtype=np.int64)
        similar = tried[common / (lengths + row["size"] - common) >= self.similarity]
        joined, first = np.unique(labels[similar], return_index=True)
        labels[np.isin(labels, joined)] = row["label"]
        return bodies[similar[first]].tolist()


def _classes(links: DataFrame) -> DataFrame:
    """``body`` and ``label`` (the smallest body of its class) of all linked texts.

    Labels spread along links and then jump to their own label's label, so
    the rounds grow with the logarithm of a class's diameter.
    """
    both = links.unionByName(links.select(F.col("hub").alias("body"), F.col("body").alias("hub")))
    labels = materialize(
        both.groupBy("body").agg(F.min("hub").alias("label")).withColumn("label", F.least("body", "label"))
    )
    while True:
        theirs = labels.select(F.col("body").alias("hub"), F.col("label").alias("_new"))
        spread = both.join(theirs, "hub").groupBy("body").agg(F.min("_new").alias("_new"))
        after = labels.join(spread, "body").withColumn("_new", F.least("label", "_new"))
        jump = labels.select(F.col("body").alias("_new"), F.col("label").alias("_far"))
        after = materialize(
            after.join(jump, "_new").select("body", F.col("_far").alias("label"), (F.col("label") != F.col("_far")).alias("moved"))
        )
        labels = after.select("body", "label")
        if after.filter("moved").isEmpty():
            return labels


def _link_counts(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``body`` and ``near``: documents of other texts that are similar, from
    ``members`` (``body``, ``label``, ``copies``)."""
    measured = materialize(
        members.join(
            _verified(members.select("body", F.col("label").alias("hub")), sets).drop("hub"), "body"
        ).withColumn("inner", F.col("similarity") >= (1 + similarity) / 2)
    )
    totals = measured.groupBy("label").agg(
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("core"),
        F.ceil(F.count("*") / BLOCK).alias("parts"),
        F.count_if(~F.col("inner")).alias("outer"),
    )
    core = measured.filter("inner").join(totals, "label")
    counts = core.select("body", (F.col("core") - F.col("copies")).alias("near"))

    mixed = measured.join(totals.filter("outer > 0"), "label").join(sets, "body")
    columns = ["label", "part", "body", "copies", "inner", "shingles"]
    own = mixed.withColumn("part", F.pmod("body", "parts")).withColumn("asks", F.lit(False))
    outer = mixed.filter(~F.col("inner")).withColumn("asks", F.lit(True))
    outer = outer.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = own.select(*columns, "asks").unionByName(outer.select(*columns, "asks"))

    def compare(rows: list[dict]) -> Iterator[tuple[int, int]]:
        asking = [r for r in rows if r["asks"]]
        there = [r for r in rows if not r["asks"]]
        flat = np.concatenate([r["shingles"] for r in there])
        sizes = np.array([len(r["shingles"]) for r in there])
        starts, copies = np.cumsum(sizes) - sizes, np.array([r["copies"] for r in there])
        inner, bodies = np.array([r["inner"] for r in there]), np.array([r["body"] for r in there])
        gained = np.zeros(len(there), np.int64)
        for r in asking:
            common = np.add.reduceat(np.isin(flat, r["shingles"]), starts, dtype=np.int64)
            every = sizes + len(r["shingles"]) - common
            similar = (common >= similarity * every) & (bodies != r["body"])
            yield r["body"], int(copies[similar].sum())
            gained += (similar & inner) * r["copies"]
        yield from zip(bodies[gained > 0].tolist(), gained[gained > 0].tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            arrays = [np.asarray(x.values) if x.is_valid else None for x in batch.column(5)]
            for row, found in zip(batch.drop_columns(["shingles"]).to_pylist(), arrays):
                if (row["label"], row["part"]) != last and held:
                    yield _pairs(compare(held))
                    held = []
                last = (row["label"], row["part"])
                held.append(row | {"shingles": found})
        if held:
            yield _pairs(compare(held))

    more = (
        blocks.repartition("label", "part")
        .sortWithinPartitions("label", "part")
        .mapInArrow(run, "body long, near long")
    )
    return counts.unionByName(more).groupBy("body").agg(F.sum("near").alias("near"))


def _pairs(rows: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    body, near = zip(*rows) if (rows := list(rows)) else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(body, pa.int64()), pa.array(near, pa.int64())], ["body", "near"])


def near_duplicates(documents: DataFrame, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id``
    among all documents joined to it by links), ``n_links`` (other documents
    at or above the similarity, exact copies included) and ``is_first``
    (whether it stands for its class).

    Texts with the same words in any case and spacing are copies. Documents
    without words (NULL included) are alone. Rows that are equal in
    ``doc_id`` and text are copies of each other, and each is first if one is.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    signed = materialize(_signed(keyed))
    worded = signed.filter("body is not null")
    texts = worded.groupBy("body").agg(
        F.min("doc_id").alias("first"),
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        F.any_value("signature").alias("signature"),
    )
    texts = materialize(texts)

    # Only texts that meet another one in some tree need their shingles.
    depth = prefix_length(similarity, recall)
    prefixes = [F.xxhash64(F.lit(t), F.slice("signature", t * DEPTH + 1, depth)) for t in range(TREES)]
    buckets = texts.select("body", "key", F.explode(F.array(*prefixes)).alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    meeting = buckets.join(crowded, "bucket").select("body", "key").distinct()
    sets = materialize(
        _shingle_sets(keyed.join(meeting.select("key"), "key")).dropDuplicates(["body"])
    )

    links = _links(buckets.join(crowded, "bucket").select("body", "bucket"), sets, similarity)
    labels = _classes(links)
    members = texts.drop("signature", "key").join(labels, "body")
    counts = _link_counts(members, sets, similarity)
    classes = members.groupBy("label").agg(F.min("first").alias("class_id"))
    placed = members.join(classes, "label").join(counts, "body").select("body", "class_id", "near")
    known = texts.select("body", "first", "copies").join(placed, "body", "left").select(
        "body",
        F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = worded.select("doc_id", "body").join(known, "body").select("doc_id", "class_id", "n_links")
    alone = signed.filter("body is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")
    )
    return found.unionByName(alone).withColumn("is_first", F.col("doc_id").eqNullSafe(F.col("class_id")))
