"""Remove every passage that also starts anywhere else, byte for byte.

Text is cut into overlapping pieces first: each string of ``length`` bytes
belongs to the piece of its anchor, the 48 bytes in it with the smallest
hash. Equal strings have equal anchors, so

1. an anchor that occurs once has nothing to compare, and most text ends here;
2. a piece that occurs twice as a whole is repeated from end to end;
3. only different pieces with a common anchor are compared string by string,
   with a suffix array over many anchors at a time.

The suffix array is built in two stages: suffixes smaller than their
successors are sorted directly, all others follow from scanning the buckets
of first bytes in order. Strings whose neighbour in the array has a common
prefix of ``length`` bytes are repeated.

An anchor shared by very many different pieces (the edge of a passage that
thousands of documents quote) is dealt to several tasks; each settles what it
can see and passes on one digest per string, and equal digests are counted
across tasks. No step needs all rows of a key in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.ordering import materialize
from salesmart.llm.rolling import RollingHash, window_minima

ANCHOR = 48
#: Different pieces of one anchor that a task compares at once, about 2 MB.
TOGETHER = 8000
#: Bytes of pieces after which a suffix array takes no further anchor.
BLOCK = 1 << 20


def pieces(text: np.ndarray, length: int, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Anchor hash, start and end of each piece of a text; a piece holds all
    strings of ``length`` bytes that have the same anchor."""
    hashes = rolling(text, ANCHOR)
    if len(text) < length:
        none = np.empty(0, np.int64)
        return hashes[:0], none, none
    # The place breaks ties, so the leftmost of equal hashes is the anchor.
    low = np.uint64(0xFFFFFFFF)
    keyed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    place = (window_minima(keyed, length - ANCHOR + 1) & low).astype(np.int64)
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    end = np.r_[start[1:], len(place)] + length - 1
    return hashes[place[start]], start, end


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte array in order; those equal for ``depth`` bytes and
    more stand together in any order."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    run = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, bool)  # than its successor
    inside = run < len(change)
    at = change[run[inside]]
    smaller[inside] = text[at] < text[at + 1]

    direct = np.flatnonzero(smaller)
    padded = np.r_[text, np.zeros(depth, np.uint8)]
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(rows).view(f"S{depth}").ravel())]
    heads = text[direct]
    bounds = np.searchsorted(heads, np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    order = []

    def scan(found: np.ndarray, c: int) -> None:
        """Place the larger suffixes that start one byte before these."""
        before = found[found > 0] - 1
        first = text[before]
        before, first = before[first > c], first[first > c]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else ():
            induced[text[part[0]]].append(part)

    for c in range(256):
        wave = np.concatenate(induced[c]) if induced[c] else np.empty(0, np.int64)
        bucket = []
        while len(wave):  # runs of one byte lead back into the same bucket
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == c]
        bucket.append(direct[bounds[c] : bounds[c + 1]])
        whole = np.concatenate(bucket)
        order.append(whole)
        scan(whole, c)
    return np.concatenate(order)


def equal_strings(text: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where valid strings of ``length`` bytes start, equal ones together, and
    a number for each set of equal ones."""
    order = suffix_array(text, length)
    order = order[valid[order]]
    same = np.arange(len(order) - 1)
    steps = [*range(0, length - 7, 8), length - 8]
    words = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,))
    for step in steps:
        same = same[words[order[same] + step] == words[order[same + 1] + step]]
    new = np.ones(len(order), np.int64)
    new[same + 1] = 0
    return order, np.cumsum(new) - 1


def _runs(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    gap = np.flatnonzero(np.diff(place) != 1)
    return place[np.r_[0, gap + 1]], place[np.r_[gap, len(place) - 1]]


def _compare(rows: list[tuple], length: int) -> Iterator[tuple]:
    """Repeated spans within pieces (``key, start, end, NULL``) and, for pieces
    of an anchor dealt to several tasks, a digest of each string
    (``key, start, end, digest``; NULL key when it is known to be repeated)."""
    text = np.frombuffer(b"".join(r["body"] for r in rows), np.uint8)
    sizes = np.array([len(r["body"]) for r in rows])
    first = np.cumsum(sizes) - sizes
    valid = np.zeros(len(text), bool)
    for a, size in zip(first.tolist(), sizes.tolist()):
        valid[a : a + size - length + 1] = True
    place, group = equal_strings(text, valid, length)
    owner = np.searchsorted(first, place, "right") - 1
    often = np.array([r["copies"] > 1 for r in rows])
    split = np.array([r["split"] for r in rows])
    weight = np.bincount(group, 1 + often[owner])
    known = weight[group] > 1

    marked = np.sort(place[known & ~often[owner]])
    if len(marked):
        for a, z in zip(*_runs(marked)):
            r = int(np.searchsorted(first, a, "right") - 1)
            start = rows[r]["start"] + int(a - first[r])
            yield rows[r]["key"], start, start + int(z - a) + length, None
    one_each = np.r_[True, group[1:] != group[:-1]] & split[owner]
    data = text.tobytes()
    for p, r, k in zip(place[one_each].tolist(), owner[one_each].tolist(), known[one_each].tolist()):
        start = rows[r]["start"] + p - int(first[r])
        digest = xxhash.xxh3_64_intdigest(data[p : p + length]) - (1 << 63)
        yield None if k else rows[r]["key"], start, start + length, digest


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
    )


def repeated_spans(keyed: DataFrame, length: int) -> DataFrame:
    """Spans (``key``, ``start``, ``end``, in bytes) covered by a string of
    ``length`` bytes that starts at two places or more in all of ``keyed``
    (``key``, ``text``). Spans of a text may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            found = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = text.as_buffer() if text.is_valid else b""
                anchor, start, end = pieces(np.frombuffer(body, np.uint8), length, rolling)
                view = memoryview(body)
                digest = [
                    xxhash.xxh3_64_intdigest(view[a:z]) for a, z in zip(start.tolist(), end.tolist())
                ]
                found.append((np.full(len(start), key), anchor, np.array(digest, np.uint64), start, end))
            columns = [np.concatenate(c) for c in zip(*found)]
            kinds = (np.int64, np.int64, np.int64, np.int32, np.int32)
            arrays = [
                pa.array(c.view(k) if c.dtype == np.uint64 else c.astype(k))
                for c, k in zip(columns, kinds)
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "anchor", "body", "start", "end"])

    texts = keyed.select("key", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(
        cut, "key long, anchor long, body long, start int, end int"
    )
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("places"), F.min("body").alias("_low"), F.max("body").alias("_high")
    )
    anchors = anchors.filter("places > 1").select("anchor", (F.col("_low") == F.col("_high")).alias("alike"))
    shared = materialize(found.join(anchors, "anchor"))

    # Pieces whose anchor also stands in different pieces.
    bodies = materialize(
        shared.filter(~F.col("alike"))
        .groupBy("anchor", "body")
        .agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "end")).alias("at"))
    )
    tasks = bodies.groupBy("anchor").agg(F.ceil(F.count("*") / TOGETHER).alias("tasks"))
    alone = (
        bodies.join(tasks, "anchor")
        .withColumn("part", F.pmod("body", F.col("tasks")))
        .select("at.*", "anchor", "part", "copies", (F.col("tasks") > 1).alias("split"))
    )
    wanted = alone.groupBy("key").agg(
        F.collect_list(F.struct("start", "end", "anchor", "part", "copies", "split")).alias("wanted")
    )
    with_bytes = (
        texts.join(wanted, "key")
        .select(
            "key",
            F.explode(
                F.transform(
                    "wanted",
                    lambda w: w.withField(
                        "body", F.substring("text", w["start"] + 1, w["end"] - w["start"])
                    ),
                )
            ).alias("w"),
        )
        .select("key", "w.*")
    )

    fields = [("key", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())]
    out = pa.schema(fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                group = (row["anchor"], row["part"])
                if size > BLOCK and group != last:
                    yield _to_batch(list(_compare(held, length)), out)
                    held, size = [], 0
                held.append(row)
                size += len(row["body"])
                last = group
        if held:
            yield _to_batch(list(_compare(held, length)), out)

    compared = materialize(
        with_bytes.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(compare, "key long, start int, end int, digest long")
    )
    digests = compared.filter("digest is not null")
    again = digests.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1")
    copied = bodies.filter("copies > 1").select("anchor", "body")
    parts = [
        shared.filter("alike"),
        shared.filter(~F.col("alike")).join(copied, ["anchor", "body"]),
        compared.filter("digest is null"),
        digests.filter("key is not null").join(again, "digest"),
    ]
    return reduce(DataFrame.unionByName, [p.select("key", "start", "end") for p in parts])


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """The documents with ``n_bytes`` (of the UTF-8 text), ``removed`` (start
    and end of each maximal run of bytes covered by a repeated string of
    ``length`` bytes, in order) and ``kept`` (the other bytes, as binary).

    A string is repeated when it also starts anywhere else in the table, the
    same text included; strings are judged on the input, so every copy goes.
    Matches never cross texts. NULL text is empty. ``length`` must be over 48.
    Rows are told apart by ``doc_id`` and text, so equal rows are copies of
    each other. Columns of these names are replaced.
    """
    own = documents.drop("n_bytes", "removed", "kept", "_key", "_spans")
    key = F.xxhash64("doc_id", "text")
    spans = (
        repeated_spans(documents.select(key.alias("key"), "text"), length)
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    )
    joined = own.withColumn("_key", key).join(spans.withColumnRenamed("key", "_key"), "_key", "left")
    joined = joined.select(*own.columns, "_spans")
    schema = T.StructType(
        [*own.schema.fields]
        + [T.StructField("n_bytes", T.LongType())]
        + [T.StructField("removed", T.ArrayType(T.ArrayType(T.IntegerType())))]
        + [T.StructField("kept", T.BinaryType())]
    )
    names, place = schema.names, own.columns.index("text")

    def cut(text: bytes, spans: np.ndarray) -> tuple[list[list[int]], bytes]:
        """The merged spans, and the text without them."""
        spans = spans[np.argsort(spans[:, 0])]
        reach = np.maximum.accumulate(spans[:, 1])
        new = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
        starts, ends = spans[new, 0].tolist(), reach[np.r_[new[1:] - 1, len(reach) - 1]].tolist()
        kept = b"".join(text[a:z] for a, z in zip([0, *ends], [*starts, len(text)]))
        return [list(x) for x in zip(starts, ends)], kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for text, spans in zip(batch.column(place), batch.column(len(names) - 3)):
                    body = text.as_buffer().to_pybytes() if text.is_valid else b""
                    if not spans.is_valid:
                        rows.append((len(body), [], body))
                        continue
                    ends = [np.asarray(spans.values.field(i)) for i in (0, 1)]
                    rows.append((len(body), *cut(body, np.stack(ends, axis=1))))
                kinds = (pa.int64(), pa.list_(pa.list_(pa.int32())), pa.binary())
                added = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names)

    return joined.mapInArrow(run, schema)
