"""The trie of all prefixes that conversations share, with subtree sums.

Conversations that start with the same turns can be trained on or cached as
one. The trie has a node per distinct sequence of first turns. Sums over
subtrees come from the Euler tour: each node gives an arc that enters it and
one that leaves it, the arcs form one list around the whole trie, and what a
subtree holds is the difference of two prefix sums along that list. No step
needs a subtree, a node's members or its children in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.llm.ranking import sums_before
from salesmart.llm.runs import PART, sorted_runs, with_next, with_sums
from salesmart.llm.words import text_of

NODE = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]

#: Digest of a node at which no conversation ends.
NO_ENDS = hashlib.sha256(b"").hexdigest()


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1, by turn, NULL first), ``role`` and
    ``text`` (NULL: empty). Turns of one number are ordered by role and text.
    Rows without a ``conv_id`` belong to no conversation and go."""
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", text_of("role").alias("role"), text_of().alias("text"),
        F.monotonically_increasing_id().alias("row"),  # parts equal rows, so that a range can end between them
    )
    order = ["turn", "role", "text", "row"]
    runs = sorted_runs(rows, ["conv_id"], order)
    return with_sums(runs, ["conv_id"], order, {"place": F.lit(1)}).select("conv_id", "place", "role", "text")


def _key(place: Column, sums: list[Column], names: list[str]) -> list[Column]:
    """128 bits that name the sequence of turns up to ``place``."""
    return [F.xxhash64(F.lit(i), place.cast("long"), *sums).alias(name) for i, name in enumerate(names)]


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the keys of the prefix it ends and of the one before.

    A prefix is named by the sum of hashes of its turns with their places, so
    long conversations need no chain from turn to turn."""
    wide = "decimal(38,0)"
    rows = numbered(turns).select(
        "conv_id", "place", F.octet_length("text").cast("long").alias("n_bytes"),
        *[F.xxhash64(F.lit(i), "place", "role", "text").cast(wide).alias(f"hash_{i}") for i in (0, 1)],
    )
    runs = sorted_runs(rows, ["conv_id"], ["place"])
    summed = with_sums(runs, ["conv_id"], ["place"], {f"sum_{i}": F.col(f"hash_{i}") for i in (0, 1)})
    upto = [F.col(f"sum_{i}").cast(wide) for i in (0, 1)]
    before = [(F.col(f"sum_{i}") - F.col(f"hash_{i}")).cast(wide) for i in (0, 1)]
    place = F.col("place")
    return summed.select(
        "conv_id", place.cast("long").alias("depth"), "n_bytes", *_key(place, upto, NODE), *_key(place - 1, before, PARENT)
    )


def _digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its ``conv_id``s, ascending and comma-joined.

    Ids are joined per partition of a range sort; a digest then reads a few
    long strings in order and never holds all ids of a node."""
    runs = sorted_runs(ends, NODE, ["conv_id"])
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = runs.groupBy(*NODE, PART).agg(ids.alias("ids"))
    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, PART)
    return pieces.mapInPandas(_hash_pieces, f"{NODE[0]} long, {NODE[1]} long, ends_sha256 string")


def _hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    node = digest = None
    for batch in batches:
        done = []
        for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append([*node, digest.hexdigest()])
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([[*node, digest.hexdigest()]], columns=[*NODE, "ends_sha256"])


def _arc(conversation: Column | str, depth: Column, side: str) -> Column:
    return F.concat_ws("", conversation, F.lit("/"), depth, F.lit(side))


def _tour(nodes: DataFrame) -> DataFrame:
    """Two arcs per node, each with the arc that follows it around the trie."""
    depth = F.col("depth")
    leaf = F.col("n_children") == 0
    enter, leave = _arc("conv_id", depth, "+"), _arc("conv_id", depth, "-")
    down = F.when(leaf, leave).otherwise(_arc("first_child", depth + 1, "+"))
    onward = F.when(F.col("sibling").isNotNull(), _arc("sibling", depth, "+")).when(
        depth > 0, _arc("parent_conv_id", depth - 1, "-")
    )
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def arc(name: Column, after: Column, leaves: Column, saved: Column) -> Column:
        return F.struct(
            name.alias("id"), after.alias("next"), one.alias("arcs"), leaves.alias("leaves"), saved.alias("saved")
        )

    arcs = F.array(arc(enter, down, leaf.cast("long"), F.col("saved")), arc(leave, onward, none, none))
    return nodes.select(F.inline(arcs))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other
    columns are ignored. ``conversations`` may name (``conv_id``) more of
    them, without turns: those end at the root. The columns returned, all long
    but the digest:

    - ``conv_id``, ``depth``: the smallest conversation that starts with the
      sequence, and its number of turns; together they name the node;
    - ``parent_conv_id``: the same of the node above, NULL for the root;
    - ``n_convs``, ``n_children``: conversations that start so, nodes below;
    - ``n_leaves``, ``saved_tokens``: childless nodes in the subtree, and what
      storing each of its nodes once saves, a byte of text being a token;
    - ``ends_sha256``: digest of the ids that end here, see :func:`_digests`;
    - ``enters``, ``leaves_at``: places of the node's arcs in the tour. A node
      lies below another exactly if its places lie between the other's.

    Repeated rows are repeated turns. Conversations and turns that any number
    of others share are spread over tasks. Without any conversation there is
    no root and the result is empty.
    """
    prefixes = materialize(_prefixes(turns))
    named = prefixes.select("conv_id") if conversations is None else prefixes.select("conv_id").unionByName(
        conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"))
    )
    zero = F.lit(0).cast("long")
    nothing = F.lit(0).cast("decimal(38,0)")
    root = named.distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("n_bytes"), *_key(zero, [nothing, nothing], NODE),
        *[F.lit(None).cast("long").alias(p) for p in PARENT],
    )
    members = root.unionByName(prefixes)
    nodes = materialize(
        members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.count(F.lit(1)).alias("n_convs"),
            (F.max("n_bytes") * (F.count(F.lit(1)) - 1)).alias("saved"),
            *[F.min(p).alias(p) for p in PARENT],
        )
    )
    above = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[F.col(n).alias(p) for n, p in zip(NODE, PARENT)])
    placed = materialize(nodes.join(above, PARENT, "left").drop(*PARENT))

    family = ["parent_conv_id", "depth"]
    below = placed.filter("depth > 0")
    siblings = with_next(sorted_runs(below.select(*family, "conv_id"), family, ["conv_id"]), family, "conv_id", "sibling")
    children = below.groupBy(*family).agg(F.count(F.lit(1)).alias("n_children"), F.min("conv_id").alias("first_child"))
    children = children.select(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "n_children", "first_child"
    )
    ends = members.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("last")).select("conv_id", "last.*")
    nodes = materialize(
        placed.join(children, ["conv_id", "depth"], "left")
        .join(siblings.select("conv_id", "depth", "sibling"), ["conv_id", "depth"], "left")
        .join(_digests(ends), NODE, "left")
        .withColumn("n_children", F.coalesce("n_children", zero))
    )
    # Sums never fall along the tour, so a node's two arcs hold the least and the greatest.
    sums = sums_before(_tour(nodes), ["arcs", "leaves", "saved"]).groupBy(
        F.expr("left(id, length(id) - 1)").alias("node")
    )
    sums = sums.agg(
        F.min("arcs").alias("enters"),
        F.max("arcs").alias("leaves_at"),
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"),
        (F.max("saved") - F.min("saved")).alias("saved_tokens"),
    )
    return nodes.join(sums, _arc("conv_id", F.col("depth"), "") == F.col("node")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"), "enters", "leaves_at",
    )
