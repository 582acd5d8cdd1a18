"""Trie of the turns that conversations begin with, to share work on common prefixes.

A burst trie: conversations start in one container under the root. A container of
too many turns is burst. Its members go on together for as long as they agree, and
part by their next turn into containers of their own, which hold only what follows.
Once all containers are small, each is sorted and swept once, from which its nodes
follow. The nodes above them add up what their containers found.

Copies of a conversation are joined in blocks before anything else, so a
conversation that very many share costs few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizprofile.llm.graph import broadcast_if_small, staged
from bizprofile.llm.wordhash import in_parts

CONTAINER_TURNS = 2000
BLOCK_IDS = 4096
WORD = r"[^\x20\x09-\x0D]+"
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SWEPT = ("above string, ended boolean, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256().hexdigest()


def _copies(conversations: DataFrame) -> DataFrame:
    """Blocks of equal conversations: turn keys, words a turn, members, and their ids as text."""
    def role(turn):
        return F.coalesce(turn["role"], F.lit(""))

    def text(turn):
        return F.coalesce(turn["text"], F.lit(""))

    turns = F.coalesce("turns", F.array())
    keyed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.transform(turns, lambda t: F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t)).cast("binary"))).alias("keys"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD)).cast("long")).alias("words"))
    return (keyed.groupBy(F.md5(F.array_join("keys", "").cast("binary")).alias("path"),
                          F.floor(F.col("conv_id") / BLOCK_IDS).alias("block"))
            .agg(F.any_value("keys").alias("keys"), F.any_value("words").alias("words"), F.min("conv_id").alias("first"),
                 F.count("*").alias("copies"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
            .drop("path"))


class Node:
    """A node while members that pass through it are still to come."""

    __slots__ = ("depth", "words", "first", "members", "children", "leaves", "saved", "ends", "above")

    def __init__(self, depth: int, words: int, above: Node | None):
        self.depth, self.words, self.above = depth, words, above
        self.first, self.members, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, None

    def end_here(self, first: int, copies: int, ids: str) -> None:
        """Count a block of conversations whose last turn this is; blocks come in order of their ids."""
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())
        self.add(first, copies)

    def add(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.members += members

    def close(self) -> None:
        """Complete the node and hand its counts to the node above."""
        self.leaves = self.leaves or 1
        self.saved += (self.members - 1) * self.words
        if self.above:
            self.above.add(self.first, self.members)
            self.above.children += 1
            self.above.leaves += self.leaves
            self.above.saved += self.saved


def sweep(depth: int, words: int, rows: Iterator[tuple]) -> list[Node]:
    """All nodes of one container, the top one first.

    ``rows`` are (keys, words, first, copies, ids) sorted by keys, then ids. The top
    node lies at ``depth`` and its turn has ``words`` words.
    """
    nodes = [Node(depth, words, None)]
    way, before = nodes[:], []
    for keys, lengths, first, copies, ids in rows:
        shared = 0
        while shared < len(before) and shared < len(keys) and before[shared] == keys[shared]:
            shared += 1
        while len(way) > shared + 1:
            way.pop().close()
        for length in lengths[shared:]:
            way.append(Node(way[-1].depth + 1, length, way[-1]))
            nodes.append(way[-1])
        way[-1].end_here(first, copies, ids)
        before = keys
    while way:
        way.pop().close()
    return nodes


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers that arrive one after the other, each sorted."""
    columns = ["container", "above", "ended", "parent", "depth", "head_words", "keys", "words", "first", "copies", "ids"]
    rows = (row for batch in in_parts(batches) for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    found: list[tuple] = []
    row = next(rows, None)
    while row:
        container, above, ended, parent, depth, head_words = row[:6]

        def members() -> Iterator[tuple]:
            nonlocal row
            while row and row[0] == container:
                yield row[6:]
                row = next(rows, None)

        for k, node in enumerate(sweep(depth, head_words, members())):
            found.append((above if k == 0 else None, ended, node.first, node.depth, node.above.first if node.above else parent,
                          node.members, node.children, node.leaves, node.saved, node.ends.hexdigest() if node.ends else NO_ENDS))
        if len(found) > 5000:
            yield _node_rows(found)
            found = []
    if found:
        yield _node_rows(found)


def _node_rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.bool_(), *[pa.int64()] * 7, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                      names=[c.split()[0] for c in SWEPT.split(", ")])


def _burst(rows: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame | None]:
    """Burst every container of more than ``capacity`` turns once.

    Returns the members with their new containers, and the burst containers, each
    with the turns that its members still share; none if all are small enough.
    """
    sizes = rows.groupBy("container").agg(
        F.sum(F.size("keys") + 1).alias("turns"), F.min(F.struct("keys", "words")).alias("low"), F.max("keys").alias("high"),
        F.min("first").alias("conv_id"), F.sum("copies").alias("n_convs"),
        *[F.any_value(c).alias(c) for c in ("above", "parent", "depth", "head_words")])
    differs = F.transform(F.arrays_zip(F.col("low.keys").alias("low"), F.col("high").alias("high")), lambda p: ~p.low.eqNullSafe(p.high))
    large = staged(sizes.where((F.col("turns") > capacity) & (F.col("low.keys") != F.col("high"))).select(
        "container", "above", "parent", "depth", "conv_id", "n_convs", (F.array_position(differs, True) - 1).cast("int").alias("shared"),
        F.concat(F.array("head_words"), "low.words").alias("words")), "trie_bursts")
    if large.isEmpty():
        return rows, None
    fork = broadcast_if_small(large.select("container", "shared", F.col("conv_id").alias("branch")))
    joined = rows.join(fork, "container", "left")
    stays, ends = F.col("shared").isNull(), F.size("keys") == F.col("shared")
    turn = F.col("shared") + 1
    moved = joined.select(
        F.when(stays, F.col("container")).when(ends, F.concat("container", F.lit(" end")))
        .otherwise(F.md5(F.concat("container", F.get("keys", F.col("shared"))).cast("binary"))).alias("container"),
        F.when(stays, F.col("above")).otherwise(F.col("container")).alias("above"),
        (F.col("ended") | (~stays & ends)).alias("ended"),
        F.when(stays, F.col("parent")).otherwise(F.col("branch")).alias("parent"),
        F.when(stays, F.col("depth")).when(ends, F.col("depth") + F.col("shared")).otherwise(F.col("depth") + turn).alias("depth"),
        F.when(stays, F.col("head_words")).when(ends, F.lit(0)).otherwise(F.get("words", F.col("shared"))).alias("head_words"),
        *[F.when(stays, F.col(c)).otherwise(F.slice(c, turn + 1, F.size(c))).alias(c) for c in ("keys", "words")],
        "block", "first", "copies", "ids")
    return staged(moved, "trie_containers"), large


def _stems(bursts: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes above burst containers: their shared turns, down to where their members part.

    ``tops`` has the top node of each container below, and the conversations that
    end where the others part.
    """
    below = tops.where("above is not null").groupBy("above").agg(
        F.count_if(~F.col("ended")).alias("branches"), F.sum(F.when(~F.col("ended"), F.col("n_leaves"))).alias("n_leaves"),
        F.sum(F.when(~F.col("ended"), F.col("saved_tokens"))).alias("saved"), F.max(F.when(F.col("ended"), F.col("ends_sha256"))).alias("ends"))
    steps = (bursts.withColumnRenamed("above", "higher").join(below, F.col("container") == F.col("above"))
             .select("*", F.explode(F.sequence(F.lit(0), "shared")).alias("step")))
    last = F.col("step") == F.col("shared")
    own = (F.col("n_convs") - 1) * F.get("words", F.col("step"))
    onward = Window.partitionBy("container").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        F.when(F.col("step") == 0, F.col("higher")).alias("above"), F.lit(False).alias("ended"), "conv_id",
        (F.col("depth") + F.col("step")).alias("depth"),
        F.when(F.col("step") == 0, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("branches")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved") + F.sum(own).over(onward)).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"))


def prefix_trie(conversations: DataFrame, capacity: int = CONTAINER_TURNS) -> DataFrame:
    """One row per distinct sequence of turns that a conversation begins with.

    ``conversations`` has a unique ``conv_id`` and ``turns``, an array of structs
    with ``role`` and ``text``; null ones count as empty, and null or empty turns
    make a conversation that ends at the root. Rows without a conv_id are left out.
    No conversations give no rows.

    A node is named by its smallest member and its ``depth`` in turns. It has its
    parent's conv_id (null for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (words that
    need not be read again if each node of its subtree is read once), and
    ``ends_sha256``, a digest of the sorted ids of members that end there.
    """
    rows = staged(_copies(conversations).select(
        F.lit("").alias("container"), F.lit(None).cast("string").alias("above"), F.lit(False).alias("ended"),
        F.lit(None).cast("long").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("head_words"), "*"),
        "trie_containers")
    bursts = []
    while True:
        rows, large = _burst(rows, capacity)
        if large is None:
            break
        bursts.append(large)
    swept = staged(rows.repartition("container").sortWithinPartitions("container", "keys", "block")
                   .mapInArrow(_sweep_containers, SWEPT), "trie_nodes")
    nodes, tops = swept.where(~F.col("ended")), swept
    for large in reversed(bursts):
        stems = staged(_stems(large, tops), "trie_stems")
        nodes, tops = nodes.unionByName(stems), tops.unionByName(stems)
    return nodes.select(*NODE_COLUMNS)
