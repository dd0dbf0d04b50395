"""Prefix tree of conversations, built from double-array tries over ranges of them.

Equal conversations become one row with a count.  The rest is sorted, and each
range of the sorted conversations is one task's trie.  Neighbouring ranges have
only the upper nodes on the way to their border in common: those carry a key and
are merged by it; all others are final where they were made.  A first turn that
very many conversations share is thus spread over as many tasks as it needs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

RANGE_TURNS = 200_000
_IDS_TOGETHER = 65536
_TURNS = "array<struct<one:long,two:long,chars:int>>"
_PARTIAL = ("range int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, saved_tokens long, ends binary")


class DoubleArray:
    """A trie packed into two arrays.

    The child of slot ``s`` for turn ``t`` is slot ``base[s] + t``, and there
    ``check`` holds ``s``.  Turns are dense numbers; slot 0 is the root.
    """

    def __init__(self, turns: np.ndarray, bounds: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, -2, np.int64)
        self._low = 1
        size = np.diff(bounds)
        slots, rows, depth = np.zeros(len(size), np.int64), np.arange(len(size)), 0
        while len(rows := rows[size[rows] > depth]):
            now = turns[bounds[rows] + depth]
            order = np.lexsort((now, slots[rows]))
            parents, children = slots[rows][order], now[order]
            new = np.append(True, (parents[1:] != parents[:-1]) | (children[1:] != children[:-1]))
            self._place(parents[new], children[new])
            slots[rows] = self.base[slots[rows]] + now
            depth += 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        self._grow(self._low + count)
        while len(free := np.flatnonzero(self.check[self._low:] == -1)) < count:
            self._grow(len(self.check) + count)
        self._low += int(free[0])
        return free[:count] + self._low - int(free[0])

    def _place(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Find slots for all children of some parents; both are sorted by parent."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for at, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = children[at:at + size]
            offsets, tried = own - own[0], 0
            while True:
                free = self._free(tried + 64)[tried:]
                self._grow(int(free[-1] + offsets[-1]) + 1)
                fits = (self.check[free[:, None] + offsets] == -1).all(axis=1)
                if fits.any():
                    break
                tried = 2 * tried + 64
            first = int(free[np.argmax(fits)])
            self.base[parents[at]] = first - own[0]
            self.check[first + offsets] = parents[at]
        only = starts[sizes == 1]
        if len(only):
            free = self._free(len(only))
            self.base[parents[only]] = free - children[only]
            self.check[free] = parents[only]

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of some slots for one turn each; -1 where there is none."""
        to = self.base[slots] + turns
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)


def _path_keys(digests: np.ndarray, depth: int) -> list[bytes]:
    """A key for each prefix up to ``depth`` turns, the empty one first."""
    running, keys = hashlib.md5(), []
    for at in range(depth + 1):
        keys.append(running.copy().digest())
        if at < depth:
            running.update(digests[at].tobytes())
    return keys


def _nodes(table: pa.Table, number: int, before: int, after: int) -> pa.Table:
    """All nodes of one range of sorted, different conversations.

    ``before`` and ``after`` are the turns that its first and last conversation
    share with the neighbouring ranges, -1 where there is no neighbour.
    """
    lists = table["turns"].combine_chunks()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values
    digests = np.column_stack([flat.field("one").to_numpy(), flat.field("two").to_numpy()])
    chars = flat.field("chars").to_numpy().astype(np.int64)
    bounds, digests, chars = bounds - bounds[0], digests[bounds[0]:bounds[-1]], chars[bounds[0]:bounds[-1]]
    order = np.lexsort(digests.T)
    turns = np.zeros(len(order), np.int64)
    turns[order[1:]] = np.cumsum((digests[order[1:]] != digests[order[:-1]]).any(axis=1))
    copies, firsts = table["copies"].to_numpy(), table["conv_id"].to_numpy()
    trie = DoubleArray(turns, bounds)

    slots = len(trie.check)
    convs, least = np.zeros(slots, np.int64), np.full(slots, np.iinfo(np.int64).max)
    depths, length, ends = np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.full(slots, -1)
    at, rows, size, depth, levels = np.zeros(len(firsts), np.int64), np.arange(len(firsts)), np.diff(bounds), 0, []
    first_path, last_path = [0], [0]
    while len(rows):
        np.add.at(convs, at[rows], copies[rows])
        np.minimum.at(least, at[rows], firsts[rows])
        levels.append(np.unique(at[rows]))
        depths[levels[-1]] = depth
        done = size[rows] == depth
        ends[at[rows[done]]] = rows[done]
        rows = rows[~done]
        to = trie.step(at[rows], turns[bounds[rows] + depth])
        length[to] = chars[bounds[rows] + depth]
        at[rows] = to
        depth += 1
        first_path += [int(at[0])] * int(size[0] >= depth)
        last_path += [int(at[-1])] * int(size[-1] >= depth)

    # Nodes that an earlier range has too are counted there.
    own = np.ones(slots, np.int64)
    own[first_path[:before + 1]] = 0
    children, leaves = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    saved = (convs - own) * length
    # The next range may continue the last conversation, which then ends in no leaf.
    continued = last_path[after:] if after == size[-1] else []
    children[continued] += 1
    for level in reversed(levels):
        leaves[level] += children[level] == 0
        if depths[level[0]]:
            parents = trie.check[level]
            np.add.at(children, parents, 1)
            np.add.at(leaves, parents, leaves[level])
            np.add.at(saved, parents, saved[level])
    children[continued] -= 1
    children[first_path[:max(before, 0)]] -= 1

    nodes = np.concatenate(levels)
    keys = {}
    for path, shared, row in ((first_path, before, 0), (last_path, after, len(firsts) - 1)):
        if shared >= 0:
            keys |= dict(zip(path, _path_keys(digests[bounds[row]:bounds[row + 1]], shared)))
    parents = np.where(nodes > 0, trie.check[nodes], -1)
    parent_keys = [keys.get(p) for p in parents.tolist()]
    known = np.array([k is None for k in parent_keys]) & (parents >= 0)
    end_rows = ends[nodes]
    return pa.table({
        "range": pa.array(np.full(len(nodes), number, np.int32)),
        "key": pa.array([keys.get(n) for n in nodes.tolist()], pa.binary()),
        "parent_key": pa.array(parent_keys, pa.binary()),
        "conv_id": least[nodes], "depth": depths[nodes],
        "parent_conv_id": pa.array(least[parents], mask=~known),
        "n_convs": convs[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends": table["same"].combine_chunks().take(pa.array(end_rows, mask=end_rows < 0))})


def _ends(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of equal conversations, in order and joined by commas: ``same, ends_sha256``.

    The ids are joined in bounded pieces; the last step only reads the pieces in
    order and keeps none of them.
    """
    pieces = (members.groupBy("same", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches):
        same, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["same"].to_pylist(), batch["ids"].to_pylist()):
                if key == same:
                    running.update(b"," + ids.encode())
                    continue
                if same is not None:
                    done.append((same, running.hexdigest()))
                same, running = key, hashlib.sha256(ids.encode())
            if done:
                yield _pairs(done)
        if same is not None:
            yield _pairs([(same, running.hexdigest())])

    return pieces.repartition("same").sortWithinPartitions("same", "piece").mapInArrow(digest, "same binary, ends_sha256 string")


def _pairs(rows: list[tuple]) -> pa.RecordBatch:
    same, found = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(same, pa.binary()), pa.array(found)], names=["same", "ends_sha256"])


def _ranges(sequences: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Different conversations in sorted ranges, and the turns each range shares with its neighbours."""
    turns = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = materialize(sequences.repartitionByRange(max(1, math.ceil(turns / RANGE_TURNS)), "turns")
                         .sortWithinPartitions("turns").withColumn("range", F.spark_partition_id()))
    in_order = Window.orderBy("range")  # one row for each range
    borders = ranged.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    same = F.zip_with("last", F.lead("first").over(in_order), lambda x, y: x.eqNullSafe(y))
    marked = borders.select("range", F.size("last").alias("size"), same.alias("same"))
    differ = F.array_position("same", False)
    shared = F.when(F.col("same").isNull(), -1).when(differ == 0, F.col("size")).otherwise(differ - 1)
    after = {r["range"]: r["shared"] for r in marked.select("range", shared.cast("int").alias("shared")).collect()}
    order = sorted(after)
    return ranged, {r: (after[order[i - 1]] if i else -1, after[r]) for i, r in enumerate(order)}


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on.

    Takes ``conv_id, turn, role, text``, and optionally ``conv_id`` of all
    conversations, as some may have no turns.  Returns one row for each node:
    ``conv_id`` (its smallest member), ``depth`` in turns, ``parent_conv_id``
    (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes at or below it), ``saved_tokens`` (characters that storing
    each node at or below it once saves) and ``ends_sha256`` (of the ids of the
    conversations that end here, ascending, joined by commas).

    Turns go by number, null first; those with the same number go by a hash of
    their contents, and repeated rows are turns of their own.  A null role or text
    counts as empty.  Rows without a conversation id are left out.  No
    conversations give no nodes.  A conversation's turns pass through one task
    as 20 bytes each, never their texts.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    small = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(
            F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("one"),
            F.xxhash64(text, F.lit(1), role).alias("two"), F.length(text).alias("chars")).alias("at"))
    if conversations is not None:
        small = small.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(small.schema["at"].dataType).alias("at")))
    in_order = F.transform(F.sort_array(F.collect_list("at")), lambda t: F.struct(t["one"], t["two"], t["chars"]))
    single = small.groupBy("conv_id").agg(in_order.cast(_TURNS).alias("turns")).withColumn(
        "same", F.unhex(F.md5(F.to_json("turns"))))
    single = materialize(single)
    different = single.groupBy("same").agg(
        F.min(F.struct("conv_id", "turns")).alias("first"), F.count("*").alias("copies")).select(
        "same", "copies", "first.conv_id", "first.turns")
    ranged, shared = _ranges(different)

    def build(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and len(table):
            number = table["range"][0].as_py()
            yield from _nodes(table, number, *shared[number]).to_batches()

    nodes = materialize(ranged.mapInArrow(build, _PARTIAL))
    upper = nodes.filter("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends"))
    upper = materialize(upper)
    named = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("upper_conv_id"))
    # Every range looks up its own few upper nodes, so the children of a frequent one stay spread.
    local = nodes.filter("key is not null").select("range", F.col("key").alias("parent_key")).join(named, "parent_key")
    below = nodes.filter("key is null and parent_key is not null").join(local, ["range", "parent_key"]).withColumn(
        "parent_conv_id", F.col("upper_conv_id"))
    upper = upper.join(named, "parent_key", "left").withColumn("parent_conv_id", F.col("upper_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    every = (nodes.filter("key is null and parent_key is null").select(*columns, "ends")
             .unionByName(below.select(*columns, "ends")).unionByName(upper.select(*columns, "ends")))
    ended = every.filter("ends is not null").join(_ends(single.select("same", "conv_id")), F.col("ends") == F.col("same"))
    none = F.lit(hashlib.sha256(b"").hexdigest()).alias("ends_sha256")
    return ended.select(*columns, "ends_sha256").unionByName(every.filter("ends is null").select(*columns, none))
