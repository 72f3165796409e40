"""Find what conversations have in common: a tree of their shared beginnings, with totals for each node.

Every conversation becomes a path of turn keys. Equal paths are counted first, then the distinct ones
are dealt out by ranges of their order, so each task gets a part of the tree and one very common
beginning is spread over many tasks. A task gives its turns dense numbers and packs its tree into a
double array: the child of slot s for turn c is slot BASE[s] + c, if CHECK there is s. It then
follows BASE to place the paths and CHECK to add up totals from the leaves to the root.

Only beginnings of a task's first and last path can continue in another task. Their totals are merged
over all tasks: counts add up, and what several tasks counted once each is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.storage import discard, materialize

#: About so many turns of distinct conversations make one task's part of the tree.
TURNS_PER_TASK = 500_000

#: A turn's key: 16 bytes of a checksum of role and text, and the number of words in the text.
_KEY = np.dtype([("turn", "V16"), ("words", ">u4")])
_FREE = -1
_ROOT = -2

_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, words long, edge binary, parent_edge binary"
)
_TOTALS = ("n_children", "n_leaves", "saved_tokens")


class DoubleArray:
    """A tree packed into two arrays. Slot 0 is the root; children are numbered from 0."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, _FREE, np.int64)
        self.check[0] = _ROOT
        self.size = 1
        self._holes = np.empty(0, np.int64)

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE, np.int64)])

    def _slots(self, n: int) -> np.ndarray:
        """So many free slots, holes first."""
        holes, self._holes = self._holes[:n], self._holes[n:]
        holes = holes[self.check[holes] == _FREE]
        more = np.arange(self.size, self.size + n - len(holes))
        self._reserve(self.size + len(more))
        self.size += len(more)
        return np.concatenate([holes, more])

    def _fit(self, children: np.ndarray, holes: np.ndarray) -> int:
        """A base with a free slot for every child: at the first holes that allow it, else past the end."""
        steps = children - children[0]
        self._reserve(self.size + int(steps[-1]) + 1)
        at, width = 0, 32
        while at < len(holes):
            tried = holes[at : at + width]
            fits = (self.check[np.minimum(tried[:, None] + steps, len(self.check) - 1)] == _FREE).all(axis=1)
            if fits.any():
                return int(tried[fits.argmax()] - children[0])
            at, width = at + width, 4 * width
        return int(self.size - children[0])

    def add(self, parents: np.ndarray, children: np.ndarray) -> None:
        """Give slots to all children of some childless parents; rows are sorted by parent, then by child."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(starts, append=len(parents))
        if (counts > 1).any():
            holes = np.flatnonzero(self.check[: self.size] == _FREE)
            for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True):
                own = children[start : start + count]
                base = self._fit(own, holes)
                self.base[parents[start]] = base
                self.check[base + own] = parents[start]
                self.size = max(self.size, base + int(own[-1]) + 1)
            self._holes = np.flatnonzero(self.check[: self.size] == _FREE)
        alone = starts[counts == 1]
        slots = self._slots(len(alone))
        self.base[parents[alone]] = slots - children[alone]
        self.check[slots] = parents[alone]

    def step(self, slots: np.ndarray, children: np.ndarray) -> np.ndarray:
        """The slots of these children, or -1 where there is none."""
        found = self.base[slots] + children
        known = (found >= 0) & (found < self.size)
        known[known] = self.check[found[known]] == slots[known]
        return np.where(known, found, -1)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id and turns: one row for each conversation, with its turns (role, text) in order.

    Turns without a number come first; equal numbers are ordered by role and text. A null role or text
    counts as empty, and repeated rows are turns of their own. Rows with a null conv_id are left out.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    told = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return told.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _turn_key(turn: Column) -> Column:
    told = F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
    words = F.regexp_count(turn["text"], F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.substring(F.sha2(told, 256), 1, 32), F.lpad(F.hex(words), 8, "0"))


def _distinct_paths(conversations: DataFrame) -> DataFrame:
    """Each distinct path with its number of conversations and their ids in order.

    Ids of one path are put together in ranges of 65,536, so that no row grows with a path's copies.
    """
    paths = conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns", _turn_key), "")).alias("path"))
    return paths.groupBy("path", F.shiftright("conv_id", 16).alias("range")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of the tree of some sorted paths."""
    paths: list[bytes] = []
    counts: list[int] = []
    first_ids: list[int] = []
    digests: list = []
    for batch in batches:
        for path, n, conv_id, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "conv_id", "ids")), strict=True):
            if paths and paths[-1] == path:
                counts[-1] += n
                digests[-1].update(b"," + ids.encode())
            else:
                paths.append(path)
                counts.append(n)
                first_ids.append(conv_id)
                digests.append(hashlib.sha256(ids.encode()))
    if not paths:
        return
    count, smallest = np.array(counts), np.array(first_ids)
    lengths = np.array([len(p) for p in paths]) // _KEY.itemsize
    starts = np.cumsum(lengths) - lengths
    keys = np.frombuffer(b"".join(paths), _KEY)
    turns, codes = np.unique(keys.view(f"V{_KEY.itemsize}"), return_inverse=True)
    words = turns.view(_KEY)["words"].astype(np.int64)

    tree = DoubleArray()
    at = np.zeros(len(paths), np.int64)
    going = np.arange(len(paths))
    levels = [tuple(np.array([x]) for x in (0, _ROOT, count.sum(), smallest.min(), 0))]
    while len(going := going[lengths[going] > len(levels) - 1]):
        code, parent = codes[starts[going] + len(levels) - 1], at[going]
        new = np.flatnonzero((np.diff(parent, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
        tree.add(parent[new], code[new])
        at[going] = tree.step(parent, code)
        levels.append((at[going[new]], parent[new], np.add.reduceat(count[going], new), np.minimum.reduceat(smallest[going], new), words[code[new]]))

    slot, parent, n_convs, conv_id, last_words = (np.concatenate(x) for x in zip(*levels, strict=True))
    children, leaves, saved, conv_at = (np.zeros(tree.size, np.int64) for _ in range(4))
    children += np.bincount(tree.check[: tree.size][tree.check[: tree.size] >= 0], minlength=tree.size)
    leaves[slot] = children[slot] == 0
    saved[slot] = (n_convs - 1) * last_words
    conv_at[slot] = conv_id
    for own, _, *_ in reversed(levels[1:]):
        above = tree.check[own]
        np.add.at(leaves, above, leaves[own])
        np.add.at(saved, above, saved[own])

    edges: list[bytes] = []
    edge_at = np.full(tree.size, -1)
    for i in {0, len(paths) - 1}:
        here, told = np.zeros(1, np.int64), hashlib.blake2b(digest_size=16)
        for depth in range(lengths[i] + 1):
            if depth:
                here = tree.step(here, codes[starts[i] + depth - 1 : starts[i] + depth])
                told.update(keys[starts[i] + depth - 1].tobytes())
            if edge_at[here[0]] < 0:
                edge_at[here[0]] = len(edges)
                edges.append(told.digest())

    ends = np.full(tree.size, -1)
    ends[at] = np.arange(len(paths))
    above = np.maximum(parent, 0)
    keys_of_edges = pa.array(edges, pa.binary())
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(conv_id),
            pa.array(np.repeat(np.arange(len(levels)), [len(x[0]) for x in levels])),
            pa.array(conv_at[above], mask=parent < 0),
            pa.array(n_convs),
            *(pa.array(x[slot]) for x in (children, leaves, saved)),
            pa.array([d.hexdigest() for d in digests]).take(pa.array(ends[slot], mask=ends[slot] < 0)),
            pa.array(last_words),
            *(keys_of_edges.take(pa.array(i, mask=i < 0)) for i in (edge_at[slot], np.where(parent < 0, -1, edge_at[above]))),
        ],
        names=[c.split()[0] for c in _NODES.split(", ")],
    )


def _merge_edges(nodes: DataFrame) -> DataFrame:
    """Totals over all tasks of the nodes that may lie in several.

    A node that k tasks have was counted k times as a child, and its words were taken off k times instead
    of once; it is no leaf where another task has more below it. Everything above such a node lies in
    several tasks too, so these corrections only have to go up through these nodes: fewer than the
    tasks' first and last paths have turns.
    """
    added = nodes.filter("edge IS NOT NULL").groupBy("edge").agg(
        F.first("parent_edge").alias("parent_edge"),
        *(F.first(c).alias(c) for c in ("depth", "words")),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        *(F.sum(c).alias(c) for c in _TOTALS),
        F.max("ends_sha256").alias("ends_sha256"),
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("n_children") == 0).alias("seeming_leaves"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_totals: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                children, leaves, saved = open_totals.pop(r["edge"], (0, 0, 0))
                if r["tasks"] > 1:
                    leaves -= r["seeming_leaves"]
                    saved += (r["tasks"] - 1) * r["words"]
                    if r["parent_edge"] is not None:
                        above = open_totals.setdefault(r["parent_edge"], [0, 0, 0])
                        above[0] -= r["tasks"] - 1
                        above[1] += leaves
                        above[2] += saved
                for name, more in zip(_TOTALS, (children, leaves, saved), strict=True):
                    r[name] += more
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    return added.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(run, added.schema)


def prefix_nodes(conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """A row for each distinct beginning (node) of conversations, given as ordered_turns() returns them.

    conv_id is the smallest conversation with this beginning and depth its number of turns, so the two
    identify a node; parent_conv_id is that of the beginning one turn shorter, null for the root.
    n_convs counts conversations, n_children next turns and n_leaves nodes without any below this one.
    saved_tokens is how many words need not be processed again if every node is processed once.
    ends_sha256 is the checksum of the ids of the conversations that end here, joined by commas.

    A conversation without turns belongs to the root alone. An empty table gives no rows, not even a
    root. Each conversation and each task's part of the tree have to fit in a task's memory.
    """
    spark = conversations.sparkSession
    paths = materialize(_distinct_paths(conversations), "paths")
    turns = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-turns // (_KEY.itemsize * turns_per_task)))
    dealt = paths.repartitionByRange(tasks, "path").sortWithinPartitions("path", "range")
    nodes = materialize(dealt.mapInArrow(_grow, _NODES), "nodes")
    discard(paths)
    edges = materialize(_merge_edges(nodes), "edges")
    results = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    within = nodes.filter("edge IS NULL AND parent_edge IS NULL").select(*results)
    below = nodes.filter("edge IS NULL AND parent_edge IS NOT NULL").drop("parent_conv_id", "edge", "words")
    top = edges.drop("edge", "words", "tasks", "seeming_leaves")
    parents = edges.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("parent_conv_id"))
    found = within.unionByName(below.unionByName(top).join(parents, "parent_edge", "left").select(*results))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
