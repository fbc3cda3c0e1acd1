"""A trie of conversations that share their first turns.

Conversations in order of their turns are dealt into shards of neighbours. A shard
encodes its trie as balanced parentheses, one pair per node: blocks of running excess
with their minima find where a node closes, which delimits its subtree. Counts of
leaf pairs and running sums then give every subtree's figures at once.

A node that several shards share lies on the first or last path of each. These
spines, at most two paths per shard, are merged in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.store import stored

#: Turns that one shard holds, about.
SHARD_TURNS = 200_000
#: Ids that are brought together in one row, at most, as a power of two.
ID_BITS = 10
CODE_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
_NONE = np.iinfo(np.int64).max


class Parentheses:
    """Balanced parentheses (true opens) with the running excess in blocks and a tree of their minima."""

    BLOCK = 64

    def __init__(self, opens: np.ndarray):
        self.rank = np.cumsum(opens)
        self.leaves = 1 << max(0, (-(-len(opens) // self.BLOCK) - 1).bit_length())
        self.excess = np.full(self.leaves * self.BLOCK, _NONE)
        self.excess[:len(opens)] = 2 * self.rank - np.arange(1, len(opens) + 1)
        self.least = np.full(2 * self.leaves, _NONE)
        self.least[self.leaves:] = self.excess.reshape(-1, self.BLOCK).min(axis=1)
        first = self.leaves
        while first > 1:
            self.least[first // 2:first] = self.least[first:2 * first].reshape(-1, 2).min(axis=1)
            first //= 2

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the pairs opened at ``opens`` close: the next place of a lower excess."""
        goal = self.excess[opens] - 1
        closes = self._scan(opens // self.BLOCK, opens + 1, goal)
        far = np.flatnonzero(closes < 0)
        if len(far):
            blocks = self._next_block(opens[far] // self.BLOCK, goal[far])
            closes[far] = self._scan(blocks, blocks * self.BLOCK, goal[far])
        return closes

    def _scan(self, block: np.ndarray, start: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place of ``block`` from ``start`` on whose excess is ``goal``, or -1."""
        found, at, searching = np.full(len(start), -1), start.copy(), np.arange(len(start))
        while True:
            searching = searching[at[searching] // self.BLOCK == block[searching]]
            if not len(searching):
                return found
            hit = self.excess[at[searching]] == goal[searching]
            found[searching[hit]] = at[searching[hit]]
            searching = searching[~hit]
            at[searching] += 1

    def _next_block(self, block: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first later block whose minimum is at most ``goal``; there must be one."""
        node = block + self.leaves
        climbing = np.arange(len(node))
        while len(climbing):
            at = node[climbing]
            up = (at % 2 == 1) | (self.least[np.minimum(at + 1, len(self.least) - 1)] > goal[climbing])
            node[climbing[~up]] += 1
            climbing = climbing[up]
            node[climbing] //= 2
        while (node < self.leaves).any():
            inner = node < self.leaves
            left = 2 * node[inner]
            node[inner] = left + (self.least[left] > goal[inner])
        return node - self.leaves


def range_least(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The smallest of ``values[start:stop]`` for each range, from runs of doubling length."""
    least = np.empty(len(start), values.dtype)
    level = np.frexp((stop - start).astype(np.float64))[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        rows = np.flatnonzero(level == k)
        least[rows] = np.minimum(values[start[rows]], values[stop[rows] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return least


class PrefixTrie:
    """The trie of sorted paths, each a string of codes of ``CODE_BYTES``. Nodes are numbered in preorder.

    ``nodes`` has the node of every step of every path, ``opened`` tells which steps made it.
    """

    def __init__(self, paths: list[bytes]):
        lengths = np.array([len(p) // CODE_BYTES for p in paths], np.int64)
        codes = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
        starts, steps = np.cumsum(lengths) - lengths, len(codes)
        path = np.repeat(np.arange(len(paths)), lengths)
        place = np.arange(steps) - starts[path]
        before = np.r_[0, lengths[:-1]]
        same = place < before[path]
        rows = np.flatnonzero(same)
        same[rows] = (codes[rows] == codes[starts[path[rows] - 1] + place[rows]]).all(axis=1)
        new = np.append(np.flatnonzero(~same), steps)
        shared = np.minimum(new[np.searchsorted(new, starts)] - starts, lengths)

        self.opened = place >= shared[path]
        made = np.flatnonzero(self.opened)
        self.size = len(made) + 1
        self.depth = np.r_[0, place[made] + 1]
        # A shared step's node is the last one made at its depth.
        by_depth = np.argsort(self.depth, kind="stable")
        keys = self.depth[by_depth] * (self.size + 1) + by_depth
        made_so_far = np.cumsum(self.opened)
        self.nodes = made_so_far.copy()
        old = np.flatnonzero(~self.opened)
        self.nodes[old] = by_depth[np.searchsorted(keys, (place[old] + 1) * (self.size + 1) + made_so_far[old], "right") - 1]
        self.parent = np.r_[-1, np.where(place[made] > 0, self.nodes[made - 1], 0)]
        self.starts, self.lengths = starts, lengths

        closed = np.cumsum(np.maximum(before - shared, 0))
        self.at = np.arange(self.size) + np.r_[0, closed[path[made]]]
        pairs = np.zeros(2 * self.size, bool)
        pairs[self.at] = True
        shape = Parentheses(pairs)
        self.end = shape.rank[shape.find_close(self.at)]
        self.is_leaf = ~pairs[self.at + 1]

    def path_nodes(self, path: int) -> np.ndarray:
        """The nodes of a path, from the root."""
        return np.r_[0, self.nodes[self.starts[path]:self.starts[path] + self.lengths[path]]]

    def _below(self, values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[self.end] - sums[:-1]

    def totals(self, own: dict[str, np.ndarray], words: np.ndarray) -> dict[str, np.ndarray]:
        """Figures of every node's subtree, from what each node has beside its children in the trie."""
        n_convs = self._below(own["n_convs"])
        return {
            "conv_id": range_least(own["conv_id"], np.arange(self.size), self.end),
            "n_convs": n_convs,
            "n_children": own["n_children"] + np.bincount(self.parent[1:], minlength=self.size),
            "n_leaves": self._below(own["n_leaves"] + (self.is_leaf & (own["n_children"] == 0))),
            "saved_tokens": self._below(own["saved_tokens"] + (n_convs - 1) * words),
        }


_FIGURES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = "conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, depth bigint, " \
        "parent_conv_id bigint, ends_sha256 string, spine bigint"


def _nothing(size: int) -> dict[str, np.ndarray]:
    return {f: np.full(size, _NONE if f == "conv_id" else 0) for f in _FIGURES}


def _long(values: np.ndarray, known: np.ndarray | None = None) -> pa.Array:
    return pa.array(values, pa.int64(), mask=None if known is None else ~known)


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> tuple[list, list, list, list, list]:
    """Sorted rows of equal paths as one: paths, words, members, smallest member, hash of all members."""
    paths, words, members, least, ends = [], [], [], [], []
    for batch in batches:
        for path, own_words, n, first, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "n", "first", "ids"))):
            if paths and paths[-1] == path:
                members[-1] += n
                ends[-1].update(b"," + ids.encode())
            else:
                paths.append(path)
                words.append(np.array(own_words, np.int64))
                members.append(n)
                least.append(first)
                ends.append(hashlib.sha256(ids.encode()))
    return paths, words, members, least, [e.hexdigest() for e in ends]


def _encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a shard, and its first and last path, whose nodes other shards may share.

    A finished node under a spine names the spine; a spine's row (with ``code``) has
    what the shard knows of a node apart from the spine's other nodes.
    """
    paths, words, members, least, hashes = _distinct_paths(batches)
    if not paths:
        return
    trie = PrefixTrie(paths)
    last = np.array([trie.path_nodes(i)[-1] for i in range(len(paths))])
    own, ends = _nothing(trie.size), np.full(trie.size, None, object)
    own["n_convs"][last], own["conv_id"][last], ends[last] = members, least, hashes
    node_words = np.r_[0, np.concatenate(words)[trie.opened]]
    totals = trie.totals(own, node_words)

    spine = np.full(trie.size, -1)
    numbers = [2 * TaskContext.get().partitionId() + i for i in range(min(2, len(paths)))]
    routes = [trie.path_nodes(0), trie.path_nodes(len(paths) - 1)][:len(numbers)]
    for number, route in reversed(list(zip(numbers, routes))):
        spine[route] = number
    finished = np.flatnonzero(spine < 0)
    parent = trie.parent[finished]
    hangs = spine[parent] >= 0
    yield pa.RecordBatch.from_arrays([
        *(_long(totals[f][finished]) for f in _FIGURES), _long(trie.depth[finished]),
        _long(totals["conv_id"][parent], ~hangs), pa.array([e or NO_ENDS for e in ends[finished]], pa.string()),
        _long(spine[parent], hangs), pa.nulls(len(finished), pa.binary()), pa.nulls(len(finished), pa.int64()),
    ], names=[*_FIGURES, "depth", "parent_conv_id", "ends_sha256", "spine", "code", "words"])

    hung, under = finished[hangs], parent[hangs]
    np.minimum.at(own["conv_id"], under, totals["conv_id"][hung])
    np.add.at(own["n_children"], under, 1)
    for figure in ("n_convs", "n_leaves", "saved_tokens"):
        np.add.at(own[figure], under, totals[figure][hung])
    for number, route, path in zip(numbers, routes, (paths[0], paths[-1])):
        mine = spine[route] == number  # the other path has the nodes that both share
        codes = [b"", *(path[i:i + CODE_BYTES] for i in range(0, len(path), CODE_BYTES))]
        yield pa.RecordBatch.from_arrays([
            _long(own["conv_id"][route], mine & (own["conv_id"][route] != _NONE)),
            *(_long(np.where(mine, own[f][route], 0)) for f in _FIGURES[1:]), _long(np.arange(len(route))),
            pa.nulls(len(route), pa.int64()), pa.array(np.where(mine, ends[route], None), pa.string()),
            _long(np.full(len(route), number)), pa.array(codes, pa.binary()), _long(node_words[route]),
        ], names=[*_FIGURES, "depth", "parent_conv_id", "ends_sha256", "spine", "code", "words"])


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final figures of all spine nodes: one row per path and depth, ``once`` marks one row per node."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    depth = rows.column("depth").to_numpy()
    starts = np.flatnonzero(depth == 0)
    stops = np.append(starts[1:], len(depth))
    codes = rows.column("code").to_pylist()
    paths = [b"".join(codes[a:b]) for a, b in zip(starts, stops)]
    order = sorted(range(len(paths)), key=paths.__getitem__)
    trie = PrefixTrie([paths[i] for i in order])
    node = np.zeros(len(depth), np.int64)
    node[np.concatenate([np.arange(starts[i] + 1, stops[i]) for i in order])] = trie.nodes

    own, words = _nothing(trie.size), np.zeros(trie.size, np.int64)
    np.minimum.at(own["conv_id"], node, rows.column("conv_id").fill_null(_NONE).to_numpy())
    for figure in _FIGURES[1:]:
        np.add.at(own[figure], node, rows.column(figure).to_numpy())
    words[node] = rows.column("words").to_numpy()
    ends = np.full(trie.size, NO_ENDS, object)
    for at, found in zip(node, rows.column("ends_sha256").to_pylist()):
        if found:
            ends[at] = found
    totals = trie.totals(own, words)
    once = np.zeros(len(node), bool)
    once[np.unique(node, return_index=True)[1]] = True
    yield pa.RecordBatch.from_arrays([
        *(_long(totals[f][node]) for f in _FIGURES), _long(depth), _long(totals["conv_id"][trie.parent[node]], node > 0),
        pa.array(ends[node], pa.string()), rows.column("spine").combine_chunks(), pa.array(once),
    ], names=[*_FIGURES, "depth", "parent_conv_id", "ends_sha256", "spine", "once"])


def _classes(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Conversations as paths of turn codes; equal ones share rows, each with up to 2^ID_BITS ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("code"),
                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if members is not None:
        turnless = members.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        coded = coded.unionByName(turnless, allowMissingColumns=True)
    whole = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    whole = whole.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.words").alias("words"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    return whole.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("first"), F.array_join(ids, ",").alias("ids"))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without any turn.

    ``turns`` has ``conv_id``, ``turn`` (the order; null first, ties by content), ``role``
    and ``text``; null roles and texts are empty. ``members`` may name more conversations
    that have no turn. Rows without a ``conv_id`` are left out, other columns are not
    read, and repeated rows are turns of their own. No conversation gives no row.

    ``conv_id`` is the smallest conversation that starts with the node's ``depth`` turns,
    ``parent_conv_id`` its parent's (null for the root), ``n_convs`` their number.
    ``n_children`` counts the nodes one turn longer and ``n_leaves`` those in the subtree
    without children. ``saved_tokens`` sums, over the subtree, the words of each node's
    last turn for every conversation but one: what storing them once saves.
    ``ends_sha256`` hashes the comma-joined ids of the conversations that end at the node.

    A conversation's codes, 16 bytes a turn, are held together; its texts are not.
    """
    classes = stored(_classes(turns, members), "conversation-paths")
    steps = classes.agg(F.coalesce(F.sum(F.size("words") + 1), F.lit(0))).first()[0]
    shards = classes.repartitionByRange(max(1, -(-steps // SHARD_TURNS)), "path").sortWithinPartitions("path", "part")
    encoded = stored(shards.mapInArrow(_encode_shard, _NODE + ", code binary, words bigint"), "trie-shards")
    spines = encoded.filter("code is not null").repartition(1).sortWithinPartitions("spine", "depth")
    merged = stored(spines.mapInArrow(_merge_spines, _NODE + ", once boolean"), "trie-spines")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = encoded.filter("code is null")
    above = merged.select("spine", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    hung = finished.filter("spine is not null").join(above, ["spine", "depth"]).withColumn("parent_conv_id", F.col("above"))
    return (finished.filter("spine is null").select(result).unionByName(hung.select(result))
            .unionByName(merged.filter("once").select(result)))
