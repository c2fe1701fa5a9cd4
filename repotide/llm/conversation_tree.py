"""The tree of common beginnings of conversations, with totals of every subtree.

A node is a distinct sequence of first turns. It is named by its depth and the smallest conversation that begins with it.

1. Turns are reduced to hashes, numbered, and folded into one fingerprint for each beginning. A conversation may lie in several
   partitions: each numbers its own turns and is told what lies before it.
2. Equal beginnings become nodes.
3. Totals of subtrees come from a centroid decomposition. The centroid of a piece of the tree is its deepest node with more
   than half of the weight below it. Its subtree's total is added to all nodes on the way from it to the piece's top; then
   its child subtrees and the rest of the piece are treated alike. So pieces halve with each round, however deep or one-sided
   the tree is. Pieces above `PIECE_TURNS` are split by joins over the whole cluster, smaller ones within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.tables import stored

#: A task decomposes pieces of the tree with so many turns below their top.
PIECE_TURNS = 20_000
#: So many conversation ids are written into one row at most before they are hashed.
IDS_PER_ROW = 50_000

_ORDER = ("turn", "one", "two")
_NODE = ["depth", "one", "two"]


def _running(rows: DataFrame, columns: list[str], order: list[Column], fold: Callable, add: str) -> DataFrame:
    """Replace columns by their running totals in each conversation, whose turns may lie in several partitions."""
    here = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    descending = "DESC" in str(order[0])
    before = (Window.partitionBy("conv_id").orderBy(F.desc("part") if descending else F.asc("part"))
              .rowsBetween(Window.unboundedPreceding, -1))
    # Only conversations cut by the end of a partition have rows here, so there are fewer than partitions.
    carried = (rows.groupBy("conv_id", "part").agg(*(fold(c).alias(c) for c in columns))
               .select("conv_id", "part", *(fold(c).over(before).alias(f"carried_{c}") for c in columns))
               .where(f"carried_{columns[0]} IS NOT NULL"))
    return (rows.withColumns({c: fold(c).over(here) for c in columns}).join(F.broadcast(carried), ["conv_id", "part"], "left")
            .withColumns({c: F.expr(f"{c} {add} coalesce(carried_{c}, 0)") for c in columns})
            .drop(*(f"carried_{c}" for c in columns)))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each beginning of each conversation: depth, fingerprint (one, two) and that of the beginning before it (up_one, up_two).

    Also the bytes of its last text and how many turns are left from there on, itself included.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    short = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("one"),
        F.xxhash64(text, F.lit("turn"), role).alias("two"), F.octet_length(text).cast("long").alias("n_bytes"))
    rows = stored(short.repartitionByRange("conv_id", *_ORDER).select("*", F.spark_partition_id().alias("part")), "turns")
    rows = rows.withColumns({"depth": F.lit(1).cast("long"), "left": F.lit(1).cast("long")})
    rows = _running(rows, ["depth"], [F.asc(c) for c in _ORDER], F.sum, "+")
    rows = _running(rows, ["left"], [F.desc("depth")], F.sum, "+")
    rows = rows.withColumns({c: F.xxhash64("depth", c) for c in ("one", "two")}).withColumns({"up_one": F.col("one"),
                                                                                             "up_two": F.col("two")})
    rows = _running(rows, ["one", "two"], [F.asc("depth")], F.bit_xor, "^")
    return stored(rows.withColumns({f"up_{c}": F.col(c).bitwiseXOR(F.col(f"up_{c}")) for c in ("one", "two")}).drop("part", "turn"),
                  "beginnings")


def _runs(columns: list[pa.Array]) -> np.ndarray:
    """Where rows begin that differ from the one before in some of the columns."""
    changed = np.zeros(max(len(columns[0]) - 1, 0), bool)
    for column in columns:
        changed |= np.diff(column.to_numpy(zero_copy_only=False)) != 0
    return np.flatnonzero(changed) + 1


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node's conversations in a row, comma-joined; a long list takes several rows."""
    for batch in batches:
        ids = batch.column(3).to_pylist()
        cuts = [0, *_runs(batch.columns[:3]).tolist(), len(ids)]
        starts = [i for a, b in zip(cuts, cuts[1:], strict=False) for i in range(a, b, IDS_PER_ROW)]
        lists = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        taken = [column.take(pa.array(starts, pa.int64())) for column in batch.columns]
        yield pa.RecordBatch.from_arrays([*taken, pa.array(lists, pa.string())], [*_NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's lists, which follow each other, joined by commas."""
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True))
    found = []

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                                          [*_NODE, "ends_sha256"])

    for node, lists in groupby(rows, key=lambda row: row[:3]):
        digest = hashlib.sha256(next(lists)[3].encode())
        for row in lists:
            digest.update(f",{row[3]}".encode())
        found.append((*node, digest.hexdigest()))
        if len(found) == 10_000:
            yield batch_of(found)
            found = []
    if found:
        yield batch_of(found)


def _ends(ended: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids. `ended` holds a row for each conversation.

    The conversations of a node are dealt out by id and meet only as joined text.
    """
    lists = (ended.select(*_NODE, "conv_id").repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
             .mapInArrow(_joined_ids, "depth long, one long, two long, first long, ids string"))
    return (lists.repartition(*_NODE).sortWithinPartitions(*_NODE, "first")
            .mapInArrow(_digests, "depth long, one long, two long, ends_sha256 string"))


def subtree_totals(tops: list[int], parents: list[int], values: list[list[int]]) -> list[list[int]]:
    """Totals of every subtree of a forest, by centroid decomposition.

    Nodes are numbered with parents before children and each tree in one run. `tops` holds the first node of each tree, whose
    parent is not looked at.
    """
    totals = [list(column) for column in values]
    waiting = [range(a, b) for a, b in zip(tops, [*tops[1:], len(parents)], strict=True)]
    while waiting:
        nodes = waiting.pop()
        if len(nodes) == 1:
            continue
        sizes, centre = dict.fromkeys(nodes, 1), nodes[0]
        for node in reversed(nodes[1:]):
            if 2 * sizes[node] > len(nodes):
                centre = node
                break
            sizes[parents[node]] += sizes[node]
        parts, part_of, rest = {}, {}, []
        for node in nodes:
            above = parents[node]
            if node == centre:
                continue
            if above == centre and node != nodes[0]:
                part_of[node] = parts[node] = [node]
            elif above in part_of and node != nodes[0]:
                part_of[node] = part_of[above]
                part_of[node].append(node)
            else:
                rest.append(node)
        for column, total in zip(values, totals, strict=True):
            below = sum(column[node] for node in part_of)
            total[centre] += below
            node = centre
            while node != nodes[0]:
                node = parents[node]
                total[node] += below + column[centre]
        waiting += [part for part in (rest, *parts.values()) if len(part) > 1]
    return totals


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a piece ends."""
    held = []
    for batch in batches:
        held.append(batch)
        rows = pa.concat_batches(held)
        ends = _runs(rows.columns[:2])
        if len(ends):
            yield rows.slice(0, int(ends[-1]))
            rows = rows.slice(int(ends[-1]))
        held = [rows]
    if held and len(held[0]):
        yield held[0]


def _piece_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals within each piece, on top of what earlier rounds have added to its nodes."""
    for rows in _whole_pieces(batches):
        depths, convs, ups = (rows.column(i).to_pylist() for i in (2, 3, 4))
        place = {node: i for i, node in enumerate(zip(convs, depths, strict=True))}
        parents = [place.get((up, depth - 1), 0) for up, depth in zip(ups, depths, strict=True)]
        values = [rows.column(i).to_pylist() for i in (5, 6)]
        totals = subtree_totals([0, *_runs(rows.columns[:2]).tolist()], parents, values)
        added = [np.array(total, np.int64) + rows.column(i).to_numpy() for total, i in zip(totals, (7, 8), strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column(3), rows.column(2), *map(pa.array, added)],
                                         ["conv_id", "depth", "n_leaves", "saved_tokens"])


def _split(pieces: DataFrame, large: DataFrame, paths: DataFrame) -> DataFrame:
    """Take the centroid out of each large piece and add its subtree's totals to the nodes above it.

    `paths` tells for every conversation and depth the node there (node) and the one above (up), by their conversations.
    """
    piece = ["top_depth", "top"]
    weighed = pieces.join(large, piece)
    centres = (weighed.where("2 * weight > total").groupBy(*piece).agg(F.max(F.struct("depth", "conv_id", "weight")).alias("c"))
               .select(*piece, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_conv"),
                       F.col("c.weight").alias("c_weight")))
    # Below the centroid, a node's own conversation passes through it; above it, the centroid's passes through the node. The root
    # is on every path and listed only once.
    lower = F.col("depth") > F.col("c_depth")
    keyed = weighed.join(centres, piece).withColumns({
        "at": F.when(lower | (F.col("depth") == 0), F.col("conv_id")).otherwise(F.col("c_conv")),
        "at_depth": F.when(lower, F.col("c_depth") + 1).otherwise(F.col("depth"))})
    steps = paths.select(F.col("conv_id").alias("at"), F.col("depth").alias("at_depth"), "node", F.col("up").alias("node_up"))
    placed = keyed.join(steps, ["at", "at_depth"]).withColumn("side", F.expr("""CASE
        WHEN depth = c_depth AND conv_id = c_conv THEN 'centre'
        WHEN depth > c_depth AND node_up = c_conv THEN 'below'
        WHEN depth <= c_depth AND node = conv_id THEN 'above'
        ELSE 'beside' END"""))
    placed = stored(placed, "placed")
    below = placed.where("side IN ('centre', 'below')").groupBy(*piece).agg(
        F.sum("leaf").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    gained = {f"more_{c}": F.expr(f"more_{c} + CASE side WHEN 'above' THEN {c}_below WHEN 'centre' THEN {c}_below - {own} ELSE 0 END")
              for c, own in (("leaves", "leaf"), ("saved", "saved"))}
    return placed.join(below, piece).withColumns(gained).withColumns({
        "weight": F.expr("CASE side WHEN 'above' THEN weight - c_weight ELSE weight END"),
        "top_depth": F.expr("CASE side WHEN 'below' THEN c_depth + 1 WHEN 'centre' THEN depth ELSE top_depth END"),
        "top": F.expr("CASE side WHEN 'below' THEN node WHEN 'centre' THEN conv_id ELSE top END")}).select(*pieces.columns)


def _rolled_up(nodes: DataFrame, beginnings: DataFrame, piece_turns: int) -> DataFrame:
    """For every node the leaves and the saved bytes of its subtree: conv_id, depth, n_leaves, saved_tokens."""
    piece, zero = ["top_depth", "top"], F.lit(0).cast("long")
    root = nodes.where("depth = 0").select(F.lit(0).cast("long").alias("top_depth"), F.col("conv_id").alias("top"))
    pieces = nodes.crossJoin(F.broadcast(root)).select(  # one root
        *piece, "depth", "conv_id", F.col("parent_conv_id").alias("up"), (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), zero.alias("more_leaves"), zero.alias("more_saved"), "weight")
    finished, paths = [], None
    while True:
        large = stored(pieces.groupBy(*piece).agg(F.max("weight").alias("total"), F.count("*").alias("size"))
                       .where((F.col("total") > piece_turns) & (F.col("size") > 1)).drop("size"), "large-pieces")
        if large.isEmpty():
            break
        if paths is None:
            named = nodes.select(*_NODE, F.col("conv_id").alias("node"), F.col("parent_conv_id").alias("up"))
            paths = stored(beginnings.select("conv_id", *_NODE).join(named, _NODE).select("conv_id", "depth", "node", "up")
                           .unionAll(nodes.where("depth = 0").select("conv_id", "depth", "conv_id", "parent_conv_id")), "paths")
        finished.append(pieces.join(large, piece, "left_anti"))
        pieces = stored(_split(pieces, large, paths), "pieces")
    for more in finished:
        pieces = pieces.unionAll(more)
    return (pieces.drop("weight").repartition(*piece).sortWithinPartitions(*piece, "depth")
            .mapInArrow(_piece_totals, "conv_id long, depth long, n_leaves long, saved_tokens long"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The tree of common beginnings of conversations.

    `turns` has conv_id, turn, role and text. Turns are put in order of `turn`, null first; where it repeats, in a fixed order
    by their contents. A null role or text counts as empty. Rows without a conv_id are left out, and other columns ignored.
    `conversations` may name further conversations (conv_id), which have no turns; repeats do no harm.

    Returns a row for each node, the textless root at depth 0 included: conv_id (its smallest conversation), depth,
    parent_conv_id (null for the root), n_convs (conversations that begin with it), n_children, n_leaves (childless nodes of
    its subtree, itself included), saved_tokens (UTF-8 bytes that its subtree saves by storing each node's last text once) and
    ends_sha256 (of the comma-joined ids of the conversations that end there, in order). Without conversations there is no node.
    """
    beginnings = _beginnings(turns)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionAll(conversations.select("conv_id"))
    ids = stored(ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conversations")
    zeros = {c: F.lit(0).cast("long") for c in _NODE}
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").withColumns(
        zeros | {"n_bytes": F.lit(0).cast("long"), "up_one": F.lit(None).cast("long"), "up_two": F.lit(None).cast("long")})
    weight = beginnings.agg(F.coalesce(F.count("*"), F.lit(0)).alias("weight"))
    nodes = beginnings.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.min("up_one").alias("up_one"), F.min("up_two").alias("up_two"), F.sum("left").alias("weight"))
    nodes = stored(nodes.unionByName(root.crossJoin(weight)), "nodes")  # one row each
    up = F.col("depth") - 1
    children = nodes.where("depth > 0").groupBy(up.alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
                           F.col("conv_id").alias("parent_conv_id"))
    turnless = ids.join(beginnings.select("conv_id"), "conv_id", "left_anti").withColumns(zeros)
    ends = _ends(beginnings.where("left = 1").select(*_NODE, "conv_id").unionByName(turnless))
    nodes = stored(nodes.join(children, _NODE, "left").join(ends, _NODE, "left").join(parents, ["depth", "up_one", "up_two"], "left")
                   .fillna({"n_children": 0, "ends_sha256": hashlib.sha256().hexdigest()}), "linked-nodes")
    return nodes.join(_rolled_up(nodes, beginnings, piece_turns), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
