"""Similarity join of documents on word shingles, with signature trees.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or more. The join
returns the groups that these links form:

1. One pass over the texts keeps, per document, the size of its set, a digest of it, bitmaps of its tokens and
   `ROUTES` minimum hashes. Documents with equal sets become one node.
2. Nodes that share a minimum hash meet, and are compared if they share two that are at most `AHEAD` places apart. Two linked
   nodes share a given one with a probability of 0.75 or more, so they are not compared with a probability below 6e-7.
   Everything after this step is exact.
3. Each node is first held against the most central node of every meeting. This joins large families of near copies with a
   number of comparisons that is in proportion to their size.
4. Nodes that meet but are still in different groups are put into signature trees. Inner nodes hold the OR of their
   members' token bitmaps and the range of their set sizes. Trees are compared from the root down; a pair of tree nodes is
   dropped when even the greatest possible overlap is too small for a link, or when all their members are in one group
   already. Bitmaps grow with the sets, so that long texts are told apart as well as short ones.
5. Remaining pairs are decided on the full shingle sets.

Meetings of more than `MEETING_ROWS` nodes (a passage that very many documents share) are split by the second of the two
shared hashes. What is still larger is cut into parts of about that many nodes, and each two parts are compared in a place of
their own. So no task holds more than two parts at once, and the same pairs are compared whatever the size of a meeting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.tables import stored
from repotide.llm.word_hashes import mixed, shingle_sets, word_hashes
from repotide.operators.components import components

ROUTES = 16
#: Words of the bitmap that is compared where only a few pairs are possible.
BITMAP_WORDS = 16
#: Bits of a tree's bitmap for each shingle, up to the next power of two. With these, sets of similarity 0.6 are told apart.
TREE_BITS = 3
#: The longest bitmap of a tree, in bits. The sets of texts beyond some 40,000 words are told apart less well.
MOST_BITS = 1 << 17
MEETING_ROWS = 2000
FANOUT = 32
AHEAD = 4
#: Documents are looked up by one of so many buckets of their id before their texts are read again.
LOOKUP_BUCKETS = 1 << 20

_ROUTE_KEYS = mixed(np.arange(1, ROUTES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]


def _longs(rows: list[np.ndarray]) -> pa.Array:
    """Arrow lists of 64-bit integers, one per array."""
    sizes = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(sizes), pa.array(values))


def _bitmap(tokens: np.ndarray, size: int) -> np.ndarray:
    """A bitmap of `size` bits, a power of two, in which each token sets the bit that its last digits name."""
    bits = np.zeros(size, np.uint8)
    bits[tokens & np.uint64(size - 1)] = 1
    return np.packbits(bits).view(np.uint64)


def _tree_bits(tokens: int) -> int:
    """The size of the tree bitmap for so many tokens. For sets that can be linked it is the same or twice as large."""
    return min(max(BITMAP_WORDS * 64, 1 << (TREE_BITS * tokens - 1).bit_length()), MOST_BITS) if tokens else BITMAP_WORDS * 64


def _folded(bitmaps: np.ndarray, words: int) -> np.ndarray:
    """The bitmaps as they would be with `words` words each."""
    return np.bitwise_or.reduce(bitmaps.reshape(len(bitmaps), -1, words), axis=1)


def _routes(tokens: np.ndarray) -> np.ndarray:
    """The minimum of the set under each of `ROUTES` orders; the orders' values do not coincide."""
    if not len(tokens):
        return tokens
    least = np.full(ROUTES, np.uint64(0xFFFFFFFFFFFFFFFF))
    for start in range(0, len(tokens), 1 << 16):
        part = (tokens[start:start + (1 << 16)] ^ _ROUTE_KEYS) * np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1))
    return mixed(least ^ _ROUTE_KEYS[:, 0])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(*word_hashes(batch.column(1)))
        digests = [(int(mixed(s + np.uint64(1)).sum()), int(np.bitwise_xor.reduce(mixed(s ^ np.uint64(0x5BD1E995)))))
                   if len(s) else (0, 0) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([f"{a:016x}{b:016x}" for a, b in digests]),
            _longs([_bitmap(s, BITMAP_WORDS * 64) for s in sets]), _longs([_bitmap(s, _tree_bits(len(s))) for s in sets]),
            _longs([_routes(s) for s in sets]),
        ], ["doc_id", "n_shingles", "digest", "bitmap", "tree_bitmap", "routes"])


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(*word_hashes(batch.column(1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), _longs(sets)], ["node", "tokens"])


class SignatureTree:
    """Nodes of one meeting in order of set size, and above them levels of tree nodes that each cover `FANOUT` below.

    A level holds, per tree node, the OR of its bitmaps, the smallest and largest set, the most tokens that a member has
    beyond its bits (tokens that share a bit), and the group that all members belong to, or -1. `rows` are the places of the
    nodes in the meeting.
    """

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, groups: np.ndarray, bitmaps: np.ndarray) -> None:
        order = np.lexsort((groups, sizes))
        self.rows, sizes, groups, bitmaps = rows[order], sizes[order], groups[order], bitmaps[order]
        spare = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, spare, groups)]
        while len(self.levels) == 1 or len(self.levels[-1][0]) > 1:
            below = self.levels[-1]
            at = np.arange(0, len(below[0]), FANOUT)
            least, most = (f.reduceat(below[4], at) for f in (np.minimum, np.maximum))
            self.levels.append((np.bitwise_or.reduceat(below[0], at), np.minimum.reduceat(below[1], at),
                                np.maximum.reduceat(below[2], at), np.maximum.reduceat(below[3], at),
                                np.where(least == most, least, -1)))

    def below(self, level: int, at: int) -> np.ndarray:
        """The tree nodes under one of a level; one of the lowest level stands for itself."""
        if not level:
            return np.array([at])
        return np.arange(at * FANOUT, min((at + 1) * FANOUT, len(self.levels[level - 1][0])))

    def pairs(self, other: SignatureTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of this and the other tree that may be linked and are in different groups, found from the roots down.

        A tree that is compared with itself gives each pair once.
        """
        waiting = [(len(self.levels) - 1, len(other.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            upper, lower, left, right = waiting.pop()
            if not upper and not lower:
                yield self.rows[left], other.rows[right]
                continue
            next_levels = max(upper - 1, 0), max(lower - 1, 0)
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                x, y = self.below(upper, a), other.below(lower, b)
                x, y = np.repeat(x, len(y)), np.tile(y, len(x))
                if self is other:
                    keep = x < y if upper == 1 else x <= y
                    x, y = x[keep], y[keep]
                kept = _may_link(self.levels[next_levels[0]], x, other.levels[next_levels[1]], y)
                if kept.any():
                    waiting.append((*next_levels, x[kept], y[kept]))


def _may_link(level: tuple, left: np.ndarray, other_level: tuple, right: np.ndarray) -> np.ndarray:
    """Which pairs of tree nodes may cover a link between two groups."""
    bitmaps, least, most, spare, groups = (values[left] for values in level)
    other_bitmaps, other_least, other_most, other_spare, other_groups = (values[right] for values in other_level)
    common = np.bitwise_count(bitmaps & other_bitmaps).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(np.minimum(common + spare, most), np.minimum(common + other_spare, other_most))
    apart = (groups != other_groups) | (groups < 0)
    return apart & (7 * overlap >= 3 * (least + other_least))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each meeting, or of two parts of a large one, which follow each other, as one batch."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        keys = np.stack([batch.column(i).fill_null(0).to_numpy() for i in range(4)])
        edges = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
        for start, end in pairwise([0, *edges.tolist(), batch.num_rows] if batch.num_rows else []):
            key = keys[:, start].tolist()
            if held and held_key != key:
                yield pa.concat_batches(held)
                held = []
            held_key = key
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _reported_here(left: np.ndarray, right: np.ndarray, met: list[int]) -> np.ndarray:
    """Which pairs share two minimum hashes that are close together and are for this meeting to report.

    That is the meeting of the first such hash, or, where it was split, of that one and the next shared one. So a pair is
    reported once.
    """
    shared = left == right
    close = np.zeros_like(shared)
    for step in range(1, AHEAD + 1):
        close[:, :-step] |= shared[:, :-step] & shared[:, step:]

    def is_first(places: np.ndarray, value: int) -> np.ndarray:
        return places.any(axis=1) & (np.take_along_axis(left, places.argmax(axis=1)[:, None], 1)[:, 0] == value)

    here = is_first(close, met[0])
    if len(met) == 1:
        return here
    after = np.arange(ROUTES) > close.argmax(axis=1)[:, None]
    return here & is_first(shared & after, met[1])


def _trees_to_compare(meeting: pa.RecordBatch) -> Iterator[tuple[SignatureTree, SignatureTree]]:
    """Signature trees of a meeting's nodes, by part and by length of the bitmap, two at a time.

    Sets that can be linked have bitmaps of the same length, or one is twice as long and is folded.
    """
    first, second = (meeting.column(i)[0].as_py() for i in (2, 3))
    part, sizes, groups = (meeting.column(i).to_numpy() for i in (4, 6, 7))
    bitmaps = meeting.column(8)
    words = pc.list_value_length(bitmaps).to_numpy()

    def tree(of_part: int, length: int, folded_to: int) -> SignatureTree | None:
        rows = np.flatnonzero((part == of_part) & (words == length))
        if not len(rows):
            return None
        values = bitmaps.take(pa.array(rows)).flatten().to_numpy().view(np.uint64).reshape(len(rows), length)
        return SignatureTree(rows, sizes[rows], groups[rows], _folded(values, folded_to))

    for length in np.unique(words).tolist():
        one = tree(first, length, length)
        same = one if first == second else tree(second, length, length)
        longer = tree(second, 2 * length, length)
        yield from ((one, other) for other in (same, longer) if one and other)
        if first != second and same and (longer := tree(first, 2 * length, length)):
            yield longer, same


def _tree_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes that may be linked, from the signature trees of each meeting."""
    for meeting in _meetings(batches):
        met = [v for v in (meeting.column(0)[0].as_py(), meeting.column(1)[0].as_py()) if v is not None]
        routes = meeting.column(9).flatten().to_numpy().reshape(-1, ROUTES)
        for one, other in _trees_to_compare(meeting):
            for left, right in one.pairs(other):
                here = _reported_here(routes[left], routes[right], met)
                if here.any():
                    a, b = (meeting.column(5).take(pa.array(side[here])) for side in (left, right))
                    yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(LOOKUP_BUCKETS))


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a similarity of 0.75 or more."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    buckets = ends.select(_bucket("node").alias("bucket")).distinct()  # at most LOOKUP_BUCKETS numbers
    texts = (docs.withColumn("bucket", _bucket("doc_id")).join(F.broadcast(buckets), "bucket", "left_semi")
             .select("doc_id", "text"))
    sets = stored(texts.mapInArrow(_token_sets, "node long, tokens array<long>").join(ends, "node", "left_semi"),
                  "shingle-sets").dropDuplicates(["node"])
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens")), "b"))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(7 * shared >= 3 * (F.size("a_tokens") + F.size("b_tokens"))).select("a", "b")


def _common_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseAND(F.col(b)[i])) for i in range(BITMAP_WORDS)), F.lit(0))


def _bits(a: str) -> Column:
    return sum((F.bit_count(F.col(a)[i]) for i in range(BITMAP_WORDS)), F.lit(0))


def _first_pairs(nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """Each node with the most central node of every meeting, where sizes and bitmaps allow a link.

    A text that others were copied from shares its minimum hashes with most of them, while each copy has lost some to its own
    changes. So the most central node is the one whose meetings are largest.
    """
    sizes = keys.groupBy("route").agg(F.count("*").alias("members")).where("members > 1")
    met = stored(keys.join(sizes, "route"), "first-meetings")
    central = met.groupBy("node").agg(F.sum(F.log2("members")).alias("weight"))
    ranked = met.join(central, "node").select("route", "node", F.struct("weight", -F.col("node")).alias("rank"))
    chosen = ranked.groupBy("route").agg(F.max("rank").alias("rank"))
    pairs = (met.join(chosen.select("route", (-F.col("rank")["col2"]).alias("centre")), "route").where("node != centre")
             .groupBy(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
             .agg(F.count("*").alias("shared")).where("shared > 1"))
    side = [nodes.select(F.col("node").alias(s), F.col("n_shingles").alias(f"{s}_size"),
                         F.col("bitmap").alias(f"{s}_bitmap")) for s in "ab"]
    common = _common_bits("a_bitmap", "b_bitmap")
    overlap = F.least(*(common + F.col(f"{s}_size") - _bits(f"{s}_bitmap") for s in "ab"), "a_size", "b_size")
    return (pairs.join(side[0], "a").join(side[1], "b")
            .where(7 * overlap >= 3 * (F.col("a_size") + F.col("b_size"))).select("a", "b"))


def _tree_input(nodes: DataFrame, keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of every meeting at which two groups or more are present, large meetings split and dealt out in parts.

    A row stands for a node where `first_part` and `second_part` are compared; `part` is the one that it belongs to.
    """
    grouped = (keys.join(groups.withColumnRenamed("root", "group"), "node", "left")
               .withColumn("group", F.coalesce("group", "node")))

    def mixed_meetings(rows: DataFrame, *by: str) -> DataFrame:
        return (rows.groupBy(*by).agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("n"))
                .where("x < y").select(*by, "n"))

    met = stored(grouped.join(mixed_meetings(grouped, "route"), "route"), "meetings")
    small, large = (met.where(f"n {sign} {MEETING_ROWS}") for sign in ("<=", ">"))
    following = F.slice("routes", F.col("place") + 2, AHEAD)
    again = (large.drop("n").join(nodes.select("node", "routes"), "node")
             .select("route", "node", "group", F.explode(following).alias("second")))
    again = again.join(mixed_meetings(again, "route", "second"), ["route", "second"])
    columns = ["route", "second", "node", "group", "n"]
    members = small.withColumn("second", F.lit(None).cast("long")).select(*columns).unionAll(again.select(*columns))
    parts = F.ceil(F.col("n") / MEETING_ROWS)
    dealt = (members.withColumn("part", F.pmod(F.xxhash64("node"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    return (dealt.join(nodes.select("node", "n_shingles", "tree_bitmap", "routes"), "node")
            .select("route", "second", F.least("part", "other").alias("first_part"),
                    F.greatest("part", "other").alias("second_part"), "part", "node", "n_shingles", "group", "tree_bitmap",
                    "routes"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents that links of similarity 0.75 or more connect.

    Takes `doc_id` (unique whole numbers) and `text`; other columns are ignored. Returns per document: doc_id,
    n_shingles (size of its set) and component_id, the smallest doc_id reachable by links. Words are lower-cased in A-Z
    and split at white space. A text of fewer than five words counts as one shingle; a null or wordless text has none
    and is linked with nothing. Rows without a doc_id form groups of their own with a null component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = stored(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest string, bitmap array<long>, "
        "tree_bitmap array<long>, routes array<long>"), "signatures")
    members = signatures.select("doc_id", "n_shingles", "digest")
    classes = members.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = stored(signatures.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                   .withColumnRenamed("doc_id", "node").dropDuplicates(["node"]), "nodes")
    keys = nodes.select("node", F.posexplode("routes").alias("place", "route"))

    first = stored(_linked(docs, stored(_first_pairs(nodes, keys), "pairs")), "links")
    met = _tree_input(nodes, keys, components(first))
    place = ["route", "second", "first_part", "second_part"]
    rest = (met.repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(_tree_pairs, "a long, b long").distinct())
    groups = components(first.unionAll(_linked(docs, stored(rest, "pairs"))))

    roots = stored(classes.join(groups, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id")),
                   "groups")
    return members.join(roots, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the smallest doc_id stays, with all columns.

    Documents without words and rows without a doc_id are duplicates of nothing and stay. Rows that repeat an id share its
    fate.
    """
    groups = similar_groups(docs)
    dropped = (groups.where("component_id != doc_id").select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
