"""Find benchmark passages in documents, also where some words were replaced.

Fixed masks are laid over every run of words in the benchmark and in the documents. A mask ignores some of the positions,
so its hash survives a replaced word there. Where hashes meet, the passage and the document are aligned and compared word
by word: a document is contaminated when, within `WINDOW` consecutive words of a benchmark text, at most `REPLACED` differ.
Any such window has a position at which one of the first two masks hits, so none is missed. The third mask does the same for
benchmark texts that are too short for that, and is laid over these only.

`benchmark_overlaps` lists every benchmark text that a document is contaminated with. Many of them may share a passage, such as
the same instruction before each question, so pairs are compared and handed on some at a time.

`without_benchmark` need not know them all. There, hashes that more than `SHARED` places have are not followed to all of them.
Instead, the windows around these places are grouped by what they have in common when the words that may differ are left out,
in every possible choice of these words. One text then stands for all in its group, so a document costs the same however many
texts share the passage, and is found in the same cases.

The benchmark is the small side: it is cut into blocks of at most `BLOCK_WORDS` words, and all documents are read once for
each block. The documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from repotide.llm.tables import map_batches
from repotide.llm.word_hashes import PUNCTUATION, mixed, word_hashes

#: The words that each mask compares, as offsets: 11101011, 110100111 and 1111.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8), (0, 1, 2, 3))
#: The longest benchmark text for each mask. One replaced word leaves four in a row of eight or nine.
LONGEST = (np.inf, np.inf, 9)
#: Everyday phrases would match benchmark texts of fewer words, so a document must consist of nothing else.
LEAST_WORDS = 8
WINDOW = 13
REPLACED = 2
SHARED = 16
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 24
#: Pairs of places, and words in them, that are compared at once.
_PAIRS = 1 << 18
_PAIRED_WORDS = 1 << 21


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The mask's hash at every position of a word sequence."""
    count = max(0, len(words) - mask[-1])
    seeds = np.zeros(count, np.uint64)
    for k, offset in enumerate(mask):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[offset:offset + count] + np.uint64(k)
    return mixed(seeds)


def _replaced(window: int) -> int:
    """How many words of a window may differ."""
    return REPLACED if window == WINDOW else 1


def _starts(places: np.ndarray, span: int, window: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The first words of all windows that hold the `span` words at a place and lie between its bounds."""
    starts = places[:, None] - np.arange(window - span + 1)
    return np.unique(starts[(starts >= low[:, None]) & (starts + window <= high[:, None])])


def _partial_hashes(words: np.ndarray, starts: np.ndarray, window: int) -> Iterator[np.ndarray]:
    """Hashes of windows without the words that may differ, for each choice of these."""
    weights = mixed(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)
    terms = [words[starts + k] * weight for k, weight in enumerate(weights)]
    whole = np.sum(terms, axis=0, dtype=np.uint64)
    for left_out in combinations(terms, _replaced(window)):
        yield mixed(whole - np.sum(left_out, axis=0, dtype=np.uint64))


def _slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of about `limit` by the sum of their sizes."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    ends = [0, *cuts.tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(ends[:-1], ends[1:], strict=True) if a < b)


def _first_of_each(rows: np.ndarray, key: int, *order: np.ndarray) -> np.ndarray:
    """Sort columns by their first `key` values, then by `order`; of those that agree in the former, keep the first."""
    rows = rows[:, np.lexsort((*order, *rows[key - 1::-1]))]
    return rows[:, np.append(True, (rows[:key, 1:] != rows[:key, :-1]).any(axis=0))[:rows.shape[1]]]


def _expanded(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers low, low + 1, ... of each range, `count` of them."""
    return np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


class SharedPassages:
    """Windows of `window` words around passages that many benchmark texts share, in groups that differ in few words."""

    def __init__(self, words: np.ndarray, item: np.ndarray, starts: np.ndarray, window: int) -> None:
        self.words, self.window, self.groups = words, window, []
        for hashes in _partial_hashes(words, starts, window):
            order = np.lexsort((starts, hashes))
            hashes, places = hashes[order], starts[order]
            new = np.append(True, hashes[1:] != hashes[:-1])
            new_item = new | np.append(True, item[places[1:]] != item[places[:-1]])
            begins = np.flatnonzero(new)
            self.groups.append((hashes[begins], places[begins].astype(np.int32),
                                np.add.reduceat(new_item, begins, dtype=np.int32)))

    def find(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the windows at `starts`, those that match: (start, place of the most similar one, texts in its group)."""
        equal, place, members = (np.zeros(len(starts), np.int64) for _ in range(3))
        for hashes, (known, places, counts) in zip(_partial_hashes(words, starts, self.window), self.groups, strict=True):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            at = at[hit]
            same = np.zeros(len(hit), np.int64)
            for k in range(self.window):
                same += self.words[places[at] + k] == words[starts[hit] + k]
            better = (same > equal[hit]) | ((same == equal[hit]) & (counts[at] > members[hit]))
            hit, at = hit[better], at[better]
            equal[hit], place[hit], members[hit] = same[better], places[at], counts[at]
        found = equal >= self.window - _replaced(self.window)
        return starts[found], place[found], members[found]


class BenchmarkIndex:
    """The seeds of one block of benchmark texts, ready for lookup.

    Places of hashes that more than `shared` places have are grouped for `find`; `links` needs an index without such groups.
    `copies` says how often the benchmark holds each item.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, shared: float = SHARED, copies: pa.Array | None = None) -> None:
        self.item_ids = item_ids
        self.copies = np.ones(len(item_ids), np.int64) if copies is None else copies.to_numpy()
        self.words, self.first = word_hashes(texts, PUNCTUATION)
        sizes = np.diff(self.first)
        item = np.repeat(np.arange(len(item_ids)), sizes)
        self.short: dict[bytes, list[int]] = {}
        for i in np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS)).tolist():
            self.short.setdefault(self.words[self.first[i]:self.first[i + 1]].tobytes(), []).append(i)
        self.item = item
        self.seeds, self.places, self.shared_seeds, self.filters = [], [], [], []
        windows = {window: [np.empty(0, np.int64)] for window in range(LEAST_WORDS, WINDOW + 1)}
        for mask, longest in zip(MASKS, LONGEST, strict=True):
            seeds = _seeds(self.words, mask)
            size = sizes[item[:len(seeds)]]
            places = np.flatnonzero((item[:len(seeds)] == item[mask[-1]:]) & (size >= LEAST_WORDS) & (size <= longest))
            places = places[np.argsort(seeds[places], kind="stable")]
            seeds = seeds[places]
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[seeds >> np.uint64(64 - _FILTER_BITS)] = True
            self.filters.append(present)
            distinct, count = np.unique(seeds, return_counts=True)
            grouped = np.repeat(count > shared, count)
            self.seeds.append(seeds[~grouped])
            self.places.append(places[~grouped])
            self.shared_seeds.append(distinct[count > shared])
            lengths = np.minimum(sizes[item[places]], WINDOW)
            for window, starts in windows.items():
                at = places[grouped & (lengths == window)]
                starts.append(_starts(at, mask[-1] + 1, window, self.first[item[at]], self.first[item[at] + 1]))
        found = {window: np.unique(np.concatenate(starts)) for window, starts in windows.items()}
        self.shared = [SharedPassages(self.words, item, starts, window) for window, starts in found.items() if len(starts)]

    def _hits(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions (in `words`, in the benchmark's words) to compare, and how many benchmark texts each stands for."""
        left, right, members = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        shared = []
        for mask, seeds, places, common, present in zip(MASKS, self.seeds, self.places, self.shared_seeds, self.filters,
                                                        strict=True):
            found = _seeds(words, mask)
            at = np.flatnonzero(present[found >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(seeds, found[at])
            count = np.searchsorted(seeds, found[at], "right") - low
            left.append(np.repeat(at, count))
            right.append(places[_expanded(low, count)])
            members.append(np.ones(len(right[-1]), np.int64))
            if len(common):
                at = at[np.isin(found[at], common)]
                text = np.searchsorted(first, at, "right") - 1
                shared.append((at, mask[-1] + 1, first[text], first[text + 1]))
        for passages in self.shared if shared else ():
            starts = np.unique(np.concatenate([_starts(at, span, passages.window, low, high)
                                               for at, span, low, high in shared]))
            for values, more in zip((left, right, members), passages.find(words, starts), strict=True):
                values.append(more)
        return np.concatenate(left), np.concatenate(right), np.concatenate(members)

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first word of the text, equal words, items) of each contaminating item in each text.

        An item is given at its best place only. Of the items found at one place, the one with the most equal words stands for
        all, and `items` says how many match as well as it does.
        """
        words, first = word_hashes(texts, PUNCTUATION)
        here, there, members = self._hits(words, first)
        text = np.searchsorted(first, here, "right") - 1
        order = np.lexsort((-members, here - there, self.item[there], text))
        places = np.stack((text, self.item[there], here - there, members))[:, order]
        new = np.append(True, (places[:3, 1:] != places[:3, :-1]).any(axis=0))[:len(order)]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, shift, count in zip(*places[:, new].tolist(), strict=True):
            start = max(self.first[i], first[t] - shift)
            end = min(self.first[i + 1], first[t + 1] - shift)
            window = min(WINDOW, int(self.first[i + 1] - self.first[i]))
            if end - start < window:
                continue
            equal = self.words[start:end] == words[start + shift:end + shift]
            sums = np.concatenate(([0], np.cumsum(equal)))
            runs = sums[window:] - sums[:-window]
            good = np.flatnonzero(runs >= window - _replaced(window))
            if len(good):
                found = (int(equal.sum()), -int(start + good[0] + shift - first[t]), count)
                best[t, i] = max(best.get((t, i), found), found)
        sizes = np.diff(first)
        for t in np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS)).tolist() if self.short else ():
            for i in self.short.get(words[first[t]:first[t + 1]].tobytes(), ()):
                best[t, i] = int(sizes[t]), 0, 1
        at_place: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for (t, i), (equal, at, count) in best.items():
            at_place.setdefault((t, -at), []).append((equal, -i, count))
        found = []
        for (t, at), items in at_place.items():
            equal, item, count = max(items)
            found.append((t, -item, at, equal, max(count, sum(other == equal for other, *_ in items))))
        return found

    def _aligned(self, words: np.ndarray, first: np.ndarray, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Rows of text, item, first word and equal words for the pairs of places around which a text and an item match."""
        text, item, shift = _first_of_each(np.stack((np.searchsorted(first, here, "right") - 1, self.item[there], here - there)), 3)
        start = np.maximum(self.first[item], first[text] - shift)
        size = np.minimum(self.first[item + 1], first[text + 1] - shift) - start
        window = np.minimum(WINDOW, self.first[item + 1] - self.first[item])
        least = window - np.where(window == WINDOW, _replaced(WINDOW), _replaced(LEAST_WORDS))
        found = [np.empty((4, 0), np.int64)]
        for part in _slices(size, _PAIRED_WORDS):
            pair = np.repeat(np.arange(part.start, part.stop), size[part])
            place = _expanded(start[part], size[part])
            sums = np.concatenate(([0], np.cumsum(self.words[place] == words[place + shift[pair]])))
            whole = np.flatnonzero(place + window[pair] <= (start + size)[pair])
            good = whole[sums[whole + window[pair[whole]]] - sums[whole] >= least[pair[whole]]]
            matching, at = np.unique(pair[good], return_index=True)
            ends = np.cumsum(size[part])[matching - part.start]
            found.append(np.stack((text[matching], item[matching], place[good[at]] + shift[matching] - first[text[matching]],
                                   sums[ends] - sums[ends - size[matching]])))
        return np.concatenate(found, axis=1)

    def _counted(self, rows: np.ndarray) -> np.ndarray:
        """The rows of whole texts with one more: how many items match as well at the same word."""
        order = np.lexsort(rows[[3, 2, 0]])
        places = rows[[0, 2, 3]][:, order]
        group = np.cumsum(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0))[:len(order)]) - 1
        counts = np.empty(len(order), np.int64)
        counts[order] = np.bincount(group, self.copies[rows[1, order]])[group]
        return np.vstack((rows, counts))

    def links(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Rows of text, item, first word of the text, equal words and items for all contaminating items of each text, in parts.

        An item is given at its best place only; `items` counts those that match as well there.
        """
        words, first = word_hashes(texts, PUNCTUATION)
        hits, places = [], np.concatenate(self.places)
        for mask, seeds, present, offset in zip(MASKS, self.seeds, self.filters, np.cumsum([0, *map(len, self.seeds[:-1])]), strict=True):
            found = _seeds(words, mask)
            at = np.flatnonzero(present[found >> np.uint64(64 - _FILTER_BITS)])
            low = np.searchsorted(seeds, found[at])
            hits.append(np.stack((at, low + offset, np.searchsorted(seeds, found[at], "right") - low)))
        at, low, count = (hits := np.concatenate(hits, axis=1))[:, np.argsort(hits[0], kind="stable")]
        rows = np.empty((4, 0), np.int64)
        for part in _slices(count, _PAIRS):
            more = self._aligned(words, first, np.repeat(at[part], count[part]), places[_expanded(low[part], count[part])])
            rows = np.concatenate((rows, more), axis=1)
            rows = _first_of_each(rows, 2, rows[2], -rows[3])
            complete = rows[0] < np.searchsorted(first, at[part][-1], "right") - 1
            yield self._counted(rows[:, complete])
            rows = rows[:, ~complete]
        yield self._counted(rows)
        sizes = np.diff(first)
        for t in np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS)).tolist() if self.short else ():
            items = self.short.get(words[first[t]:first[t + 1]].tobytes(), [])
            rows = np.zeros((4, len(items)), np.int64)
            rows[0], rows[1], rows[3] = t, items, sizes[t]
            yield self._counted(rows)


def _blocks(benchmark: DataFrame, shared: float) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of about `BLOCK_WORDS` words, one at a time."""
    rows = benchmark.where("text is not null").groupBy("item_id", "text").agg(F.count("*").alias("copies"))
    words = rows.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    count = words // BLOCK_WORDS + 1
    for block in range(count):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow().combine_chunks()
        if part.num_rows:
            item_ids, texts, copies = (part.column(c).combine_chunks() for c in part.column_names)
            yield BenchmarkIndex(item_ids, texts, shared, copies)


def _for_each_block(docs: DataFrame, benchmark: DataFrame, apply: Callable, shared: float = SHARED) -> list:
    context = docs.sparkSession.sparkContext
    return [apply(context.broadcast(index)) for index in _blocks(benchmark, shared)]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in each document: (doc_id, item_id, first_word, equal_words, n_items).

    Takes `doc_id` and `text`, and the benchmark's `item_id` and `text`; other columns are ignored. Words are runs of ASCII
    letters and digits and of other non-ASCII characters, in any letter case. Null and empty texts match nothing. Benchmark
    texts of 8 to 12 words may have one word replaced. Those of fewer words, which everyday phrases would match, are found only
    where a document consists of exactly these words. Repeated documents are all reported, repeated rows of the benchmark once.
    Items that share a passage, such as an instruction, are all reported for a document that has it; `n_items` counts the rows of
    the benchmark that match as well at the same word.
    """
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                         StructField("first_word", LongType()), StructField("equal_words", LongType()),
                         StructField("n_items", LongType())])

    def overlaps(index) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in index.value.links(batch.column(1)):
                    text, item, *values = map(pa.array, rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(text), index.value.item_ids.take(item), *values], schema.names)

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for part in _for_each_block(docs, benchmark, overlaps, np.inf):
        found = found.unionAll(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    Documents with null or empty texts stay, and all do if the benchmark has no texts. Repeated rows are treated alike.
    """

    def keep_clean(index) -> Callable:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row[0] for row in index.value.find(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        return search

    for search in _for_each_block(docs, benchmark, keep_clean):
        docs = map_batches(docs, search)
    return docs
