"""Identify languages by cross-parsing: the language whose sample explains a text in the fewest phrases wins.

A suffix automaton of labelled text is built per language. It accepts exactly the substrings of that text, so reading a
document through it yields the longest matches one after the other. A document in the same language is made of long matches,
hence of few phrases per letter.

Texts are read in pieces of `PIECE` characters, many at a time and in all languages at once, so that one array operation
moves every piece on by a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.tables import map_batches

#: Labelled text per language: at most so many documents and characters.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 16_000
PIECE = 256
PIECES_AT_ONCE = 8192
UNKNOWN = "und"

_STRANGE, _GAP, _END = 0, 1, 2  # a letter that no sample has; a run of other characters; the end of a piece
_alphabetic: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _alphabetic:
        _alphabetic.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _alphabetic[0][codes]


def _codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text, each run of other characters than letters as one 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(codes)
    return np.where(letter, codes, 0)[letter | np.concatenate(([True], letter[:-1]))]


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings; state 0 is the start."""
    steps, length, link, last = [{}], [0], [-1], 0
    for symbol in symbols:
        current = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = current
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] != length[at] + 1:
                split = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = split
                    at = link[at]
                link[target] = target = split
            link[current] = target
        last = current
    return steps


def _interleaved(steps: list[dict[int, int]]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Transitions of all states in one row of places, which grows with their number and not with the number of letters.

    A state's transition for a symbol is at the state's offset plus the symbol. Offsets are such that no place is needed
    twice. Returns the offsets, and the state and the next state of each place in use.
    """
    offsets, places = [0] * len(steps), {}
    for several in (True, False):  # states with one transition fill the places that the others leave free
        at = max(steps[0], default=0)
        for state, following in enumerate(steps):
            if following and several == (len(following) > 1):
                first = next(iter(following))
                while any(at - first + symbol in places for symbol in following):
                    at += 1
                offsets[state] = at - first
                places.update({at - first + symbol: (state, after) for symbol, after in following.items()})
    return offsets, places


class CrossParser:
    """Automata of all languages in one table, and the count of phrases that a text takes in each."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        codes = [_codes(samples[name])[:SAMPLE_CHARACTERS] for name in self.languages]
        letters = np.unique(np.concatenate([np.zeros(1, np.uint32), *codes]))[1:]
        self.symbols = np.zeros(0x110000, np.int32)
        self.symbols[letters] = np.arange(3, 3 + len(letters))
        self.symbols[0] = _GAP
        width = 3 + len(letters)
        #: Per language and symbol, twice the state that a new phrase begins with, plus 1 where the one before ends.
        self.begins = np.zeros((len(codes), width), np.int64)
        self.starts, offsets, owners, following, states, size = [], [], [], [], 0, 0
        for sample, begins in zip(codes, self.begins, strict=True):
            steps = _suffix_automaton(self.symbols[sample].tolist())
            begins[list(steps[0])] = list(steps[0].values())
            begins[:] = 2 * (begins + states) + 1
            begins[_END] = 2 * states
            shifts, places = _interleaved(steps)
            at = np.fromiter(places, np.int64, len(places))
            table = np.full((2, max(places, default=0) + width), -1)
            table[:, at] = np.array(list(places.values()), np.int64).reshape(-1, 2).T + states
            offsets.append(np.array(shifts) + size)
            owners.append(table[0])
            following.append(table[1])
            self.starts.append(states)
            states += len(steps)
            size += table.shape[1]
        self.offsets, self.owners, self.following = (
            np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (offsets, owners, following))

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        lengths = np.array([len(t) for t in texts])
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + within * PIECE
        end = np.minimum(begin + PIECE, np.repeat(np.cumsum(lengths), pieces))
        content = np.concatenate([np.zeros(0, np.int32), *(self.symbols[t] for t in texts)])
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for low in range(0, len(owner), PIECES_AT_ONCE):
            part = slice(low, low + PIECES_AT_ONCE)
            at = begin[part, None] + np.arange(PIECE)
            read = np.where(at < end[part, None], content[np.minimum(at, len(content) - 1)], _END).T.astype(np.int64)
            state = np.repeat(np.array(self.starts, np.int64)[:, None], read.shape[1], axis=1)
            ended = np.zeros(state.shape, np.int64)
            for symbols in read:
                place = self.offsets.take(state) + symbols
                goes_on = self.owners.take(place) == state
                begins = self.begins.take(symbols, axis=1)
                ended += ~goes_on & begins & 1
                state = np.where(goes_on, self.following.take(place), begins >> 1)
            np.add.at(counts, owner[part], ended.T + 1)
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how far it is ahead of the next one, from 0 to 1."""
        codes = [_codes(t or "") for t in texts]
        counts = self.phrases(codes) if self.languages else np.zeros((len(texts), 0))
        names, scores = [], []
        for text, phrases in zip(codes, counts, strict=True):
            if not text.any() or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            order = np.argsort(phrases, kind="stable")
            names.append(self.languages[order[0]])
            scores.append(1.0 - phrases[order[0]] / phrases[order[1]] if len(order) > 1 else 1.0)
        return names, scores


def held_out() -> Column:
    """Whether a document is kept from learning, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _sample(texts: list[str]) -> str:
    """`SAMPLE_CHARACTERS` characters in equal parts from all texts; what short texts lack comes from the longer ones."""
    parts, left = [], SAMPLE_CHARACTERS
    for place, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        parts.append(f" {text}"[:left // (len(texts) - place)])
        left -= len(parts[-1])
    return "".join(parts)


def learn_languages(docs: DataFrame) -> CrossParser:
    """Automata from a bounded sample of the labelled documents that are not held out.

    Takes `doc_id`, `text` and `lang`. Per language, up to `SAMPLE_DOCUMENTS` documents are drawn by their ids and give
    equal parts of `SAMPLE_CHARACTERS` characters, as far as their texts are long enough. A part may lie anywhere in its text:
    the id decides where, so that beginnings, which many texts share, don't speak for the whole.
    """
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (docs.select("doc_id", "lang").where(~F.coalesce(held_out(), F.lit(True)) & F.col("lang").isNotNull())
             .withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= SAMPLE_DOCUMENTS)
             .select("doc_id").distinct())  # at most SAMPLE_DOCUMENTS ids for each language
    rows = docs.where("lang is not null and text is not null").join(F.broadcast(drawn), "doc_id")
    # What each text may give at most, so that no more than the sample is collected: texts that are shorter leave more to others.
    shorter = Window.partitionBy("lang").orderBy("length", "doc_id")
    given = F.coalesce(F.sum("length").over(shorter.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.count("*").over(Window.partitionBy("lang")) - F.row_number().over(shorter) + 1
    shares = (rows.select("lang", "doc_id", (F.least(F.length("text"), F.lit(SAMPLE_CHARACTERS)) + 1).alias("length"))
              .withColumn("share", (F.lit(SAMPLE_CHARACTERS) - given) / sharing)
              .groupBy("lang").agg(F.ceil(F.max("share")).cast("int").alias("share")))  # one row for each language
    places = F.greatest(F.length("text") - F.col("share"), F.lit(0)) + 1
    part = F.substring("text", F.pmod(F.xxhash64("doc_id"), places).cast("int") + 1, F.col("share"))
    rows = rows.join(F.broadcast(shares), "lang").select("lang", part.alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    return CrossParser({name: _sample(found) for name, found in texts.items()})


def languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document from its whole text.

    Takes `doc_id`, `text` and `lang`; other columns are ignored. Returns per input row: doc_id, held_out (not learned from),
    lang_pred (a language of the labelled sample, or `und` if the text is null or has no letter) and score (0 to 1: how many
    fewer phrases it takes than the next language). A null id counts as not held out, and nothing is learned from its row.
    """
    parser = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = parser.value.predict(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)), "text").mapInArrow(
        predict, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents that are in some language, with all their columns; where `lang` is null, it is filled with the prediction.

    Documents without any letter go: those with null or empty texts, digits or punctuation only. Labels that are there stay as
    they are. If no document is labelled, nothing can be predicted, and all documents with letters stay unlabelled. Repeated rows
    are treated alike; an empty table stays empty.
    """
    parser = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))
    place = docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            names, _ = parser.value.predict(texts)
            found = pa.array([None if name == UNKNOWN else name for name in names], batch.schema.field(place).type)
            lettered = found.is_valid() if parser.value.languages else pa.array([_codes(t or "").any() for t in texts], pa.bool_())
            yield batch.set_column(place, batch.schema.field(place), pc.coalesce(batch.column(place), found)).filter(lettered)

    return map_batches(docs, keep)
