"""Group spelling variants of words by an index of grams of variable length.

1. All texts are counted into words. Each task adds up its own words before they are shuffled.
2. A dictionary keeps the grams that very many words share. Its size is bounded: a gram is in it only above a share of all
   grams.
3. A word is cut into one gram for each of its places: the shortest there that is not in the dictionary, or else one of
   `LONGEST` letters. So frequent beginnings get longer, rarer grams.
4. An edit of one letter changes only the grams that cover it. If no letter is covered by more than k, two words that differ
   by one edit share all but k grams at most, so they share one of the k + 1 rarest of each. Only these are indexed. A gram
   before the edit keeps its distance from the word's start, one after it the distance from its end; the lists are kept apart
   by that distance.
5. Words that meet in a list are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.tables import stored

#: Code points of a word.
LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
_GAP = re.compile(f"[^{LETTERS}]")
#: Code points that are searched for words at once.
BLOCK = 1 << 20
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 300_000

SHORTEST, LONGEST = 2, 5
#: A gram is in the dictionary if more words than this have it, and more than one in `DICTIONARY_SHARE` of all grams is it.
FREQUENT = 50
DICTIONARY_SHARE = 100_000


def word_runs(text: bytes) -> Iterator[list[str]]:
    """The words of a text in UTF-8 with A-Z in lower case, in lists of bounded length."""
    text, start = text.lower().decode("utf-8", "replace"), 0
    while start < len(text):
        gap = _GAP.search(text, start + BLOCK)
        end = gap.start() if gap else len(text)
        yield WORD.findall(text, start, end)
        start = end


def _counted(counts: Counter, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], [name, "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in batch.column(0):
            for words in word_runs(text.as_py() or b""):
                counts.update(words)
                if len(counts) > HELD_WORDS:
                    yield _counted(counts, "word")
                    counts.clear()
    yield _counted(counts, "word")


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """The words of all texts (word, n) with so many code points and occurrences at least."""
    counts = docs.select(F.col("text").cast("binary")).mapInArrow(_word_counts, "word string, n long")
    return (counts.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for word in batch.column(0).to_pylist():
            marked = f"^{word}$"
            for size in range(SHORTEST, LONGEST):
                counts.update(marked[i:i + size] for i in range(len(marked) - size + 1))
        if len(counts) > HELD_WORDS:
            yield _counted(counts, "gram")
            counts.clear()
    yield _counted(counts, "gram")


def _dictionary(words: DataFrame) -> tuple[dict[str, int], int]:
    """How many times letters, the shortest grams and frequent longer ones occur, and from where on a gram is frequent.

    The shortest grams number at most the square of the alphabet, the others at most `DICTIONARY_SHARE`.
    """
    counts = stored(words.select("word").mapInArrow(_gram_counts, "gram string, n long").groupBy("gram")
                    .agg(F.sum("n").alias("n")), "grams")
    total = counts.agg(F.sum("n")).first()[0] or 0
    limit = max(FREQUENT, total // DICTIONARY_SHARE)
    kept = counts.where((F.col("n") > limit) | (F.char_length("gram") == SHORTEST)).toPandas()
    found = Counter(dict(zip(kept["gram"], kept["n"].tolist(), strict=True)))
    for gram in [gram for gram in found if len(gram) == SHORTEST]:
        found[gram[0]] += found[gram]
    return dict(found), limit


def variable_grams(marked: str, counts: Mapping[str, int], limit: int) -> list[tuple[int, int]]:
    """Start and end of the gram at each place of a word between its marks."""
    grams = []
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(marked) and end - start < LONGEST and counts.get(marked[start:end], 0) > limit:
            end += 1
        grams.append((start, end))
    return grams


def indexed_grams(word: str, counts: Mapping[str, int], limit: int) -> set[tuple[str, str, int]]:
    """The grams by which a word finds all others that are one edit away: gram, side and distance from that side.

    How rare a gram is, is judged by its beginning and by how often its last letter follows the one before. Grams as rare as
    the last one needed are kept too.
    """
    marked = f"^{word}$"
    grams = variable_grams(marked, counts, limit)
    changed = max(sum(start <= i < end for start, end in grams) for i in range(1, len(marked) - 1))

    def rareness(start: int, end: int) -> tuple[float, str]:
        gram = marked[start:end]
        if len(gram) == SHORTEST:
            return counts[gram], gram
        return counts[gram[:-1]] * counts[gram[-2:]] / counts[gram[-2]], gram

    last = sorted(rareness(*gram) for gram in grams)[min(changed, len(grams) - 1)]
    kept = [(start, end) for start, end in grams if rareness(start, end) <= last]
    return ({(marked[start:end], "start", start) for start, end in kept}
            | {(marked[start:end], "end", len(marked) - end) for start, end in kept})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced code point: word, n, other, other_n.

    `words` holds distinct words of `LONGEST` code points or more, and their counts. Each pair comes in both directions.
    """
    counts, limit = _dictionary(words)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, letters = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                grams = indexed_grams(word, counts, limit)
                keys += [f"{gram} {side} {distance}" for gram, side, distance in grams]
                rows += [row] * len(grams)
                odd = 0
                for letter in word:
                    odd ^= 1 << (ord(letter) % 63)
                letters += [odd] * len(grams)
            taken = [column.take(pa.array(rows, pa.int64())) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *taken, pa.array(letters, pa.int64())],
                                             ["gram", "word", "n", "letters"])

    index = stored(words.select("word", "n").mapInArrow(entries, "gram string, word string, n long, letters long")
                   .select(F.xxhash64("gram").alias("gram"), "word", "n", "letters"), "gram-index")
    left, right = (index.select("gram", *(F.col(c).alias(f"{side}_{c}") for c in ("word", "n", "letters"))) for side in "ab")
    # Letters that occur an odd number of times differ in two at most. That is quick to see and rules out most words.
    pairs = (left.join(right, "gram").where("a_word < b_word AND bit_count(a_letters ^ b_letters) <= 2")
             .where(F.levenshtein("a_word", "b_word", 1) == 1).select("a_word", "a_n", "b_word", "b_n").distinct())
    pairs = stored(pairs, "near-words")
    names = ["word", "n", "other", "other_n"]
    return pairs.toDF(*names).unionAll(pairs.select("b_word", "b_n", "a_word", "a_n").toDF(*names))


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last form of each word (word, root). A form occurs at least twice as often as its word, so chains are short."""
    roots, length = forms.select("word", F.col("form").alias("root")), 1
    while length < most.bit_length():
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        length *= 2
    return roots


def spelling_variants(docs: DataFrame, least_length: int = LONGEST, least_count: int = 3) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is probably a variant of.

    Words are runs of Latin letters with A-Z in lower case; those of fewer than `least_length` code points (at least `LONGEST`)
    or `least_count` occurrences are left out. Two words are near if one inserted, deleted or replaced code point tells them
    apart. A word's form is its near word that occurs most often (of equals the first in code-point order), if it occurs at
    least twice as often as the word. Returns per word: word, form (or null), root (the last word reached by following forms;
    the word itself if it has none), n (its occurrences), n_near and form_n. Null and empty texts have no words; repeated rows
    count again; columns other than `text` are ignored.
    """
    if least_length < LONGEST:
        raise ValueError(f"shorter words than {LONGEST} code points may share no gram")
    words = stored(word_counts(docs, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"), F.col("other_n").alias("form_n")))
    near = stored(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                  .select("word", "n_near", F.when(F.col("best.form_n") >= 2 * F.col("n"), F.col("best")).alias("best")), "near")
    forms = near.where("best IS NOT NULL").select("word", "best.form")
    most = words.agg(F.max("n")).first()[0] or 0
    return (words.join(near, "word", "left").join(_roots(forms, most), "word", "left")
            .select("word", "best.form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form_n"))
