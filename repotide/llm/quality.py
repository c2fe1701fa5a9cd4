"""Judge the quality of documents, with what is known about the sites they come from.

Boosted trees over counts from the whole text give each document's own evidence. A site's and a section's share of good
documents comes from grouped sums of that evidence. Both are shrunk: a section towards its site and a site towards all
documents, the more so the fewer documents there are and the less the groups differ from what is around them (empirical Bayes).
A document's score combines its own evidence with the share of its section among all other documents, so that its text does not
count twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.boosted_trees import BoostedTrees
from repotide.llm.tables import stored
from repotide.llm.word_hashes import WHITE_SPACE, word_hashes

#: The model is fitted on at most so many labelled documents.
SAMPLE_DOCUMENTS = 5000

_byte = np.arange(256)
_CLASSES = {
    "upper": (_byte >= 65) & (_byte < 91), "digits": (_byte >= 48) & (_byte < 58), "stops": np.isin(_byte, list(b".,")),
    "symbols": (_byte > 32) & (_byte < 128) & ~np.isin(_byte, list(b".,'\"-")) & ~((_byte >= 48) & (_byte < 58))
    & ~((_byte >= 65) & (_byte < 91)) & ~((_byte >= 97) & (_byte < 123)),
    "bars": _byte == 124, "lines": _byte == 10, "spaces": WHITE_SPACE,
}
_BLOCK = 1 << 20


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: its length in words, shares of kinds of characters, and how far it repeats itself."""
    column = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    content = column.buffers()[2]
    counts = np.zeros((len(column), len(_CLASSES)))
    words, first = word_hashes(column)
    repeats = np.zeros((len(column), 3))
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for start in range(a, b, _BLOCK):
            found = np.bincount(np.frombuffer(content, np.uint8, min(_BLOCK, b - start), start), minlength=256)
            counts[i] += [found[members].sum() for members in _CLASSES.values()]
        own = words[first[i]:first[i + 1]]
        if len(own):
            repeats[i] = (np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0, len(np.unique(own)) / len(own),
                          np.mean(own[2:] == own[:-2]) if len(own) > 2 else 0)
    size, length = np.diff(bounds), np.diff(first)
    return np.column_stack((np.log1p(length), size / np.maximum(length, 1), counts / np.maximum(size, 1)[:, None], repeats))


def _fitted(docs: DataFrame, labels: DataFrame) -> tuple[BoostedTrees | None, float]:
    """A model of good documents from a bounded labelled sample, and the log-odds of a good one in that sample."""
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1)).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["good", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select((F.col("quality") > 0).alias("good"), "text")
            .mapInArrow(features, "good boolean, features array<double>").collect())
    good = np.array([row["good"] for row in rows], float)
    if not len(good) or good.min() == good.max():
        return None, 0.0
    order = np.lexsort(np.array([row["features"] for row in rows]).T)
    model = BoostedTrees(np.array([row["features"] for row in rows])[order], good[order])
    return model, float(np.log(good.mean() / (1 - good.mean())))


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _strength(groups: DataFrame) -> float:
    """How many documents a group's prior is worth: many if the groups differ from their priors no more than by chance.

    `groups` has good and rows (documents, and good ones among them) and prior, the share to be expected.
    """
    share, even = F.col("good") / F.col("rows"), F.col("prior") * (1 - F.col("prior"))
    spread, noise, within = groups.agg(F.sum(F.col("rows") * (share - F.col("prior")) ** 2) / F.sum("rows"),
                                       F.sum(even) / F.sum("rows"), F.sum(F.col("rows") * even) / F.sum("rows")).first()
    between = (spread or 0.0) - (noise or 0.0)
    return float(min(max(within / between - 1, 1.0), 1e4)) if between > 0 else 1e4


def _shrunk(prior: Column, strength: float, good: Column, rows: Column) -> Column:
    return (prior * strength + good) / (strength + rows)


def document_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """Quality of every document.

    Takes `doc_id`, `text`, and the columns that name a document's site and the section within it (for web pages, host and
    path); `labels` has doc_id and quality (1: good, 0: poor). Returns per input row: doc_id, evidence (log-odds from the text
    alone), site_share and section_share (of good documents), score (0 to 1) and kept (a score of 0.5 or more). Null sites and
    sections are groups like others. Null and empty texts are judged as texts without words. Without labels of both kinds,
    every score is 0.5.
    """
    fitted, base = _fitted(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            if model.value is not None and batch.num_rows:
                found = model.value.log_odds(text_features(batch.column(3))) - base
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)],
                                             ["doc_id", "site", "section", "evidence"])

    keys = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(name)
            for c, name in ((site, "site"), (section, "section"))]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    judged = stored(docs.select("doc_id", *keys, "text").mapInArrow(
        judge, f"doc_id {id_type}, site string, section string, evidence double"), "evidence")

    good = 1 / (1 + F.exp(-F.col("evidence") - F.lit(base)))
    sections = stored(judged.groupBy("site", "section").agg(F.sum(good).alias("good"), F.count("*").alias("rows")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("rows").alias("rows"))
    total = sites.agg(F.sum("good") / F.sum("rows")).first()[0]
    mean = min(max(total if total is not None else 0.5, 1e-6), 1 - 1e-6)
    for_site = _strength(sites.withColumn("prior", F.lit(mean)))
    sites = sites.select("site", F.col("good").alias("site_good"), F.col("rows").alias("site_rows"),
                         _shrunk(F.lit(mean), for_site, F.col("good"), F.col("rows")).alias("site_share"))
    shares = stored(sections.join(sites, "site"), "shares")
    for_section = _strength(shares.withColumn("prior", F.col("site_share")))
    section_share = _shrunk(F.col("site_share"), for_section, F.col("good"), F.col("rows"))
    site_of_others = _shrunk(F.lit(mean), for_site, F.greatest(F.col("site_good") - good, F.lit(0.0)), F.col("site_rows") - 1)
    others = _shrunk(site_of_others, for_section, F.greatest(F.col("good") - good, F.lit(0.0)), F.col("rows") - 1)
    score = 1 / (1 + F.exp(-F.col("evidence") - _log_odds(others)))
    return judged.join(shares, ["site", "section"]).select(
        "doc_id", "evidence", "site_share", section_share.alias("section_share"), score.alias("score"), (score >= 0.5).alias("kept"))
