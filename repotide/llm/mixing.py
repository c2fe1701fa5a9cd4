"""Mix sources to target weights by Pareto order sampling.

The sources' targets add up to all words there are. A document is expected target / source size times in the mix: the whole
part of that are certain copies, the rest is the probability of one more. Which documents get the extra copy is decided by
order sampling: each is ranked by its random odds divided by its inclusion odds, and a source takes the lowest ranks until
its target is reached. A last document then closes what gap it can. Inclusion odds fall with the square root of a text's length,
so that the extra words come from more and shorter documents and few long ones are repeated.

Documents are ranked in `BUCKETS` parts per source. Only the part in which the target is reached is looked at row by row,
so a source of any size is handled side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BUCKETS = 4096
#: Half of the buckets are for ranks below this one: even odds for a text of some thousand bytes.
TYPICAL_RANK = 50.0


def _source_key() -> Column:
    """The source as a join key that a null has too."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _rank() -> Column:
    """Random odds, which depend on the id only, divided by inclusion odds.

    Odds that all documents of a source have in common would not change their order and are left out.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    inclusion = 1 / F.sqrt(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    return draw / (1 - draw) / inclusion


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source is to have in the mix, from (key, source_size); one row per source.

    Sources share all words by weight. None gets more than `MOST_COPIES` times its size; what it can't take is shared by
    the others, again by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("place", F.row_number().over(
        everything.orderBy(F.when(F.col("key") == "", 1).otherwise(0), "key")) - 1)
        .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_COPIES)))
    fullest_first = everything.orderBy(F.col("most") / F.col("weight"), "place")
    before, rest = (fullest_first.rowsBetween(*r) for r in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    full = ranked.withColumn("full", F.col("most") <= F.col("weight") * level)
    left = total - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select("key", "source_size",
                       F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / sharing).alias("target"))


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """How each source is sampled, from (doc_id, key, size, rank): one row per source.

    copies: certain copies of each document; last_rank: the highest rank that gets it; extra_id: one
    more document that gets it.
    """
    bucket = F.floor(F.col("rank") / (F.col("rank") + TYPICAL_RANK) * BUCKETS)
    buckets = stored(sizes.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(buckets.groupBy("key").agg(F.sum("words").alias("source_size")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    plan = stored(targets.withColumn("copies", F.floor(expected + 1e-9)).withColumn(
        "wanted", F.greatest(expected - F.col("copies"), F.lit(0.0)) * F.col("source_size")), "mix-targets")

    so_far = F.sum("words").over(Window.partitionBy("key").orderBy("bucket"))
    reached = (buckets.withColumn("after", so_far).withColumn("before", F.col("after") - F.col("words"))
               .join(plan.select("key", "wanted"), "key").where("before <= wanted and after > wanted"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("rank"))
    cut = (sizes.withColumn("bucket", bucket).join(reached, ["key", "bucket"])
           .withColumn("running", running).groupBy("key")
           .agg(F.max(F.when(F.col("running") <= F.col("wanted"), F.col("rank"))).alias("within"),
                F.min("rank").alias("first"), F.max("before").alias("before"),
                F.max(F.when(F.col("running") <= F.col("wanted"), F.col("running"))).alias("taken"))
           .select("key", F.coalesce("within", F.col("first") * (1 - 1e-9)).alias("last_rank"),
                   F.coalesce("taken", "before").alias("taken")))
    plan = stored(plan.join(cut, "key", "left").withColumn("gap", F.col("wanted") - F.col("taken")), "mix-cuts")

    off = F.abs(F.col("size") - F.col("gap"))
    closing = (sizes.join(plan.where("gap > 0").select("key", "gap", "last_rank"), "key")
               .where((F.col("rank") > F.col("last_rank")) & (off < F.col("gap")))
               .groupBy("key").agg(F.min(F.struct(off.alias("off"), "rank", "doc_id")).alias("closing")))
    # Stored, so that Spark knows its size: only with very many sources must the documents be shuffled to join it.
    return stored(plan.join(closing, "key", "left").select(
        "key", "source_size", "target", "copies", "last_rank", F.col("closing.doc_id").alias("extra_id")), "mix-plan")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """`docs` (with key and rank) and how often each document is in the mix, as `times`."""
    one_more = (F.col("rank") <= F.col("last_rank")) | (F.col("doc_id") == F.col("extra_id"))
    return docs.join(plan, "key").withColumn(
        "times", (F.col("copies") + F.when(one_more, 1).otherwise(0)).cast("int"))


def _sizes(docs: DataFrame) -> DataFrame:
    spaced = docs.select("doc_id", _source_key().alias("key"), _rank().alias("rank"),
                         F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")).alias("words"))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    size = F.when(F.col("words") == "", 0).otherwise(spaces + 1).cast("long")
    return stored(spaced.select("doc_id", "key", size.alias("size"), "rank"), "mix-sizes")


def mixture(docs: DataFrame) -> DataFrame:
    """What a mix of all documents takes from each.

    Takes `doc_id`, `text` and `source`; other columns are ignored. Returns per input row: doc_id, size (words; 0 for a null
    text), source_size, target (words of its source in the mix) and taken (size times copies, at most 3). The result depends
    on ids, texts and sources only. A null source is a source of its own. Equal rows are taken equally often.
    """
    sizes = _sizes(docs)
    return _with_plan(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document with all its columns, as often as the mix takes it.

    Documents without words are drawn like the others of their source, though they add nothing to it; a source without any words is
    left out. Rows without an id get the copies that all of their source get. An empty table gives an empty mix.
    """
    plan = mixing_plan(_sizes(docs)).select(
        F.struct("copies", "last_rank", "extra_id").alias("_plan"), F.col("key").alias("_key"))
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(columns.alias("_row"), _source_key().alias("key"), "doc_id", _rank().alias("rank"))
    planned = _with_plan(rows, plan.select(F.col("_key").alias("key"), "_plan.*"))
    return planned.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("_row.*")
