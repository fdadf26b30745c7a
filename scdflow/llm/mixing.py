"""Mixing sources to target weights along a time-varying curriculum.

Every source gets a share of all words by its weight, capped at ``MAX_REPEATS``
times what it has; what a cap frees goes to the others by weight.  A source's
demand over the training run rises or falls linearly; its integral is the
cumulative demand.  Documents are laid end to end in a fixed pseudo-random order,
pass after pass, until their source's target is reached, and inverting the
cumulative demand turns each document's place into a training position.

Cumulative word counts within a source are taken in buckets of the order, so no
source has to fit in one task.  Everything is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.llm.rows import carried, unpacked
from scdflow.llm.working_tables import written
from scdflow.sources.tables import read_table

#: Weights by the sources' order, repeating, and how strongly each one's demand rises over the run (-1 to 1).
WEIGHTS = (1, 2, 3)
SLOPES = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
#: Buckets that a source's order is cut into.
BUCKETS = 4096

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab and line breaks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, slope)`` from rows of ``(source, size)``.

    Targets sum to the sum of all sizes.  They are found in one pass over the
    sources ordered by how soon their cap binds: once the remaining ones can take
    their weighted share of the remaining words, so can all after them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), turn)
    cap = (F.lit(max_repeats) * F.col("source_size")).cast("double")
    table = totals.select("source", "source_size", pick(weights).alias("weight"), pick(slopes).alias("slope"), cap.alias("cap"))

    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = (left / F.sum("weight").over(onwards)).alias("level")
    table = table.select("*", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return table.select("source", "source_size", F.coalesce(F.least("cap", reached["level"] * F.col("weight")), "cap").alias("target"), "slope")


def training_position(share: Column, slope: Column) -> Column:
    """The time (0 to 1) by which a source has been asked for ``share`` of its words, at a demand of ``1 + slope * (2t - 1)``."""
    level = 1 - slope
    return F.when(slope == 0, share).otherwise((F.sqrt(level * level + 4 * slope * share) - level) / (2 * slope))


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` without its text, plus what the mix takes of each row.

    Added columns: ``size`` (words), ``source_size``, ``target``, ``slope``, ``begins``
    (words of the source before this row) and ``taken`` (words the mix takes,
    repeats counted).  A source's last document is cut where the target is
    reached, so its taken words equal the target to within one.  Rows without
    words take nothing; repeated rows stand one after the other.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key")), "document-sizes")
    targets = source_targets(sized, weights, slopes, max_repeats)
    order = F.xxhash64(F.lit("order"), "doc_id", "text_key")
    placed = sized.withColumn("place", order).withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 20), F.lit(BUCKETS)))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before"))
    plan = sums.join(targets, sums["source"].eqNullSafe(targets["source"])).select(
        sums["source"].alias("_source"), F.col("bucket").alias("_bucket"), "before", "source_size", "target", "slope")
    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = local.join(plan, local["source"].eqNullSafe(plan["_source"]) & (local["bucket"] == plan["_bucket"]))
    begins = F.col("before") + F.col("within")
    passes = [F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - F.lit(k) * F.col("source_size") - begins))
              for k in range(max_repeats)]
    return joined.select("doc_id", "source", "text_key", "size", "source_size", "target", "slope", begins.alias("begins"),
                         F.array(*passes).alias("passes"), sum(passes[1:], passes[0]).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES,
                  max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The training mix in training order: ``docs`` with repeated documents repeated, cut ones cut and others left out.

    The columns of ``docs`` stay; ``n_chars``, if there, follows a cut text.  Rows
    that are repeated in ``docs`` each have a place of their own.
    """
    mixed = mixed_sizes(docs, weights, slopes, max_repeats)
    same_row = Window.partitionBy("doc_id", "text_key", "source")
    uses = mixed.withColumn("copy", F.row_number().over(same_row.orderBy("begins"))).withColumn("copies", F.count("*").over(same_row))
    uses = written(uses.filter("taken > 0"), "mixed-documents")
    repeats = written(uses.filter("copies > 1"), "mixed-repeats")  # apart, as there are few: Spark then sees their size

    rows = docs.select(carried(docs), F.xxhash64("text").alias("row_key"))
    same = (F.col("row_key") == F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
    copies = Window.partitionBy("row_key", "row.doc_id", "row.source").orderBy(F.xxhash64(F.to_json("row")))
    numbered = rows.join(repeats.filter("copy = 1"), same, "left_semi").withColumn("row_copy", F.row_number().over(copies))
    rows = rows.join(uses.filter("copies = 1"), same).unionByName(
        numbered.join(repeats, same & (F.col("row_copy") == F.col("copy"))).drop("row_copy"))
    rows = rows.select("row", "size", "source_size", "target", "slope", "begins", F.posexplode("passes").alias("pass", "words")).filter("words > 0")

    share = (F.col("pass") * F.col("source_size") + F.col("begins")) / F.col("target")
    position = training_position(F.least(share, F.lit(1.0)), F.col("slope"))
    cut = F.array_join(F.slice(F.split("row.text", _WORD_END), F.lit(1), F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row.text"))
    rows = rows.select("row", text.alias("text"), position.alias("position"), F.col("row.doc_id").alias("doc_id"))
    results = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(rows.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"), results)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training mix takes of every document, and where its first word stands in training."""
    mixed = mixed_sizes(read_table(spark, tables_dir, "documents"))
    share = F.when(F.col("taken") > 0, F.least(F.col("begins") / F.col("target"), F.lit(1.0)))
    position = training_position(share, F.col("slope")).alias("position")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", position).repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
