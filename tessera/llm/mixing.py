"""Mix the sources of a corpus to target weights by weighted sampling.

Each source gets a share of a word budget. Inside a source, documents are drawn
without replacement by exponential keys divided by a quality weight (the
sampling of Efraimidis and Spirakis): the smallest keys come first, so better
documents tend to be taken earlier. A target beyond the source's size takes
complete epochs first and draws only the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import read_table

#: Weights of the sources in code point order, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words to take in all, as a share of the words of the corpus.
BUDGET_SHARE = 1.5
#: No source is taken more often than this.
MAX_EPOCHS = 2
#: Key ranges per unit of the key's logarithm; the rows of a range are sorted in one task.
KEY_RANGES = 1536


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_shape_weight(n_chars: Column, size: Column) -> Column:
    """Quality weight from 0.1 to 1: 1 where words and the space after them
    take six characters on average, less the further the average is from that,
    as in tables, run-together text or strings of symbols."""
    ratio = F.log(F.greatest(n_chars, F.lit(1)) / F.greatest(size, F.lit(1)) / F.lit(6.0))
    return F.greatest(F.lit(0.1), F.exp(-F.abs(ratio)))


def key_range(key: Column) -> Column:
    """Number of the range of a sampling key. Ranges are even in the logarithm: whatever
    the weights, each is expected to hold at most 1 / (e * KEY_RANGES) of a source."""
    return F.floor(F.log(F.greatest(key, F.lit(1e-300))) * KEY_RANGES)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word targets of the sources in `sizes` (source, source_size).

    The budget is shared by weight. A source whose share is above `max_epochs`
    times its size stops there and the excess is shared again, until none is
    above. With the sources ordered by limit per weight, those that stop are
    the ones whose limit is reached while all later ones grow at the same rate.
    The windows here see one row per source."""
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sizes.withColumn("source_no", F.row_number().over(by_source))
              .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
              .withColumn("_limit", F.col("source_size") * float(max_epochs))
              .withColumn("_rate", F.col("_limit") / F.col("_weight")))
    everything = Window.partitionBy()
    up_to = Window.orderBy("_rate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (ranked
              .withColumn("_budget", F.sum("source_size").over(everything) * float(budget_share))
              .withColumn("_later", F.sum("_weight").over(everything) - F.sum("_weight").over(up_to))
              .withColumn("_stops", F.sum("_limit").over(up_to) + F.col("_rate") * F.col("_later") <= F.col("_budget"))
              .withColumn("_rest", F.col("_budget") - F.coalesce(
                  F.sum(F.when(F.col("_stops"), F.col("_limit"))).over(everything), F.lit(0.0)))
              .withColumn("_open", F.sum(F.when(~F.col("_stops"), F.col("_weight"))).over(everything)))
    target = F.when(F.col("_stops"), F.col("_limit")).otherwise(F.col("_rest") * F.col("_weight") / F.col("_open"))
    return filled.select("source", "source_no", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, budget_share: float = BUDGET_SHARE,
        max_epochs: int = MAX_EPOCHS, quality: Column | None = None, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of `docs` (doc_id, text, source).

    `quality` gives positive weights, by default `word_shape_weight`.
    Returns doc_id, text_hash, source, size, source_size, target and epochs (the
    number of times the whole document is taken). Words taken from a source
    differ from its target by at most half of the document at the boundary.

    Null texts have size 0, null sources form a source of their own, and
    documents without words are never drawn beyond the complete epochs. Equal
    rows get equal keys and count one by one. An empty table gives an empty
    result. Draws depend on the seed, id and text only, so reruns agree."""
    text = F.col("text")
    weight = F.lit(None).cast("double") if quality is None else quality
    light = staged(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), "source", word_count(text).alias("size"),
                               F.length(text).alias("_chars"), weight.alias("_weight")),
                   work_path(docs.sparkSession, "mix-sizes"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + 0.5) / F.lit(2.0 ** 53)
    weight = F.coalesce("_weight", word_shape_weight(F.coalesce("_chars", F.lit(0)), F.col("size")))
    light = light.select("doc_id", "text_hash", "source", "size", (-F.log(uniform) / weight).alias("_key"))

    sources = source_targets(light.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget_share, max_epochs)
    full = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    sources = sources.withColumn("_full", full).withColumn("_part", F.col("target") - full * F.col("source_size"))
    keyed = (light.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source")
             .withColumn("_range", key_range(F.col("_key"))))

    # words before each key range, then before each document inside its range
    before = (Window.partitionBy("source_no").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (keyed.groupBy("source_no", "_range").agg(F.sum("size").alias("_words"))
              .select("source_no", "_range", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("source_no", "_range").orderBy("_key", "doc_id", "text_hash")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = keyed.withColumn("_upto", F.sum("size").over(inside)).join(ranges, ["source_no", "_range"])
    drawn = (F.col("_before") + F.col("_upto") - F.col("size") / 2 <= F.col("_part")) & (F.col("_part") > 0)
    epochs = F.col("_full") + F.when(drawn & (F.col("size") > 0), 1).otherwise(0)
    return placed.select("doc_id", "text_hash", "source", "size", "source_size", "target",
                         epochs.cast("int").alias("epochs"))


def mixed_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the corpus the words that the mix takes, repeats counted."""
    return mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "source", "epochs")


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The rows of `docs` as the mix takes them: repeated for each epoch, left
    out where it takes none. Columns stay as they are, whatever their names.

    Rows that are equal in id, text and source can't be told apart: together
    they are taken as often as the mix says, each about equally often."""
    key = ["doc_id", "text_hash", "source"]
    takes = mix(docs, seed=seed, **options).groupBy(*key).agg(F.avg("epochs").alias("epochs")).filter("epochs > 0")
    # drawn as the rows are read, so that a task that runs again draws the same
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"), "source",
                       F.rand(seed).alias("draw"))
    taken = relational.null_safe_join(rows, takes, key)
    times = (F.floor("epochs") + (F.col("draw") < F.col("epochs") - F.floor("epochs")).cast("int")).cast("int")
    return taken.withColumn("times", times).filter("times > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
