"""Mix sources towards target sizes by weighted sampling without replacement.

Each source gets a share of the mix in proportion to its weight, at most
``max_epochs`` times its own size; what that cuts off goes to the others by
weight. A source first gives complete epochs: every document, as often as the
target holds the whole source. The rest of the target is drawn from it by
Efraimidis-Spirakis sampling: a document's key is an exponential variate
divided by its quality weight, and documents are taken by ascending key until
their sizes fill the budget. The document that crosses it is taken if that
lands nearer to the target.

The keys come from a hash of the document id, so a rerun takes the same
documents. The prefix sum over keys runs in two levels: keys fall into cells,
cells are summed, and only the one cell in which the budget ends is sorted, so
a source that holds a third of all rows needs no task of its own.

Documents of size 0 or null are drawn like others and add nothing.
Documents without a source form one source, ordered last. A weight that is
null or not positive counts as 1. Equal rows get equal keys, and ties fall in
a fixed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.text import WORD, checkpointed

CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source.

    ``sizes`` has one row per source (``source``, ``source_size``), so the
    windows over all of it are small. ``weights`` go round the sources in code
    point order, null last.

    Let the level be the target per unit of weight below the ceilings. Sources
    reach their ceilings in the order of ceiling / weight. With the first k at
    theirs, the level is what they leave over the weights of the rest. It
    rises with k as long as the next source is over its ceiling, then falls,
    so the highest one holds.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    table = sizes.withColumn("weight", turns).withColumn("ceiling", F.col("source_size") * F.lit(float(max_epochs)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    table = table.withColumn("level", level)
    target = F.least("ceiling", F.max("level").over(everything) * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, source_weights: list[float], share: float = 1.0, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every row.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``quality``, the
    document's sampling weight; texts stay out of the shuffles. ``share`` is
    the size of the mix as a share of all documents. ``copies`` says how often
    the mix takes the row.
    """
    weight = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), (-F.log(uniform) / weight).alias("key"))
    rows = checkpointed(rows.withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * CELLS).cast("int")))

    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("in_cell"))
    sizes = cells.groupBy("source").agg(F.sum("in_cell").alias("source_size"))
    targets = source_targets(sizes, source_weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    up_to_cell = Window.partitionBy("source").orderBy("cell")  # at most CELLS rows each
    last = cells.withColumn("start", F.sum("in_cell").over(up_to_cell) - F.col("in_cell")).withColumnRenamed("source", "of")
    last = last.join(targets, F.col("of").eqNullSafe(F.col("source"))).where("start < rest")
    last = last.groupBy("source").agg(F.max("cell").alias("last_cell"), F.max("start").alias("start"))
    plan = checkpointed(
        targets.withColumnRenamed("source", "of").join(last, F.col("of").eqNullSafe(F.col("source")), "left")
        .select("of", "source_size", "target", "epochs", "rest", F.coalesce("last_cell", F.lit(-1)).alias("last_cell"), F.coalesce("start", F.lit(0)).alias("start"))
    )

    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("start") + F.sum("size").over(by_key) - F.col("size") / 2
    in_last = planned.where("cell = last_cell").withColumn("drawn", middle < F.col("rest"))
    others = planned.where("cell <> last_cell").withColumn("drawn", F.col("cell") < F.col("last_cell"))
    return others.unionByName(in_last).select("doc_id", "source", "size", "source_size", "target", (F.col("epochs") + F.col("drawn").cast("long")).alias("copies"))
