"""Mixing the sources of a corpus to wanted shares of its words.

Every document gets a rate, the copies of it that the mix would take if copies could be divided. Of
all rates that give each source its target, entropy balancing takes those nearest to one copy of
every document. They are exponentials of the document's size times one number for each source, and
Newton's method finds these numbers: each step sums up the sizes of all documents in Spark. Rates are
then rounded to whole copies, from the longest documents to the shortest, so that errors cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_STEPS = 60  # of Newton's method; a dozen are usual
NEAR = 1e-7  # part of a target by which the rates may miss it
NUMBERED_ROWS = 100_000  # equally long documents of a source that one task puts in order
EXACT = "decimal(38,6)"  # sums of doubles depend on the order of rows, sums of decimals do not


def source_key(source: Column) -> Column:
    """A text that is never null and sorts as the sources do, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def repeating_weights(texts: DataFrame, weights: tuple[float, ...] = (1, 2, 3), source_column: str = "source") -> DataFrame:
    """Gives the sources ``weights`` in turn, by code point and null last: (source, weight)."""
    sources = texts.select(F.col(source_column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(source_key(F.col("source")))) - 1
    return sources.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)).alias("weight"))


def source_targets(sources: DataFrame, most: float) -> DataFrame:
    """Shares the words of all sources out by weight: (key, source_size, weight) and the target.

    No target exceeds ``most`` times its source; what that leaves over goes to the other sources by
    weight. So there is one number of words for each unit of weight, and full sources are those whose
    own limit is less. Taken by that limit, they come first. One row for each source is put in order.
    """
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "key")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = sources.select("*", (left / weight_left).alias("level"))
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    return levels.select("key", "source_size", "weight", F.least(limit, level * F.col("weight")).alias("target"))


def balanced_tilts(cells: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """Adds to every source the ``tilt`` with which its documents' rates meet the target.

    ``cells`` counts documents: (key, size, pull, n). A rate is exp(tilt * pull), at most ``most``.
    The words taken grow with the tilt, so every step also narrows the range that the tilt lies in;
    where Newton's method leaves that range, its middle is tried.
    """
    limits = cells.groupBy("key").agg((F.log(F.lit(most)) / F.min("pull")).alias("high"))
    full = F.col("target") >= most * F.col("source_size")
    state = stored(
        sources.join(limits, "key").select(
            "key", "target", F.lit(-1000.0).alias("low"), "high", F.when(full, F.col("high")).otherwise(F.lit(0.0)).alias("tilt"), full.alias("done")
        ),
        "tilts",
    )
    for _ in range(MOST_STEPS):
        if state.where("not done").isEmpty():
            break
        rate = F.exp(F.col("tilt") * F.col("pull"))
        words = F.col("n") * F.col("size") * F.least(rate, F.lit(most))
        slope = F.when(rate < most, words * F.col("pull")).otherwise(F.lit(0.0))
        sums = (
            cells.join(state.where("not done").select("key", "tilt"), "key")
            .groupBy("key")
            .agg(F.sum(words.cast(EXACT)).cast("double").alias("words"), F.sum(slope.cast(EXACT)).cast("double").alias("slope"))
        )
        missing = F.col("target") - F.col("words")
        low, high = F.when(missing > 0, F.col("tilt")).otherwise(F.col("low")), F.when(missing < 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.try_divide(missing, F.col("slope"))
        met = F.coalesce(F.abs(missing) <= NEAR * F.col("target"), F.col("done"))
        moved = state.join(sums, "key", "left").select("key", "target", low.alias("low"), high.alias("high"), "tilt", newton.alias("newton"), met.alias("done"))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        tilt = F.when(F.col("done"), F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(moved.select("key", "target", "low", "high", tilt.alias("tilt"), "done"), "tilts")
    return sources.join(state.select("key", "tilt"), "key")


def whole_copies(cells: DataFrame, most: float) -> DataFrame:
    """Adds the ``copies`` that all documents of a cell (key, target, size, n, rate) get together.

    Rates are summed up from the longest documents on, and each cell gets the whole numbers passed
    on its way. So a source misses its target by less than its longest document. Then one copy is added or
    left out where that helps most, twice. A source has few different sizes: at most the square root of
    twice its words.
    """
    source = Window.partitionBy("key")
    so_far = F.sum(F.col("n") * F.col("rate")).over(source.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0))
    cells = cells.withColumn("after", F.floor(so_far + 0.5))
    before = F.lag("after", 1, 0).over(source.orderBy(F.desc("size")))
    cells = cells.withColumn("copies", F.least(F.col("after") - before, F.floor(F.col("n") * F.lit(most))))
    for _ in range(2):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        cells = cells.withColumn("missing", missing)
        room = F.when(F.col("missing") > 0, F.col("copies") < F.floor(F.col("n") * F.lit(most))).otherwise(F.col("copies") > 0)
        rest = F.abs(F.abs("missing") - F.col("size"))
        cells = cells.withColumn("best", F.min(F.when(room & (rest < F.abs("missing")), F.struct(rest, F.col("size")))).over(source))
        chosen = F.coalesce(F.col("best")["size"] == F.col("size"), F.lit(False))
        cells = cells.withColumn("copies", F.when(chosen, F.col("copies") + F.signum("missing").cast("long")).otherwise(F.col("copies")))
    return cells.drop("after", "missing", "best")


def mix_sources(
    texts: DataFrame, weights: DataFrame, most: float = 3.0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """How many copies of each document to take, so that sources share all words by their weights.

    ``weights`` holds one row (source, weight above 0) for each source; null is a source like others,
    and a source without a row gets nothing. A document's size is its number of words. No target, and no
    document's copies, exceed ``most`` times the size. Returns one row for each row of ``texts``:
    (id, source, size, source_size, target, rate, copies, taken), where ``taken`` is copies * size.

    A document counts in the balance with its own size and the mean size of its source. So short
    documents, which hardly change the words taken, stay near one copy; long ones carry the change
    alike, and no length disappears. Documents without words get no copies, as do all if no text has any.
    Equal rows are separate documents. Reruns give the same copies. No rows give no rows.
    """
    source = F.col(source_column)
    sizes = stored(
        texts.select(
            F.col(id_column).alias("id"), source.alias("source"), source_key(source).alias("key"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    cells = stored(sizes.groupBy("key", "size").agg(F.count("*").alias("n")), "size-counts")
    sources = cells.groupBy("key").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum(F.when(F.col("size") > 0, F.col("n"))).alias("documents")
    )
    weighted = sources.join(weights.select(source_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight")), "key")
    targets = stored(source_targets(weighted, most).join(sources.select("key", "documents"), "key"), "targets")

    mean = F.col("source_size") / F.col("documents")
    pulled = cells.where("size > 0").join(targets.select("key", "source_size", "documents"), "key").select(
        "key", "size", "n", (F.col("size") / (F.col("size") + mean)).alias("pull")
    )
    pulled = stored(pulled, "pulls")
    tilted = balanced_tilts(pulled, targets, most)
    rates = pulled.join(tilted.select("key", "target", "tilt"), "key").select(
        "key", "target", "size", "n", F.least(F.exp(F.col("tilt") * F.col("pull")), F.lit(most)).alias("rate")
    )
    counted = stored(whole_copies(rates, most).select("key", "size", "n", "rate", "copies"), "copies")

    # Copies of a cell are dealt evenly to its documents, in parts of bounded size.
    parts = F.ceil(F.col("n") / NUMBERED_ROWS)
    found = sizes.join(targets.select("key", "source_size", "target"), "key", "left").join(counted, ["key", "size"], "left")
    found = found.withColumn("part", F.coalesce(F.pmod(F.xxhash64("id", F.lit(1)), parts), F.lit(0)))
    # Documents without copies to deal need no order; they are spread by their ids.
    spread = F.when(F.col("copies") > 0, F.lit(0)).otherwise(F.pmod(F.xxhash64("id"), F.lit(10_000)))
    place = F.row_number().over(Window.partitionBy("key", "size", "part", spread).orderBy(F.xxhash64("id"), "id"))
    share, start = F.col("copies") / F.col("n"), F.col("part") / parts
    dealt = F.floor(F.col("place") * share + start + 1e-9) - F.floor((F.col("place") - 1) * share + start + 1e-9)
    copies = F.coalesce(dealt, F.lit(0)).cast("long")
    return found.withColumn("place", place).select(
        F.col("id").alias(id_column), "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("rate", F.lit(0.0)).alias("rate"), copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )
