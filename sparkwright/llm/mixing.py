"""Mixing sources to target weights, in blocks of a fixed number of words.

The documents of each source are packed end to end and cut into blocks. The mix
draws blocks until each source has its target: every draw falls into a random
output shard, so the shards' source counts are multinomial, given the totals. A
draw's number leads through a pseudorandom permutation of the source's block
indexes, so no block comes a second time before each has come once. Drawn
blocks then meet their documents by index. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored
from sparkwright.operators.ordinal import with_source_position
from sparkwright.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
SEED = 20
#: Rows numbered together; their totals are then added up for each source.
STRETCH = 10_000
TURNS = 4
#: Enough for any place: up to 250 blocks there are no more places to pass through, and chance leaves 1 in 10**25 with more.
MOST_MOVES = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``sizes(source, source_size)``.

    Sources by name, null last, weigh ``weights`` in turn and share the total
    of all sizes. No target is above ``most`` times its source's size; what is
    cut off goes to the others by weight. So a target is the smaller of that
    limit and weight times a common level, which running sums over the sources
    in the order of limit by weight give.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    limited = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most)))
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = limited.withColumn("level", level)
    # The first source that stays below its limit sets the level; later ones would only come out lower.
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (levels.withColumn("common", F.coalesce(F.max(free).over(every), F.lit(float("inf"))))
            .select("source", "source_no", "source_size",
                    F.when(F.col("source_size") == 0, 0.0).otherwise(F.least("limit", F.col("common") * F.col("weight"))).alias("target")))


def packed(rows: DataFrame) -> DataFrame:
    """Add ``start``, the words before each row in its source, to ``rows(position, source_no, size)``."""
    stretches = rows.withColumn("stretch", F.floor(F.col("position") / STRETCH))
    totals = stretches.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("source_no", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source_no", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (stretches.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(bases, ["source_no", "stretch"]).withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside", "stretch"))


def permuted(index: Column, n: Column, *key: Column) -> Column:
    """``index`` below ``n`` moved to another place below ``n``, one to one for each key, as if by chance.

    A Feistel network permutes the smallest square of at least ``n`` places.
    Those beyond ``n`` are fewer than three times its side; a place that lands
    there is moved again until it is below ``n``.
    """
    side = F.ceil(F.sqrt(n.cast("double"))).cast("long")

    def moved(place: Column) -> Column:
        left, right = F.floor(place / side), place % side
        for turn in range(TURNS):
            left, right = right, (left + F.pmod(F.xxhash64(F.lit(turn), right, *key), side)) % side
        return left * side + right

    again = F.sequence(F.lit(1), F.lit(MOST_MOVES))
    return F.aggregate(again, moved(index), lambda place, _: F.when(place < n, place).otherwise(moved(place)))


def drawn_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """``source_no, pass, block, shard`` of every draw of the mix."""
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    per_source = (targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("draws", draws)
                  .withColumn("shards", F.ceil(F.sum("draws").over(Window.partitionBy()) / shard_blocks)).where("draws > 0"))
    firsts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(STRETCH).cast("long")))
    # A few small rows that become many: with a number of its own, Spark doesn't gather them in one task.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = per_source.withColumn("first", firsts).repartition(tasks, "source_no", "first")
    draw = F.explode(F.sequence("first", F.least(F.col("first") + STRETCH, "draws") - 1))
    return (runs.withColumn("draw", draw).withColumn("pass", F.floor(F.col("draw") / F.col("blocks")))
            .select("source_no", "pass",
                    permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.lit(seed), "source_no", "pass").alias("block"),
                    F.pmod(F.xxhash64(F.lit(seed), "source_no", "draw"), "shards").alias("shard")))


def mixed_pieces(rows: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: a row for each document's part of each drawn block.

    ``shard, source_no, pass, block`` say where the part goes, ``position`` is
    the document's row, and ``first_word`` and ``words`` are its part.
    """
    start, size = F.col("start"), F.col("size")
    touched = F.sequence(F.floor(start / block_words), F.floor((start + size - 1) / block_words))
    first = F.greatest(F.col("block") * block_words - start, F.lit(0))
    parts = (packed(rows.where("size > 0")).withColumn("block", F.explode(touched)).withColumn("first_word", first)
             .withColumn("words", F.least((F.col("block") + 1) * block_words - start, "size") - F.col("first_word"))
             .select("source_no", "block", "position", "first_word", "words"))
    # The draws come from few rows, which must not pass for a small table to broadcast.
    return drawn_blocks(targets, block_words).hint("merge").join(parts, ["source_no", "block"])


def _sized(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A row for each document without its text, and the sources with their targets."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(placed.select("position", "doc_id", "source", size.alias("size")), "sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    named = targets.withColumnRenamed("source", "named")
    return rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), targets


def mixture(docs: DataFrame) -> DataFrame:
    """How much of every document the mix takes, against its source's target.

    ``size`` counts words (null text: none) and ``taken`` the words taken,
    repeats counted; every row of ``docs``, a Parquet scan, comes back.
    """
    rows, targets = _sized(with_source_position(docs.select("doc_id", "source", "text"), "position"))
    taken = mixed_pieces(rows.select("position", "source_no", "size"), targets).groupBy("position").agg(F.sum("words").alias("taken"))
    return (rows.join(taken, "position", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``, a Parquet scan.

    Each pass over a source gives a row for every document that it touches:
    the document as it is where all its words are drawn, else the drawn words
    in their order, joined by spaces. ``n_chars`` follows the text.
    """
    placed = with_source_position(docs, "__position")
    rows, targets = _sized(placed.select(F.col("__position").alias("position"), "doc_id", "source", "text"))
    part = F.struct("first_word", "words")
    passes = (mixed_pieces(rows.select("position", "source_no", "size"), targets).groupBy("position", "pass")
              .agg(F.sum("words").alias("__taken"), F.sort_array(F.collect_list(part)).alias("__parts")))
    wanted = stored(rows.select("position", F.col("size").alias("__size")).join(passes, "position")
                    .select(F.col("position").alias("__position"), "__size", "__taken", "__parts"), "passes")
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    drawn = F.flatten(F.transform("__parts", lambda p: F.slice(words, p["first_word"].cast("int") + 1, p["words"].cast("int"))))
    text = F.when(F.col("__taken") == F.col("__size"), F.col("text")).otherwise(F.array_join(drawn, " "))
    # Hashing the parts lets the texts stream by unsorted.
    mixed = placed.join(wanted.hint("shuffle_hash"), "__position").withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def mixture_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to the sources' target weights."""
    return mixture(read_table(spark, sf_dir, "documents"))
