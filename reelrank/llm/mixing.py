"""Mixing sources to target weights: how many words of each document a training mix takes.

Everything here is DataFrame work. Words are taken in blocks of equal size. A
source's documents are dealt to shards, and all shards of all sources compete
for blocks by Sainte-Laguë's rule: a shard with ``v`` words to give gets its
k-th block for the quotient ``v / (2k - 1)``, the highest quotients first. A
shard then takes its blocks in a seeded order of its documents, going round
again when it has more blocks to take than words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.workspace import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words, and the most often a source is repeated.
TOTAL, MOST = 1.5, 2
BLOCK_WORDS = 64
SHARD_ROWS = 20_000
# Rows are dealt to this many slots of a hash, and slots to shards.
SLOTS = 1 << 12
SEED = 17


def n_words(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Add ``target`` to (source, words, ...): each source's words in the mix.

    Sources share ``total`` times all words by weight, but none gives more than
    ``most`` times its own; what is over goes to the others by weight. Sources
    sorted by the level at which they are full are full up to some point, and
    the level found there, the highest of the rest, is the final one.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights) + 1)
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("words") * F.lit(float(most)))
        .withColumn("level", (F.sum("words").over(everything) * F.lit(float(total)) - before) / after)
        .withColumn("open", F.col("cap") > F.col("weight") * F.col("level"))
        .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("open"), F.col("weight") * F.col("level")).otherwise(F.col("cap")))
        .drop("weight", "cap", "level", "open")
    )


def sainte_lague(cells: DataFrame, votes: str, size: int) -> DataFrame:
    """Add ``blocks``: the cells' shares of ``sum(votes) / size`` blocks by highest quotients.

    Rounding ``votes / size`` is right up to a few blocks for each cell, more
    for a cell with a larger share of the votes. Only blocks in that range
    compete one by one, about six for each cell.
    """
    everything = Window.partitionBy()
    cells = (
        cells.withColumn("cell", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last(), "shard")))
        .withColumn("all", F.sum(votes).over(everything))
        .withColumn("near", F.round(F.col(votes) / size).cast("long"))
        .withColumn("slack", F.ceil(F.count("*").over(everything) * F.col(votes) / F.greatest("all", F.lit(1.0))) + 1)
        .withColumn("sure", F.greatest(F.col("near") - F.col("slack"), F.lit(0)))
        .withColumn("open", F.round(F.col("all") / size).cast("long") - F.sum("sure").over(everything))
    )
    quotient = F.col(votes) / (2 * F.col("k") - 1)
    won = (
        cells.where(F.col(votes) > 0)
        .select("cell", votes, "open", F.explode(F.sequence(F.col("sure") + 1, F.col("near") + F.col("slack"))).alias("k"))
        .withColumn("place", F.row_number().over(Window.orderBy(quotient.desc(), "cell", "k")))
        .where("place <= open")
        .groupBy("cell")
        .agg(F.count("*").alias("won"))
    )
    return (
        cells.join(won, "cell", "left")
        .withColumn("blocks", F.col("sure") + F.coalesce("won", F.lit(0)))
        .drop("cell", "all", "near", "slack", "sure", "open", "won")
    )


def quotas(sizes: DataFrame, key: str) -> DataFrame:
    """(source, shard, source_size, target, shard_size, blocks) from rows of (key, source, size).

    Shards are cells of a fixed grid of hashes, merged until they hold about
    ``SHARD_ROWS`` rows, so a source with a third of all rows has many.
    """
    cells = sizes.groupBy("source", _slot(key).alias("slot")).agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    cells = checkpoint(cells)
    sources = source_targets(cells.groupBy("source").agg(F.sum("words").alias("words"), F.sum("rows").alias("rows")))
    sources = sources.select(
        F.col("source").alias("name"), F.col("words").alias("source_size"), "target", _shards(F.col("rows")).alias("shards")
    )
    shards = (
        cells.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("source", F.pmod("slot", "shards").alias("shard"), "shards", "source_size", "target")
        .agg(F.sum("words").alias("shard_size"))
        .withColumn("votes", F.col("target") * F.col("shard_size") / F.greatest("source_size", F.lit(1)))
    )
    return sainte_lague(shards, "votes", BLOCK_WORDS).drop("votes")


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), key), F.lit(SLOTS))


def _shards(rows: Column) -> Column:
    return F.least(F.ceil(rows / SHARD_ROWS), F.lit(SLOTS))


def take(documents: DataFrame, quota: DataFrame, key: str) -> DataFrame:
    """Add ``taken`` to rows with ``source`` and ``size``: the words that the mix takes of each.

    In a shard's seeded order every document is taken as often as the shard's
    blocks go round, and those that the last round reaches once more; that
    round may end within a document.
    """
    names = quota.select(F.col("source").alias("name"), F.col("shard"), "shards", "source_size", "target", "shard_size", "blocks")
    counts = names.select("name", "shards").distinct()
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(SEED + 1), key), key, "size")
    words = F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_size") * MOST)
    rounds = F.floor(words / F.greatest("shard_size", F.lit(1)))
    rest = words - rounds * F.col("shard_size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = (
        documents.join(counts, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("shard", F.pmod(_slot(key), "shards")).drop("shards")
        .withColumn("before", before)
    )
    cells = names.drop("shards").withColumnRenamed("shard", "cell")
    return (
        placed.join(cells, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("cell")))
        .withColumn("taken", rounds * F.col("size") + F.greatest(F.least(rest - F.col("before"), "size"), F.lit(0)))
        .drop("name", "cell", "shard", "before", "shard_size", "blocks")
    )


def mix_plan(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per input row: (key, size, source_size, target, taken), all in words.

    A null or blank text has size 0 and gives nothing. Rows without a source
    are a source of their own, the last. Reruns take the same words.
    """
    sizes = checkpoint(documents.select(F.col(key).alias("id"), F.col(source).alias("source"), n_words(text).alias("size")))
    plan = take(sizes, quotas(sizes, "id"), "id")
    return plan.select(F.col("id").alias(key), "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))


def mix(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents, with the columns of the input.

    A document appears once for each time it is taken whole; one that the mix
    takes in part appears with its words up to there. Documents of which
    nothing is taken are gone.
    """
    payload = F.struct(*[F.col(c) for c in documents.columns]).alias("row")
    rows = documents.select(F.col(key).alias("id"), F.col(source).alias("source"), n_words(text).alias("size"), payload)
    quota = checkpoint(quotas(rows.select("id", "source", "size"), "id"))
    taken = take(rows, quota, "id").where("taken > 0")
    part = F.col("taken") % F.col("size")
    whole = F.array_repeat(F.lit(0), ((F.col("taken") - part) / F.col("size")).cast("int"))
    pieces = F.concat(whole, F.when(part > 0, F.array(part.cast("int"))).otherwise(F.array().cast("array<int>")))
    mixed = taken.select("row", F.explode(pieces).alias("words"))
    old = F.col(f"row.{text}")
    start = F.array_join(F.slice(F.regexp_extract_all(old, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.greatest("words", F.lit(1))), "")
    new = F.when(F.col("words") == 0, old).otherwise(start)
    return mixed.select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])
