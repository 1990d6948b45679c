"""Mix the sources of a corpus to target weights, in blocks of equal length.

The words of each source are packed into blocks. Every output shard draws how many of its slots
each source fills (a multinomial draw). The slots of a source are numbered across shards and mapped
through pseudorandom permutations of its blocks, one for each pass over the source, and the packed
blocks are joined by that index. Everything is expressed in DataFrame functions and any run gives the
same mix for the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rangewise.llm.storage import written
from rangewise.llm.words import WORD

BLOCK_WORDS = 64
_SPACE = r"[\x20\x09-\x0D]*+"
#: So many words with all white space around them; longer blocks are made of several such pieces.
PIECE = rf"{_SPACE}(?:[^\x20\x09-\x0D]++{_SPACE}){{1,{BLOCK_WORDS}}}+"
SHARD_SLOTS = 4096
SHARDS_PER_TASK = 8
ROUNDS = 20
CELLS = 4096
ORDER_GROUPS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` words of each row of ``sizes`` (``source``, ``source_size``).

    Sources take the weights in turn, by code point. They share ``share`` times all
    words by weight; none gets more than ``most`` times its own, and the excess goes to the others
    by weight.
    """
    by_name = Window.orderBy("source")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    full = F.col("source_size") * F.lit(float(most))
    # Sources fill up in order of full / weight. The level at which all words are placed is the largest
    # of what is left for a source and those after it, per unit of weight.
    filling = Window.orderBy(F.col("full") / F.col("weight"), "source")
    before = F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = F.max("level").over(Window.partitionBy())
    return (
        sizes.withColumn("weight", weight.cast("double")).withColumn("full", full)
        .withColumn("level", (total - before) / left)
        .select("source", "source_size", F.least("full", F.col("weight") * level).alias("target"))
    )


def shuffled(index: Column, n: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 ... n - 1, applied to ``index`` (swap-or-not shuffle).

    Each round pairs every number with a partner and swaps the pair or not, by a hash of the larger.
    """
    return _swapped(index, n, _rounds(n, *seed), *seed)


def _rounds(n: Column, *seed: Column) -> Column:
    """The rounds of a shuffle: their number, and the sum of two partners modulo ``n``."""
    return F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda turn: F.struct(turn.alias("turn"), F.pmod(F.xxhash64(*seed, turn), n).alias("sum")))


def _swapped(index: Column, n: Column, rounds: Column, *seed: Column) -> Column:
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(turn["sum"] - x, n)
        return F.when(F.xxhash64(*seed, turn["turn"], F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(rounds, index.cast("long"), swap)


def drawn_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """The blocks of the mix: ``shard``, ``source``, ``slot`` (numbered within the source) and ``block``.

    ``sources`` has ``source``, ``blocks`` and ``slots``. Shards draw their slots from the sources
    in proportion to ``slots``. What a source draws beyond its slots is dropped, and what it lacks
    at the end fills a closing shard, so that each source fills exactly its slots.
    """
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    order = Window.orderBy("source")
    high = F.sum("slots").over(order) / F.lit(float(max(total, 1)))
    spans = sources.withColumn("high", high).withColumn("low", F.col("high") - F.col("slots") / F.lit(float(max(total, 1))))
    # A draw is looked up by its cell, so the join has a key however many sources there are.
    cells = spans.where("slots > 0").withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    draws = spark.range(total).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), draw.alias("draw"))
    draws = draws.withColumn("cell", F.floor(F.col("draw") * CELLS)).join(cells.select("cell", "source", "low", "high"), "cell")
    counts = draws.where("draw >= low and draw < high").groupBy("shard", "source").agg(F.count("*").alias("n"))
    drawn = counts.groupBy("source").agg(F.sum("n").alias("drawn"))
    lacking = sources.join(drawn, "source", "left").select(
        F.lit(total // SHARD_SLOTS + 1).cast("long").alias("shard"), "source", (F.col("slots") - F.coalesce("drawn", F.lit(0))).alias("n")
    )
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    plan = counts.unionByName(lacking.where("n > 0")).withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # A row stands for many slots, so the few rows are dealt out by the number of slots.
    tasks = int(total // (SHARDS_PER_TASK * SHARD_SLOTS) + 1)
    plan = plan.join(sources, "source").where("first < slots").repartition(tasks, "shard", "source")
    last = F.least(F.col("first") + F.col("n"), "slots") - 1
    turns = plan.withColumn("last", last).withColumn("turn", F.explode(F.sequence(F.floor(F.col("first") / F.col("blocks")), F.floor(F.col("last") / F.col("blocks")))))
    # The rounds are the same for all slots of a pass, so they are found before the slots are listed.
    key = [F.lit(seed), F.col("source"), F.col("turn")]
    begin, end = F.greatest("first", F.col("turn") * F.col("blocks")), F.least("last", (F.col("turn") + 1) * F.col("blocks") - 1)
    slots = turns.withColumn("rounds", _rounds(F.col("blocks"), *key)).withColumn("slot", F.explode(F.sequence(begin, end)))
    block = _swapped(F.pmod("slot", "blocks"), F.col("blocks"), F.col("rounds"), *key)
    return slots.select("shard", "source", "slot", block.alias("block"))


class Mix(NamedTuple):
    """A mix of sources.

    ``blocks`` has a row for each block of the mix: ``shard``, ``place`` (a pseudorandom number; the
    blocks of a shard are in its order), ``source`` and ``parts``, the stretches of documents that it
    holds, in their order: ``at`` (the stretch's first word within the block), ``first`` (the same word
    within the document), ``words``, ``document`` and ``row``, which is the input row with the stretch
    as its text.

    ``documents`` has a row for each input row: ``document`` (null without words), ``key``, ``size``,
    ``source_size`` and ``target``.

    ``slices`` holds the same as ``blocks`` and moves the texts once less, but some blocks have their
    parts in several rows.
    """

    blocks: DataFrame
    documents: DataFrame
    slices: DataFrame

    @property
    def parts(self) -> DataFrame:
        """A row for each stretch of a document in a block."""
        return self.slices.select("shard", "place", F.inline("parts"))


def make_mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17,
    key: str = "doc_id", text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS,
) -> Mix:
    """Pack the documents into blocks and draw the mix from them.

    Words are packed into blocks of ``block_words`` (a multiple of ``BLOCK_WORDS``) without regard to
    where documents end; the last block of a source may be shorter. A source comes within a block of
    its target. A null source is a source of its own. Repeated rows are documents of their own.
    ``docs`` is read twice and must not change.
    """
    if block_words < 1 or block_words % BLOCK_WORDS:
        raise ValueError(f"block_words must be a multiple of {BLOCK_WORDS}, not {block_words}")
    group = F.pmod(F.xxhash64(docs[key]), F.lit(ORDER_GROUPS))
    # A null source gets a name behind all others, which begin with a smaller character.
    name = F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit(">"))
    same = [name.alias("source"), group.alias("group"), F.xxhash64(*(docs[c] for c in docs.columns)).alias("content")]
    size = F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long")
    rows = written(docs.select(docs[key].alias("key"), size.alias("size"), *same))
    groups = rows.groupBy("source", "group").agg(F.sum("size").alias("words"))
    sizes = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("source_size") > 0, F.round(blocks * F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = written(source_targets(sizes, weights, share, most).withColumns({"blocks": blocks, "slots": slots}))

    # Documents of a source follow each other group by group, so no task orders a whole source.
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    begins = groups.select("source", "group", "words", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin"))
    within = Window.partitionBy("source", "group").orderBy("key", "size", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("size").over(within)).join(begins.drop("words"), ["source", "group"])
    placed = written(placed.select("key", "source", "group", "content", "size", (F.col("begin") + F.col("end") - F.col("size")).alias("start")))

    # Equal rows have one text here and a place each among the documents.
    others = F.struct(*(docs[c] for c in docs.columns if c != text))
    texts = docs.select(*same, others.alias("others"), docs[text].alias("text"))
    texts = texts.repartition("source", "group").dropDuplicates(["source", "group", "content"])
    # Words before the text stand for those of earlier documents in its first piece.
    before = F.pmod("start", F.lit(BLOCK_WORDS)).cast("int")
    pieces = F.regexp_extract_all(F.concat(F.repeat(F.lit("x "), before), F.col("text")), F.lit(PIECE), F.lit(0))
    stop = F.col("start") + F.col("size")

    def cut(pieces: Column) -> Column:
        number = lambda word: (F.floor(word / BLOCK_WORDS) - F.floor(F.col("start") / BLOCK_WORDS) + 1).cast("int")

        def stretch(block: Column) -> Column:
            begin, end = F.greatest("start", block * block_words), F.least(stop, (block + 1) * block_words)
            own = F.array_join(F.slice(pieces, number(begin), number(end - 1) - number(begin) + 1), "")
            own = F.when(begin == F.col("start"), F.substring(own, 2 * before + 1, F.length(own))).otherwise(own)
            return F.struct(
                block.alias("block"), (begin - block * block_words).alias("at"), (begin - F.col("start")).alias("first"),
                (end - begin).alias("words"), own.alias("text"),
            )

        return F.transform(F.sequence(F.floor(F.col("start") / block_words), F.floor((stop - 1) / block_words)), stretch)

    # As an element of an array, the pieces are found once for all blocks.
    parts = F.explode(F.element_at(F.transform(F.array(pieces), cut), 1))
    document = F.struct("source", "start").alias("document")
    parts = placed.where("size > 0").repartition("source", "group").join(texts, ["source", "group", "content"]).select(
        "source", "group", document, "others", parts.alias("part"))
    row = F.struct(*((F.col("part.text") if c == text else F.col("others")[c]).alias(c) for c in docs.columns))
    part = F.struct("part.at", "part.first", "part.words", "document", row.alias("row"))
    in_order = F.array_sort(F.collect_list(part), lambda x, y: (x["at"] - y["at"]).cast("int"))
    block = F.col("part.block").alias("block")
    drawn = drawn_blocks(sources.select("source", "blocks", "slots"), seed)
    drawn = drawn.select("source", "block", "shard", F.xxhash64(F.lit(seed), "source", "slot").alias("place"))
    # The packed blocks stay where they are; only the numbers of the drawn ones move to them.
    packed = parts.groupBy("source", block).agg(in_order.alias("parts"))
    # A group's documents follow each other, so only its first and last block have parts in other groups.
    sliced = parts.groupBy("source", "group", block).agg(in_order.alias("parts"))
    ends = F.col("begin") + F.col("words") - 1
    held = begins.where("words > 0").select(
        "source", "group", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor(ends / block_words))).alias("block"))
    drawn_slices = drawn.join(held, ["source", "block"]).repartition("source", "group")
    documents = placed.join(sources.select("source", "source_size", "target"), "source")
    columns = ["shard", "place", "source", "parts"]
    return Mix(
        packed.join(drawn, ["source", "block"]).select(columns),
        documents.select(F.when(F.col("size") > 0, document).alias("document"), "key", "size", "source_size", "target"),
        sliced.join(drawn_slices, ["source", "group", "block"]).select(columns),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17,
    key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """Write the mix and list how much of each document it holds.

    Returns one row per input row: the key, ``size`` (words; a null text has none), ``source_size``,
    ``target`` (words the mix takes from its source), ``taken`` (words it takes of this document,
    repeats counted; at most ``most`` rounded up times its size) and ``copies`` (how often it takes
    the block where the document begins). Other columns are left out.
    """
    mix = make_mix(docs, weights, share, most, seed, key, text, source)
    # The texts lie by source and group. Joins by further columns leave them there with this setting.
    conf, setting = docs.sparkSession.conf, "spark.sql.requireAllClusterKeysForCoPartition"
    before = conf.get(setting)
    conf.set(setting, "false")
    try:
        mix = mix._replace(slices=written(mix.slices, compression="zstd"))
    finally:
        conf.set(setting, before)
    taken = mix.parts.groupBy("document").agg(F.sum("words").alias("taken"), F.count_if(F.col("first") == 0).alias("copies"))
    return mix.documents.join(taken, "document", "left").select(
        F.col("key").alias(key), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("copies", F.lit(0)).alias("copies"),
    )
