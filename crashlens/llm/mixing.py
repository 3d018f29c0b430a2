"""Mixing sources of text to target weights, in blocks of words.

The documents of a source stand one after the other and are cut into blocks of a fixed number of
words. The mix is a row of slots, one block each, dealt to output shards. A source's target sets
how many slots it gets; a pseudorandom permutation spreads them, so the number of blocks of each
source in a shard is a multinomial draw, given that the totals come out as planned. A second
permutation per source and pass decides which block fills which slot. Blocks are then joined to
their slots by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
#: Documents of one source whose word counts one task adds up.
RUN_DOCUMENTS = 10_000
SHUFFLE_ROUNDS = 16
#: Slots that one task fills.
TASK_SLOTS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _shuffled(index: Column, size: Column, *keys: Column, backwards: bool = False) -> Column:
    """A pseudorandom permutation of ``0 .. size - 1`` chosen by ``keys``, at ``index``.

    In each round a number either stays or changes places with its partner, and both of a pair
    look at the same hash to decide. Every round undoes itself, so the rounds in reverse order
    give the inverse permutation.
    """
    rounds = F.sequence(F.lit(0), F.lit(SHUFFLE_ROUNDS - 1))

    def step(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) + size - at, size)
        swap = F.xxhash64(F.greatest(at, partner), turn, *keys) % 2 == 0
        return F.when(swap, partner).otherwise(at)

    return F.reduce(F.reverse(rounds) if backwards else rounds, index.cast("long"), step)


def source_targets(sources: DataFrame, total: float, most: float = 2.0) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with ``target``, in words.

    ``total`` is shared by weight. A target stops at ``most`` times the size of its source; what
    is over is shared again among the rest by weight, until none is above its limit. If all
    sources reach their limits, the targets add up to less than ``total``.
    """
    limit = F.col("source_size") * most
    share = 0.0
    while True:
        full = F.col("weight") * share >= limit
        sums = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weights"),
        ).first()
        wider = max(share, (total - sums["fixed"]) / sums["weights"]) if sums["weights"] > 0 else float("inf")
        if wider == share or sums["weights"] <= 0:
            break
        share = wider
    target = limit if share == float("inf") else F.least(limit, F.col("weight") * share)
    return sources.withColumn("target", F.when(F.col("weight") > 0, target).otherwise(0.0).cast("double"))


def source_key(source: Column) -> Column:
    """A join key that tells a missing source from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


class Mix:
    """The plan of one mix: which block of which source fills which slot.

    ``docs`` needs ``doc_id, source`` and a column ``words`` (long); any others are carried along
    and must not start with ``mix_``. ``sources`` has ``source, source_size, target``.
    """

    def __init__(self, docs: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0):
        self.block_words = block_words
        self.seed = F.lit(seed)
        blocks = F.ceil(F.col("source_size") / block_words)
        slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0)
        # One row per source; their running total numbers the slots of the whole mix.
        so_far = Window.orderBy("mix_source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        planned = sources.select(
            source_key(F.col("source")).alias("mix_source"),
            blocks.cast("long").alias("mix_blocks"),
            slots.cast("long").alias("mix_slots"),
        )
        self.sources = stored(planned.withColumn("mix_end", F.sum("mix_slots").over(so_far)), "mix-sources")
        self.slots = self.sources.agg(F.max("mix_end").alias("n")).first()["n"] or 0
        self.docs = self._lined_up(docs)

    def _lined_up(self, docs: DataFrame) -> DataFrame:
        """``docs`` with its place among the words of its source, ``mix_at``.

        The documents of a source are split into runs, so that a large source is summed by many
        tasks; the lengths of the runs are then put end to end.
        """
        runs = docs.count() // RUN_DOCUMENTS + 1
        dealt = docs.withColumn("mix_source", source_key(F.col("source"))).withColumn(
            "mix_run", F.pmod(F.xxhash64("doc_id", "words"), F.lit(runs))
        )
        before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        lengths = dealt.groupBy("mix_source", "mix_run").agg(F.sum("words").alias("mix_length"))
        starts = lengths.select(
            "mix_source",
            "mix_run",
            F.coalesce(F.sum("mix_length").over(before("mix_source").orderBy("mix_run")), F.lit(0)).alias("mix_start"),
        )
        run = ["mix_source", "mix_run"]
        within = F.coalesce(F.sum("words").over(before(*run).orderBy("doc_id", "words")), F.lit(0))
        number = F.row_number().over(Window.partitionBy(*run).orderBy("doc_id", "words"))
        return (
            dealt.withColumn("mix_within", within)
            .withColumn("mix_number", number)
            .join(starts, run)
            .withColumn("mix_at", F.col("mix_start") + F.col("mix_within"))
            .drop("mix_start", "mix_within")
        )

    def placements(self, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
        """The mix itself: ``shard, position, mix_source, mix_block``, one row per slot."""
        slots = self.sources.sparkSession.range(0, self.slots, 1, self.slots // TASK_SLOTS + 1)
        drawn = slots.withColumn("draw", _shuffled(F.col("id"), F.lit(self.slots), self.seed))
        # A source owns a range of draws. Both sides name the stretches of draws that they touch,
        # so that the range can be found by an equality join.
        stretch = max(1, self.slots // 1024)
        owners = self.sources.where("mix_slots > 0").withColumn("mix_first", F.col("mix_end") - F.col("mix_slots"))
        owners = owners.withColumn(
            "stretch",
            F.explode(F.sequence(F.floor(F.col("mix_first") / stretch), F.floor((F.col("mix_end") - 1) / stretch))),
        )
        owned = drawn.withColumn("stretch", F.floor(F.col("draw") / stretch)).join(owners, "stretch")
        owned = owned.where((F.col("draw") >= F.col("mix_first")) & (F.col("draw") < F.col("mix_end")))
        turn = F.col("draw") - F.col("mix_first")
        blocks = F.col("mix_blocks")
        block = _shuffled(turn % blocks, blocks, self.seed, F.col("mix_source"), F.floor(turn / blocks))
        return owned.select(
            F.floor(F.col("id") / shard_blocks).alias("shard"),
            (F.col("id") % shard_blocks).alias("position"),
            "mix_source",
            block.alias("mix_block"),
        )

    def pieces(self) -> DataFrame:
        """``docs``, one row for each block that a document reaches into.

        ``mix_skip`` words of the document come before the piece and ``mix_words`` are in it. A
        document without words has one row, with a NULL block.
        """
        size, at = F.lit(self.block_words), F.col("mix_at")
        end = at + F.col("words")
        reached = F.when(F.col("words") > 0, F.sequence(F.floor(at / size), F.floor((end - 1) / size)))
        first = F.greatest(at, F.col("mix_block") * size)
        return (
            self.docs.withColumn("mix_block", F.explode_outer(reached))
            .withColumn("mix_skip", first - at)
            .withColumn("mix_words", F.least(end, (F.col("mix_block") + 1) * size) - first)
        )

    def times_used(self, block: Column) -> Column:
        """How often the mix uses a block, for rows that have the columns of ``sources``."""
        blocks, slots = F.col("mix_blocks"), F.col("mix_slots")
        passes = F.floor(slots / blocks)
        turn = _shuffled(block, blocks, self.seed, F.col("mix_source"), passes, backwards=True)
        return passes + F.when(turn < slots % blocks, 1).otherwise(0)


def weighted_sources(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, source_size, weight`` of documents with a column ``words``.

    The weights go to the sources in code point order, a missing source last, and repeat.
    """
    sizes = docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    # One row per source, not per document.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    return sizes.withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> tuple[Mix, DataFrame]:
    """A mix of ``share`` times the words of ``docs``, and its table of sources."""
    sources = stored(weighted_sources(docs, weights), "source-sizes")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first()["n"]
    targets = stored(source_targets(sources, share * total, most), "source-targets")
    return Mix(docs, targets, seed=seed), targets


def mixed_blocks(docs: DataFrame, mix: Mix, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The text of the mix: ``shard, position, source, text``, one row per slot.

    ``docs`` is what ``mix`` was made from and must carry ``text``. Words are joined by a space.
    """
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    piece = F.array_join(F.slice(words, (F.col("mix_skip") + 1).cast("int"), F.col("mix_words").cast("int")), " ")
    pieces = mix.pieces().where(F.col("mix_block").isNotNull())
    pieces = pieces.select("mix_source", "mix_block", "source", F.struct("mix_at", piece.alias("text")).alias("piece"))
    blocks = pieces.groupBy("mix_source", "mix_block").agg(
        F.first("source").alias("source"),
        F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda p: p.text), " ").alias("text"),
    )
    placed = mix.placements(shard_blocks).join(blocks, ["mix_source", "mix_block"])
    return placed.select("shard", "position", "source", "text")


def words_taken(mix: Mix) -> DataFrame:
    """``doc_id, source, size, taken``: the words that the mix takes from each document."""
    uses = mix.placements().groupBy("mix_source", "mix_block").agg(F.count(F.lit(1)).alias("uses"))
    pieces = mix.pieces().join(uses, ["mix_source", "mix_block"], "left")
    return pieces.groupBy("mix_source", "mix_run", "mix_number", "doc_id", "source", F.col("words").alias("size")).agg(
        F.coalesce(F.sum(F.col("mix_words") * F.col("uses")), F.lit(0)).alias("taken")
    )


def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with whole documents repeated or left out so that sources meet their targets.

    A document appears as often as the mix uses the block in which it begins. Documents without
    words have nothing to give to a mix and are left out. Columns named ``words`` or starting
    with ``mix_`` are kept aside and come back unchanged.
    """
    carried = docs.select("doc_id", "source", F.struct("*").alias("document"), word_count(F.col("text")).alias("words"))
    counted = stored(carried.select("doc_id", "source", "words"), "word-counts")
    sources = stored(weighted_sources(counted, options.pop("weights", (3, 1, 2))), "source-sizes")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first()["n"]
    targets = source_targets(sources, options.pop("share", 1.5) * total, options.pop("most", 2.0))
    mix = Mix(carried, targets, **options)
    begun = mix.docs.where("words > 0").join(mix.sources, "mix_source")
    times = mix.times_used(F.floor(F.col("mix_at") / mix.block_words))
    copies = F.when(times > 0, F.sequence(F.lit(1).cast("long"), times))
    return begun.withColumn("copy", F.explode(copies)).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150 % of all words takes from each document."""
    docs = documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mix, targets = plan_mix(stored(docs, "word-counts"))
    taken = words_taken(mix).withColumn("mix_source", source_key(F.col("source")))
    of_source = targets.select(source_key(F.col("source")).alias("mix_source"), "source_size", "target")
    return taken.join(of_source, "mix_source").select("doc_id", "size", "source_size", "target", "taken", "source")
