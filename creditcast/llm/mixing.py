"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal token counts. The mix is a sequence of slots. Slot ``i`` lies at the
golden-ratio lattice point ``i * g mod n`` and belongs to the source whose
share of the cumulative weights holds that point, so every stretch of the mix
has close to the target proportions. The k-th slot of a source carries its
k-th block; a source that is taken more than once starts over.

Defined results: a missing text has no words; a missing source is a source of
its own, last in order; documents without words take part with 0 words taken;
repeated rows count as separate documents; an empty table gives an empty plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from creditcast.llm.storage import stored
from creditcast.llm.wording import count_words, first_words

#: Slots that one window partition ranks.
SLOTS_PER_CHUNK = 1 << 16
#: Documents that one window partition lays end to end, on average.
DOCUMENTS_PER_BUCKET = 1 << 12
#: Beyond this many slots the lattice points would leave 64-bit integers.
MOST_SLOTS = 1 << 31


@dataclass(frozen=True)
class SourceShare:
    """One source in the mix; all sizes in tokens."""

    source: str | None
    size: int
    target: float

    @property
    def tokens(self) -> int:
        """Whole tokens that the mix takes."""
        return round(self.target)


def share_targets(
    sizes: Sequence[int], weights: Sequence[float], most_repeats: float
) -> list[float]:
    """Split the total of ``sizes`` by weight, none above ``most_repeats`` times its size.

    What a capped source leaves over is shared again by weight among the others.
    """
    total, targets = float(sum(sizes)), [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        rest = total - sum(t for i, t in enumerate(targets) if i not in free)
        weight = sum(weights[i] for i in free)
        share = {i: rest * weights[i] / weight for i in free}
        full = {i for i in free if share[i] > most_repeats * sizes[i]}
        for i in full or free:
            targets[i] = most_repeats * sizes[i] if full else share[i]
        free = free - full if full else set()
    return targets


def lattice_step(n: int) -> int:
    """The step nearest to ``n`` over the golden ratio that shares no factor with ``n``."""
    step = max(1, round(n * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, n) != 1:
        step += 1
    return step


def slot_schedule(spark: SparkSession, slots: Sequence[int]) -> DataFrame:
    """Deal ``sum(slots)`` slots out to sources, source ``i`` getting ``slots[i]``.

    Returns slot, source_no and rank (0 for a source's first slot).
    """
    n = sum(slots)
    ends = [sum(slots[: i + 1]) for i in range(len(slots))]
    point = (F.col("slot") * F.lit(lattice_step(n) if n else 1)) % F.lit(max(n, 1))
    ends_column = F.array(*[F.lit(e).cast("long") for e in ends]) if ends else F.lit(None).cast("array<long>")
    dealt = (
        spark.range(n)
        .withColumnRenamed("id", "slot")
        .withColumn("point", point)
        .select(
            "slot",
            F.size(F.filter(ends_column, lambda end: end <= F.col("point"))).alias("source_no"),
            F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"),
        )
    )
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("source_no", "chunk")
        .agg(F.count("*").alias("here"))
        .select("source_no", "chunk", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("source_no", "chunk").orderBy("slot")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["source_no", "chunk"])
        .select("slot", "source_no", (F.col("offset") + F.col("place")).alias("rank"))
    )


def end_to_end(documents: DataFrame, n_documents: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and add ``start``, the tokens before each.

    Sums run over hash buckets first, so no task holds a whole source.
    """
    bits = max(0, math.ceil(math.log2(max(1, n_documents / DOCUMENTS_PER_BUCKET))))
    mixed = documents.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "bucket", F.shiftright("draw", 64 - bits) if bits else F.lit(0).cast("long")
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        mixed.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("here"))
        .select("source_no", "bucket", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("offset"))
    )
    before = (
        Window.partitionBy("source_no", "bucket")
        .orderBy("draw", "doc_id", "row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        mixed.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("offset") + F.col("inside"))
        .drop("draw", "bucket", "offset", "inside")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1.0, 2.0, 3.0),
    most_repeats: float = 3.0,
    block_tokens: int = 4096,
    seed: int = 17,
    row_no: str | None = None,
) -> DataFrame:
    """Plan a mix as large as ``documents`` (doc_id, text, source).

    Sources in code-point order, a missing one last, take ``weights`` in turn.
    The list of sources passes through the driver; it is the mix's recipe and
    small by nature. Returns a row per document: doc_id, source, size,
    source_size, target (its source's tokens in the mix), taken (the
    document's tokens in the mix, repeats counted) and first_slot (where the
    mix first takes it, null if never). If ``row_no`` names a column that numbers
    the rows, the plan has it too, as row_no.
    """
    spark = documents.sparkSession
    sized = stored(
        documents.select(
            "doc_id",
            "source",
            count_words(F.col("text")).alias("size"),
            (F.col(row_no) if row_no else F.monotonically_increasing_id()).alias("row_no"),
        ),
        "mix_sizes",
    )
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], most_repeats)
    shares = [SourceShare(r["source"], r["size"], t) for r, t in zip(found, targets, strict=True)]
    block = max(block_tokens, math.ceil(most_repeats * sum(sizes) / MOST_SLOTS))

    recipe, slots = [], []
    for number, share in enumerate(shares):
        blocks = math.ceil(share.size / block)
        passes, rest = divmod(share.tokens, share.size) if share.size else (0, 0)
        slots.append(passes * blocks + math.ceil(rest / block))
        recipe.append((number, share.source, share.size, share.target, blocks, passes, rest))
    sources = spark.createDataFrame(
        recipe,
        "source_no int, source string, source_size long, target double, blocks long, passes long, rest long",
    )

    # The tokens of a slot: those of its block, the last slot only up to the target.
    begins = F.col("block") * block
    schedule = (
        slot_schedule(spark, slots)
        .join(F.broadcast(sources), "source_no")
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .withColumn("ends", F.when(F.floor(F.col("rank") / F.col("blocks")) < F.col("passes"), F.col("source_size")).otherwise(F.col("rest")))
        .select("source_no", "block", "slot", F.least(begins + block, "ends").alias("until"))
    )
    numbered = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "row_no", sized["source"], "source_no", "size", "source_size", "target"
    )
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = end_to_end(numbered, sum(r["n"] for r in found), seed).withColumn(
        "block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / block), last)))
    )
    taken = F.when(
        F.col("until").isNotNull(),
        F.least(F.col("start") + F.col("size"), "until") - F.greatest("start", begins),
    )
    return (
        pieces.join(schedule, ["source_no", "block"], "left")
        .withColumn("part", F.greatest(F.coalesce(taken, F.lit(0)), F.lit(0)))
        .groupBy("row_no", "doc_id", "source", "size", "source_size", "target")
        .agg(F.sum("part").alias("taken"), F.min(F.when(F.col("part") > 0, F.col("slot"))).alias("first_slot"))
        .drop(*([] if row_no else ["row_no"]))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """Carry out the mix of ``mix_sources``: the rows of ``documents``, as often as the mix takes them.

    A document taken 2.4 times comes out twice whole and once cut after the words
    that are left; only the last document of a source is ever cut, so the words per
    source are those of the plan. All columns stay, and ``mix`` tells how a row was
    taken: size, target, taken, first_slot (as in the plan), copy (from 1) and words
    (those of this row). An input column named ``mix`` gives way to it. Where a text
    is cut, ``n_chars`` follows if there is one. Documents that the mix never takes
    are left out.
    """
    columns = [c for c in documents.columns if c != "mix"]
    numbered = stored(
        documents.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*columns).alias("row")),
        "numbered_documents",
    )
    plan = mix_sources(numbered.select("row_no", "row.doc_id", "row.text", "row.source"), row_no="row_no", **options)
    copies = (
        plan.filter("taken > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
        .withColumn("words", F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")))
        .select("row_no", F.struct("size", "target", "taken", "first_slot", "copy", "words").alias("mix"))
    )
    cut = F.col("row").withField("text", first_words(F.col("row.text"), F.col("mix.words")))
    if "n_chars" in columns:
        cut = cut.withField("n_chars", F.length(cut["text"]).cast(documents.schema["n_chars"].dataType))
    whole_row = F.col("mix.words") == F.col("mix.size")
    return (
        numbered.join(copies, "row_no")
        .select(F.when(whole_row, F.col("row")).otherwise(cut).alias("row"), "mix")
        .select("row.*", "mix")
    )
