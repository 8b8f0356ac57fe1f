"""Deal documents into shards of nearly equal size without parting equal texts.

Groups of equal texts lie in the order of a hash of the text. The smallest
shard capacity that suffices is found by binary search, with a greedy check of
each candidate, and the order is cut there. As shards are ranges of the hash, a
document's shard follows from its text alone, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import documents, numbered, stored

FIRST_BITS = 12
MORE_BITS = 8
#: Groups that are fetched one by one instead of being summed in finer blocks.
FETCHED_GROUPS = 50_000


@dataclass(frozen=True)
class Block:
    """Neighbouring groups whose hashes share their first ``bits`` bits."""

    start: int
    bits: int
    size: int
    largest: int
    groups: int


def text_place(text: Column | str = "text") -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _blocks(groups: DataFrame, bits: int, inside: list[Block]) -> list[Block]:
    """Sum the groups by the first ``bits`` bits of their hash, within the given blocks of one width."""
    if inside:
        width = 64 - inside[0].bits
        groups = groups.where(F.shiftright("place", width).isin([b.start >> width for b in inside]))
    prefix = F.shiftright("place", 64 - bits) if bits < 64 else F.col("place")
    rows = groups.groupBy(prefix.alias("prefix")).agg(
        F.sum("size").alias("size"), F.max("size").alias("largest"), F.count(F.lit(1)).alias("groups")
    )
    return [Block(r.prefix << (64 - bits), bits, int(r.size), int(r.largest), r.groups) for r in rows.collect()]


def _cuts(blocks: list[Block], capacity: int, shards: int, divisible: bool) -> list[int] | None:
    """Fill shards greedily in order; the blocks at which new shards start, or None if they do not suffice.

    A group larger than the capacity takes a shard for itself, as no plan can
    part it. A block of several groups either may be cut anywhere, which no real
    plan beats, or stays whole, which a real plan can always do.
    """
    cuts, filled = [], 0
    for i, block in enumerate(blocks):
        size = block.size
        if block.groups > 1 and divisible:
            size -= block.largest if block.largest > capacity else 0
            filled += size
            while filled > capacity:
                filled -= capacity
                cuts.append(i)
        else:
            if block.groups > 1 and size > capacity:
                return None
            if filled and filled + size > capacity:
                cuts.append(i)
                filled = 0
            filled += size
        if len(cuts) >= shards:
            return None
    return cuts


def _least_capacity(blocks: list[Block], shards: int, divisible: bool) -> int:
    low, high = 0, sum(b.size for b in blocks)
    while low + 1 < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _cuts(blocks, middle, shards, divisible) is not None else (middle, high)
    return high


def plan_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The hashes at which shards 1, 2, ... start. ``groups``: a stored table of place and size.

    The driver sees sums of blocks. Only blocks in which a cut may fall are
    looked at more closely, so what it holds does not grow with the groups.
    """
    blocks = sorted(_blocks(groups, FIRST_BITS, []), key=lambda b: b.start)
    while True:
        sure = _least_capacity(blocks, shards, divisible=False)
        hoped = _least_capacity(blocks, shards, divisible=True)
        cuts = _cuts(blocks, sure, shards, divisible=False) or []
        if sure == hoped:
            break
        early = _cuts(blocks, hoped, shards, divisible=True) or []
        spans = [range(min(a, b), max(a, b) + 1) for a, b in zip(cuts, early)]
        spans += [range(max(0, i - 1), i + 1) for i in cuts + early]
        open_blocks = [blocks[i] for i in sorted({i for span in spans for i in span}) if blocks[i].groups > 1]
        open_blocks += [b for b in blocks if b.groups > 1 and b.largest > hoped and b not in open_blocks]
        if not open_blocks:
            break
        finer: list[Block] = []
        fetch = sum(b.groups for b in open_blocks) <= FETCHED_GROUPS
        for bits in sorted({b.bits for b in open_blocks}):
            finer += _blocks(groups, 64 if fetch else min(64, bits + MORE_BITS), [b for b in open_blocks if b.bits == bits])
        blocks = sorted([b for b in blocks if b not in set(open_blocks)] + finer, key=lambda b: b.start)
    return [blocks[i].start for i in cuts]


def shard_of(cuts: list[int], text: Column | str = "text") -> Column:
    """The shard of a text: how many cuts lie at or before its hash."""
    place, shard = text_place(text), F.lit(0)
    for cut in cuts:
        shard = shard + (place >= F.lit(cut).cast("long")).cast("int")
    return shard


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give each row of ``docs`` a shard and a place in it.

    A document's size is the UTF-8 bytes of its text plus 8; a null text counts
    as empty. The largest shard is as small as whole groups of equal texts
    allow in this order. Returns a row per input row, repeated ones too: doc_id,
    size, text_crc32, shard, slot (from 0 without gaps). With fewer groups than
    shards, the last shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), text_place().alias("place"),
        ),
        "document_sizes",
    )
    cuts = plan_cuts(stored(facts.groupBy("place").agg(F.sum("size").alias("size")), "text_groups"), shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("place") >= F.lit(cut).cast("long")).cast("int")
    return numbered(facts.withColumn("shard", shard), "shard", ["doc_id", "place"], "slot").drop("place")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 24 of nearly equal bytes."""
    return shard_documents(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
