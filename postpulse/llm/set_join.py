"""Find documents with nearly the same words: an exact join on the Jaccard similarity of word shingles.

Shingle hashes are dealt into segments by their value. Two sets that differ in few
shingles agree in some segment, or differ there by a single shingle. How many
segments there are, and in which of them sets that lack one shingle are indexed
too, is chosen for each band of set sizes by its cost. Documents that agree in a
segment are verified on their shingles.

Many documents may agree in the same segment. They are first compared with one of
them; only those that this leaves in different groups are compared with each other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.buckets import PACKED, bucket_count, by_bucket, mixed, packed
from postpulse.llm.components import components
from postpulse.llm.tables import documents, map_texts, stored, with_ids, without_ids
from postpulse.llm.tokens import slabs

REMEMBERED_WORDS = 300_000
#: Text whose signatures one bucket holds.
BUCKET_BYTES = 16_000_000
#: Segments beyond the fewest that suffice, as a share; a set leaves out as many of its shortest ones.
SPARE = 0.15
#: Cost of a segment of at most one shingle, which unrelated texts may share, in signatures; and where
#: sets that lack one shingle are indexed.
SHORT_COST, SHORT_DELETION_COST = 10, 1000
ENTRY = np.dtype([("key", "<u4"), ("node", "<u8")])
#: Pairs are sifted by at least so many bits before their shingles are compared; larger sets have more, two for each
#: shingle. Members of a large group are first sifted by this number.
PARITY_BITS = 512
#: Shingles for which so many bits tell unlike sets apart. Larger sets also carry wider parities into their groups.
PARITY_SHINGLES = 900
#: Earlier groups of a set in which a pair is looked for, so as not to compare it again.
EARLIER_GROUPS = 64
#: Members of a group that are compared with as many others in one go.
BLOCK_ROWS = 1000
GROUPS = ("group", "members", "signatures", "node", "pivot")
_FACTORS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


class ShingleHashes(dict):
    """Sorted distinct hashes of a text's word shingles; words are hashed once.

    Words lie between ASCII white space, with A-Z in lower case. A text with fewer words than a shingle is
    one shingle; a text without words has none.
    """

    def __init__(self, words: int):
        super().__init__()
        self.words = words

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if len(words) < self.words:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        count = len(words) - self.words + 1
        return np.unique(mixed(sum(hashes[i : i + count] * _FACTORS[i] for i in range(self.words))))


def _differences(total: int, percent: int) -> int:
    """The most shingles that two similar sets of ``total`` shingles together do not share."""
    return total * (100 - percent) // (100 + percent)


@functools.cache
def bands(percent: int, largest: int = 2**40) -> np.ndarray:
    """The smallest size of each band. A set's similar sets lie in its band or a neighbouring one."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@functools.cache
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """For a band: the number of segments, how many of them also index sets lacking a shingle, and the spare.

    Similar sets agree in segments of a total weight above ``spare``; segments
    with deletions weigh 2, others 1. A set leaves out its shortest plain segments,
    all those of a length or none, as long as their number stays within its part of
    the spare; so the segments in which two similar sets agree are never all left out.
    """
    starts = bands(percent)
    most = _differences(2 * int(starts[band + 1] - 1), percent)
    if most == 0:
        return 0, 0, 0
    size = max(1, int(starts[band]) * percent // 100)
    plain_spare = int(np.ceil(SPARE * most + 1)) if most > 1 else 0
    deletions = np.arange((most + 2) // 2 + 1)
    plain = np.maximum(most + 1 + plain_spare - 2 * deletions, 0)
    segments = plain + deletions
    mean = size / segments
    short = (1 + mean) * np.exp(-mean)
    cost = plain * (1 + SHORT_COST * short) + deletions * (1 + mean + SHORT_DELETION_COST * short)
    cost[2 * deletions + plain < most + 1] = np.inf
    best = int(cost.argmin())
    return int(segments[best]), int(deletions[best]), int(2 * deletions[best] + plain[best] - most - 1)


def signatures(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of which two sets share at least one if they are similar but not equal, and how many more of them
    the set could leave out. That number is a fixed part of the spare, as a similar set may leave out more short
    segments than this one."""
    size, room = len(hashes), 2**31
    if not size:
        return hashes, 0
    starts = bands(percent)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    parts = mixed(hashes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(parts, dtype=np.uint64)])
    found = []
    for band in (own, own + 1):
        if band > own and size * 100 // percent < starts[band]:
            break
        segments, deletions, spare = allocation(band, percent)
        if not segments:
            continue
        segment = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        count = np.bincount(segment, minlength=segments)
        ends = np.cumsum(count)
        salt = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        whole = sums[ends] - sums[ends - count]
        shorter = np.cumsum(np.bincount(count[deletions:], minlength=1))
        common = 0 if deletions else spare // 2
        kept = count >= np.searchsorted(shorter, spare - common, side="right")
        room = min(room, common)
        kept[:deletions] = True
        found.append(mixed((whole ^ salt)[kept]))
        if deletions:
            inside = slice(0, ends[deletions - 1])
            found.append(mixed((whole[segment[inside]] - parts[inside]) ^ salt[segment[inside]]))
    return (np.concatenate(found), room) if found else (hashes[:0], 0)


def _describe(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the shingle set; null for texts without words), the signatures that the
    set could leave out, and its parity."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = ShingleHashes(words)
        for batch in batches:
            sets = [shingles.of(text) for text in batch["text"]]
            nodes = [int(_node(s).view(np.int64)) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": list(map(len, sets)), "node": pd.array(nodes, "Int64"),
                "room": [signatures(s, percent)[1] for s in sets], "parity": [_parity(s).view(np.int64) for s in sets],
                "sieve": [_parity(s, PARITY_BITS).view(np.int64) for s in sets], "wide": [_wide_parity(s).view(np.int64) for s in sets],
            })

    return map_texts(docs, describe, "doc_id long, n_shingles long, node long, room long, parity array<long>, sieve array<long>, wide array<long>")


def _node(hashes: np.ndarray) -> np.uint64:
    return mixed(np.array([mixed(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))], np.uint64))[0]


def _parity(hashes: np.ndarray, size: int | None = None) -> np.ndarray:
    """Bits that tell whether an odd number of hashes fall on them. Two sets' bits differ in no more places
    than the sets have shingles that they do not share. There are two bits or more for each hash, so that unlike
    sets of any size differ in many places."""
    size = size or max(PARITY_BITS, 1 << (2 * len(hashes) - 1).bit_length())
    bits = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1
    return np.packbits(bits).view(np.uint64)


def _wide_parity(hashes: np.ndarray) -> np.ndarray:
    """The fewest bits that tell a set of this size from unlike ones; none where ``PARITY_BITS`` do."""
    times = (len(hashes) - 1) // PARITY_SHINGLES
    return _parity(hashes, PARITY_BITS << times.bit_length()) if times > 0 else np.zeros(0, np.uint64)


def _entries(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = ShingleHashes(words)
        for batch in batches:
            for slab in slabs((text for text in batch["text"] if isinstance(text, str)), 6_000_000):
                keys, records, seen = [], [], set()
                for text in slab:
                    hashes = shingles.of(text)
                    if not len(hashes) or (node := int(_node(hashes))) in seen:
                        continue
                    seen.add(node)
                    key, _ = signatures(hashes, percent)
                    record = np.empty(len(key), ENTRY)
                    record["key"], record["node"] = key & np.uint64(0xFFFFFFFF), node
                    keys.append(key)
                    records.append(record)
                if keys:
                    yield packed(np.concatenate(keys), np.concatenate(records), buckets)

    return map_texts(docs.select("text"), index, PACKED)


def _agreeing(entries: np.ndarray) -> pd.DataFrame:
    """Groups of sets that share a signature, each group once, with the number of signatures: its members and, for
    each, the group's first one."""
    entries = entries[np.lexsort((entries["node"], entries["key"]))]
    first = np.ones(len(entries), bool)
    first[1:] = entries["key"][1:] != entries["key"][:-1]
    new = first.copy()
    new[1:] |= entries["node"][1:] != entries["node"][:-1]
    node, start = entries["node"][new], np.flatnonzero(first[new])
    count = np.diff(start, append=len(node))
    start, count = start[count > 1], count[count > 1]
    if not len(start):
        return pd.DataFrame({column: np.zeros(0, np.int64) for column in GROUPS})
    rows = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    members = np.add.reduceat(mixed(node[rows]), np.cumsum(count) - count)
    members, kept, times = np.unique(members, return_index=True, return_counts=True)
    start, count = start[kept], count[kept]
    rows = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    columns = np.repeat(members, count), np.repeat(count, count), np.repeat(times, count), node[rows], np.repeat(node[start], count)
    return pd.DataFrame({name: column.view(np.int64) for name, column in zip(GROUPS, columns)})


def _less_common(groups: DataFrame, firsts: DataFrame) -> DataFrame:
    """Take each set out of its most crowded groups, as many as it can spare.

    All sets rank groups alike, by their members. Of the signatures that two similar
    sets share, those left out by either are therefore all left out by one of them,
    which has fewer to spare than they share; so both stay in some group.
    Groups of two stay whole.
    """
    larger = F.col("members") > 2
    ranked = Window.partitionBy("node").orderBy(F.desc("members"), "group")
    crowded = groups.where(larger).groupBy("group", "members", "node").agg(F.sum("signatures").alias("signatures"), F.first("pivot").alias("pivot"))
    crowded = crowded.join(firsts.select("node", "room"), "node").withColumn("used", F.sum("signatures").over(ranked))
    return stored(groups.where(~larger).union(crowded.where("used > room").select(*groups.columns)), "compared_sets")


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` with the block of their group that they are in, and the component if the block has only one.

    Large components are cut into blocks of their own; small ones share blocks.
    """
    parts = rows.groupBy("group", "component").agg(F.count(F.lit(1)).alias("rows"))
    large = F.col("rows") >= block_rows
    small = parts.where(~large).groupBy("group").agg(F.sum("rows").alias("small_rows"))
    parts = parts.join(small, "group", "left").select(
        "group", "component", F.when(large, F.col("component")).alias("only"),
        F.ceil(F.when(large, F.col("rows")).otherwise(F.col("small_rows")) / block_rows).alias("blocks"),
    )
    salt = F.pmod(F.when(F.col("only").isNull(), F.xxhash64("component")).otherwise(F.xxhash64("node")), F.col("blocks"))
    return rows.join(parts, ["group", "component"]).withColumn("block", F.xxhash64(F.col("only").isNull(), "only", salt)).drop("blocks")


def _crossing(rows: DataFrame, percent: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of a group whose members lie in different components and may be similar.

    Members of a small group meet at once. In a large one, only blocks that hold different components
    meet, each two of them under a key of their own. Near copies
    share many groups; a pair is left out where both sets have one of the groups before this one in common,
    as it is compared there.

    No key has many more than ``block_rows`` rows on a side. Rows are therefore dealt out by key before they are
    joined, and stay so: were Spark to split both sides of a partition, each part of one would meet each part of
    the other in a task of its own.
    """
    before = Window.partitionBy("node").orderBy("group").rowsBetween(-EARLIER_GROUPS, -1)
    rows = stored(rows.withColumn("earlier", F.collect_list("group").over(before)), "crossing_sets")
    compared = ("node", "component", "size", "sieve", "wide", "earlier")

    def side(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        return table.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), *(F.col(c).alias(f"{name}_{c}") for c in compared))

    apart = sum(F.bit_count(F.col("a_sieve")[i].bitwiseXOR(F.col("b_sieve")[i])) for i in range(PARITY_BITS // 64))
    similar = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    similar &= apart * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)
    similar &= (F.size("a_wide") == 0) | (F.size("b_wide") == 0) | _alike("wide", percent)
    similar &= ~F.arrays_overlap("a_earlier", "b_earlier")
    differ, ordered = F.col("a_component") != F.col("b_component"), F.col("a_node") < F.col("b_node")

    small = rows.where(F.col("members") <= block_rows).repartition("group")
    same = F.col("a_group") == F.col("b_group")
    near = side(small, ["group"], "a").join(side(small, ["group"], "b").hint("merge"), [same, differ, ordered, similar])

    large = stored(_blocks(rows.where(F.col("members") > block_rows).drop("members"), block_rows), "blocks")
    blocks = large.select("group", "block", "only").distinct()
    low, high = (blocks.select("group", F.col("block").alias(k), F.col("only").alias(f"{k}_only")) for k in ("low", "high"))
    meet = low.join(high, "group").where("low <= high AND coalesce(low_only != high_only, true)").select("group", "low", "high")
    meet = stored(meet, "meeting_blocks")
    keys = ["group", "low", "high"]
    left, right = (side(large.withColumnRenamed("block", k).join(meet, ["group", k]).repartition(*keys), keys, name) for k, name in (("low", "a"), ("high", "b")))
    same = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys]
    far = left.join(right.hint("merge"), [*same, differ, (F.col("a_low") < F.col("a_high")) | ordered, similar])
    return near.union(far.select(*near.columns)).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))


def _folded(parity: Column, size: Column) -> Column:
    """A parity of at most ``size`` numbers: the halves of a longer one are added up."""
    half = F.floor(F.size(parity) / 2).cast("int")
    shorter = F.zip_with(F.slice(parity, 1, half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(parity) > size, shorter).otherwise(parity)


def _alike(bits: str, percent: int) -> Column:
    """Whether the parities of a and b allow that the sets are similar. Similar sets are close in size, so the
    longer parity is folded a few times at most."""
    size = F.least(F.size(f"a_{bits}"), F.size(f"b_{bits}"))
    one, other = F.col(f"a_{bits}"), F.col(f"b_{bits}")
    for _ in range(int(np.ceil(np.log2(100 / percent)))):
        one, other = _folded(one, size), _folded(other, size)
    apart = F.aggregate(F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, n: t + n)
    return apart * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent)


def _sifted(pairs: DataFrame, firsts: DataFrame, percent: int, sieves: tuple[str, ...] = ("sieve", "parity")) -> DataFrame:
    """The pairs whose sizes and parities allow that they are similar.

    Most pairs are ruled out by the short sieve, so that few carry their whole parities through a shuffle.
    """
    for bits in sieves:
        left, right = (firsts.select(F.col("node").alias(k), F.col("n_shingles").alias(f"{k}_size"), F.col(bits).alias(f"{k}_bits")) for k in "ab")
        sized = pairs.join(left, "a").join(right, "b").where(100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
        pairs = stored(sized.where(_alike("bits", percent)).select("a", "b"), "sifted_pairs")
    return pairs


def _sets(docs: DataFrame, firsts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """node and shingles (hashes) of the given sets, from one document each."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = ShingleHashes(words)
        for batch in batches:
            for slab in slabs(text for text in batch["text"] if isinstance(text, str)):
                sets = [s for s in map(shingles.of, slab) if len(s)]
                yield pd.DataFrame({"node": [int(_node(s).view(np.int64)) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    wanted = firsts.join(nodes, "node", "left_semi").select(F.col("first_id").alias("doc_id"))
    return stored(map_texts(with_ids(docs, wanted), collect, "node long, shingles array<long>"), "shingle_sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def similar_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Group documents that links of similar shingle sets connect.

    Two documents link when their distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` %. Returns a row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id of the group). A null
    text, or one without words, links with nothing. Repeated rows are copies of
    each other; rows without a doc_id are only compared as exact copies, and
    have a component_id only if some document of their group has an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(_describe(docs, words, percent), "shingle_counts")
    firsts = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("room").alias("room"), F.first("parity").alias("parity"),
        F.first("sieve").alias("sieve"), F.first("wide").alias("wide"),
    )
    firsts = stored(firsts, "first_documents")
    entries = _entries(docs, words, percent, bucket_count(docs, BUCKET_BYTES))
    schema = ", ".join(f"{column} long" for column in GROUPS)
    groups = _less_common(stored(by_bucket(entries, ENTRY, _agreeing, schema), "agreeing_sets"), firsts)

    def links(pairs: DataFrame, sieves: tuple[str, ...] = ("sieve", "parity")) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = _sifted(pairs, firsts, percent, sieves)
        sets = _sets(docs, firsts, pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), words)
        return stored(_verified(pairs, sets, percent), "links")

    found = links(groups.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")))
    reached = stored(components(found), "components")
    larger = groups.where("members > 2").dropDuplicates(["group", "node"]).join(reached, "node", "left")
    larger = stored(larger.withColumn("component", F.coalesce("component", "node")), "larger_groups")
    parted = larger.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    crossing = (
        larger.join(parted.select("group"), "group", "left_semi")
        .join(firsts.select("node", F.col("n_shingles").alias("size"), "sieve", "wide"), "node")
        .select("group", "members", "node", "component", "size", "sieve", "wide")
    )
    more = links(_crossing(crossing, percent), ("parity",))  # these have passed the short sieve
    if not more.isEmpty():
        hung = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
        reached = stored(components(hung.union(more)), "components")
    placed = firsts.select("node", "first_id").join(reached, "node", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "node")), "placed_sets")
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = stored(placed.join(least, "component").select("node", "component_id"), "group_ids")
    return described.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 90 % alike, as groups."""
    return similar_groups(documents(spark, tables_dir), words=3, percent=90)


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest doc_id."""
    return without_ids(docs, similar_groups(docs, words, percent).where("component_id != doc_id"))
