"""Hard negatives for training embeddings: items of other labels that score nearly as high as an anchor's positives.

Finding them takes exact searches for the largest inner products. Queries that
point in similar directions share a list of candidates, sorted once by an upper bound of
the score that any of them can reach: the candidate's length times the cosine of its
angle to the queries' common direction, less the widest angle among the queries
(MAXIMUS of Abuzaid et al., 2019). Each query walks the list until the bound shows
that nothing further can enter its result.

Candidates lie in blocks of similar directions, so that tasks share the work. Every
list first visits the block with the highest bound; the scores found there rule out
most of the others, or most of their candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postpulse.llm.tables import stored

POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Directions are fitted on a sample of at most so many queries; every row is then placed and searched.
SAMPLE, DIRECTIONS = 10_000, 256
QUERIES_PER_LIST, ROWS_PER_BLOCK, STEP = 1000, 8192, 1024
#: Bounds are widened by this share, so that rounding cannot hide a candidate.
SLACK = 1e-6
FOUND = "query long, found_id long, score long"


def whole_vectors(embedding: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down, as whole numbers; NULL if one is null or not finite."""
    number = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(number, lambda x: F.coalesce((x > float("-inf")) & (x < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(number, lambda x: F.floor(x * scale).cast("bigint")))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones are filled with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _units(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length 1 (or 0), and how long they were."""
    length = np.sqrt((rows * rows).sum(axis=1))
    return np.divide(rows, length[:, None], out=np.zeros_like(rows), where=length[:, None] > 0), length


def _times(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    width = min(rows.shape[1], others.shape[1])
    return rows[:, :width] @ others[:, :width].T


def _angles(units: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_times(units, axis[None])[:, 0], -1, 1))


def _directions(queries: DataFrame, count: int) -> np.ndarray:
    """Up to ``DIRECTIONS`` common directions of a sample of the queries, by spherical k-means."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(SAMPLE).select("vector").toPandas()["vector"]
    units, _ = _units(_matrix(sample))
    wanted = min(len(units), max(1, min(DIRECTIONS, count // QUERIES_PER_LIST)))
    if not len(units):
        return np.zeros((1, 1))
    axes = units[:wanted]
    for _ in range(8):
        nearest = _times(units, axes).argmax(axis=1)
        sums = np.zeros_like(axes)
        np.add.at(sums, nearest, units)
        axes = np.where(np.abs(sums).sum(axis=1)[:, None] > 0, _units(sums)[0], axes)
    return axes


def _dealt(rows: DataFrame, axes: np.ndarray, size: int, key: str, out: str) -> DataFrame:
    """``rows`` with a group of about ``size`` rows, or fewer, that point in similar directions."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=_times(_matrix(batch["vector"]), axes).argmax(axis=1).astype(np.int64))

    placed = stored(rows.mapInPandas(place, StructType([*rows.schema.fields, StructField("cell", LongType())])), f"{out}_cells")
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    group = F.col("cell") + len(axes) * F.pmod(F.xxhash64(key), F.col("parts"))
    return placed.join(F.broadcast(parts), "cell").withColumn(out, group).drop("cell", "parts")


def _packed(rows: DataFrame, group: str, columns: dict[str, str], name: str) -> DataFrame:
    """A row per group: its columns as arrays, its vectors, and the cone that holds them."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        vectors = _matrix(part["vector"])
        units, length = _units(vectors)
        axis = _units(units.sum(axis=0)[None])[0][0]
        smallest = next(t for t in "bhiqd" if t == "d" or np.array_equal(vectors.astype(t), vectors))
        return pd.DataFrame([{
            group: part[group].iloc[0], **{c: part[c].to_numpy() for c in columns}, "kind": smallest,
            "vectors": vectors.astype(smallest).tobytes(), "axis": axis, "longest": length.max(), "angle": _angles(units, axis).max(),
        }])

    arrays = ", ".join(f"{column} array<{kind}>" for column, kind in columns.items())
    schema = f"{group} long, {arrays}, kind string, vectors binary, axis array<double>, longest double, angle double"
    return stored(rows.groupBy(group).applyInPandas(pack, schema), name)


def _walk(asked: dict, offered: dict, count: int) -> pd.DataFrame:
    """The best ``count`` candidates of a block for each query of a list; ties go to the smaller id."""
    queries = np.frombuffer(asked["vectors"], asked["kind"]).reshape(len(asked["query"]), -1).astype(float)
    rows = np.frombuffer(offered["vectors"], offered["kind"]).reshape(len(offered["found_id"]), -1).astype(float)
    units, length = _units(rows)
    bound = length * np.cos(np.maximum(0, _angles(units, asked["axis"]) - asked["angle"]))
    order = np.argsort(-bound)
    reach, low = _units(queries)[1], asked["low"].copy()
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    open_ = np.arange(len(queries))
    for at in range(0, len(rows), STEP):
        limit = reach[open_] * bound[order[at]]
        open_ = open_[limit + SLACK * np.abs(limit) >= low[open_]]
        if not len(open_):
            break
        run = order[at : at + STEP]
        scores = _times(queries[open_], rows[run])
        same = asked["label"][open_, None] == offered["found_label"][run]
        allowed = (same == asked["same"][open_, None]) & (asked["vec_id"][open_, None] != offered["found_id"][run])
        allowed &= (scores >= low[open_, None]) & (scores <= asked["high"][open_, None])
        scores[~allowed] = -np.inf
        if len(run) > count:
            allowed &= scores >= np.partition(scores, -count, axis=1)[:, [-count]]
        query, column = np.nonzero(allowed)
        new = open_[query], offered["found_id"][run[column]], scores[query, column]
        query, found, score = (np.concatenate(pair) for pair in zip(best, new))
        sort = np.lexsort((found, -score, query))
        query, found, score = query[sort], found[sort], score[sort]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = tuple(values[place < count] for values in (query, found, score))
        full = place == count - 1
        low[query[full]] = score[full]
    return pd.DataFrame({"query": asked["query"][best[0]], "found_id": best[1], "score": best[2].astype(np.int64)})


def _visits(pairs: DataFrame, lists: DataFrame, blocks: DataFrame, count: int, name: str) -> DataFrame:
    """What the lists find in the blocks that ``pairs`` names for them."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.to_dict("records"):
                yield _walk(pair["asked"], pair["offered"], count)

    asked, offered = (table.select(key, F.struct(*[c for c in table.columns if c != key]).alias(out))
                      for table, key, out in ((lists, "list", "asked"), (blocks, "block", "offered")))
    met = pairs.select("list", "block").join(asked, "list").join(offered, "block").select("asked", "offered")
    conf, setting = pairs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    conf.set(setting, "8")  # a row holds a whole block
    try:
        return stored(met.mapInPandas(walk, FOUND), name)
    finally:
        conf.set(setting, before)


def _best(found: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _search(queries: DataFrame, blocks: DataFrame, axes: np.ndarray, count: int) -> DataFrame:
    """The ``count`` highest inner products for each query: query, found_id, score, rank.

    ``queries``: query (unique), vec_id (itself never found), label, same (search the same label
    or all others), vector, low and high (bounds of the score, both included).
    """
    columns = {"query": "long", "vec_id": "long", "label": "long", "same": "boolean", "low": "double", "high": "double"}
    queries = stored(_dealt(queries, axes, QUERIES_PER_LIST, "query", "list"), "queries")
    lists = _packed(queries, "list", columns, "query_lists")
    ends = [table.select(key, *[F.col(c).alias(f"{key}_{c}") for c in ("axis", "longest", "angle")]) for table, key in ((lists, "list"), (blocks, "block"))]
    product = F.aggregate(F.zip_with("list_axis", "block_axis", lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda t, x: t + x)
    apart = F.acos(F.greatest(F.least(product, F.lit(1.0)), F.lit(-1.0))) - F.col("list_angle") - F.col("block_angle")
    bound = F.col("list_longest") * F.col("block_longest") * F.cos(F.greatest(apart, F.lit(0.0)))
    # One row for each list of queries and block of candidates, not for each query or candidate.
    meet = ends[0].join(ends[1]).select("list", "block", bound.alias("bound"))
    order = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("bound"), "block"))
    meet = stored(meet.withColumn("place", order), "list_order")
    first = _visits(meet.where("place = 1"), lists, blocks, count, "first_blocks")
    reached = _best(first, count).where(F.col("rank") == count).select("query", F.col("score").cast("double").alias("reached"))
    raised = queries.join(reached, "query", "left").withColumn("low", F.greatest("low", "reached")).drop("reached")
    lists = _packed(raised, "list", columns, "raised_lists")
    least = lists.select("list", F.array_min("low").alias("least"))
    left = meet.where("place > 1").join(least, "list").where(F.col("bound") + SLACK * F.abs("bound") >= F.col("least"))
    return _best(first.union(_visits(left, lists, blocks, count, "further_blocks")), count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the best rows of other labels that score less.

    ``vectors``: vec_id, label and vector (whole numbers, so that equal scores are
    equal on every machine; they are exact below 2^53). Rows with a null in any of
    them take no part; of rows that share an id, one stays. Shorter vectors are filled
    with zeros. ``anchors`` says which rows are searched for. A negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's. Ties go to the smaller id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    known = known.groupBy(F.col("vec_id").cast("bigint")).agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row"))
    known = stored(known.select("vec_id", "row.*"), "vectors")
    anything = [F.lit(sign * 1e300).alias(name) for sign, name in ((-1, "low"), (1, "high"))]
    asked = stored(known.where(anchors).select(F.col("vec_id").alias("query"), "vec_id", "label", F.lit(True).alias("same"), "vector", *anything), "anchors")
    axes = _directions(asked, asked.count())
    rows = known.withColumnsRenamed({"vec_id": "found_id", "label": "found_label"})
    blocks = _packed(_dealt(rows, axes, ROWS_PER_BLOCK, "found_id", "block"), "block", {"found_id": "long", "found_label": "long"}, "blocks")
    close = _search(asked, blocks, axes, positives).select(F.col("query").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low, high = F.ceil(F.col("positive_score") * least_percent / 100), F.floor(F.col("positive_score") * most_percent / 100)
    pairs = stored(close.join(asked.select("vec_id", "label", "vector"), "vec_id").select(
        F.monotonically_increasing_id().alias("query"), "vec_id", "label", F.lit(False).alias("same"), "vector",
        low.cast("double").alias("low"), high.cast("double").alias("high"), "positive_id", "positive_score",
    ).where("low <= high"), "positives")
    found = _search(pairs.drop("positive_id", "positive_score"), blocks, axes, negatives)
    return found.join(pairs.select("query", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score"), "query").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
