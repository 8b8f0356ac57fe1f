"""One sentiment per post from several annotators, each trusted as far as they agree with the others.

Every annotator has a table of errors: how often a post that is truly negative,
neutral or positive gets each rating from them. Errors and true sentiments are
estimated in turn. Posts with the same ratings by the same annotators have the
same estimate, so the rounds run over distinct sets of ratings with their counts,
which are far fewer than posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.annotations import CATEGORIES
from postpulse.session import materialize

ROUNDS = 20
#: Ratings that every annotator is taken to have given beforehand: right ones, and wrong ones of each other kind.
RIGHT_BEFORE, WRONG_BEFORE = 5, 1
TIE = 1e-9


def _truths(name: str) -> list[str]:
    return [f"{name}{i}" for i in range(len(CATEGORIES))]


def _scaled(values: list[Column]) -> list[Column]:
    """Logarithms of likelihoods as shares that sum to 1."""
    top = F.greatest(*values)
    total = sum(F.exp(v - top) for v in values)
    return [(F.exp(v - top) / total).alias(t) for v, t in zip(values, _truths("t"))]


def _errors(rated: DataFrame, truths: DataFrame) -> DataFrame:
    """annotator, rating and e0 to e2: the probability of that rating for each true sentiment."""
    sums = rated.join(truths, "ratings_id").groupBy("annotator").agg(*[
        F.sum(F.when(F.col("sentiment") == said, F.col("posts") * F.col(t)).otherwise(0.0)).alias(f"{t}_{i}")
        for i, said in enumerate(CATEGORIES) for t in _truths("t")
    ])
    before = RIGHT_BEFORE + WRONG_BEFORE * (len(CATEGORIES) - 1)
    ratings = [F.struct(F.lit(said).alias("sentiment"), *[
        ((F.lit(RIGHT_BEFORE if i == j else WRONG_BEFORE) + F.col(f"t{j}_{i}"))
         / (before + sum(F.col(f"t{j}_{k}") for k in range(len(CATEGORIES))))).alias(f"e{j}")
        for j in range(len(CATEGORIES))
    ]) for i, said in enumerate(CATEGORIES)]
    return sums.select("annotator", F.explode(F.array(*ratings)).alias("r")).select("annotator", "r.*")


def consensus_labels(annotations: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """The merged label of every rated post, and each annotator's errors.

    Labels: post_id, ratings, sentiment (-1, 0 or 1; the lowest of equally likely ones) and confidence. Errors:
    annotator, sentiment (the rating) and e0 to e2, its probability for posts that are truly -1, 0 and 1.
    Rows with another sentiment or none are left out; repeated rows count as often as they occur.
    """
    rows = annotations.where(F.col("sentiment").isin(*CATEGORIES)).select("post_id", "annotator", F.col("sentiment").cast("int").alias("sentiment"))
    posts = rows.groupBy("post_id").agg(F.sort_array(F.collect_list(F.struct(F.col("annotator"), F.col("sentiment")))).alias("given"))
    posts = materialize(posts)
    distinct = posts.groupBy("given").agg(F.count(F.lit(1)).alias("posts"))
    distinct = materialize(distinct.withColumn("ratings_id", F.monotonically_increasing_id()))
    rated = materialize(distinct.select("ratings_id", "posts", F.inline("given")))
    truths = distinct.select("ratings_id", *[
        F.expr(f"size(filter(given, r -> r.sentiment = {said})) / size(given)").alias(t) for said, t in zip(CATEGORIES, _truths("t"))
    ])
    errors = materialize(_errors(rated, truths))
    weights = distinct.select("ratings_id", "posts")
    for left in reversed(range(rounds)):
        sums = truths.join(weights, "ratings_id").agg(F.sum("posts"), *[F.sum(F.col("posts") * F.col(t)) for t in _truths("t")]).first()
        if not sums[0]:
            break
        share = [F.log(F.lit((1 + s) / (len(CATEGORIES) + sums[0]))) for s in sums[1:]]
        likely = rated.join(errors, ["annotator", "sentiment"]).groupBy("ratings_id").agg(*[F.sum(F.log(e)).alias(e) for e in _truths("e")])
        truths = materialize(likely.select("ratings_id", *_scaled([s + F.col(e) for s, e in zip(share, _truths("e"))])))
        if left:
            errors = materialize(_errors(rated, truths))
    best = F.greatest(*_truths("t"))
    label = F.coalesce(*[F.when(F.col(t) >= best - TIE, F.lit(said)) for said, t in zip(CATEGORIES, _truths("t"))])
    found = distinct.join(truths, "ratings_id").select("given", label.alias("sentiment"), best.alias("confidence"))
    return posts.join(found, "given").select("post_id", F.size("given").cast("bigint").alias("ratings"), "sentiment", "confidence"), errors
