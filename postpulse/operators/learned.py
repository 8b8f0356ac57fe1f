"""Learned alternatives to the lexicon and the word lists, trained with Spark ML on human annotations.

Both models are Spark ML pipelines: tokenising, hashing and fitting run as
distributed jobs, and applying a fitted model is a map-only transform of the
posts, so labelling every post costs one pass with no shuffle. Posts whose id
is a multiple of five are held out: they never enter training and are what
the quality checks score. Fitted models are saved with ``PipelineModel.save``
and can be loaded to label new posts.

* Sentiment: multinomial logistic regression over TF-IDF of the cleaned text's
  words, plus the lexicon polarity and label of the same cleaned text, so the
  model starts from the lexicon and learns where the human labels differ.
  Targets are the annotators' label, from posts whose annotators agree.
* Language: multinomial naive Bayes over hashed character 1- to 3-grams and
  words of the raw text, plus the word-list detection, so languages the word
  lists miss can still be recognised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import (
    IDF, HashingTF, IndexToString, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import sentiment as S
from postpulse.session import materialize

HOLDOUT_MOD = 5
WORD_SPLIT = r"[\s.,?!]+"
# What stands between words, besides spaces.
LANGUAGE_WORD_BREAK = r"[\t-\r\p{P}]"
# Human sentiment scale used by the annotations: -1 negative, 0 neutral, 1 positive.
LEXICON_TO_HUMAN = {S.NEGATIVE: -1, S.POSITIVE: 1, S.NEUTRAL: 0}


def held_out(post_id: Column) -> Column:
    return F.pmod(post_id, F.lit(HOLDOUT_MOD)) == 0


def lexicon_on_human_scale(label: Column) -> Column:
    out = F.lit(None).cast("int")
    for code, human in LEXICON_TO_HUMAN.items():
        out = F.when(label == F.lit(code), F.lit(human)).otherwise(out)
    return out


# ---- sentiment -----------------------------------------------------------------------------------


def agreed_sentiment(annotations: DataFrame) -> DataFrame:
    """``(id, human)``: one label per annotated post whose annotators agree; NULL labels ignored."""
    rated = annotations.filter(F.col("sentiment").isNotNull() & F.col("post_id").isNotNull())
    per_post = rated.groupBy(F.col("post_id").alias("id")).agg(
        F.min("sentiment").alias("lo"), F.max("sentiment").alias("hi"))
    return per_post.filter(F.col("lo") == F.col("hi")).select("id", F.col("lo").cast("int").alias("human"))


# Scale of the lexicon features against the word features: a large scale lets the fit lean on the
# lexicon with small, lightly penalised weights, so words only move a post where the labels agree.
LEXICON_FEATURE_SCALE = 10.0


def _sentiment_features(labelled: DataFrame) -> DataFrame:
    lex = lexicon_on_human_scale(F.col("sentiment_label"))
    k = F.lit(LEXICON_FEATURE_SCALE)
    return labelled.select(
        "id", F.coalesce(F.col("text"), F.lit("")).alias("ml_text"),
        (F.coalesce(F.col("polarity"), F.lit(0.0)) * k).alias("ml_polarity"),
        *[F.when(lex == F.lit(v), k).otherwise(0.0).alias(f"ml_lex_{n}") for n, v in (("neg", -1), ("neu", 0), ("pos", 1))],
    )


def sentiment_pipeline(with_words: bool = True, num_features: int = 1 << 16, reg_param: float = 0.2) -> Pipeline:
    """Logistic regression on the lexicon features, plus TF-IDF of the words when ``with_words``."""
    stages, inputs = [], ["ml_polarity", "ml_lex_neg", "ml_lex_neu", "ml_lex_pos"]
    if with_words:
        stages += [
            RegexTokenizer(inputCol="ml_text", outputCol="ml_words", pattern=WORD_SPLIT, toLowercase=True),
            HashingTF(inputCol="ml_words", outputCol="ml_tf", numFeatures=num_features),
            IDF(inputCol="ml_tf", outputCol="ml_tfidf", minDocFreq=1),
        ]
        inputs = ["ml_tfidf", *inputs]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="ml_target", maxIter=200, regParam=reg_param,
                                     elasticNetParam=0.0, family="multinomial"))
    return Pipeline(stages=stages)


# Rows for which another task joins a fit.
ROWS_PER_FIT_TASK = 20_000


def _in_few_tasks(rows: DataFrame) -> DataFrame:
    """Stored training rows, read by no more tasks than there are cores, and by fewer if the rows are few.

    A fit sends and adds up the weights of all features once a task in each of
    its many passes, so its time would grow with the partitions of the posts.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(min(cores, 1 + rows.count() // ROWS_PER_FIT_TASK))


def _accuracy(model: PipelineModel, rows: DataFrame) -> float:
    scored = model.transform(rows)
    return scored.agg(F.avg((F.col("prediction") == F.col("ml_target")).cast("double"))).first()[0] or 0.0


def train_sentiment(labelled: DataFrame, annotations: DataFrame) -> PipelineModel:
    """Fit on labelled posts with agreeing annotations, held-out ids excluded.

    Two candidates, with and without word features, are compared on a
    validation fifth of the training ids; the better one (the simpler on a tie)
    is refitted on all training ids. Word features only win where the labels
    show a pattern the lexicon misses.
    """
    targets = agreed_sentiment(annotations).filter(~held_out(F.col("id")))
    train = _sentiment_features(labelled).join(targets, "id").withColumn(
        "ml_target", (F.col("human") + 1).cast("double"))
    train = _in_few_tasks(materialize(train))
    validation = F.pmod(F.floor(F.col("id") / HOLDOUT_MOD), F.lit(HOLDOUT_MOD)) == 0
    fit_part, check_part = train.filter(~validation), train.filter(validation)
    scores = {}
    for with_words in (False, True):
        scores[with_words] = _accuracy(sentiment_pipeline(with_words).fit(fit_part), check_part)
    best = scores[True] > scores[False]
    return sentiment_pipeline(best).fit(train)


def predict_sentiment(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """``(id, predicted)`` for every labelled post, ``predicted`` in -1, 0, 1."""
    scored = model.transform(_sentiment_features(labelled))
    return scored.select("id", (F.col("prediction").cast("int") - 1).alias("predicted"))


# ---- language ------------------------------------------------------------------------------------


def annotated_languages(annotations: DataFrame) -> DataFrame:
    """``(id, target)``: every non-NULL annotated language, trimmed and lower-cased."""
    rated = annotations.filter(F.col("lang").isNotNull() & F.col("post_id").isNotNull())
    return rated.select(F.col("post_id").alias("id"), F.lower(F.trim(F.col("lang"))).alias("target")).filter(
        F.col("target") != "")


def _language_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ml_text", F.coalesce(F.col("text"), F.lit(""))).withColumn(
        "ml_detected", F.coalesce("detected", F.lit("unknown")))


def language_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Feature stages and the classifier; the target must already be indexed as ``ml_target``."""
    chars = RegexTokenizer(inputCol="ml_text", outputCol="ml_chars", pattern="", gaps=True, toLowercase=True,
                           minTokenLength=1)
    bigrams = NGram(n=2, inputCol="ml_chars", outputCol="ml_c2")
    trigrams = NGram(n=3, inputCol="ml_chars", outputCol="ml_c3")
    words = RegexTokenizer(inputCol="ml_text", outputCol="ml_words", pattern=r"[\s\p{P}]+", toLowercase=True)
    hashed = [HashingTF(inputCol=c, outputCol=f"{c}_tf", numFeatures=num_features)
              for c in ("ml_chars", "ml_c2", "ml_c3", "ml_words")]
    detected = StringIndexer(inputCol="ml_detected", outputCol="ml_detected_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["ml_detected_ix"], outputCols=["ml_detected_vec"], handleInvalid="keep")
    features = VectorAssembler(inputCols=[h.getOutputCol() for h in hashed] + ["ml_detected_vec"],
                               outputCol="features")
    model = NaiveBayes(featuresCol="features", labelCol="ml_target", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[chars, bigrams, trigrams, words, *hashed, detected, onehot, features, model])


def train_language(posts: DataFrame, annotations: DataFrame) -> PipelineModel:
    """Fit on posts rows whose id has an annotated language, held-out ids excluded.

    ``posts`` holds id, text and, as ``detected``, the language by the word lists.
    The returned model ends with a stage that turns the predicted index back
    into the language code, so it applies to new rows without their targets.
    """
    targets = annotated_languages(annotations).filter(~held_out(F.col("id")))
    rows = _language_features(posts.select("id", "text", "detected").join(targets, "id"))
    # Few bytes a row but much work: all cores share the passes of the fit.
    train = materialize(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism))
    labels = StringIndexer(inputCol="target", outputCol="ml_target").fit(train)
    fitted = language_pipeline().fit(labels.transform(train))
    decode = IndexToString(inputCol="prediction", outputCol="ml_lang", labels=labels.labels)
    return PipelineModel(stages=[*fitted.stages, decode])


class _TermRows(dict):
    """Term -> row of the weight table. A term is hashed once, the way ``HashingTF`` does it."""

    def __init__(self, rows: np.ndarray, width: int) -> None:
        self.rows, self.width = rows, width

    def __missing__(self, term: str | int) -> int:
        if isinstance(term, str):
            data = term.encode("utf-8", "replace")
        else:  # an n-gram, as 16 bits for each character
            data = " ".join(chr(term >> 16 * i & 0xFFFF) for i in reversed(range(self.width))).encode("utf-8", "replace")
        self[term] = row = int(self.rows[murmur3(data) % len(self.rows)])
        return row


def murmur3(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 (x86, 32 bits) as a signed number."""
    h, whole = seed, len(data) & ~3
    for i in range(0, len(data), 4):
        k = int.from_bytes(data[i:i + 4], "little") * 0xCC9E2D51 & 0xFFFFFFFF
        h ^= (k << 15 | k >> 17) * 0x1B873593 & 0xFFFFFFFF
        if i < whole:
            h = ((h << 13 | h >> 19) & 0xFFFFFFFF) * 5 + 0xE6546B64 & 0xFFFFFFFF
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & 0xFFFFFFFF
    h = (h ^ h >> 13) * 0xC2B2AE35 & 0xFFFFFFFF
    h ^= h >> 16
    return h - (h >> 31 << 32)


def _add_weights(totals: np.ndarray, weights: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> None:
    """Add to each text's totals the weights of its terms; ``counts`` has the number of terms of each text."""
    some = counts > 0
    if some.any():
        totals[some] += np.add.reduceat(weights[rows], (np.cumsum(counts) - counts)[some])


def _character_grams(texts: pd.Series, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, as 16 bits for each UTF-16 character, and their number in each text."""
    coded = [t.encode("utf-16-le") for t in texts]
    chars = np.frombuffer(b"".join(coded), dtype="<u2").astype("int64")
    sizes = np.array([len(c) // 2 for c in coded], dtype="int64")
    starts = np.arange(len(chars) - n + 1) if len(chars) >= n else np.arange(0)
    starts = starts[starts + n <= np.repeat(np.cumsum(sizes), sizes)[:len(starts)]]
    grams = np.zeros(len(starts), dtype="int64")
    for i in range(n):
        grams = grams << 16 | chars[starts + i]
    return grams, np.maximum(sizes - n + 1, 0)


def _language_scorer(model: PipelineModel, spark: SparkSession):
    """A function of (lower-cased text, its words, detected language) that gives the fitted model's language.

    Naive Bayes adds up one weight a term and language. Terms that training never saw share
    one row of the weight table, so the table is as large as the vocabulary of the training texts.
    """
    bayes = next(s for s in model.stages if isinstance(s, NaiveBayesModel))
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    width = next(s for s in model.stages if isinstance(s, HashingTF)).getNumFeatures()
    theta = bayes.theta.toArray()
    unseen = theta.min(axis=1)
    seen = np.flatnonzero((theta != unseen[:, None]).any(axis=0))
    rows = np.zeros(theta.shape[1], dtype="int32")
    rows[seen] = np.arange(1, len(seen) + 1)
    shared = spark.sparkContext.broadcast((rows, np.vstack([unseen, theta[:, seen].T]), bayes.pi.toArray()))
    languages, detected_codes = np.array(model.stages[-1].getLabels(), dtype=object), list(indexer.labels)

    def score(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        rows, weights, prior = shared.value
        sections = [_TermRows(rows[i * width:(i + 1) * width], i + 1) for i in range(4)]
        by_detected = np.vstack([weights[rows[4 * width:]], np.zeros((len(detected_codes) + 1, len(prior)))])
        position = {code: i for i, code in enumerate(detected_codes)}
        for texts, words, detected in parts:
            totals = prior + by_detected[[position.get(d, len(position)) for d in detected]]
            for n in (1, 2, 3):
                grams, counts = _character_grams(texts, n)
                codes, distinct = pd.factorize(grams)
                known = np.array([sections[n - 1][g] for g in distinct.tolist()], dtype="int64")
                _add_weights(totals, weights, known[codes], counts)
            split = [[w for w in t.split(" ") if w] for t in words]
            found = np.array([sections[3][w] for ws in split for w in ws], dtype="int64")
            _add_weights(totals, weights, found, np.array([len(ws) for ws in split], dtype="int64"))
            yield pd.Series(languages[totals.argmax(axis=1)])

    return F.pandas_udf(score, "string")


def predict_language(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``lang``, one of the codes seen in training, in place of ``detected``.

    The features and weights are those of the fitted pipeline; they are added up for many
    texts at a time instead of building a vector for each text.
    """
    # Filters on the language would otherwise be pushed below it and score each text twice.
    score = _language_scorer(model, rows.sparkSession).asNondeterministic()
    text = F.lower(F.coalesce("text", F.lit("")))
    words = F.regexp_replace(text, LANGUAGE_WORD_BREAK, " ")
    lang = score(text, words, F.coalesce("detected", F.lit("unknown")))
    return rows.select(*[c for c in rows.columns if c != "detected"], lang.alias("lang"))
