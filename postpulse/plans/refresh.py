"""Rebuild every report table from the raw tables in one run.

Labelled posts are computed once, written, and every report is derived from
the stored copy. Each run writes its tables into a new run folder below the
output folder; only after all of them are written does it create an empty
commit marker named by time and run id. Readers take the latest committed
run, so a run that fails half way leaves the previous tables readable, and a
re-run on unchanged inputs writes the same tables again. Earlier runs are
kept; how long to retain them is the operator's choice.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import engagement as E
from postpulse.operators import market as M
from postpulse.operators import sentiment as S
from postpulse.operators import stats as ST
from postpulse.operators import trend as TR
from postpulse.plans.labelled import read_labelled_posts, write_labelled_posts
from postpulse.plans.labelled import prepare_labelled_posts as labelled_posts
from postpulse.session import checkpoint_root
from postpulse.sources import tables as tb

# Table names written by a refresh, in the order they are built.
TABLES = (
    "prepare_labelled_posts", "daily_sentiment_trend", "sentiment_counts",
    "engagement_report", "minmax_scale", "sentiment_price_association",
)
COMMITS = "_committed"


def reports_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the reports on the tables in ``tables_dir`` are kept, the same for every refresh."""
    name = tables_dir.rstrip("/").rsplit("/", 1)[-1]
    return f"{checkpoint_root(spark)}/postpulse/reports/{name}-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _commit(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Mark a run complete: create the empty marker ``_committed/<millis>-<run_id>``."""
    millis = spark.sparkContext._jvm.java.lang.System.currentTimeMillis()
    _, marker, fs = _fs(spark, f"{out_dir}/{COMMITS}/{millis:015d}-{run_id}")
    fs.create(marker, False).close()


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest committed run, or None before the first successful refresh."""
    _, folder, fs = _fs(spark, f"{out_dir}/{COMMITS}")
    if not fs.exists(folder):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    if not names:
        return None
    return f"{out_dir}/runs/{names[-1].split('-', 1)[1]}"


def read_report(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A report table of the latest successful refresh."""
    run = current_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no completed refresh in {out_dir}")
    return spark.read.parquet(f"{run}/{table}")


def refresh_reports(spark: SparkSession, tables_dir: str, out_dir: str,
                    start: dt.date = M.PERIOD_START, end: dt.date = M.PERIOD_END) -> DataFrame:
    """Rebuild the report tables for the price period ``start``..``end``; return ``(table_name, rows)``."""
    run_id = uuid.uuid4().hex
    run = f"{out_dir}/runs/{run_id}"

    write_labelled_posts(labelled_posts(tb.posts(spark, tables_dir), tb.lang_profiles(spark, tables_dir),
                                        tb.lexicon(spark, tables_dir)), f"{run}/prepare_labelled_posts")
    labelled = read_labelled_posts(spark, f"{run}/prepare_labelled_posts")

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    save("daily_sentiment_trend", TR.daily_sentiment_trend(labelled))
    save("sentiment_counts", S.sentiment_counts(labelled))
    save("engagement_report", E.engagement_report(save("_classes", E.combine_classes(labelled))))

    change = M.sentiment_change(M.daily_sentiment_mean(labelled, start, end), "sent_avg")
    joined = save("_joined", M.drop_warmup(M.join_sentiment_price(change, tb.prices(spark, tables_dir))))
    scaled = ST.minmax_scale(joined.select("date", "var_sent", "var_price"), ["var_sent", "var_price"])
    save("minmax_scale", scaled.select("date", "var_sent", "var_price", "var_sent_norm", "var_price_norm"))
    tau = ST.kendall_tau(joined, "var_sent", "var_price").select("n", "tau")
    fit = ST.linear_fit(scaled, "var_sent_norm", "var_price_norm").select("slope", "intercept")
    save("sentiment_price_association", ST.join_one_row(tau, fit, []).select("n", "tau", "slope", "intercept"))

    counts = None
    for name in TABLES:
        part = spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))
        counts = part if counts is None else counts.unionByName(part)
    save("_row_counts", counts)
    _commit(spark, out_dir, run_id)
    return read_report(spark, out_dir, "_row_counts")
