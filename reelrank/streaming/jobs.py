"""Structured Streaming jobs: ingest, catalog upkeep, running support and means, the grade quota, daily counts.

Every job reads its table as a file stream, keeps its progress in a checkpoint
below the shared checkpoint folder, and runs with ``availableNow``: it takes
what has arrived, stops, and resumes from saved progress next time. Outputs are
written per micro-batch with replay-safe overwrites (see ``changelog``), so a
stop or a lost executor never loses or repeats a row. Each function returns the
job's current output table once the run is done.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.operators import grades
from reelrank.plans.catalog_jobs import UPLOAD_SQL
from reelrank.plans.common import CATALOG_SQL
from reelrank.plans.grading_jobs import ANSWERS_SQL
from reelrank.session import source_key, table_path, work_path
from reelrank.sources.catalog import catalog_quarantine, extract_catalog, good_lines
from reelrank.sources.uploads import good_upload_rows, parse_rating_lines, upload_quarantine
from reelrank.streaming.changelog import latest_of, read_all, read_before, read_merged, run_available, write_batch

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
LINES_SCHEMA = "line_no BIGINT, line STRING"
ANSWERS_SCHEMA = (
    "answer_id BIGINT, user_id BIGINT, seq BIGINT, movie_id BIGINT, answer STRING, answered_at TIMESTAMP_NTZ"
)
CLOSE_AFTER_HOURS = 48


def table_source(data_dir: str, name: str) -> str:
    """The file-stream path of one table of an input folder (a glob matching its Parquet file)."""
    return table_path(data_dir, name)[:-1] + "[t]"


def _stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def _paths(spark: SparkSession, job: str, data_dir: str, source: str | None, out_dir: str | None) -> str:
    return out_dir or work_path(spark, "streams", job, source_key(source or data_dir))


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Append parsed good upload lines to a ratings table and quarantine bad ones, continuously.

    Each line is judged as the batch parser judges it. A micro-batch writes
    its good rows and its quarantine under its own batch id, so a replay after
    a stop rewrites the same files. Returns the good rows keyed by line_no.
    """
    src = source or table_source(data_dir, "rating_lines")
    out = _paths(spark, "ingest_ratings", data_dir, source, out_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch, keep_line=True).persist()
        try:
            write_batch(good_upload_rows(parsed), batch_id, f"{out}/ratings")
            write_batch(upload_quarantine(parsed), batch_id, f"{out}/quarantine")
        finally:
            parsed.unpersist()

    lines = _stream(spark, src, LINES_SCHEMA, max_files)
    run_available(
        lambda: lines.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return read_all(spark, f"{out}/ratings", "line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP_NTZ").select(
        "line_no", "user_id", "movie_id", "rating", "rated_at"
    )


def stream_catalog_updates(
    spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep the catalog current as lines arrive; a later listing of an id replaces the earlier title.

    Each micro-batch quarantines its bad lines and upserts its winners (the
    good line with the highest line_no per id) into a merge-on-read catalog:
    reading keeps, per id, the title of the highest line_no ever written, so
    the result does not depend on the order in which lines arrive.
    """
    src = source or table_source(data_dir, "movie_lines")
    out = _paths(spark, "catalog_updates", data_dir, source, out_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = extract_catalog(batch, keep_line=True).persist()
        try:
            write_batch(catalog_quarantine(parsed), batch_id, f"{out}/quarantine")
            winners = good_lines(parsed).groupBy("movie_id").agg(
                F.max_by("title", "line_no").alias("title"), F.max("line_no").alias("line_no")
            )
            write_batch(winners, batch_id, f"{out}/catalog")
        finally:
            parsed.unpersist()

    lines = _stream(spark, src, LINES_SCHEMA, max_files)
    run_available(
        lambda: lines.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    last_line = lambda rows: rows.groupBy("movie_id").agg(F.max_by("title", "line_no").alias("title"), F.max("line_no").alias("line_no"))
    return read_merged(spark, f"{out}/catalog", last_line, "movie_id BIGINT, title STRING, line_no BIGINT").drop("line_no")


def _keyed_aggregate(spark: SparkSession, job: str, data_dir: str, source, out_dir, max_files, build, keep=None):
    """Run a streaming aggregation in update mode into a merge-on-read table keyed by movie_id."""
    src = source or table_source(data_dir, "ratings")
    out = _paths(spark, job, data_dir, source, out_dir)
    updates = build(_stream(spark, src, RATINGS_SCHEMA, max_files))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch if keep is None else batch.where(keep), batch_id, f"{out}/table")

    run_available(
        lambda: updates.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return out


def stream_movie_support(
    spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running count of non-NULL ratings per movie; the counts live in the stream's state, so a restart never recounts."""

    def build(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))

    out = _keyed_aggregate(spark, "movie_support", data_dir, source, out_dir, max_files, build)
    return read_merged(spark, f"{out}/table", latest_of("movie_id"), "movie_id BIGINT, n_ratings BIGINT")


def stream_movie_means(
    spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None, max_files: int | None = None,
    min_ratings: int = 50,
) -> DataFrame:
    """Incrementally maintained baseline: a movie's mean is published once it has ``min_ratings`` ratings."""

    def build(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
            F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
        )

    out = _keyed_aggregate(
        spark, "movie_means", data_dir, source, out_dir, max_files, build, keep=F.col("n_ratings") >= F.lit(min_ratings)
    )
    return read_merged(spark, f"{out}/table", latest_of("movie_id"), "movie_id BIGINT, mean_rating DOUBLE, n_ratings BIGINT")


DAY_SUMS = "day DATE, n_rows BIGINT, n_late BIGINT, rating_sum DOUBLE, n_rated BIGINT"


def _sum_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("n_rows", "n_late", "rating_sum", "n_rated")))


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily rating counts by event time; a day closes 48 hours after it ends.

    A row is on time when it was loaded no later than 48 hours after the end
    of its UTC day, and late otherwise; late rows are counted apart and never
    change the day's on-time count or mean. The classification uses each
    row's own arrival time, so it does not depend on how rows are batched.

    Each batch hands the sums of the days still open to the next one, below
    ``open``. Once a row has arrived after a day's closing time, the day's sums
    move to the finished ones below ``days``, and later batches carry them no
    more. Late rows go there at once. A row that is on time but was delivered
    after its day had closed opens the day again for one batch, and its sums are
    added, so no order of delivery loses it.
    """
    src = source or table_source(data_dir, "ratings")
    out = _paths(spark, "daily_ratings", data_dir, source, out_dir)
    closes = lambda day: F.timestamp_add("HOUR", F.lit(24 + CLOSE_AFTER_HOURS), day.cast("timestamp_ntz"))
    # The row without a day holds the latest arrival time seen.
    open_schema = f"{DAY_SUMS}, clock TIMESTAMP_NTZ"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("rated_at")
        rows = batch.where(F.col("rated_at").isNotNull()).select(day.alias("day"), (F.col("loaded_at") <= closes(day)).alias("on"), "rating", "loaded_at")
        rated = F.when(F.col("on"), F.col("rating"))
        sums = rows.groupBy("day").agg(
            F.count_if("on").alias("n_rows"), F.count_if(~F.col("on")).alias("n_late"), F.coalesce(F.sum(rated), F.lit(0.0)).alias("rating_sum"),
            F.count(rated).alias("n_rated"), F.max("loaded_at").alias("clock"),
        )
        held = read_before(spark, f"{out}/open", batch_id, open_schema).unionByName(sums).persist()
        try:
            clock = F.lit(held.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
            late = held.where("n_late > 0").select("day", F.lit(0).alias("n_rows"), "n_late", F.lit(0.0).alias("rating_sum"), F.lit(0).alias("n_rated"))
            days = _sum_days(held.where("n_rows > 0").withColumn("n_late", F.lit(0)))
            write_batch(_sum_days(days.where(closes(F.col("day")) < clock).unionByName(late)), batch_id, f"{out}/days")
            seen = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in days.schema), clock.alias("clock"))
            still_open = days.where(closes(F.col("day")) >= clock).withColumn("clock", F.lit(None).cast("timestamp_ntz"))
            write_batch(still_open.unionByName(seen), batch_id, f"{out}/open")
        finally:
            held.unpersist()

    ratings = _stream(spark, src, RATINGS_SCHEMA, max_files)
    run_available(
        lambda: ratings.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    finished = read_merged(spark, f"{out}/days", _sum_days, DAY_SUMS)
    open_days = read_before(spark, f"{out}/open", 1 << 62, open_schema).where("day IS NOT NULL").drop("clock")
    table = _sum_days(finished.unionByName(open_days))
    return table.select("day", "n_rows", "n_late", F.try_divide(F.col("rating_sum"), F.col("n_rated").cast("double")).alias("mean_rating"))


QUOTA_OUTPUT = "user_id BIGINT, position INT, seq BIGINT, movie_id BIGINT, grade DOUBLE"
QUOTA_STATE = "seqs ARRAY<BIGINT>, answer_ids ARRAY<BIGINT>, movies ARRAY<BIGINT>, grades ARRAY<DOUBLE>"


def _quota_updater(quota: int):
    columns = ["seq", "answer_id", "movie_id", "grade"]

    def update(key, chunks, state: GroupState):
        (user_id,) = key
        kept = None
        if state.exists:
            seqs, ids, movies, grs = state.get
            kept = pd.DataFrame({"seq": list(seqs), "answer_id": list(ids), "movie_id": list(movies), "grade": list(grs)})
        answers = lambda rows: [] if rows is None else list(zip(rows["seq"], rows["answer_id"], strict=True))
        before = answers(kept)
        for chunk in chunks:
            frames = [f for f in (kept, chunk[columns]) if f is not None and len(f)]
            if not frames:
                continue
            merged = pd.concat(frames, ignore_index=True)
            merged = merged.drop_duplicates(subset=["seq", "answer_id"]).sort_values(["seq", "answer_id"])
            kept = merged.head(quota)
        if kept is None or answers(kept) == before:
            return
        state.update(
            (
                [int(x) for x in kept["seq"]],
                [int(x) for x in kept["answer_id"]],
                [int(x) for x in kept["movie_id"]],
                [float(x) for x in kept["grade"]],
            )
        )
        yield pd.DataFrame(
            {
                "user_id": [int(user_id)] * len(kept),
                "position": list(range(1, len(kept) + 1)),
                "seq": [int(x) for x in kept["seq"]],
                "movie_id": [int(x) for x in kept["movie_id"]],
                "grade": [float(x) for x in kept["grade"]],
            }
        )

    return update


def stream_grading_quota(
    spark: SparkSession, data_dir: str, source: str | None = None, out_dir: str | None = None, max_files: int | None = None,
    quota: int = grades.DEFAULT_QUOTA,
) -> DataFrame:
    """Keep each user's first ``quota`` accepted grades current as answers stream in.

    Each user's state holds at most ``quota`` accepted answers: the smallest
    seq values seen so far. A repeated delivery of an answer (same answer_id
    and seq) merges into the one already held, so copies count once however
    late they come, and answers may arrive in any order; nothing is dropped
    for lateness. A user's full list is re-emitted when it changes, and the
    output table keeps the latest list per user.
    """
    src = source or table_source(data_dir, "grade_answers")
    out = _paths(spark, "grading_quota", data_dir, source, out_dir)
    answers = _stream(spark, src, ANSWERS_SCHEMA, max_files)
    accepted = grades.classify_answers(answers).where(F.col("status") == grades.ACCEPTED).select(
        "user_id", "seq", "answer_id", "movie_id", "grade"
    )
    lists = accepted.groupBy("user_id").applyInPandasWithState(
        _quota_updater(quota), QUOTA_OUTPUT, QUOTA_STATE, "update", GroupStateTimeout.NoTimeout
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, f"{out}/quota")

    run_available(
        lambda: lists.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return read_merged(spark, f"{out}/quota", latest_of("user_id"), QUOTA_OUTPUT)


# Reference SQL for the final tables once everything has arrived.
STREAM_INGEST_RATINGS_SQL = f"""WITH {UPLOAD_SQL}
SELECT line_no, user_id, movie_id, rating, rated_at FROM parsed WHERE error IS NULL"""

STREAM_CATALOG_UPDATES_SQL = f"WITH {CATALOG_SQL} SELECT movie_id, title FROM catalog"

STREAM_MOVIE_SUPPORT_SQL = """
SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

STREAM_MOVIE_MEANS_SQL = """
SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 50"""

STREAM_GRADING_QUOTA_SQL = f"WITH {ANSWERS_SQL} SELECT user_id, position, seq, movie_id, grade FROM firsts"

STREAM_DAILY_RATINGS_SQL = """
WITH r AS (
  SELECT CAST(rated_at AS DATE) AS day, rating,
         loaded_at <= CAST(CAST(rated_at AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR AS on_time
  FROM ratings WHERE rated_at IS NOT NULL)
SELECT day, count(*) FILTER (WHERE on_time) AS n_rows, count(*) FILTER (WHERE NOT on_time) AS n_late,
       avg(rating) FILTER (WHERE on_time) AS mean_rating
FROM r GROUP BY day"""
