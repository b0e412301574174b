"""Feed audits: expected races, missing files and days, delivery churn, result checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import keys
from paddock.operators import staging
from paddock.sources import documents


def race_manifest(raw_programmes: DataFrame) -> DataFrame:
    """Every race announced by a landed programme and the runner file it implies.

    Meeting and race numbers may be numbers or numeric strings; rows where
    either is missing or not a number are left out, and repeats collapse.
    """
    races = staging.explode_races(raw_programmes)
    meeting = F.variant_get(F.col("meeting"), "$.numOfficiel", "string").try_cast("int")
    race = F.variant_get(F.col("race_doc"), "$.numOrdre", "string").try_cast("int")
    listed = races.select(keys.file_date(F.col("source_file")).alias("file_date"),
                          meeting.alias("meeting"), race.alias("race"))
    listed = listed.where(F.col("meeting").isNotNull() & F.col("race").isNotNull()).distinct()
    runner_file = F.concat(F.date_format("file_date", "yyyyMMdd"), F.lit("_participant_r"),
                           F.col("meeting").cast("string"), F.lit("_c"), F.col("race").cast("string"),
                           F.lit(".json"))
    return listed.select("file_date", "meeting", "race", runner_file.alias("runner_file"))


def missing_runner_files(manifest: DataFrame, runner_files: DataFrame) -> DataFrame:
    """Manifest rows for which no runner delivery, in any folder and at any time, has that name."""
    delivered = runner_files.select(keys.lower_base_name(F.col("path")).alias("runner_file")).distinct()
    return manifest.join(delivered, "runner_file", "left_anti").select("file_date", "meeting", "race", "runner_file")


def missing_programme_days(spark, programme_files: DataFrame, start, end) -> DataFrame:
    """Days from start to end inclusive with no good programme delivery named after them."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    good = documents.only_good(documents.parse_deliveries(programme_files), ["path"])
    covered = (good.select(keys.file_date(F.col("path")).alias("day"))
               .where(F.col("day").isNotNull()).distinct())
    return days.join(covered, "day", "left_anti")


def count_value_changes(rows: DataFrame, key: list[str], order: list[str], value: str, bucket: Column) -> DataFrame:
    """Per key, how many rows carry a value different from the previous row's (in ``order``).

    The sequence of a key is cut into buckets (e.g. hours): changes inside a
    bucket come from a window over (key, bucket), and changes across bucket
    borders from a small window over the buckets of each key.  No single
    task ever holds all rows of a very frequent key.  The first row of a key
    has no predecessor and is not a change.
    """
    ordered = F.struct(*order)
    with_bucket = rows.withColumn("_bucket", bucket)
    inside_order = Window.partitionBy(*key, "_bucket").orderBy(*order)
    inside = with_bucket.withColumn("_prev", F.lag(value).over(inside_order))
    per_bucket = inside.groupBy(*key, "_bucket").agg(
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value))).alias("_inside"),
        F.min_by(value, ordered).alias("_first"),
        F.max_by(value, ordered).alias("_last"),
    )
    across_order = Window.partitionBy(*key).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(across_order))
    border = F.when(F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first")), 1).otherwise(0)
    return per_bucket.groupBy(*key).agg((F.sum("_inside") + F.sum(border)).cast("long").alias("changes"))


def delivery_churn(files_by_table: dict[str, DataFrame]) -> DataFrame:
    """Per (table, path): deliveries, good ones, distinct contents and real payload changes."""
    out = None
    for name, files in files_by_table.items():
        parsed = documents.parse_deliveries(files).select(
            F.lit(name).alias("table_name"), "path", "delivery_id", "delivered_at", "ok",
            F.sha2(F.col("content"), 256).alias("content_hash"),
            F.sha2(F.col("payload"), 256).alias("payload_hash"))
        summary = parsed.groupBy("table_name", "path").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("ok")).alias("good"),
            F.count_distinct("content_hash").alias("distinct_bytes"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
        good = documents.only_good(parsed, ["table_name", "path", "delivered_at", "delivery_id", "payload_hash"])
        changes = count_value_changes(good, ["table_name", "path"], ["delivered_at", "delivery_id"],
                                      "payload_hash", F.date_trunc("hour", F.col("delivered_at")))
        part = (summary.join(changes, ["table_name", "path"], "left")
                .select("table_name", "path", "deliveries", "good", "distinct_bytes",
                        F.coalesce(F.col("changes"), F.lit(0).cast("long")).alias("payload_changes"),
                        "first_at", "last_at"))
        out = part if out is None else out.unionByName(part)
    return out


def result_consistency(clean_race_rows: DataFrame, clean_runner_rows: DataFrame) -> DataFrame:
    """Check each race's published arrival order against its runners' finish positions.

    For list k (1-based) of the arrival order, every runner number in it must
    have finish position k.  Only races whose order is a non-empty list of
    lists are checked.
    """
    order = F.try_variant_get(F.try_parse_json("ordreArrivee_json"), "$", "array<array<variant>>")
    races = clean_race_rows.select("race_id", order.alias("arrival")).where(F.size("arrival") > 0)
    listed = (races.select("race_id", F.posexplode("arrival").alias("k0", "numbers"))
              .select("race_id", (F.col("k0") + 1).alias("k"), F.explode_outer("numbers").alias("number")))
    listed = listed.select("race_id", "k", F.variant_get(F.col("number"), "$", "string").try_cast("int").alias("num"),
                           F.col("number").isNotNull().alias("is_listed"))
    runners = clean_runner_rows.select("race_id", F.col("numPartant").alias("num"), "ordreArrivee")
    joined = listed.join(runners, ["race_id", "num"], "left")
    mismatch = F.col("is_listed") & ~F.coalesce(F.col("ordreArrivee") == F.col("k"), F.lit(False))
    per_race = joined.groupBy("race_id").agg(F.count_if("is_listed").alias("checked"),
                                             F.count_if(mismatch).alias("mismatched"))
    return per_race.select("race_id", "checked", "mismatched", (F.col("mismatched") == 0).alias("consistent"))

