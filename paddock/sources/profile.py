"""What the feed's documents contain: every key path with the kinds of values found there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import keys
from paddock.session import materialize

CONTAINERS = ("object", "array")


def json_type(value: Column) -> Column:
    """The JSON type of a variant; numbers of every width are 'number'."""
    found = F.schema_of_variant(value)
    return (F.when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array")
            .when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").when(found == "VOID", "null")
            .otherwise("number"))


def _children(parents: DataFrame) -> DataFrame:
    """The values directly inside some objects and arrays, with their paths."""
    inside = parents.lateralJoin(parents.sparkSession.tvf.variant_explode(F.col("value").outer()).toDF("pos", "key", "child"))
    # The root has no path; an array's elements have no key.
    path = F.when(F.col("key").isNull(), F.concat(F.coalesce("json_path", F.lit("")), F.lit("[]"))).otherwise(
        F.concat_ws(".", "json_path", "key"))
    return inside.select("table_name", "source_file", path.alias("json_path"), F.col("child").alias("value"),
                         json_type(F.col("child")).alias("json_type"))


def schema_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, key path and JSON type found in the landed documents (with their parsed ``body``).

    Paths join keys with '.', and '[]' stands for a step into an array.  Documents
    may be nested to any depth: they are walked level by level, and only objects and
    arrays are kept for the next level.  Values are counted per file first, so
    neither a common key nor a long file gathers its values in one task.
    """
    level = reduce(DataFrame.unionByName, [
        raw.select(F.lit(name).alias("table_name"), "source_file", F.lit(None).cast("string").alias("json_path"),
                   F.col("body").alias("value")) for name, raw in raw_tables.items()])
    level, found = materialize(level), []
    while not found or not level.isEmpty():
        values = _children(level)
        found.append(values.drop("value"))
        level = materialize(values.where(F.col("json_type").isin(*CONTAINERS)).drop("json_type"))
    per_file = reduce(DataFrame.unionByName, found).groupBy("table_name", "source_file", "json_path", "json_type").agg(
        F.count(F.lit(1)).alias("n"))
    day = keys.file_date(F.col("source_file"))
    return per_file.groupBy("table_name", "json_path", "json_type").agg(
        F.count(F.lit(1)).alias("nb_files"), F.sum("n").alias("nb_values"), F.min(day).alias("first_date"),
        F.max(day).alias("last_date"))
