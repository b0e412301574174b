"""How partitioned tables are laid out."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse


def test_a_day_is_stored_in_one_file_however_many_tasks_write(spark, tmp_path):
    day = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 5).cast("int"))
    rows = spark.range(0, 400, 1, 8).select("id", day.alias("file_date"))
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    warehouse.overwrite("raw_runner", rows)
    warehouse.overwrite("clean_runners", rows, check=lambda staged: None)
    warehouse.replace_partitions("fact_runs", rows)
    warehouse.append("feature_store", rows.withColumnRenamed("file_date", "race_date"))
    for name in ("raw_runner", "clean_runners", "fact_runs", "feature_store"):
        stored = warehouse.read(name)
        assert stored.count() == 400
        assert stored.select(F.input_file_name()).distinct().count() == 5
