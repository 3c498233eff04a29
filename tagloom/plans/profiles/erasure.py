"""Erase the data of users who opted out of tracking."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from tagloom.folders import Folder
from tagloom.operators.lookup import Lookup
from tagloom.operators.profile_text import extract_line_uid
from tagloom.plans.warehouse import Warehouse
from tagloom.sinks.publish import staged_overwrite
from tagloom.workspace import materialize, run_concurrently


def profile_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the profile and browser tag tables, excluding users who have ever opted out.

    The copies are written to a separate data folder, which is published only after verifying that
    no opted-out user remains and no other rows were lost. Returns the number of rows removed per
    opted-out user and table.
    """
    data = Warehouse(spark, data_dir)
    opted_out = Lookup(
        data.opted_out_users().selectExpr("uid", "true AS opted_out"), ["uid"]
    )
    tables = {
        "whole_profiles": data.whole_lines().drop("day_id"),
        "daily_profiles": data.daily_lines(),
        "pc_tags_incr": data.tags("pc_tags_incr"),
        "pc_tags_whole": data.tags("pc_tags_whole"),
    }
    with staged_overwrite(data.output(out_dir, "erased")) as staging:
        source_counts, *copies = run_concurrently(
            spark,
            lambda: materialize(_count_rows_by_user(tables, opted_out)),
            *[
                partial(_write_without, opted_out, df, staging / f"{name}.parquet")
                for name, df in tables.items()
            ],
        )
        _verify_row_counts(
            source_counts, _count_rows_by_user(dict(zip(tables, copies)), opted_out)
        )
    user_table_pairs = opted_out.table.select(
        "uid", explode(lit(list(tables))).alias("table_name")
    )
    removed_counts = source_counts.withColumnRenamed("rows", "removed")
    return user_table_pairs.join(removed_counts, ["uid", "table_name"], "left").fillna(
        0
    )


def _with_uid(rows: DataFrame) -> DataFrame:
    return rows if "uid" in rows.columns else rows.withColumn("uid", extract_line_uid())


def _write_without(users: Lookup, rows: DataFrame, folder: Folder) -> DataFrame:
    retained_rows = users.join(_with_uid(rows), "left_anti", stored=True).select(
        *rows.columns
    )
    retained_rows.write.partitionBy(*{"day_id"}.intersection(rows.columns)).parquet(
        folder.path
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _count_rows_by_user(tables: dict[str, DataFrame], users: Lookup) -> DataFrame:
    """Count ``rows`` per table for each of ``users``, grouping all other users under a null uid."""
    uids_by_table = reduce(
        DataFrame.unionByName,
        [
            _with_uid(df).select("uid", lit(name).alias("table_name"))
            for name, df in tables.items()
        ],
    )
    flagged = users.join(uids_by_table, "left", stored=True)
    grouped = flagged.groupBy(expr("if(opted_out, uid, NULL) AS uid"), "table_name")
    return grouped.agg(count("*").alias("rows"))


def _verify_row_counts(source_counts: DataFrame, output_counts: DataFrame) -> None:
    negated_expected = source_counts.filter("uid IS NULL").withColumn(
        "rows", -col("rows")
    )
    combined = output_counts.unionByName(negated_expected)
    count_diffs = combined.groupBy("uid", "table_name").agg(
        F.sum("rows").alias("surplus")
    )
    if (
        mismatches := count_diffs.filter("surplus <> 0")
        .select("table_name")
        .distinct()
        .collect()
    ):
        table_names = sorted(row.table_name for row in mismatches)
        raise RuntimeError(
            f"the cleaned copies of {table_names} do not hold exactly the kept rows"
        )
