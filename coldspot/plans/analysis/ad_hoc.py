"""Ad hoc SQL queries against the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldspot.settings import RUN_DATE
from coldspot.sources.star import Star


def query_warehouse(
    spark: SparkSession, data_dir: str, *, sql: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a Spark SQL query that can reference the three fact tables, ``dim_date`` and ``dim_region`` by name.

    The tables are exposed as CTEs scoped to this query, so the session's views and tables are unaffected.
    """
    tables = Star.load(spark, data_dir).tables(run_date)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **tables)
