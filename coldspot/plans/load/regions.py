"""Register new regions and their series in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from coldspot.functions.text import strip
from coldspot.operators.constraints import ConstraintError, find_primary_key_violations
from coldspot.operators.dimensions import build_new_region_rows
from coldspot.operators.joins import lookup_join
from coldspot.operators.sets import union_by_name
from coldspot.runtime import checkpoint
from coldspot.sources.warehouse import Warehouse
from coldspot.tables import DIM_REGION, SERIES_CATALOG


def build_dim_region(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Register the regions referenced by new series, and return the dimension with new rows flagged by ``is_new``.

    The dimension is append-only, so keys already referenced by fact tables never change.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    existing = warehouse.read_or_empty(DIM_REGION)
    new_rows = checkpoint(
        build_new_region_rows(warehouse.read(SERIES_CATALOG), existing)
    )
    regions = union_by_name(
        [
            existing.withColumn("is_new", lit(False)),
            new_rows.withColumn("is_new", lit(True)),
        ]
    )
    if not find_primary_key_violations(regions, DIM_REGION).isEmpty():
        raise ConstraintError(f"{DIM_REGION.name} has null or repeated keys")
    warehouse.append(DIM_REGION, new_rows)
    return regions


def register_series(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fill in each series' missing ``region_key`` by looking up its region name, and return the catalog.

    Loads reject a series' rows until it has a key. Unknown regions are registered first, and if several regions share
    a name, the oldest is used. ``is_linked`` flags the series that were assigned a key in this run.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    region_name = strip("region_name").alias("name")
    regions = build_dim_region(spark, data_dir, output_dir=warehouse.output_dir)
    region_keys = (
        regions.groupBy(region_name)
        .agg(F.min("region_key").alias("named_key"))
        .filter("name <> ''")
    )
    joined = lookup_join(
        warehouse.read(SERIES_CATALOG).select("*", region_name),
        region_keys,
        ["name"],
        "left",
        salt_by="series_id",
    )
    linked = joined.withColumns(
        {
            "is_linked": col("region_key").isNull() & col("named_key").isNotNull(),
            "region_key": coalesce("region_key", "named_key"),
        }
    )
    catalog = checkpoint(linked.select(*SERIES_CATALOG.columns, "is_linked"))
    warehouse.replace(SERIES_CATALOG, catalog)
    return catalog
