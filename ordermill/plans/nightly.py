"""The nightly load: schema setup, bronze, silver and the product upsert.

Run as a program it reads the extract (CSV or Parquet) and exits with a
non-zero status at the first failing stage; tables written by earlier stages
stay as written, and running it again completes the load::

    python -m ordermill.plans.nightly --extract PATH --warehouse ROOT [--product-dim PATH]
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.keys import ensure_checkpoint_dir
from ordermill.plans import gold
from ordermill.plans.bronze import load_bronze, read_extract_csv
from ordermill.plans.silver import write_silver
from ordermill.sources.warehouse import Warehouse

STAGES = ["warehouse_schema_setup", "bronze_load", "silver_build", "product_dim_upsert"]


def warehouse_schema_setup(wh: Warehouse, product_seed: DataFrame | None = None) -> None:
    """Namespaces and star tables; an absent product dimension starts from
    ``product_seed`` when one is given."""
    wh.create_layers()
    if product_seed is not None and not wh.exists("gold", "dim_product"):
        gold.seed_table(wh, "gold", "dim_product", product_seed)
    wh.create_star_tables()


def run_nightly_load(
    wh: Warehouse, extract: DataFrame, product_seed: DataFrame | None = None, at: datetime | None = None
) -> DataFrame:
    """Run the four stages in order; an exception stops the run at that stage.
    Returns the product dimension as written."""
    at = at or datetime.now()
    warehouse_schema_setup(wh, product_seed)
    bronze = load_bronze(wh, extract, at)
    write_silver(wh, bronze, at)
    return gold.upsert_products(wh, "stable")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--extract", required=True, help="CSV file or folder, or a .parquet table of the extract")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--product-dim", help="Parquet product dimension to start from when gold has none")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ordermill-nightly").getOrCreate()
    try:
        if args.extract.endswith(".parquet"):
            extract = spark.read.parquet(args.extract)
        else:
            extract = read_extract_csv(spark, args.extract)
        seed = spark.read.parquet(args.product_dim) if args.product_dim else None
        ensure_checkpoint_dir(spark, f"{args.warehouse.rstrip('/')}/_checkpoints")
        wh = Warehouse(spark, args.warehouse)
        run_nightly_load(wh, extract, seed)
    except Exception as exc:
        print(f"nightly load failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
