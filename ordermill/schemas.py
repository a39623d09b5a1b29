"""Column names and types of the order-line warehouse layers.

The source extract has 18 columns.  Bronze keeps them under their snake-case
names with their reader types; silver parses dates, turns the postal code into
text and adds the price measures; gold follows a fixed star-schema DDL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 headers of the source file, spelled as the exporting system writes them.
SOURCE_HEADERS = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
]


def snake_name(header: str) -> str:
    """Silver column naming: right-trim, spaces and hyphens to '_', lower case."""
    return header.rstrip().replace(" ", "_").replace("-", "_").lower()


SOURCE_COLUMNS = [snake_name(h) for h in SOURCE_HEADERS]

# Types a headered CSV reader gives the extract, applied by column name.
SOURCE_TYPES = {
    "row_id": T.LongType(),
    "postal_code": T.DoubleType(),
    "sales": T.DoubleType(),
}

SOURCE_SCHEMA = T.StructType(
    [T.StructField(c, SOURCE_TYPES.get(c, T.StringType()), True) for c in SOURCE_COLUMNS]
)

BRONZE_STAMP = "data_ingestion_timestamp_bronze"
SILVER_STAMP = "data_ingestion_timestamp_silver"

BRONZE_COLUMNS = SOURCE_COLUMNS + [BRONZE_STAMP]

SILVER_COLUMNS = [c for c in SOURCE_COLUMNS if c != "row_id"] + [
    BRONZE_STAMP,
    "potential_selling_price",
    "potential_delivery_charges",
    "potential_quantities",
    SILVER_STAMP,
]

ORDER_LINE_KEY = ["order_id", "product_id"]
PRICE_GROUP = ["category", "sub_category"]
PRODUCT_ATTRS = ["product_name", "category", "sub_category"]

# Feed files carry these three columns besides the 18 source columns.
FEED_META = ["file_name", "line_no", "landed_at"]

# Maximum lengths of the product dimension's text columns (gold DDL).
PRODUCT_MAX_LENGTHS = {"product_name": 300, "category": 100, "sub_category": 100}

# Rules of the gold dimensions: the column whose values must be unique, and the
# most characters that each text may have.
GOLD_RULES = {
    "dim_orders": ("order_id", {"order_id": 80}),
    "dim_location": (None, {"country": 50, "region": 50, "state": 50, "city": 50}),
    "dim_shipment": (None, {"ship_mode": 80}),
    "dim_customer": ("customer_id", {"customer_id": 80, "customer_name": 100, "customer_segment": 60}),
    "dim_product": ("product_id", {"product_id": 80, "product_name": 300, "category": 100, "sub_category": 100}),
}

# Gold star schema, as declared by the warehouse DDL.
GOLD_TABLES = {
    "dim_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("dim_order_key", T.IntegerType()),
    ]),
    "dim_location": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.IntegerType()),
        T.StructField("dim_location_key", T.IntegerType()),
    ]),
    "dim_shipment": T.StructType([
        T.StructField("ship_mode", T.StringType()),
        T.StructField("dim_shipment_key", T.IntegerType()),
    ]),
    "dim_customer": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("dim_customer_key", T.IntegerType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("dim_product_key", T.LongType()),
    ]),
    "dim_date": T.StructType([
        T.StructField("dates", T.DateType()),
        T.StructField("dim_date_key", T.IntegerType()),
    ]),
    "fact_sales": T.StructType([
        T.StructField("dim_order_key", T.IntegerType()),
        T.StructField("dim_order_date_key", T.IntegerType()),
        T.StructField("dim_location_key", T.IntegerType()),
        T.StructField("dim_shipment_key", T.IntegerType()),
        T.StructField("dim_shipment_date_key", T.IntegerType()),
        T.StructField("dim_customer_key", T.IntegerType()),
        T.StructField("dim_product_key", T.LongType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField("potential_delivery_charges", T.DoubleType()),
        T.StructField("potential_selling_price", T.DoubleType()),
        T.StructField("potential_quantities", T.IntegerType()),
    ]),
}

# Columns whose distinct values are worth reading one by one.
DESCRIPTIVE_COLUMNS = [
    "country", "region", "state", "city", "segment",
    "category", "sub_category", "sales", "product_name", "customer_name",
]
