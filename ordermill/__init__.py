"""ordermill: a Spark warehouse for retail order lines.

Raw order-line extracts and later delta files are loaded into a bronze layer,
cleaned and enriched into silver, and loaded into a gold star schema, with
profiling, quality and price-analysis jobs alongside.  Every job is a Spark
DataFrame plan; see the README for the layout.
"""

__version__ = "0.1.0"
