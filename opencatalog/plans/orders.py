"""Column search over a stand-in catalog built from the shared order tables.

Each order is a resource (``xxxx-xxxx`` id from the zero-padded order key)
and each of its line items, joined to its part, is a column.  Columns are
numbered in (line number, part key) order.  Identical line items tie and are
interchangeable, so they are first counted per distinct sort key: a window
then runs over distinct keys only, giving each one its first field number,
and only the matching ones are expanded back to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.functions.text import fold_term_py, folded_tokens, highlight
from opencatalog.sources.tables import read_table


def order_resource_id(key):
    """Order key zero-padded to 8 digits, longer ones whole, with '-' after the fourth."""
    text = key.cast("string")
    padded = F.lpad(text, F.greatest(F.length(text), F.lit(8)), F.lit("0"))
    return F.regexp_replace(padded, "^(....)", "$1-")


def order_catalog_columns(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Distinct (order, line number, part) keys with their count and first field number."""
    parts = part.select(
        F.col("p_partkey").alias("l_partkey"),
        F.replace(F.col("p_name"), F.lit(" "), F.lit("_")).alias("field_name"),
        F.col("p_brand").alias("column_name"),
        F.concat(F.col("p_name"), F.lit(" "), F.col("p_type")).alias("description"),
    )
    columns = ["l_orderkey", "l_linenumber", *parts.columns]
    keys = lineitem.select(columns[0], columns[1], "l_partkey").join(parts, "l_partkey").groupBy(columns).agg(
        F.count("*").alias("n")
    )
    before = Window.partitionBy("l_orderkey").orderBy("l_linenumber", "l_partkey").rowsBetween(
        Window.unboundedPreceding, -1
    )
    numbered = keys.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)) + 1)
    ords = orders.select(F.col("o_orderkey").alias("l_orderkey"))
    return numbered.join(ords, "l_orderkey")


def order_catalog_search(spark: SparkSession, root: str, term: str = "widget") -> DataFrame:
    """Every stand-in column whose description holds ``term``, highlighted."""
    toks = fold_term_py(term)
    cols = order_catalog_columns(
        read_table(spark, root, "orders"), read_table(spark, root, "lineitem"), read_table(spark, root, "part")
    )
    hits = cols.filter(F.array_contains(folded_tokens(F.col("description")), F.lit(toks[0] if len(toks) == 1 else "")))
    rows = hits.select("*", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("field_number"))
    return rows.select(
        order_resource_id(F.col("l_orderkey")).alias("resource_id"),
        F.concat(F.lit("Order "), F.col("l_orderkey").cast("string")).alias("resource_name"),
        F.col("field_number").cast("int"),
        "field_name",
        "column_name",
        "description",
        highlight(F.col("description"), F.array(*[F.lit(t) for t in toks])).alias("highlighted"),
    )


# The stand-in catalog search in SQL over orders, lineitem and part (DuckDB dialect).
ORDER_CATALOG_SEARCH_SQL = """
WITH cols AS (
  SELECT l.l_orderkey,
         row_number() OVER (PARTITION BY l.l_orderkey ORDER BY l.l_linenumber, l.l_partkey) AS field_number,
         replace(p.p_name, ' ', '_') AS field_name,
         p.p_brand AS column_name,
         p.p_name || ' ' || p.p_type AS description
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_orderkey IN (SELECT o_orderkey FROM orders)
)
SELECT substr(lpad(CAST(l_orderkey AS VARCHAR), 8, '0'), 1, 4) || '-' || substr(lpad(CAST(l_orderkey AS VARCHAR), 8, '0'), 5, 4) AS resource_id,
       'Order ' || CAST(l_orderkey AS VARCHAR) AS resource_name,
       CAST(field_number AS INTEGER) AS field_number,
       field_name,
       column_name,
       description,
       regexp_replace(description, '(^|[^[:alnum:]])([Ww][Ii][Dd][Gg][Ee][Tt])([^[:alnum:]]|$)', '\\1<b>\\2</b>\\3', 'g') AS highlighted
FROM cols
WHERE list_contains(list_transform(regexp_extract_all(description, '[\\p{L}\\p{N}\\p{Co}]+'), lambda x: lower(strip_accents(x))), 'widget')
"""
