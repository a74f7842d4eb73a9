"""Detect primary key and foreign key violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from wayledger.operators.reshape import explode_records, union_all


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain nulls, with `row_count` and `has_null`."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .withColumn("has_null", reduce(or_, (col(column).isNull() for column in keys)))
        .filter((col("row_count") > 1) | col("has_null"))
    )


def orphans(parent: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null foreign key values in `children` that are missing from `parent`.

    Every input has a single column; `children` is keyed by table name. The result has the columns
    `table_name`, `column_name`, `missing_value` and `row_count`. All inputs are counted in one
    aggregation, so there is one shuffle and no join regardless of the number of child tables.
    """
    tagged = union_all(
        df.toDF("missing_value").withColumn("_side", lit(index))
        for index, df in enumerate([parent, *children.values()])
    )
    table_indices = range(len(children) + 1)
    unmatched = (
        tagged.filter(col("missing_value").isNotNull())
        .groupBy("missing_value")
        .agg(
            *(
                count_if(col("_side") == index).alias(f"_rows_{index}")
                for index in table_indices
            )
        )
        .filter(col("_rows_0") == 0)
    )
    child_counts = explode_records(
        {
            "table_name": name,
            "column_name": child.columns[0],
            "row_count": col(f"_rows_{index}"),
        }
        for index, (name, child) in enumerate(children.items(), start=1)
    )
    return (
        unmatched.select(child_counts, "missing_value")
        .filter(col("row_count") > 0)
        .select("table_name", "column_name", "missing_value", "row_count")
    )
