"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, when

from roomnights.operators.joins import semi_join_keys


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``label_col``.

    All rules are evaluated in one pass. A true condition is a violation; a null one is not.
    """
    violated_rules = array(
        *[when(condition, name) for name, condition in rules.items()]
    )
    return df.select(explode(violated_rules).alias(label_col), "*").filter(
        col(label_col).isNotNull()
    )


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in a required column, with the column named in ``column_name``."""
    return find_rule_violations(
        df, {name: col(name).isNull() for name in columns}, "column_name"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values with their record counts."""
    return value_counts(df, column).filter(col("n_records") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the non-null values outside ``accepted_values`` with their record counts."""
    return value_counts(df.filter(~col(column).isin(*accepted_values)), column)


def orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent. The anti join runs on distinct keys only."""
    missing_keys = (
        child_df.select(key)
        .dropna()
        .distinct()
        .join(parent_df.select(key).distinct(), key, "left_anti")
    )
    return semi_join_keys(child_df, missing_keys, key)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_records"))
    )
