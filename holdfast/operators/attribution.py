"""Feature attribution: rank and describe the features that drive each customer's churn risk.

Features are ranked within each row, so ranking needs no shuffle. The input must have the encoded
columns of a `FeatureEncoder`; each contribution is a SQL expression over those columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.barrier import with_optimization_barrier
from holdfast.functions.literals import (
    collection_literal,
    sql_double,
    sql_name,
    sql_text,
    sql_string_array,
)
from holdfast.functions.numbers import format_percent, format_plain_decimal
from holdfast.functions.text import concat_text
from holdfast.operators.encoding import FeatureEncoder
from holdfast.schema import NUMERIC_FEATURES, SCALED_FEATURES, SEGMENT_FEATURES

N_TOP_FACTORS = 5

# Features whose descriptions quote the raw value. All others are described as high, low or normal.
QUOTED_FEATURES = (*SCALED_FEATURES, *SEGMENT_FEATURES)


def importance_contributions(
    encoder: FeatureEncoder, importances: Sequence[float]
) -> list[str]:
    """Return contributions for tree models: each feature's importance scaled by 1 + abs(encoded value)."""
    return [
        f"{sql_double(importance)} * (1 + abs({feature.encoded}))"
        for feature, importance in zip(encoder.features, importances, strict=True)
    ]


def ablation_contributions(
    encoder: FeatureEncoder, coefficients: Sequence[float]
) -> list[str]:
    """Return the absolute change in a linear model's `churn_proba` when each term is removed from `margin`."""
    terms = (
        f"{sql_double(coefficient)} * {feature.encoded}"
        for feature, coefficient in zip(encoder.features, coefficients, strict=True)
    )
    return [f"abs(churn_proba - 1 / (1 + exp({term} - margin)))" for term in terms]


def with_top_factors(df: DataFrame, contributions: Sequence[str]) -> DataFrame:
    """Add `factors`, the largest contributions with their `feature_no`. Ties are broken by feature order."""
    last_index = len(contributions) - 1
    entries_sql = f"arrays_zip(array({', '.join(contributions)}), sequence({last_index}, 0), sequence(0, {last_index}))"
    top_entries = F.expr(f"slice(sort_array({entries_sql}, false), 1, {N_TOP_FACTORS})")
    factors = top_entries.cast(
        "array<struct<contribution double, precedence int, feature_no int>>"
    )
    return with_optimization_barrier(df.withColumn("factors", factors), "factors")


def explode_factors(explained_df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Return one row per factor, with `reason_no`, `feature`, `encoded_value` and `contribution`."""
    exploded_df = explained_df.select(
        "*", F.posexplode("factors").alias("index", "factor")
    )
    return exploded_df.withColumns(
        {
            "reason_no": F.col("index") + 1,
            "feature": F.get(
                collection_literal(encoder.names, "array<string>"), "factor.feature_no"
            ),
            "encoded_value": F.get(encoder.as_array(), "factor.feature_no"),
            "contribution": F.col("factor.contribution"),
        }
    )


def collect_factors(
    df: DataFrame, encoder: FeatureEncoder, key_columns: Sequence[str]
) -> DataFrame:
    """Reverse `explode_factors`: collect one `factors` array per customer, as identified by `key_columns`."""
    feature_no = (
        F.array_position(
            collection_literal(encoder.names, "array<string>"), F.col("feature")
        )
        - 1
    ).cast("int")
    factor = F.struct("reason_no", "contribution", feature_no.alias("feature_no"))
    return df.groupBy(*key_columns).agg(
        F.sort_array(F.collect_list(factor)).alias("factors")
    )


def factor_names(encoder: FeatureEncoder) -> Column:
    """Return an array of the feature names in a row's `factors`."""
    return _map_factors(
        encoder, lambda index_sql: f"{sql_string_array(encoder.names)}[{index_sql}]"
    )


def with_descriptions(
    explained_df: DataFrame,
    encoder: FeatureEncoder,
    display_names: dict[str, str],
    quoted_features: Sequence[str] = QUOTED_FEATURES,
) -> DataFrame:
    """Add `descriptions`, one for each of the row's `factors`, and the summary `analysis_text`."""
    quoted_values = F.array(
        *(
            format_feature_value(name) if name in quoted_features else F.lit(None)
            for name in encoder.names
        )
    )

    def build_description_sql(index_sql: str) -> str:
        return f"""{sql_string_array(display_names[name] for name in encoder.names)}[{index_sql}] || CASE
            WHEN _quoted[{index_sql}] IS NOT NULL THEN '：' || _quoted[{index_sql}]
            WHEN _encoded[{index_sql}] > 0 THEN '（偏高）' WHEN _encoded[{index_sql}] < -0.5 THEN '（偏低）' ELSE '（正常）' END"""

    top_three = F.array_join(F.slice("descriptions", 1, 3), "、")
    summary = concat_text(
        "该客户流失概率为 ",
        format_percent("churn_proba"),
        "，主要风险因素为：",
        top_three,
        "。",
    )
    return (
        explained_df.withColumns(
            {"_quoted": quoted_values, "_encoded": encoder.as_array()}
        )
        .withColumn("descriptions", _map_factors(encoder, build_description_sql))
        .withColumn("analysis_text", summary)
        .drop("_quoted", "_encoded")
    )


def format_feature_value(name: str) -> Column:
    """Format a feature's raw value as a string. Charges have at least one decimal place."""
    if name in NUMERIC_FEATURES:
        return format_plain_decimal(
            name, min_places=1 if name.endswith("_charges") else 0
        )
    return F.col(sql_name(name)).cast("string")


def aggregate_drivers_by_level(
    scored_df: DataFrame, encoder: FeatureEncoder, contributions: Sequence[str]
) -> DataFrame:
    """Compute the mean contribution and the top-1 and top-5 counts per `risk_level` and feature."""
    columns = [f"contribution_{index}" for index in range(len(contributions))]
    contributions_df = scored_df.selectExpr(
        "risk_level",
        *(f"{expr} AS {name}" for expr, name in zip(contributions, columns)),
    )
    feature_stats_sql = ", ".join(
        f"""struct({sql_text(name)} AS feature, avg({columns[index]}) AS avg_contribution,
                   count_if(main[0] = {index}) AS n_first, count_if(array_contains(main, {index})) AS n_top5)"""
        for index, name in enumerate(encoder.names)
    )
    by_level = (
        with_top_factors(contributions_df, columns)
        .withColumn("main", F.col("factors.feature_no"))
        .groupBy("risk_level")
    )
    return by_level.agg(F.expr(f"array({feature_stats_sql})").alias("features")).select(
        "risk_level", F.inline("features")
    )


def format_top_features(
    importances: dict[str, float], display_names: dict[str, str]
) -> str:
    """Join the display names of a model's most important features. Ties are broken by feature order."""
    top_features = sorted(importances, key=lambda name: -importances[name])[
        :N_TOP_FACTORS
    ]
    return " | ".join(display_names[name] for name in top_features)


def _map_factors(encoder: FeatureEncoder, build_sql: Callable[[str], str]) -> Column:
    """Map `build_sql` over each factor's `feature_no`. Unrolled because `transform` doesn't support codegen."""
    n_factors = min(N_TOP_FACTORS, len(encoder.features))
    return F.expr(
        f"array({', '.join(build_sql(f'factors[{index}].feature_no') for index in range(n_factors))})"
    )
