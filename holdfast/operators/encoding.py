"""Feature encoding for customer records. Training and scoring share one encoder to prevent training/serving skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.barrier import with_optimization_barrier
from holdfast.functions.literals import sql_double, sql_name, sql_text, sql_string_array
from holdfast.functions.numbers import cast_to_double
from holdfast.operators.categories import fit_category_codes, with_category_code
from holdfast.operators.cleaning import get_numeric_columns, cast_columns
from holdfast.operators.profiling import profile_numeric_columns
from holdfast.schema import BINARY_FEATURES, FEATURES, RECORD_KEY, SCALED_FEATURES
from holdfast.session import run_in_parallel
from holdfast.storage import Folder

# Binary feature values that encode as 1 and 0, respectively.
BINARY_ONES = ("Yes", "Male")
BINARY_ZEROS = ("No", "Female")

# Features up to this cardinality are encoded with an inline expression; larger ones use a lookup join.
MAX_INLINE_CATEGORIES = 64

_ROW_KEYS = ("request_id", *RECORD_KEY, "customer_id")


@dataclass(frozen=True)
class FeatureSpec:
    """Encoding parameters for one column. `kind` is "binary", "category" or "number".

    Nulls are first imputed with `fill`, if set. Remaining nulls and unseen categories encode
    as 0. `categories` is None for a feature whose codes are in the encoder's lookup table.
    """

    name: str
    kind: str
    fill: float | str | None = None
    categories: list[str] | None = None
    center: float = 0.0
    spread: float = 1.0

    @property
    def encoded(self) -> str:
        """The quoted name of the encoded column."""
        return sql_name(f"encoded_{self.name}")

    @property
    def needs_table(self) -> bool:
        return self.kind == "category" and self.categories is None

    def filled_sql(self) -> str:
        data_type, to_literal = (
            ("double", sql_double) if self.kind == "number" else ("string", sql_text)
        )
        value_sql = f"{data_type}({sql_name(self.name)})"
        return (
            value_sql
            if self.fill is None
            else f"coalesce({value_sql}, {to_literal(self.fill)})"
        )

    def encoded_sql(self) -> str:
        value_sql = self.filled_sql()
        if self.kind == "number":
            return f"coalesce(({value_sql} - {sql_double(self.center)}) / {sql_double(self.spread)}, 0D)"
        if self.needs_table:
            return f"coalesce(double({sql_name(f'code_{self.name}')}), 0D)"
        codes = (
            dict.fromkeys(BINARY_ONES, 1)
            if self.kind == "binary"
            else dict(zip(self.categories, count()))
        )
        when_clauses = " ".join(
            f"WHEN {sql_text(category)} THEN {code}D"
            for category, code in codes.items()
            if code
        )
        return f"CASE {value_sql} {when_clauses} ELSE 0D END" if when_clauses else "0D"


@dataclass(frozen=True)
class FeatureEncoder:
    """Feature specs in model order, plus the code lookup table for high-cardinality features."""

    features: tuple[FeatureSpec, ...]
    codes: DataFrame | None = None

    @classmethod
    def fit(
        cls, customers_df: DataFrame, names: Sequence[str] = FEATURES
    ) -> FeatureEncoder:
        """Fit fill values, category codes and scaling. Columns outside the record schema are encoded by data type."""
        customers_df = cast_columns(customers_df, names)
        numeric_columns = get_numeric_columns(customers_df, names)
        string_columns = [name for name in names if name not in numeric_columns]
        numeric_specs, (categorical_specs, codes_df) = run_in_parallel(
            customers_df.sparkSession,
            lambda: _fit_numeric_features(customers_df, numeric_columns),
            lambda: (
                _fit_categorical_features(customers_df, string_columns)
                if string_columns
                else ([], None)
            ),
        )
        specs_by_name = {
            feature.name: feature for feature in numeric_specs + categorical_specs
        }
        return cls(tuple(specs_by_name[name] for name in names), codes_df)

    @classmethod
    def load(cls, folder: Folder) -> FeatureEncoder:
        features = tuple(
            FeatureSpec(**fields) for fields in folder.read_json("encoder.json")
        )
        has_lookup_table = any(feature.needs_table for feature in features)
        return cls(
            features, (folder / "codes").read_table() if has_lookup_table else None
        )

    def save(self, folder: Folder) -> None:
        """Save the encodings, scaling parameters and feature order."""
        folder.write_json(
            "encoder.json", [asdict(feature) for feature in self.features]
        )
        if self.codes is not None:
            (folder / "codes").write_table(self.codes)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def with_encoded(self, df: DataFrame) -> DataFrame:
        """Add a non-null `encoded` column for each feature and cast numeric features to double."""
        input_columns = df.columns
        if missing_columns := [
            name for name in self.names if name not in input_columns
        ]:
            raise ValueError(
                f"the table lacks feature columns of the model: {', '.join(missing_columns)}"
            )
        df = cast_to_double(
            df, [feature.name for feature in self.features if feature.kind == "number"]
        )
        row_key = [name for name in _ROW_KEYS if name in input_columns] or list(
            map(sql_name, self.names)
        )
        for feature in self.features:
            if feature.needs_table:
                codes_df = self.codes.filter(F.col("feature") == feature.name)
                df = with_category_code(
                    df,
                    f"code_{feature.name}",
                    F.expr(feature.filled_sql()),
                    codes_df,
                    row_key,
                )
        encoded_exprs = [
            f"{feature.encoded_sql()} AS {feature.encoded}" for feature in self.features
        ]
        df = df.selectExpr(*map(sql_name, input_columns), *encoded_exprs)
        return (
            with_optimization_barrier(df, *df.columns[len(input_columns) :])
            if encoded_exprs
            else df
        )

    def as_columns(self) -> list[Column]:
        """Return the encoded columns aliased to their original feature names."""
        return [
            F.expr(f"{feature.encoded} AS {sql_name(feature.name)}")
            for feature in self.features
        ]

    def as_array(self) -> Column:
        """Return the encoded values as a single array column, in model order."""
        return F.array(*(feature.encoded for feature in self.features))


def find_unseen_categories(
    requests_df: DataFrame, encoder: FeatureEncoder
) -> DataFrame:
    """Return the categories in scoring requests that are unknown to `encoder` and therefore encode as 0."""
    categorical_features = [
        feature for feature in encoder.features if feature.kind != "number"
    ]
    stack_args = []
    for feature in categorical_features:
        known_categories = (
            BINARY_ONES + BINARY_ZEROS
            if feature.kind == "binary"
            else feature.categories or ()
        )
        value_sql = sql_name(feature.name)
        is_known = f"array_contains({sql_string_array(known_categories)}, {value_sql})"
        stack_args.append(
            f"{sql_text(feature.name)}, if({is_known}, NULL, {value_sql})"
        )
    unseen_df = requests_df.selectExpr(
        "request_id",
        "requested_at",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category)",
    ).filter("category IS NOT NULL")
    counts_df = unseen_df.groupBy("feature", "category").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.min("requested_at").alias("first_seen"),
    )
    if encoder.codes is not None:
        counts_df = counts_df.join(encoder.codes, ["feature", "category"], "left_anti")
    share = F.try_divide(
        "n_requests", F.lit(requests_df.select("request_id").distinct().count())
    )
    return counts_df.select(
        "feature", "category", "n_requests", share.alias("share"), "first_seen"
    )


def _fit_numeric_features(
    customers_df: DataFrame, names: Sequence[str]
) -> list[FeatureSpec]:
    """Fit median fill values and, for scaled features, the mean and standard deviation after imputation."""
    fill_values = {
        name: stats.fill or 0.0
        for name, stats in profile_numeric_columns(customers_df, names).items()
    }
    imputed_columns = {
        name: F.coalesce(name, F.lit(fill_values[name]))
        for name in names
        if name in SCALED_FEATURES
    }
    agg_exprs = [
        F.struct(F.avg(value), F.stddev_pop(value), F.min(value), F.max(value))
        for value in imputed_columns.values()
    ]
    scaling_stats = (
        dict(zip(imputed_columns, customers_df.agg(*agg_exprs).first()))
        if agg_exprs
        else {}
    )
    features = []
    for name in names:
        mean, stddev, min_value, max_value = scaling_stats.get(name, (None,) * 4)
        if min_value == max_value:
            # Floating-point error can give a constant column a tiny nonzero stddev, which scaling would amplify.
            mean, stddev = min_value, None
        features.append(
            FeatureSpec(
                name,
                "number",
                fill_values[name],
                center=mean or 0.0,
                spread=stddev or 1.0,
            )
        )
    return features


def _fit_categorical_features(
    customers_df: DataFrame, names: Sequence[str]
) -> tuple[list[FeatureSpec], DataFrame | None]:
    codes_df, stats = fit_category_codes(customers_df, names)
    non_binary_names = [name for name in names if name not in BINARY_FEATURES]
    inline_categories = {
        name: []
        for name in non_binary_names
        if stats[name].n_distinct <= MAX_INLINE_CATEGORIES
    }
    if inline_categories:
        for row in sorted(
            codes_df.filter(F.col("feature").isin(*inline_categories)).collect(),
            key=lambda row: row.code,
        ):
            inline_categories[row.feature].append(row.category)
    features = [
        FeatureSpec(
            name,
            "category" if name in non_binary_names else "binary",
            stats[name].fill,
            inline_categories.get(name),
        )
        for name in names
    ]
    lookup_names = [name for name in non_binary_names if name not in inline_categories]
    return features, (
        codes_df.filter(F.col("feature").isin(lookup_names)) if lookup_names else None
    )
