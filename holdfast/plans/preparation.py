"""Jobs that prepare customer data for training: cleaning, encoding and splitting."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.labels import churn_label
from holdfast.models.dataset import split_feature_table
from holdfast.operators import estimates, splits
from holdfast.operators.categories import fit_category_codes
from holdfast.operators.cleaning import CleaningResult, clean
from holdfast.operators.encoding import FeatureEncoder
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    OPTIONAL_HEADINGS,
    SCALED_FEATURES,
    get_extra_columns,
)
from holdfast.settings import TrainingSettings
from holdfast.sources.tables import read_table
from holdfast.storage import Folder


def clean_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast numeric columns and impute missing values with the median or mode.

    Writes `cleaned`, which contains the full table and a per-column imputation report.
    """
    cleaned = clean(read_table(spark, data_dir, "subscribers"))
    saved_path = (Folder.output(spark, out_dir, "clean") / "cleaned").create(
        cleaned.save
    )
    return CleaningResult.load(saved_path).customers.drop(*OPTIONAL_HEADINGS)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's missing value count and the value that cleaning would impute."""
    return clean(read_table(spark, data_dir, "subscribers")).fill_report()


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of the numeric fields in `feed_rows` using sketches."""
    return estimates.approx_medians(read_table(spark, data_dir, "feed_rows"))


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode customer records as numeric features and a label. Writes `features` and `encoder`."""
    customers = read_table(spark, data_dir, "subscribers")
    output_path = Folder.output(spark, out_dir, "features")
    encoder = FeatureEncoder.fit(customers)
    (output_path / "encoder").create(encoder.save)
    features_df = encoder.with_encoded(customers).select(
        "customer_id", churn_label(), *encoder.as_columns()
    )
    return (output_path / "features").write_table(features_df)


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign an integer code to each value of the categorical features. Writes `codes`."""
    codes, _ = fit_category_codes(
        read_table(spark, data_dir, "subscribers"), CATEGORICAL_FEATURES
    )
    codes_path = Folder.output(spark, out_dir, "codes") / "codes"
    return codes_path.write_table(codes.withColumn("code", F.col("code").cast("int")))


def encode_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode columns outside the standard customer schema by data type, regardless of cardinality."""
    customers = read_table(spark, data_dir, "subscribers")
    encoder = FeatureEncoder.fit(customers, get_extra_columns(customers.columns))
    encoded_cols = [
        F.col(feature.encoded)
        .cast("double" if feature.kind == "number" else "long")
        .alias(feature.name)
        for feature in encoder.features
    ]
    return encoder.with_encoded(customers).select("customer_id", *encoded_cols)


def label_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the label distribution and balanced class weights."""
    return splits.compute_class_weights(_load_customer_labels(spark, data_dir))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Split customers 70/10/20, stratified by churn label. Writes `parts` and `part_sizes`."""
    labelled_df = _load_customer_labels(spark, data_dir)
    output_path = Folder.output(spark, out_dir, "split")
    split_df = labelled_df.select("*", splits.stratified_split(labelled_df, training))
    saved_df = (output_path / "parts").write_table(split_df, partition_by="split_name")
    (output_path / "part_sizes").write_table(splits.part_sizes(saved_df))
    return saved_df


def split_counts(
    spark: SparkSession, data_dir: str, training: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Count customers per split and label to verify the stratification."""
    labelled_df = _load_customer_labels(spark, data_dir)
    return splits.part_sizes(
        labelled_df.select("*", splits.stratified_split(labelled_df, training))
    )


def approx_split(
    spark: SparkSession, data_dir: str, training: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Split customers roughly 70/10/20 by ID hash, so assignments remain stable as the table grows."""
    return _load_customer_labels(spark, data_dir).select(
        "*", splits.hash_split(training)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, training: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Assign customers to equal-sized cross-validation folds, stratified by churn label."""
    labelled_df = _load_customer_labels(spark, data_dir)
    return labelled_df.select(
        "*", splits.stratified_folds(labelled_df, training.folds, training.seed)
    )


def scale_fitted_on_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Impute and standardise tenure and charges, fitting only on the training set to avoid leakage. Writes `scaler`."""
    customers = read_table(spark, data_dir, "subscribers")
    scaler, scaled_df = split_feature_table(
        customers, replace(training, fit_on="train"), SCALED_FEATURES
    )
    (Folder.output(spark, out_dir, "scaler") / "scaler").create(scaler.save)
    return scaled_df


def _load_customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers").select(
        "customer_id", churn_label()
    )
