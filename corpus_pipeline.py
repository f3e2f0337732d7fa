"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves the input columns. For the handling of
nulls, duplicate rows and empty tables, see the operator that each stage calls.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import decontamination, near_duplicates, packing, quality, repeats
from holdfast.llm.frames import restore_passthrough_columns, alias_passthrough_columns
from holdfast.sources.tables import read_table
from holdfast.storage import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are too short, too repetitive or mostly boilerplate."""
    model = quality.fit_line_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return restore_passthrough_columns(
        quality.judge_quality(alias_passthrough_columns(docs), model).filter("kept"),
        docs,
        [],
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller ID, and update `n_chars`."""
    deduped_df = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ten-word n-gram from a benchmark item, or a shorter item in full."""
    flagged_df = decontamination.mark_contamination(
        alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return restore_passthrough_columns(
        flagged_df.filter(~F.col("contaminated")), docs, []
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then assign each piece a position in a sequence of at most 4096 tokens."""
    return packing.pack_pieces(packing.tokenize_and_split(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents` in order, materializing each output, and return the final one.

    Pass the `out_dir` of an interrupted run on the same tables to resume it and skip completed stages.
    """
    output_path = Folder.output(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    if out_dir is not None:
        tables = {
            name: read_table(spark, sf_dir, name)
            for name in ("documents", "labels", "benchmark")
        }
        output_path.start_or_resume([name for name, _ in STAGES], **tables)
    for name, stage in STAGES:
        docs = (output_path / name).ensure_table(partial(stage, spark, docs, sf_dir))
    return docs
