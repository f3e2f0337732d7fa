"""Jobs that run each corpus operator on the stored tables with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_counts,
    web_archives,
)
from holdfast.llm.minhash import MinHash
from holdfast.sources.tables import read_table
from holdfast.storage import Folder

HOLDOUT_MODULUS = 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and keep flag, using a line model trained on `labels`."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_line_model(docs_df, read_table(spark, data_dir, "labels"))
    return quality.judge_quality(docs_df, model).drop("text", "boilerplate_spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched benchmark items."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_contamination(
        docs_df, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and log probability under a unigram model."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(
        docs_df, token_counts.UnigramModel.from_sentencepiece(model_path)
    ).drop("text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    pieces_df = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 80% of documents that aren't `held_out`.

    Documents with a null id are excluded from both the training set and the holdout set.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    docs_df = read_table(spark, data_dir, "documents")
    filters = language.fit_language_filters(docs_df.filter(~is_held_out))
    texts_df = docs_df.select(
        "doc_id", F.coalesce(is_held_out, F.lit(False)).alias("held_out"), "text"
    )
    return language.identify_language(texts_df, filters).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs_df).drop("text", "detections")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the pages as ZIP-packaged WARC files, then read them back and return the record metadata."""
    archive_dir = Folder.output(spark, out_dir, "archives")
    packages = web_archives.write_packages(
        read_table(spark, data_dir, "pages"), archive_dir
    )
    records_df = web_archives.read_records(web_archives.read_index(packages))
    corrupt_record_error = F.raise_error(F.concat_ws(": ", "package", "error"))
    record_type = (
        F.when(F.col("error").isNull(), F.col("record_type"))
        .otherwise(corrupt_record_error)
        .alias("record_type")
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", record_type, "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of an earlier document, and hash the remaining bytes."""
    marked_df = repeats.mark_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return marked_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
