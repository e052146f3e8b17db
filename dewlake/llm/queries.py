"""Predefined corpus queries: functions of `(spark, data_dir)` that apply one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake.llm.decontamination import find_leaks
from dewlake.llm.language import fit_language_model, identify_languages
from dewlake.llm.licenses import scan_licenses
from dewlake.llm.line_templates import drop_recurring_lines
from dewlake.llm.near_duplicates import NearDuplicateConfig, near_duplicate_groups
from dewlake.llm.packing import pack_documents
from dewlake.llm.quality import fit_quality_model, score_quality
from dewlake.llm.tokens import resolve_vocabulary_path
from dewlake.llm.vector_search import fit_hash_model, nearest_neighbours
from dewlake.session import repartition_across_cores
from dewlake.sources.inputs import input_path

# DuckDB reference implementation of `near_duplicate_documents`, written to be easy to verify rather than to scale.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept, count(*) AS group_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents, and report the lines dropped from each."""
    cleaned = drop_recurring_lines(_read_texts(spark, data_dir))
    return cleaned.withColumn("n_dropped", F.size("dropped"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    return find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), NearDuplicateConfig(similarity=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _assign_fold(4) == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), fit_hash_model(vectors)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        _read_texts(spark, data_dir),
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_quality_model(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored = score_quality(_read_texts(spark, data_dir), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
