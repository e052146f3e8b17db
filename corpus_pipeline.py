"""Clean a corpus of raw documents and pack it into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet` and `benchmark.parquet`. Each stage takes `(spark, docs, sf_dir)`, and its
output is written as Parquet and read back as the next stage's `docs`. Every stage but the last returns exactly its
input columns, regardless of their names or null values. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewlake.llm.decontamination import drop_contaminated
from dewlake.llm.frames import materialize_with_cleanup
from dewlake.llm.language import fit_language_model, filter_by_language
from dewlake.llm.line_templates import drop_recurring_lines
from dewlake.llm.near_duplicates import drop_near_duplicates
from dewlake.llm.packing import pack_documents
from dewlake.llm.queries import read_table
from dewlake.llm.tokens import resolve_vocabulary_path
from dewlake.session import build_session, repartition_across_cores
from dewlake.sources.scratch import RollingCheckpoint, short_lived


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the corpus's own labels and drop texts that it cannot confidently classify.

    Each row is classified independently on its full text, including duplicates and rows without an id or label. Texts
    that are null or contain no letters are dropped. If there is no labelled text to train on, all rows are kept.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language(repartition_across_cores(docs, "doc_id"), model)
        if model.languages
        else docs
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, then drop any documents left empty.

    A recurring line is kept in the document with the lowest id. Null and blank texts are dropped. Rows that share an
    id, or have none, count as one document but are not merged. `n_chars` is recomputed from the cleaned text.
    """
    cleaned = drop_recurring_lines(docs, report=False).filter(
        F.col("text").rlike(r"\S")
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of 0.8 or more), keeping the lowest id in each cluster.

    One row is kept per id. Rows without an id, and null or blank texts, never match other rows and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Each row is checked independently, including duplicates and rows without an id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 1,024-token sequences, returning each segment with its token ids and their checksum.

    Every row is packed, including duplicates and rows without an id. A null or empty text yields only the end token,
    and a long text spans several sequences.
    """
    segments = pack_documents(
        docs, resolve_vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Once a stage's output is written, its intermediate tables and the previous checkpoint are released, so the
    checkpoint directory holds at most two versions of the corpus at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES[:-1]:
        with short_lived(spark):
            docs = materialize_with_cleanup(
                stage(spark, docs, sf_dir), checkpoint.advance
            )
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
