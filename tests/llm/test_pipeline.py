"""Tests that each corpus pipeline stage drops the expected documents and passes the rest downstream."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dewlake.sources import files
from dewlake.sources.scratch import materialize, short_lived
from tests.helpers import values
from tests.llm.corpus import (
    assert_input_columns_preserved,
    collect_by_doc_id,
    replace_random_words,
    random_text,
    read,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(output_dir, source_dir, docs):
    schema = pq.read_schema(f"{source_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(docs, schema), output_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{source_dir}/benchmark.parquet"),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_injected_bad_documents_are_dropped_at_expected_stage(
    spark, small_data, tmp_path
):
    docs = read(small_data, "documents")
    words = [
        word
        for row in docs
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    unique_texts = [" ".join(words[offset::97][:150]).lower() for offset in range(10)]
    injected = {
        1000: None,
        1001: "12345 ?!",
        **{1010 + n: f"{unique_texts[n]}\nPage {n} of the thread" for n in range(6)},
        1016: "Page 7 of the thread",
        1020: unique_texts[6],
        1021: replace_random_words(unique_texts[6], 0, 1),
        1030: f"{unique_texts[7]} {read(small_data, 'benchmark')[0]['text']}",
    }
    docs += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items(), (1020, unique_texts[6])]
    ]
    data_dir = write(tmp_path, small_data, docs)

    current_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    input_dtypes = current_df.dtypes
    remaining_ids = set(injected)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == input_dtypes
        stage_input = collect_by_doc_id(current_df)
        current_df = materialize(stage(spark, current_df, data_dir))
        dropped_by_stage[name] = remaining_ids - collect_by_doc_id(current_df).keys()
        remaining_ids -= dropped_by_stage[name]

    assert dropped_by_stage == {
        "language_id": {1000, 1001},
        "line_dedup": {1016},
        "near_dedup": {1021},
        "decontamination": {1030},
        "packing": set(),
    }
    assert stage_input[1010].text == injected[1010]
    assert (stage_input[1011].text, stage_input[1011].n_chars) == (
        unique_texts[1],
        len(unique_texts[1]),
    )
    assert collect_by_doc_id(current_df).keys() == stage_input.keys() and len(
        stage_input
    ) > 0.8 * len(docs)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, 3, 3, 4, 5]),
        ("near_dedup", [None, 1, 2, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, small_data, name, kept):
    long_with_leak = (
        f"{random_text(2, 30_000)} {read(small_data, 'benchmark')[0]['text']}"
    )
    texts = [
        (1, None),
        (2, ""),
        *((n, random_text(0, 40)) for n in (3, 3, 4)),
        (None, random_text(1, 40)),
        (5, long_with_leak),
    ]
    rows = [
        (doc_id, text, "en" if doc_id == 3 else None, None, None)
        for doc_id, text in texts
    ]
    docs_df = materialize(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_data)
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
        assert values(result_df.filter("doc_id < 3"), "doc_tokens") == [1, 1]
    else:
        assert result_df.dtypes == docs_df.dtypes and set(
            values(result_df, "doc_id", "text")
        ) <= set(texts)
        assert_input_columns_preserved(result_df)
    assert values(result_df, "doc_id") == kept


def test_packs_unlabeled_corpus_and_cleans_up_intermediate_outputs(
    spark, small_data, tmp_path
):
    data_dir = write(
        tmp_path,
        small_data,
        [{"doc_id": n, "text": random_text(n, 30)} for n in range(3)],
    )
    with short_lived(spark):
        chunks_df = corpus_pipeline.run(spark, data_dir)
        assert values(chunks_df, "doc_id") == [0, 1, 2]
        assert (
            len(
                files.glob_paths(
                    spark, chunks_df.inputFiles()[0].rsplit("/", 2)[0], "*"
                )
            )
            == 1
        )
    assert len(read(data_dir, "documents")) == 3


@pytest.mark.parametrize("docs", [[], [{"doc_id": 1}]], ids=["no rows", "only nulls"])
def test_corpus_without_text_produces_no_chunks(spark, small_data, tmp_path, docs):
    assert corpus_pipeline.run(spark, write(tmp_path, small_data, docs)).collect() == []
