"""Tests that Python workers use little memory per text batch and release it afterwards."""

from pathlib import Path

import pyarrow as pa

from dewlake.llm import frames
from dewlake.llm.tokens import Encoder, resolve_vocabulary_path


def test_encoder_retains_less_memory_than_input_size():
    encoder = Encoder(
        Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    batches = [pa.array([" wonderful moisturising foundation" * 3000])] * 20
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = max(
        pa.total_allocated_bytes() - baseline_bytes for _ in encoder.encode(batches)
    )
    assert peak_bytes < 0.6 * sum(batch.nbytes for batch in batches)


def test_memory_is_released_after_each_text_batch(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(frames, "release_memory", lambda: release_count.add(1))
    docs_df = spark.range(6, numPartitions=2).selectExpr("string(id) AS text")
    assert (
        len(
            docs_df.select(
                frames.map_text_batches(lambda texts: (texts,), "copy string")
            ).collect()
        )
        == 6
    )
    assert release_count.value == 2
