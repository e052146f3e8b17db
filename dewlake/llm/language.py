"""Language identification using a byte-level bidirectional GRU.

Each text is processed in full as consecutive windows, and the network predicts language probabilities for every byte.
These are averaged to score the whole text, and spans are the regions where one language scores highest. Only a bounded
training sample is collected to the driver; inference runs on the executors without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewlake.llm import gru
from dewlake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_starts,
    text_bytes,
)
from dewlake.llm.frames import (
    map_text_batches,
    filter_by_struct,
    sanitize_utf8,
    with_struct_fields,
)
from dewlake.llm.learning import (
    Weights,
    optimize_adamw,
    hash_uniform,
    sampling_fraction,
)
from dewlake.operators.groups import top_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_WINDOW_BYTES = 64
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 96
_SPLICE_FRACTION = 0.25
_EXCERPT_CHARACTERS = 256
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: Weights

    def label(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text IDs, start offsets and `[position, language, window]` probabilities for each batch of windows."""
        window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
        text_ids = sizes_to_segment_ids(window_counts)
        starts = offsets[text_ids] + _WINDOW_BYTES * concat_ranges(0, window_counts)
        ends = offsets[text_ids + 1]
        for batch_start in range(0, len(text_ids), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            probs = gru.predict_position_probabilities(
                self.weights, _build_windows(data, starts[batch], ends[batch])
            )
            yield text_ids[batch], starts[batch], probs

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Average the language probabilities over the bytes of each text. Null or empty texts get all zeros."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_ids, _, probs in self.label(*text_bytes(texts)):
            np.add.at(totals, text_ids, probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def spans(self, context_bytes: int, texts: pa.Array, has_letter: pa.Array) -> tuple:
        """Assign each word the most likely language in its context, then merge adjacent words of the same language."""
        data, offsets = text_bytes(pc.if_else(has_letter, texts, None))
        if not self.languages or not len(data):
            return ([[]] * len(texts),)
        word_offsets = _find_word_boundaries(data, offsets)
        word_scores = np.zeros((len(word_offsets) + 1, len(self.languages)))
        for _, starts, probs in self.label(data, offsets):
            positions = starts + np.arange(_WINDOW_BYTES)[:, None]
            np.add.at(
                word_scores,
                np.searchsorted(word_offsets, positions, "right"),
                probs.transpose(0, 2, 1),
            )
        prefix_sums = word_scores.cumsum(axis=0)

        text_ids = np.searchsorted(offsets, word_offsets[:-1], "right") - 1
        context_starts = np.searchsorted(
            word_offsets,
            np.maximum(word_offsets[:-1] - context_bytes, offsets[text_ids]),
        )
        context_ends = np.searchsorted(
            word_offsets,
            np.minimum(word_offsets[1:] + context_bytes, offsets[text_ids + 1]),
        )
        lang_ids = (prefix_sums[context_ends] - prefix_sums[context_starts]).argmax(
            axis=1
        )
        span_starts = run_starts(text_ids * len(self.languages) + lang_ids)
        span_ends, text_ids, lang_ids = (
            np.append(span_starts[1:], len(lang_ids)),
            text_ids[span_starts],
            lang_ids[span_starts],
        )

        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        start, end = (
            char_offsets[word_offsets[word_ids]] - char_offsets[offsets[text_ids]]
            for word_ids in (span_starts, span_ends)
        )
        score = (
            (prefix_sums[span_ends, lang_ids] - prefix_sums[span_starts, lang_ids])
            / (word_offsets[span_ends] - word_offsets[span_starts])
        ).clip(0, 1)
        fields = {
            "lang": pa.array(self.languages).take(lang_ids),
            "start": start,
            "end": end,
            "score": score,
        }
        return (
            to_list_array(
                pa.record_batch(fields).to_struct_array(),
                np.searchsorted(text_ids, np.arange(len(offsets))),
            ),
        )

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> tuple:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
        valid_mask = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        probs = self.pool(texts)
        return (
            [
                self.languages[lang_id] if is_valid else UNDETERMINED
                for lang_id, is_valid in zip(probs.argmax(axis=1), valid_mask)
            ],
            probs.max(axis=1) * valid_mask,
            [
                list(zip(self.languages, row)) if is_valid else []
                for row, is_valid in zip(probs.tolist(), valid_mask)
            ],
        )


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 2000,
    hidden_size: int = 12,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Rows with a null label or no letters are ignored.

    Training samples up to `texts_per_language` distinct texts per language and takes one 256-character excerpt from a
    pseudorandom position in each. At most `MAX_LANGUAGES` languages are supported, and all are weighted equally.
    Increase `hidden_size` and `steps` when training on more than a few languages.
    """
    sanitized_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    sample = _sample_excerpts(
        sanitized_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        ),
        texts_per_language,
    )
    languages, lang_starts, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    if not len(languages):
        return LanguageModel([], {})
    data, offsets = text_bytes(sample["text"].combine_chunks())
    rng = np.random.default_rng(seed)
    weights = gru.initial_weights(rng, hidden_size, len(languages))

    def compute_batch_gradients() -> Weights:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        text_ids = lang_starts[labels] + rng.integers(counts[labels])
        starts = rng.integers(
            offsets[text_ids],
            np.maximum(offsets[text_ids], offsets[text_ids + 1] - _WINDOW_BYTES // 4)
            + 1,
        )
        return gru.gradients(
            weights,
            *_splice_windows(
                _build_windows(data, starts, offsets[text_ids + 1]), labels, rng
            ),
        )

    optimize_adamw(weights, compute_batch_gradients, steps, rate=0.04)
    return LanguageModel(languages.tolist(), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and a `lang_scores` map of all probabilities.

    Ties go to the language that sorts first. Texts that are null or have no letters get `und`, a score of 0 and an
    empty map. The same applies to all texts if the model had no training data.
    """
    return with_struct_fields(docs, _prediction_column(model))


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, context_bytes: int = 96
) -> DataFrame:
    """Add a `lang_spans` column that segments each text into contiguous single-language spans.

    Each span has a `lang`, zero-based `start` and `end` character offsets, and a `score` (the mean per-byte
    probability). Each word is assigned the most likely language within `context_bytes` on either side, so much shorter
    insertions are merged into the surrounding span. Texts that `identify_languages` labels `und` have no spans.
    """
    fields = (
        "lang_spans array<struct<lang: string, start: long, end: long, score: double>>"
    )
    return with_struct_fields(
        docs,
        map_text_batches(
            partial(model.spans, context_bytes),
            fields,
            F.col("text").rlike(_LETTER_PATTERN),
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` (default: all model languages) with at least `min_score`."""
    allowed_languages = model.languages if languages is None else languages
    return filter_by_struct(
        docs,
        _prediction_column(model),
        lambda pred: pred.lang_pred.isin(allowed_languages) & (pred.score >= min_score),
    )


def _prediction_column(model: LanguageModel) -> Column:
    fields = "lang_pred string, score double, lang_scores map<string, double>"
    return map_text_batches(model.predict, fields, F.col("text").rlike(_LETTER_PATTERN))


def _sample_excerpts(df: DataFrame, texts_per_language: int) -> pa.Table:
    """Collect a stratified sample sorted by language, deduplicated so that repeated texts cannot dominate it."""
    counts_df = df.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, sampling_fraction(texts_per_language, count))
        )
    )
    start = (
        F.pmod(
            F.hash("text"),
            F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0)) + 1,
        )
        + 1
    )
    candidates_df = (
        df.withColumn("ticket", hash_uniform("text"))
        .filter(F.col("ticket") < fractions.cast("map<string, double>")[F.col("lang")])
        .withColumn("text", F.substring("text", start, _EXCERPT_CHARACTERS))
        .distinct()
    )
    sample = top_per_group(
        candidates_df, ["lang"], ["ticket", "text"], texts_per_language
    ).toArrow()
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def _splice_windows(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the suffix of some windows with that of the adjacent window, so the network learns language switches."""
    splice_points = rng.integers(
        round(_WINDOW_BYTES / _SPLICE_FRACTION), size=len(labels)
    )
    is_spliced = (np.arange(_WINDOW_BYTES)[:, None] >= splice_points) & (
        windows != gru.PADDING
    )
    return tuple(
        np.where(is_spliced, np.roll(values, 1, axis=-1), values)
        for values in (windows, labels)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find boundaries between texts, after whitespace, and before 3- and 4-byte characters (for unspaced scripts)."""
    is_boundary = np.append(data >= 0xE0, True)
    is_boundary[1:] |= data <= 0x20
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PADDING)
    )
