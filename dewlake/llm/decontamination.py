"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap verification.

Spark builds a BM25 index of the benchmark items, with word n-grams as terms. The question and the answer are indexed as
entries, along with overlapping chunks of the whole item so that partial copies of long items are also found. Each
document is a query. An entry's threshold is a lower bound on the score of any copy that passes verification, so
retrieval has no false negatives.

The index is shipped to the tasks, so the corpus is never shuffled. A benchmark too large for one index is split into
shards, which share BM25 statistics and each require one pass over the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewlake.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    distinct,
    sizes_to_segment_ids,
    concat_ranges,
)
from dewlake.llm.frames import map_text_batches, materialize_with_cleanup
from dewlake.llm.wand import BlockMaxIndex
from dewlake.llm.words import ngram_hashes, tokenize_alphanumeric
from dewlake.operators.joins import skew_join, unique_column_name

# Standard BM25 parameters: term frequency saturation (K1) and length normalization (B).
K1, B = 1.2, 0.75

_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document contains a benchmark item. Matching ignores case and punctuation.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length `phrase_words` that
    also occur in the document. An item has leaked if the parts that reach `min_overlap` have at least `min_words`
    covered words in total, or if the document contains `run_words` consecutive words of the item. Items shorter than
    `min_words` are never flagged, because they could match by chance.

    Each indexed chunk holds `entry_words` consecutive n-grams. This setting affects a leak's score (the highest
    normalized BM25 score among the item's retrieved entries), but not which items are flagged.
    """

    entry_words: int = 16
    phrase_words: int = 4
    min_overlap: float = 0.7
    min_words: int = 7
    run_words: int = 13

    @property
    def term_words(self) -> int:
        """The indexed n-gram length, chosen so that every leak shares at least one n-gram with its item."""
        return max(
            min(self.phrase_words, self.run_words, math.ceil(self.min_words / 2)), 1
        )

    def least_shared(
        self, entry_lengths: np.ndarray, is_chunk: np.ndarray
    ) -> np.ndarray:
        """Return the minimum number of terms a document must share with each entry for it to indicate a leak."""
        min_run_terms = (
            min(
                self.run_words - self.term_words,
                self.entry_words - _stride(self.entry_words),
            )
            + 1
        )
        min_covered_words = self.min_overlap * (entry_lengths + self.term_words - 1)
        return np.where(
            is_chunk,
            min_run_terms,
            np.ceil(np.round(min_covered_words / self.term_words, 9)).clip(1),
        )

    def verify(
        self,
        item: np.ndarray,
        question_words: int,
        get_doc_ngrams: Callable[[int], np.ndarray],
    ) -> tuple | None:
        """Return the question and answer overlaps if `item` has leaked, otherwise None.

        `get_doc_ngrams(n)` must return the document's sorted n-gram hashes.
        """

        def match_ngrams(words: np.ndarray, n: int) -> np.ndarray:
            item_ngrams = ngram_hashes(words, n)
            doc_ngrams = get_doc_ngrams(n)
            return np.searchsorted(doc_ngrams, item_ngrams, "right") > np.searchsorted(
                doc_ngrams, item_ngrams
            )

        def count_covered_words(words: np.ndarray) -> int:
            n = min(self.phrase_words, len(words))
            return n and np.count_nonzero(
                np.convolve(match_ngrams(words, n), np.ones(n))
            )

        parts = item[:question_words], item[question_words:]
        counts = [count_covered_words(part) for part in parts]
        overlaps = tuple(
            count / max(len(part), 1) for count, part in zip(counts, parts)
        )
        matched_words = sum(
            count
            for count, overlap in zip(counts, overlaps)
            if overlap >= self.min_overlap
        )
        return (
            overlaps
            if matched_words >= self.min_words
            or match_ngrams(item, self.run_words).any()
            else None
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of (`item_id`, `score`, `question_overlap`, `answer_overlap`).

    `items` must have an `item_id` and either `question` and `answer` columns or a `text` column, whose first half is
    used as the question. Null parts are treated as empty, and items are deduplicated. No leaks are reported for null or
    empty documents, or if there are no items. Each index shard holds about `index_words` words, at roughly 100 bytes
    per word.
    """
    temp_col = unique_column_name(docs, "_leaks")
    leaks_df = _with_leaks(docs, temp_col, items, rule, index_words)
    return leaks_df.withColumns(
        {"contaminated": F.size(temp_col) > 0, "leaks": F.sort_array(temp_col)}
    ).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 1_000_000,
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag as contaminated."""
    temp_col = unique_column_name(docs, "_leaks")
    return (
        _with_leaks(docs, temp_col, items, rule, index_words)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )


def tokenize_items(items: DataFrame) -> DataFrame:
    """Return distinct items with a `key` and hashed `words`, of which the first `question_words` form the question."""

    def hash_words(texts: pa.Array) -> tuple:
        words = tokenize_alphanumeric(texts)
        return (to_list_array(words.hashes.view(np.int64), words.bounds),)

    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    token_cols = [
        map_text_batches(hash_words, "words array<long>", text=name)["words"].alias(
            name
        )
        for name in text_cols
    ]
    question_words = (
        F.size("question") if len(text_cols) == 2 else F.ceil(F.size("text") / 2)
    )
    return (
        items.select(F.col("item_id").cast("long"), *token_cols)
        .select(
            "item_id",
            F.concat(*text_cols).alias("words"),
            question_words.alias("question_words"),
        )
        .distinct()
        .withColumn("key", F.xxhash64("item_id", "words", "question_words"))
    )


def bm25_postings(
    items: DataFrame,
    entry_words: int,
    terms_col: str = "words",
    unchunked_cols: Sequence[Column] = (),
) -> DataFrame:
    """Build one posting per `term` and entry (`key`, `stretch`). `impact` is the BM25 weight, normalized per entry.

    An item's entries are the term arrays in `unchunked_cols`, followed by the overlapping chunks of `terms_col`.
    """
    last_start = F.greatest(F.size(terms_col) - entry_words, F.lit(0))
    starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(_stride(entry_words))),
        F.array(last_start),
    )
    chunks = F.transform(
        starts, lambda start: F.slice(terms_col, start + 1, entry_words)
    )
    entries = items.select(
        "key",
        F.posexplode(F.concat(*map(F.array, unchunked_cols), chunks)).alias(
            "stretch", "terms"
        ),
    )
    entries = entries.withColumn("length", F.size("terms")).filter(F.col("length") > 0)
    num_entries, mean_length = entries.agg(F.count("*"), F.avg("length")).first()

    terms = entries.select("key", "stretch", "length", F.explode("terms").alias("term"))
    term_freqs = terms.groupBy("key", "stretch", "length", "term").agg(
        F.count("*").alias("repeats")
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("entries"))
    idf = F.log1p((num_entries - F.col("entries") + 0.5) / (F.col("entries") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / (mean_length or 1))
    weight = idf * F.col("repeats") * (K1 + 1) / (F.col("repeats") + length_norm)
    impact = weight / F.sum(weight).over(Window.partitionBy("key", "stretch"))
    return skew_join(term_freqs, doc_freqs, "term").select(
        "key", "stretch", "term", "repeats", impact.alias("impact")
    )


def _stride(entry_words: int) -> int:
    return max(entry_words // 2, 1)


def _build_ngram_postings(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Build n-gram postings for each item's question, answer and chunks. `is_stretch` marks the chunk entries."""
    question_len = F.col("question_words").cast("int")
    n = rule.term_words
    answer_len = F.size("words") - question_len
    # A part shorter than `min_words` can only leak together with the other, so indexing the longer one is enough.
    parts = [
        F.when(
            part_len >= F.least(other_len, F.lit(rule.min_words)),
            F.slice("phrases", start, part_len - n + 1),
        )
        for start, part_len, other_len in (
            (F.lit(1), question_len, answer_len),
            (question_len + 1, answer_len, question_len),
        )
    ]

    @F.arrow_udf("array<long>")
    def hash_ngrams(word_lists: pa.Array) -> pa.Array:
        terms, counts = _batch_ngram_hashes(
            word_lists.flatten().to_numpy().view(np.uint64),
            word_lists.value_lengths().to_numpy(),
            n,
        )
        return to_list_array(terms, sizes_to_offsets(counts))

    postings = bm25_postings(
        items.withColumn("phrases", hash_ngrams("words")),
        rule.entry_words,
        "phrases",
        parts,
    )
    return postings.withColumn("is_stretch", F.col("stretch") >= len(parts))


def _compute_score_thresholds(
    postings: pa.Table, entry_ids: np.ndarray, rule: LeakRule
) -> np.ndarray:
    """Compute each entry's threshold by summing its lowest term impacts, up to the minimum term count for a leak."""
    term_freqs = postings["repeats"].to_numpy()
    term_entry_ids = entry_ids.repeat(term_freqs)
    impacts = (postings["impact"].to_numpy() / term_freqs).repeat(term_freqs)
    order = np.lexsort((impacts, term_entry_ids))
    entry_lengths = np.bincount(term_entry_ids)
    is_chunk = np.bincount(entry_ids, postings["is_stretch"].to_numpy()) > 0
    is_included = concat_ranges(0, entry_lengths) < rule.least_shared(
        entry_lengths, is_chunk
    ).repeat(entry_lengths)
    return np.bincount(term_entry_ids[order], impacts[order] * is_included)


def _with_leaks(
    docs: DataFrame, output_col: str, items: DataFrame, rule: LeakRule, index_words: int
) -> DataFrame:
    for shard_id, leaks in enumerate(
        _iter_shard_leak_columns(items, rule, index_words)
    ):
        docs = (
            materialize_with_cleanup(docs).withColumn(
                output_col, F.concat(output_col, leaks)
            )
            if shard_id
            else docs.withColumn(output_col, leaks)
        )
    return docs


def _iter_shard_leak_columns(
    items: DataFrame, rule: LeakRule, index_words: int
) -> Iterator[Column]:
    """Index each benchmark shard and yield a column expression that detects leaks of its items."""
    items = materialize_with_cleanup(
        tokenize_items(items).filter(F.size("words") >= rule.min_words)
    )
    postings = materialize_with_cleanup(_build_ngram_postings(items, rule))
    num_shards = math.ceil(
        (items.agg(F.sum(F.size("words"))).first()[0] or 1) / index_words
    )
    for shard_id in range(num_shards):
        in_shard = F.pmod("key", F.lit(num_shards)) == shard_id
        shard_items = items.filter(in_shard).toArrow().sort_by("key")
        shard_postings = postings.filter(in_shard).toArrow()
        item_rows = np.searchsorted(
            shard_items["key"].to_numpy(), shard_postings["key"].to_numpy()
        )
        entry_keys, entry_ids = np.unique(
            item_rows << 32 | shard_postings["stretch"].to_numpy(), return_inverse=True
        )
        thresholds = _compute_score_thresholds(shard_postings, entry_ids, rule)
        index = BlockMaxIndex(
            shard_postings["term"].to_numpy(),
            entry_ids,
            shard_postings["impact"].to_numpy(),
            thresholds,
        )
        yield map_text_batches(
            partial(_detect_batch_leaks, rule, index, shard_items, entry_keys >> 32),
            f"leaks {_LEAKS_SCHEMA}",
        )["leaks"]


def _detect_batch_leaks(
    rule: LeakRule,
    index: BlockMaxIndex,
    items: pa.Table,
    item_of: np.ndarray,
    texts: pa.Array,
) -> tuple:
    words = tokenize_alphanumeric(texts)
    hashes, counts = _batch_ngram_hashes(
        words.hashes, np.diff(words.bounds), rule.term_words
    )
    term_ids = index.term_numbers(hashes)
    is_indexed = term_ids >= 0

    candidates = defaultdict(lambda: defaultdict(float))
    for text_id, entry_id, score in index.search(
        sizes_to_segment_ids(counts)[is_indexed], term_ids[is_indexed]
    ):
        scores = candidates[text_id]
        item_row = item_of[entry_id]
        scores[item_row] = max(scores[item_row], min(score, 1.0))

    leaks = [[] for _ in range(len(texts))]
    for text_id, scores in candidates.items():
        get_doc_ngrams = cache(partial(_distinct_ngrams, words.of(text_id)))
        for item_row, score in scores.items():
            item = items["words"][item_row].values.to_numpy().view(np.uint64)
            if overlaps := rule.verify(
                item, items["question_words"][item_row].as_py(), get_doc_ngrams
            ):
                leaks[text_id].append(
                    (items["item_id"][item_row].as_py(), score, *overlaps)
                )
    return (leaks,)


def _batch_ngram_hashes(
    words: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram hashes and per-text n-gram counts for a batch of concatenated texts."""
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    return (
        ngram_hashes(words, n)[
            concat_ranges(sizes_to_offsets(word_counts)[:-1], ngram_counts)
        ].view(np.int64),
        ngram_counts,
    )


def _distinct_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    return distinct(ngram_hashes(words, n))
