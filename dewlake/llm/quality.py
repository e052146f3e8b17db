"""A quality classifier that learns from labelled documents which of their passages matter.

A document is a bag of passages of 64 words. Each is encoded from its bytes, its words and how much it repeats; gated
attention weighs the passages, and their weighted mean is scored. A few bad passages can so decide a long document,
which an average over the whole text would hide. Scoring reads every passage and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.llm import attention
from dewlake.llm.arrays import (
    as_binaries,
    as_lists,
    bounds_of,
    owners_of,
    ranges,
    run_starts,
    scramble,
    text_bytes,
)
from dewlake.llm.frames import from_texts, stored, with_fields
from dewlake.llm.learning import Weights, bounded_sample, descend, lottery
from dewlake.llm.words import STRIDE, ngram_hashes, spaced_words

PASSAGE_WORDS = 64

_WORD_BUCKETS = 128
_WORD_LENGTHS = 16
_FEATURES = 256 + _WORD_BUCKETS + _WORD_LENGTHS + 4
_TRAINING_BAGS = 64
_PASSAGES_AT_ONCE = 8192


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    def score(self, texts: pa.Array) -> tuple:
        features, sizes = passage_features(texts)
        reading = attention.read_bags(
            self.weights, (features - self.centre) / self.scale, sizes
        )
        return reading.scores.astype(float), as_lists(
            reading.attention, bounds_of(sizes)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    total_passages: int = 96_000,
    units: int = 32,
    steps: int = 400,
    seed: int = 0,
) -> QualityModel:
    """Learn `labels.quality` (1 is good, 0 is bad) from the texts of the documents with the same `doc_id`.

    The training sample holds whole documents: at most `max_documents`, with `total_passages` passages between them,
    which is 78 MB at the defaults. They are drawn in a random order, and one that no longer fits is passed over.
    Null ids and other labels are ignored, and a document labelled several times gets their mean. With nothing to learn
    from, the model scores every text 0.5.
    """
    targets = (
        labels.select("doc_id", F.col("quality").cast("float"))
        .filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").cast("float").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    chosen = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(targets, max_documents, "doc_id")), "doc_id"
    )
    one_each = stored(
        chosen.groupBy("doc_id", "target").agg(F.max("text").alias("text"))
    )
    bag = from_texts(_training_bags, "features binary")["features"].alias("bag")
    sample = (
        _fitting(one_each, total_passages)
        .select("doc_id", "target", bag)
        .toArrow()
        .sort_by("doc_id")
    )

    random = np.random.default_rng(seed)
    weights = attention.initial_weights(random, _FEATURES, units)
    if not len(sample):
        return QualityModel(
            weights | {"output": 0 * weights["output"]}, np.float32(0), np.float32(1)
        )
    data, bounds = text_bytes(sample["bag"].combine_chunks())
    features, bounds = data.view(np.float16).reshape(-1, _FEATURES), bounds // (
        2 * _FEATURES
    )
    sizes = np.diff(bounds)
    wanted = sample["target"].to_numpy()
    middles = features[bounds[:-1] + sizes // 2].astype(np.float32)
    centre = middles.mean(axis=0)
    scale = middles.std(axis=0) + 0.1

    def part_gradients(drawn: np.ndarray) -> Weights:
        passages = (features[ranges(bounds[drawn], sizes[drawn])] - centre) / scale
        passages += 0.5 * random.standard_normal(passages.shape, np.float32)
        means = attention.gradients(weights, passages, sizes[drawn], wanted[drawn])
        return {
            name: mean * (len(drawn) / _TRAINING_BAGS) for name, mean in means.items()
        }

    def batch_gradients() -> Weights:
        drawn = random.integers(len(sizes), size=_TRAINING_BAGS)
        cuts = run_starts(bounds_of(sizes[drawn])[:-1] // _PASSAGES_AT_ONCE)[1:]
        parts = [part_gradients(part) for part in np.split(drawn, cuts)]
        return {name: sum(part[name] for part in parts) for name in weights}

    descend(weights, batch_gradients, steps, rate=0.005, decay=0.3)
    return QualityModel(weights, centre, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add to every row `score`, the probability of label 1, and `attention`, the weight of each passage in order.

    A text that is null or has no words is scored as one passage without words.
    """
    return with_fields(
        docs, from_texts(model.score, "score double, attention array<float>")
    )


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row for every passage of every text, and the number of passages of each text.

    A row holds the square roots of shares: of each byte value, hashed word and word length; of words that repeat the
    word before, or any earlier word of the passage; of words that end a three-word phrase seen earlier in the document;
    and of the passage's 64 places that are filled.
    """
    (data, text_bounds), words = text_bytes(texts), spaced_words(texts)
    word_counts = np.diff(words.bounds)
    sizes = _passage_counts(word_counts)
    firsts, total = bounds_of(sizes)[:-1], sizes.sum()
    text = owners_of(word_counts)
    place = ranges(0, word_counts)
    passage = firsts[text] + place // PASSAGE_WORDS

    starts = np.zeros(total, np.int64)
    openers = run_starts(passage)
    starts[passage[openers]] = words.starts[openers]
    starts[firsts] = text_bounds[:-1]
    n_bytes = np.diff(starts, append=len(data))
    n_words = np.bincount(passage, minlength=total)

    def shares(
        owner: np.ndarray, values: np.ndarray, width: int, out_of: np.ndarray
    ) -> np.ndarray:
        counts = np.bincount(owner * width + values, minlength=total * width).reshape(
            total, width
        )
        return np.divide(counts, np.maximum(out_of, 1)[:, None], dtype=np.float32)

    stutters, echoes = place > 0, place > 1
    stutters[1:] &= words.hashes[1:] == words.hashes[:-1]
    echoes[2:][echoes[2:]] = _seen_before(
        ngram_hashes(words.hashes, 3)[echoes[2:]], text[echoes]
    )
    repeats = (stutters, _seen_before(words.hashes, passage), echoes)
    columns = [
        shares(owners_of(n_bytes), data, 256, n_bytes),
        shares(
            passage,
            (words.hashes % _WORD_BUCKETS).view(np.int64),
            _WORD_BUCKETS,
            n_words,
        ),
        shares(
            passage,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            n_words,
        ),
        *(shares(passage, flags, 2, n_words)[:, 1:] for flags in repeats),
        n_words[:, None].astype(np.float32) / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(columns)), sizes


def _seen_before(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    keys = scramble(hashes) + scopes.view(np.uint64) * STRIDE
    order = np.argsort(keys)
    seen = np.ones(len(keys), bool)
    seen[np.minimum.reduceat(order, run_starts(keys[order]))] = False
    return seen


def _passage_counts(word_counts: np.ndarray) -> np.ndarray:
    return np.maximum(-(-word_counts // PASSAGE_WORDS), 1)


def _fitting(docs: DataFrame, room: int) -> DataFrame:
    """Of a bounded number of documents, those that fit whole into `room` passages when drawn by lottery."""
    passages = from_texts(
        lambda texts: (_passage_counts(np.diff(spaced_words(texts).bounds)),),
        "size long",
    )["size"]
    passed_over = []
    for _, doc_id, size in sorted(
        docs.select(lottery("doc_id"), "doc_id", passages).collect()
    ):
        if size <= room:
            room -= size
        else:
            passed_over.append(doc_id)
    return docs.filter(~F.col("doc_id").isin(passed_over))


def _training_bags(texts: pa.Array) -> tuple:
    features, sizes = passage_features(texts)
    return (as_binaries(features.astype(np.float16), bounds_of(sizes) * _FEATURES),)
