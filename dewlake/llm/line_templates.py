"""Drop lines whose template recurs across documents, using a fixed-depth log-template tree.

As in Drain (He et al., 2017), tokens containing digits are masked, and each line is routed to a leaf by its token count
and leading tokens. Drain then merges a leaf's lines in arrival order. This module instead counts token frequencies per
position over the leaf's distinct masked lines, called *shapes*: a line keeps its most frequent tokens, and the rest
become variable fields. This runs in linear time, is order-independent, and can be split across tasks for large leaves.

Lines are shuffled as hashes. Tokens are fetched only for leaves that need template inference, one line per shape.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.llm.frames import (
    map_text_batches,
    materialize_with_cleanup,
    with_struct_fields,
)
from dewlake.operators.joins import (
    skew_join,
    salted_lookup,
    union_by_name,
    unique_column_name,
)

WILDCARD = b"<*>"

_DIGITS = b"0123456789"
_HAS_DIGIT = re.compile(rb"[0-9]")


@dataclass(frozen=True)
class TemplateTree:
    """Settings and batch operations for clustering lines into templates.

    Lines that share a template have the same token count and the same first `leading_tokens` tokens. They also match in
    at least a `similarity` fraction of positions, and in at least `min_fixed_tokens`, so that unrelated sentences are
    not merged. A line with at most `min_fixed_tokens` tokens is short. It may still vary in one position if its template
    occurs in `short_line_factor` times the usual minimum number of documents. Leaves larger than `leaf_bytes` are
    aggregated across multiple tasks, with the same result.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_fixed_tokens: int = 4
    leaf_bytes: int = 1 << 20
    short_line_factor: int = 10

    def tokens(self, line: bytes) -> list[bytes]:
        """Tokenize a line and mask numbers. Mostly numeric lines with no words are treated as data and not masked."""
        tokens = line.split()
        if len(line.translate(None, _DIGITS)) == len(line):
            return tokens
        masked = [WILDCARD if _HAS_DIGIT.search(token) else token for token in tokens]
        return (
            masked
            if 2 * masked.count(WILDCARD) <= len(masked)
            or any(map(_has_letter, masked))
            else tokens
        )

    def is_short(self, tokens: list[bytes]) -> bool:
        return len(tokens) <= self.min_fixed_tokens

    def fixed_places(self, num_tokens: int) -> int:
        min_fixed = min(self.min_fixed_tokens, num_tokens - 1)
        return max(
            math.ceil(round(self.similarity * num_tokens, 9)),
            min_fixed,
            self.leading_tokens,
        )

    def leaf(self, tokens: list[bytes]) -> int | None:
        """Return the line's leaf id, or None if the line is too short to have a variable field."""
        if len(tokens) <= self.fixed_places(len(tokens)):
            return None
        return _hash_tokens([b"%d" % len(tokens), *tokens[: self.leading_tokens]])

    def template(self, tokens: Sequence[bytes], frequencies: Sequence[int]) -> int:
        threshold = sorted(frequencies)[-self.fixed_places(len(tokens))]
        return _hash_tokens(
            [
                token if count >= threshold else WILDCARD
                for token, count in zip(tokens, frequencies)
            ]
        )

    def read_shapes(self, texts: pa.Array) -> tuple:
        """Return each text's distinct shapes with their leaf id, size in bytes and short-line flag."""

        def extract_shapes(lines: list[bytes]) -> list[tuple]:
            parsed = {
                _hash_tokens(tokens): (tokens, len(line))
                for line in lines
                if (tokens := self.tokens(line))
            }
            return [
                (shape, self.leaf(tokens), size, self.is_short(tokens))
                for shape, (tokens, size) in parsed.items()
            ]

        return ([extract_shapes(lines) for lines in _split_lines(texts)],)

    def read_wanted(self, texts: pa.Array, requested_shapes: pa.Array) -> tuple:
        """Return the masked line for each requested shape."""

        def get_masked_lines(lines: list[bytes], shapes: list[int]) -> list[bytes]:
            tokens_by_shape = {
                _hash_tokens(tokens): tokens for tokens in map(self.tokens, lines)
            }
            return [b" ".join(tokens_by_shape[shape]) for shape in shapes]

        return (
            list(
                map(get_masked_lines, _split_lines(texts), requested_shapes.to_pylist())
            ),
        )

    def vote(self, leaf_texts: pa.Array) -> tuple:
        """Return (shape, template) pairs for each leaf, given one text per leaf containing all its masked lines."""

        def infer_leaf_templates(lines: list[bytes]) -> list[tuple]:
            shapes = [line.split() for line in lines]
            frequencies = zip(
                *(
                    map(Counter(position_tokens).get, position_tokens)
                    for position_tokens in zip(*shapes)
                )
            )
            return [
                (_hash_tokens(tokens), self.template(tokens, counts))
                for tokens, counts in zip(shapes, frequencies)
            ]

        return (list(map(infer_leaf_templates, _split_lines(leaf_texts))),)

    def apply_votes(self, lines: pa.Array, frequencies: pa.Array) -> tuple:
        return (
            [
                self.template(line.split(), counts)
                for (line,), counts in zip(_split_lines(lines), frequencies.to_pylist())
            ],
        )

    def drop_lines(self, texts: pa.Array, shapes_to_drop: pa.Array) -> tuple:
        cleaned_texts = []
        line_counts = []
        dropped_per_text = []
        for lines, entries in zip(_split_lines(texts), shapes_to_drop.to_pylist()):
            template_by_shape = dict(entries or ())
            shapes = (
                enumerate(_hash_tokens(self.tokens(line)) for line in lines)
                if template_by_shape
                else ()
            )
            dropped_lines = {
                i: template_by_shape[shape]
                for i, shape in shapes
                if shape in template_by_shape
            }
            cleaned_texts.append(
                b"\n".join(
                    line for i, line in enumerate(lines) if i not in dropped_lines
                )
                if lines
                else None
            )
            line_counts.append(len(lines))
            dropped_per_text.append(list(dropped_lines.items()))
        return cleaned_texts, line_counts, dropped_per_text


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = True,
    tree: TemplateTree = TemplateTree(),
    report: bool = True,
) -> DataFrame:
    """Remove lines from `text` whose template occurs in at least `min_documents` documents. All rows are returned.

    With `keep_first`, the lowest `doc_id` containing a template keeps those lines, so one copy of duplicated text is
    retained. With `report`, add `n_lines` and `dropped`, which lists each removed `line` (zero-based) and its
    `template` id.

    Lines are split on line feeds, and tokens on ASCII whitespace. Blank lines and null texts are preserved, and a text
    with all its lines removed becomes empty. Rows that share an id count as one document. Rows with a null id also
    count as one document, which sorts last.
    """
    doc_col, version_col, to_drop_col = (
        unique_column_name(docs, name) for name in ("_doc", "_version", "_unwanted")
    )
    null_id_sentinel = F.lit(2**63 - 1)
    keyed = docs.withColumns(
        {
            doc_col: F.coalesce(F.col("doc_id").cast("long"), null_id_sentinel),
            version_col: F.xxhash64("text"),
        }
    )
    texts = keyed.select(
        F.col(doc_col).alias("doc"), F.col(version_col).alias("version"), "text"
    )

    shapes = map_text_batches(
        tree.read_shapes,
        "shapes array<struct<shape: long, leaf: long, bytes: int, is_short: boolean>>",
    )
    lines = materialize_with_cleanup(
        with_struct_fields(texts, shapes).select("doc", "version", F.inline("shapes"))
    )
    templates = materialize_with_cleanup(
        _infer_templates(_select_clustering_candidates(lines, texts, tree), tree)
    )
    parsed_lines = salted_lookup(lines, templates, "shape", "version", how="left")
    template = F.coalesce("template", "shape").alias("template")
    parsed_lines = materialize_with_cleanup(
        parsed_lines.select("doc", "version", "shape", "is_short", template)
    )
    parsed_lines = _resolve_short_line_templates(
        parsed_lines, min_documents * tree.short_line_factor
    )
    recurring_templates = _find_recurring_templates(parsed_lines, min_documents)

    recurring_lines = salted_lookup(
        parsed_lines, recurring_templates, "template", "version"
    )
    shapes_to_drop = (
        recurring_lines.filter(F.lit(not keep_first) | (F.col("doc") != F.col("first")))
        .groupBy(F.col("doc").alias(doc_col), F.col("version").alias(version_col))
        .agg(
            F.map_from_entries(F.collect_set(F.struct("shape", "template"))).alias(
                to_drop_col
            )
        )
    )
    joined = skew_join(keyed, shapes_to_drop, doc_col, version_col, how="left")
    schema = (
        "text string, n_lines int, dropped array<struct<line: int, template: long>>"
    )
    result_struct = map_text_batches(tree.drop_lines, schema, to_drop_col)
    cleaned = (
        with_struct_fields(joined, result_struct)
        if report
        else joined.withColumn("text", result_struct["text"])
    )
    return cleaned.drop(doc_col, version_col, to_drop_col)


def _select_clustering_candidates(
    lines: DataFrame, texts: DataFrame, tree: TemplateTree
) -> DataFrame:
    """For each shape in a leaf with multiple shapes, return its masked line as `text` and the leaf's `is_large` flag."""
    source = F.min(F.struct("doc", "version", "bytes")).alias("source")
    shapes = (
        lines.dropna(subset="leaf")
        .groupBy("leaf", "shape")
        .agg(source)
        .select("leaf", "shape", "source.*")
    )
    shapes = materialize_with_cleanup(shapes)
    leaf_stats = shapes.groupBy("leaf").agg(
        F.count("*").alias("shapes"), F.sum("bytes").alias("total")
    )
    multi_shape_leaves = leaf_stats.filter(F.col("shapes") > 1).select(
        "leaf", (F.col("total") > tree.leaf_bytes).alias("is_large")
    )
    requested_shapes = F.collect_list(F.struct("leaf", "shape", "is_large")).alias(
        "wanted"
    )
    requests = (
        salted_lookup(shapes, multi_shape_leaves, "leaf", "shape")
        .groupBy("doc", "version")
        .agg(requested_shapes)
    )
    masked_lines = map_text_batches(
        tree.read_wanted, "masked array<string>", "wanted.shape"
    )
    fetched = with_struct_fields(
        skew_join(texts, requests, "doc", "version"), masked_lines
    )
    candidates = fetched.select(F.inline(F.arrays_zip("wanted", "masked")))
    return materialize_with_cleanup(
        candidates.select("wanted.*", F.col("masked").alias("text"))
    )


def _infer_templates(candidates: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer the `template` for each `shape` that has variable fields."""
    leaf_text = F.array_join(F.collect_set("text"), "\n").alias("text")
    small_leaves = candidates.filter(~F.col("is_large")).groupBy("leaf").agg(leaf_text)
    result_struct = map_text_batches(
        tree.vote, "outcome array<struct<shape: long, template: long>>"
    )
    small_leaf_templates = with_struct_fields(small_leaves, result_struct).select(
        F.inline("outcome")
    )

    large_leaf_shapes = candidates.filter("is_large").distinct()
    tokens = large_leaf_shapes.select(
        "leaf", "shape", F.posexplode(F.split("text", " ")).alias("place", "token")
    )
    frequencies = tokens.groupBy("leaf", "place", "token").agg(
        F.count("*").alias("votes")
    )
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("place", "token", "votes"))
    ).alias("places")
    shape_stats = (
        salted_lookup(tokens, frequencies, ["leaf", "place", "token"], "shape")
        .groupBy("shape")
        .agg(ordered_tokens)
    )
    shape_stats = shape_stats.select(
        "shape", "places.votes", F.array_join("places.token", " ").alias("text")
    )
    large_leaf_templates = with_struct_fields(
        shape_stats, map_text_batches(tree.apply_votes, "template long", "votes")
    )
    templates = union_by_name(
        [small_leaf_templates, large_leaf_templates.select("shape", "template")]
    )
    return templates.filter(F.col("shape") != F.col("template"))


def _find_recurring_templates(parsed_lines: DataFrame, min_documents: int) -> DataFrame:
    """Return each `template` found in at least `min_documents` documents, with its lowest document id as `first`."""
    template_stats = parsed_lines.groupBy("template").agg(
        F.count_distinct("doc").alias("documents"), F.min("doc").alias("first")
    )
    return materialize_with_cleanup(
        template_stats.filter(F.col("documents") >= min_documents).drop("documents")
    )


def _resolve_short_line_templates(
    parsed_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return all lines, resetting a short line's `template` to its `shape` if under `min_documents` documents share it."""
    short_lines = parsed_lines.filter("is_short")
    keys = ["doc", "version", "shape"]
    joined = salted_lookup(
        short_lines,
        _find_recurring_templates(short_lines, min_documents),
        "template",
        "version",
        how="left",
    )
    template = (
        F.when(F.col("first").isNull(), F.col("shape"))
        .otherwise(F.col("template"))
        .alias("template")
    )
    return union_by_name(
        [
            parsed_lines.filter(~F.col("is_short")).select(*keys, "template"),
            materialize_with_cleanup(joined.select(*keys, template)),
        ]
    )


def _has_letter(token: bytes) -> bool:
    return any(map(str.isalpha, token.decode(errors="replace")))


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [
        [] if text is None else text.split(b"\n")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _hash_tokens(tokens: Sequence[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(tokens)) - 2**63
