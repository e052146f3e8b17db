"""Detect license texts and notices in documents using patience alignment against templates.

Each template is aligned around every occurrence of its least frequent required word, in a window slightly longer than
the longest possible match. Words only need to be unique within that window, so every occurrence of a notice is found
regardless of document length. A single regex prefilter skips texts that have no template's required word. No shuffle
is needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dewlake.llm.frames import map_text_batches, with_struct_fields
from dewlake.llm.license_templates import TEMPLATES, LicenseTemplate
from dewlake.llm.patience import Pair, align

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")
# Spelling variants in license text, mapped to their canonical form.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
    "v": "version",
}


class Match(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


class LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self.min_coverage = min_coverage
        self.templates = [
            (name, tokenize_license_text(text), set(tokenize_license_text(required)))
            for name, text, required in templates
        ]
        for name, words, required in self.templates:
            if not required or not required <= set(words):
                raise ValueError(
                    f"a template of {name} must require some of its own words"
                )
        self.sieve = "|".join(
            sorted(
                {
                    _build_prefilter_pattern(words, required)
                    for _, words, required in self.templates
                }
            )
        )

    def read(self, texts: pa.Array) -> tuple:
        candidate_mask = pc.match_substring_regex(
            texts, self.sieve, ignore_case=True
        ).to_pylist()
        matches_per_text = [
            self.matches(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return [
            sorted({match.license for match in matches}) for matches in matches_per_text
        ], matches_per_text

    def matches(self, text: str) -> list[Match]:
        """Return matches by position. On overlap, keep the one with the highest aligned minus unaligned word count."""
        words = tokenize_license_text(text)
        word_positions = defaultdict(list)
        for position, word in enumerate(words):
            word_positions[word].append(position)
        matched_mask, selected = bytearray(len(words)), []
        for _, name, coverage, first, last in sorted(
            self._alignments(words, word_positions)
        ):
            if not any(matched_mask[first : last + 1]):
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                selected.append((first, last, name, coverage))
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if selected else []
        )
        return [
            Match(name, coverage, spans[first][0], spans[last][1])
            for first, last, name, coverage in sorted(selected)
        ]

    def _alignments(
        self, words: list[str], word_positions: dict[str, list[int]]
    ) -> Iterator[tuple]:
        for name, template, required in self.templates:
            if not required <= word_positions.keys():
                continue
            anchor = min(
                required,
                key=lambda word: (
                    len(word_positions[word]) * template.count(word),
                    word,
                ),
            )
            padding = math.ceil(
                len(template) * (1 - self.min_coverage) / self.min_coverage
            )
            for offset in {
                text_pos - template_pos
                for text_pos in word_positions[anchor]
                for template_pos, word in enumerate(template)
                if word == anchor
            }:
                window_start = max(offset - padding, 0)
                pairs = _trim_alignment(
                    align(
                        words[window_start : offset + len(template) + padding], template
                    )
                )
                if pairs and required <= {
                    template[template_pos] for _, template_pos in pairs
                }:
                    first = window_start + pairs[0][0]
                    last = window_start + pairs[-1][0]
                    if (
                        len(pairs) / max(len(template), last + 1 - first)
                        >= self.min_coverage
                    ):
                        num_unaligned = (
                            len(template) + last + 1 - first - 2 * len(pairs)
                        )
                        yield num_unaligned - len(pairs), name, len(pairs) / len(
                            template
                        ), first, last


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add `licenses` (sorted license names) and `matches` (ordered by position) to every row.

    A match must align at least a `min_coverage` fraction of both the template's words and the words it spans, ignoring
    case, punctuation and line breaks. Each match has the `license`, the template `coverage`, and zero-based `start` and
    `end` character offsets. Ties between overlapping matches go to the license name that sorts first. Null or empty
    text yields empty lists."""
    schema = "licenses array<string>, matches array<struct<license: string, coverage: double, start: int, end: int>>"
    return with_struct_fields(
        docs, map_text_batches(LicenseScanner(templates, min_coverage).read, schema)
    )


def tokenize_license_text(text: str) -> list[str]:
    """Split text into normalized, lowercase words and numbers, so that `v2.0` becomes `version 2`."""
    return [
        _CANONICAL_SPELLINGS.get(word, word).removesuffix(".0")
        for word in map(str.lower, _WORD_PATTERN.findall(text))
    ]


def _build_prefilter_pattern(words: list[str], required: set[str]) -> str:
    """Build a regex that every matching text satisfies: one required word, preferably a long one, as a whole word."""
    word = max(
        (word for word in words if word in required), key=lambda word: min(len(word), 3)
    )
    if not word.isalpha():
        return re.escape(word)
    spellings = [
        word,
        *(
            variant
            for variant, canonical in _CANONICAL_SPELLINGS.items()
            if canonical == word
        ),
    ]
    return f"(?:^|[^a-z])(?:{'|'.join(spellings)})(?:$|[^a-z])"


def _trim_alignment(pairs: list[Pair]) -> list[Pair]:
    """Trim outliers from both ends, keeping the highest-scoring segment (+2 per aligned word, -1 per skipped word)."""
    best, start, score = (0, 0, 0), 0, 0
    for i, (text_pos, _) in enumerate(pairs):
        score -= text_pos - pairs[i - 1][0] - 1 if i else 0
        if score < 0:
            start, score = i, 0
        score += 2
        best = max(best, (score, i + 1, -start))
    return pairs[-best[2] : best[1]]
