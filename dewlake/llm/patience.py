"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest common subsequence is matched. In
    each gap between anchors, equal words adjacent to an anchor are matched first. The rest of the gap, where more words
    may now be unique, is then aligned in the same way.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        while (
            0 < text_start < text_end
            and template_start < template_end
            and text[text_start] == template[template_start]
        ):
            pairs.append((text_start, template_start))
            text_start = text_start + 1
            template_start = template_start + 1
        while (
            text_start < text_end < len(text)
            and template_start < template_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end = text_end - 1
            template_end = template_end - 1
            pairs.append((text_end, template_end))
        if text_start == text_end or template_start == template_end:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_start, text_end
        ), _unique_word_positions(template, template_start, template_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_start - 1, template_start - 1),
                *anchors,
                (text_end, template_end),
            ]
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of `pairs` with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    positions = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
