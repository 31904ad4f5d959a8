"""Align a sequence of words with a template using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

# A word's position in the text, and its position in the template.
Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the position pairs of matching words, increasing in both positions.

    Words that occur once on each side are candidates, and their longest increasing subsequence
    provides the anchors. In each gap between anchors, the common prefix and suffix are matched
    first and the remainder is aligned the same way, since more words are unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_start, text_end, template_start, template_end = gaps.pop()
        while (
            0 < template_start < template_end
            and text_start < text_end
            and text[text_start] == template[template_start]
        ):
            pairs.append((text_start, template_start))
            text_start = text_start + 1
            template_start = template_start + 1
        while (
            template_start < template_end < len(template)
            and text_start < text_end
            and text[text_end - 1] == template[template_end - 1]
        ):
            text_end = text_end - 1
            template_end = template_end - 1
            pairs.append((text_end, template_end))
        if text_start == text_end or template_start == template_end:
            continue
        candidates = _find_rarest_pairs(
            _index_word_positions(text, text_start, text_end),
            _index_word_positions(template, template_start, template_end),
        )
        for text_pos, template_pos in longest_increasing_subsequence(candidates):
            pairs.append((text_pos, template_pos))
            gaps.append((text_start, text_pos, template_start, template_pos))
            text_start = text_pos + 1
            template_start = template_pos + 1
        if candidates:
            gaps.append((text_start, text_end, template_start, template_end))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of `pairs` whose second elements are increasing.

    `pairs` must be sorted by first element.
    """
    pile_tops: list[int] = []
    tail_nodes: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        tail_nodes[pile + 1 : pile + 2] = [(pair, tail_nodes[pile])]
    reversed_pairs, node = [], tail_nodes[-1]
    while node:
        pair, node = node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]


def _index_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for pos in range(start, end):
        positions[words[pos]].append(pos)
    return positions


def _find_rarest_pairs(
    text_index: dict[str, list[int]], template_index: dict[str, list[int]]
) -> list[Pair]:
    """Pair words that occur once per side, else the first occurrences of the rarest shared ones."""
    counts = {
        word: len(text_index[word]) + len(template_index[word])
        for word in text_index
        if word in template_index
    }
    min_count = min(counts.values(), default=0)
    return [
        (text_index[word][0], template_index[word][0])
        for word in counts
        if counts[word] == min_count
    ]
