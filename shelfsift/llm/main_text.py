"""Main-text extraction from web pages using two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass scores each visible block by length, stop-word density and link density, then adjusts the
score for the surrounding markup. Blocks scoring 2 or more are good (content), and -2 or less are bad
(boilerplate). The second pass labels the remaining blocks from their nearest classified neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain
from sys import maxsize
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsift.llm.frames import apply_in_chunks, sanitize_text
from shelfsift.llm.html_blocks import Block, Element, parse_page_blocks
from shelfsift.llm.html_names import BoilerplateLikelihood, is_comments_heading

# The most frequent function words, by language code.
STOP_WORDS = {
    "ar": "أن أو إلى التي الذي على عن في كان لا ما مع من هذا هذه هو",
    "de": "als auch auf das dem den der des die ein eine einer für im in ist mit nicht sich sie und von zu",
    "en": "a an and are as at be but by for from has have he in is it not of on or that the they this to was we"
    " were which with you",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
    "it": "che con del della di è gli il in la non per si un una",
    "nl": "dat de een en het is met niet op te van voor zijn",
    "pt": "com da de do em não o os para por que um uma",
}

_CHUNK_BYTES = 4 << 20

_GOOD, _BAD = 2, -2

# Score adjustments based on a block's surrounding markup.
_ARTICLE_BONUS = 1
_NESTED_ARTICLE_PENALTY = _UNDER_COMMENTS_HEADING = -2
_OUTSIDE_STORY_PENALTY = -3
_BOILERPLATE_PENALTIES = {
    BoilerplateLikelihood.PERHAPS: -3,
    BoilerplateLikelihood.PLAINLY: -5,
}

# (start block index, exclusive end block index, score delta)
_ScoreAdjustment = tuple[int, int, int]


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass scoring. Lengths are in characters and densities are fractions.

    In addition to ``stop_words``, language-independent stop words are inferred for each page: any word of
    at most ``stop_word_letters`` letters that occurs more than once.
    """

    short_length: int = 70
    long_length: int = 200
    least_stop_density: float = 0.15
    most_link_density: float = 0.4
    stop_words: Collection[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    stop_word_letters: int = 3

    def scores(self, blocks: Sequence[Block]) -> list[int]:
        """Score each block of a page by its text, from 2 for long prose down to -4 for a bare link."""
        words = [block.text.lower().split() for block in blocks]
        stop_words = {
            word
            for word, count in Counter(chain.from_iterable(words)).items()
            if word in self.stop_words
            or (count > 1 and len(word) <= self.stop_word_letters and word.isalpha())
        }
        return [
            self._score(block, block_words, stop_words)
            for block, block_words in zip(blocks, words)
        ]

    def _score(self, block: Block, words: Sequence[str], stop_words: set[str]) -> int:
        if block.link_density > self.most_link_density:
            return (
                -1
                if block.link_density < 1
                or block.element.tag == "p"
                or block.is_heading
                else -4
            )
        # Scripts without spaces cannot be split into words, and carry more information per character.
        is_unspaced = len(block.text) > 20 * len(words) and not block.text.isascii()
        length = len(block.text) * (3 if is_unspaced else 1)
        if length < self.short_length:
            return 0
        has_stop_words = is_unspaced or sum(
            map(stop_words.__contains__, words)
        ) >= self.least_stop_density * len(words)
        return (length >= self.long_length) + has_stop_words


def extract_main_text(
    pages: DataFrame, rules: BlockRules | None = None, html_column: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each full HTML page, one block per line.

    Pages that are null, empty or have no article produce an empty string. Missing end tags and stray
    brackets are tolerated. Long prose anywhere on the page counts as main text unless markup excludes it.
    Duplicate rows are preserved, and empty input produces empty output. No shuffle is required.
    """
    rules = rules or BlockRules()

    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in column.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text",
        apply_in_chunks(sanitize_text(html_column), extract, "string", _CHUNK_BYTES),
    )


def extract_page_text(html: str, rules: BlockRules) -> str:
    """Extract the main text of a single page."""
    blocks, elements = parse_page_blocks(html)
    scores = _adjust_scores_by_markup(blocks, elements, rules.scores(blocks))
    return "\n".join(
        block.text
        for block, is_good in zip(blocks, _classify_blocks(blocks, scores))
        if is_good
    )


def _adjust_scores_by_markup(
    blocks: Sequence[Block], elements: Sequence[Element], base_scores: list[int]
) -> list[int]:
    """Adjust block scores for article markup, boilerplate markup and headings."""
    # Boilerplate elements that enclose the main element are assumed to be unclosed tags, so are not penalized.
    wrappers = set(
        next((element.outwards() for element in elements if element.kind == "main"), ())
    )

    def get_penalties(likelihood: BoilerplateLikelihood) -> list[_ScoreAdjustment]:
        boilerplate = (
            element
            for element in elements
            if element.furniture == likelihood and element not in wrappers
        )
        return [
            (element.first, element.end, _BOILERPLATE_PENALTIES[likelihood])
            for element in boilerplate
        ]

    scores = [
        score + _ARTICLE_BONUS * bool(block.element.setting)
        for block, score in zip(blocks, base_scores)
    ]
    scores = _apply_score_adjustments(
        scores,
        [
            *get_penalties(BoilerplateLikelihood.PLAINLY),
            *_find_comment_sections(blocks),
        ],
    )
    if (article_start := _find_article_start(blocks, scores)) is None:
        return scores
    prose_cumsum = [0, *accumulate(score > 0 for score in scores)]
    ancestors = list(blocks[article_start].element.outwards())
    wrappers.update(
        element
        for element in ancestors
        if prose_cumsum[element.end] > prose_cumsum[element.first]
    )
    scores = _apply_score_adjustments(
        scores, get_penalties(BoilerplateLikelihood.PERHAPS)
    )
    if scores[article_start] > _BAD:
        scores[article_start] = _GOOD
        scores = _apply_score_adjustments(
            scores, _find_other_stories(blocks, elements, scores, blocks[article_start])
        )
    return scores


def _apply_score_adjustments(
    scores: Sequence[int], adjustments: Iterable[_ScoreAdjustment]
) -> list[int]:
    diffs = [0] * (len(scores) + 1)
    for start, end, delta in adjustments:
        diffs[start] += delta
        diffs[end] -= delta
    return [
        score + total_delta for score, total_delta in zip(scores, accumulate(diffs))
    ]


def _find_comment_sections(blocks: Sequence[Block]) -> Iterator[_ScoreAdjustment]:
    """Yield a penalty from each comments heading to the next same- or higher-level heading, or its container's end."""
    for start, heading in enumerate(blocks):
        if heading.is_heading and is_comments_heading(heading.text):
            later_headings = (
                i
                for i in range(start + 1, heading.container.end)
                if blocks[i].is_heading
            )
            section_ends = (
                i
                for i in later_headings
                if blocks[i].element.tag <= heading.element.tag
            )
            yield start, next(
                section_ends, heading.container.end
            ), _UNDER_COMMENTS_HEADING


def _find_article_start(blocks: Sequence[Block], scores: Sequence[int]) -> int | None:
    """Return the index of the headline, else of the first top-scoring block, or None if no article is found."""
    candidates = [i for i, score in enumerate(scores) if score >= 0]
    last_paragraph = max((i for i in candidates if not blocks[i].is_heading), default=0)
    if headlines := [
        i
        for i in candidates
        if i < last_paragraph and blocks[i].element.tag in ("h1", "h2")
    ]:
        return min(
            headlines,
            key=lambda i: (blocks[i].element.tag, not blocks[i].element.setting),
        )
    return max(
        (i for i in candidates if scores[i] > 0), key=scores.__getitem__, default=None
    )


def _find_other_stories(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    scores: Sequence[int],
    start_block: Block,
) -> Iterator[_ScoreAdjustment]:
    """Yield penalties for content outside the main story and for articles nested inside it.

    Applies only if the story has a headline and at least two paragraphs in its article or container.
    """
    story = next(
        (element for element in start_block.element.outwards() if element.kind),
        start_block.container,
    )
    num_paragraphs = sum(
        scores[i] >= 0 and not blocks[i].is_heading
        for i in range(story.first, story.end)
    )
    if not start_block.is_heading or num_paragraphs < 2:
        return
    if story.kind:
        yield from [
            (0, story.first, _OUTSIDE_STORY_PENALTY),
            (story.end, len(blocks), _OUTSIDE_STORY_PENALTY),
        ]
    for article in (
        element
        for element in elements
        if element.tag == "article" and element.first < element.end
    ):
        if article.end <= story.first or article.first >= story.end:
            if story.kind or blocks[article.first].is_heading:
                yield article.first, article.end, _OUTSIDE_STORY_PENALTY - _ARTICLE_BONUS
        elif story.kind == "article" and article.depth > story.depth:
            yield article.first, article.end, _NESTED_ARTICLE_PENALTY


class _Neighbour(NamedTuple):
    """A classified neighbour of an unclassified block. ``home`` is the neighbour's article, or else its container."""

    is_good: bool
    shared_depth: int
    home: Element

    @property
    def shares_home(self) -> bool:
        return self.shared_depth >= self.home.depth


def _classify_blocks(blocks: Sequence[Block], scores: Sequence[int]) -> list[bool]:
    """Return whether each block is good. A borderline heading inherits the label of the following block."""
    # Treat the page boundaries as bad blocks within the innermost element that contains all the text.
    shared_depths = [block.shared_depth for block in blocks[1:]]
    depths = [
        min(shared_depths, default=0),
        *shared_depths,
        min(shared_depths, default=0),
    ]
    preceding = _find_nearest_classified(zip(blocks, scores, depths))
    following = _find_nearest_classified(
        reversed(list(zip(blocks, scores, depths[1:])))
    )
    labels = [False]
    for block, score, before, after in zip(
        reversed(blocks), reversed(scores), reversed(preceding), following
    ):
        if _BAD < score < _GOOD:
            labels.append(
                labels[-1] if block.is_heading else _inherits_good(score, before, after)
            )
        else:
            labels.append(score >= _GOOD)
    return labels[:0:-1]


def _find_nearest_classified(
    scored_blocks: Iterable[tuple[Block, int, int]],
) -> list[_Neighbour]:
    """Return the nearest preceding classified block for each (block, score, depth shared with previous block).

    Bad blocks within a good block's article or container, such as inline ads or link lists, are skipped.
    """
    neighbours = []
    last = _Neighbour(False, maxsize, Element())
    for block, score, depth in scored_blocks:
        neighbours.append(
            last := _Neighbour(last.is_good, min(last.shared_depth, depth), last.home)
        )
        is_inside_content = (
            last.is_good
            and last.shares_home
            and last.home.tag not in ("", "html", "body")
        )
        if score >= _GOOD or (score <= _BAD and not is_inside_content):
            last = _Neighbour(
                score >= _GOOD,
                block.element.depth,
                block.element.setting or block.container,
            )
    return neighbours


def _inherits_good(score: int, before: _Neighbour, after: _Neighbour) -> bool:
    """Label a borderline block by its neighbours if they agree, else by its score's sign, then by DOM proximity."""
    if before.is_good == after.is_good:
        return before.is_good
    good, bad = (before, after) if before.is_good else (after, before)
    return (
        score > 0 if score else good.shares_home or good.shared_depth > bad.shared_depth
    )
