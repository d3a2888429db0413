"""Page-level corrections to content hints, applied after all blocks of a page have been parsed.

Markup can be misleading in two ways. Boilerplate may be identifiable only by its text, such as a "3 comments"
heading. And an article's wrapper may be named after something else it contains, such as the class `right-sidebar`.
"""

import re
from collections.abc import Iterator
from dataclasses import replace

from rentlens.llm.html_blocks import Block, ContentHint, find_container, parse_blocks

# Text with fewer words than this is a tagline or a byline rather than an article.
_MIN_ARTICLE_WORDS = 25
_OPENING_BLOCKS = 5
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Comment section headings and ad labels used on English, German, French and Spanish pages.
_COMMENT_KEYWORDS = "comments?|kommentare?|commentaires?|comentarios?"
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"((\d+ |reader |user )?({_COMMENT_KEYWORDS})( \(\d+\))?|\d+ (responses|replies)|leave a (reply|comment)):?",
    re.IGNORECASE,
)
_AD_LABEL_PATTERN = re.compile(
    r"\W{0,3}(advertisement|sponsored|anzeige|publicité|publicidad)\W{0,3}",
    re.IGNORECASE,
)


def _count_unlinked_words(blocks: list[Block], min_hint: ContentHint) -> int:
    return sum(
        block.words - block.linked_words
        for block in blocks
        if block.element.cue >= min_hint
    )


def _find_headline_wrappers(blocks: list[Block]) -> set[int]:
    """Return the start offsets of the elements enclosing the most likely headline.

    The result is empty unless every headline is marked as boilerplate and the page has no article text.
    """
    headline_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.name == "h1" and not block.linked_words
    ]
    if (
        not headline_indices
        or any(blocks[i].element.cue >= ContentHint.NONE for i in headline_indices)
        or _count_unlinked_words(blocks, ContentHint.ARTICLE)
    ):
        return set()
    best_index = max(
        headline_indices,
        key=lambda i: _count_unlinked_words(
            blocks[i : i + _OPENING_BLOCKS], ContentHint.FURNITURE
        ),
    )
    if _COMMENTS_HEADING_PATTERN.fullmatch(blocks[best_index].text):
        return set()
    offsets = set()
    element = blocks[best_index].element
    while element:
        offsets.add(element.offset)
        element = element.parent
    return offsets


def _find_comment_blocks(blocks: list[Block]) -> Iterator[Block]:
    """Yield the blocks from each comments heading to the end of its enclosing element.

    A matching heading is treated as a byline if the article has not started yet, and as a regular section if a
    heading of the same or a higher level follows it.
    """
    headings, prose_words = [], 0
    for i, block in enumerate(blocks):
        if block.element.cue >= ContentHint.NONE:
            prose_words = (
                0
                if block.element.name == "h1"
                else prose_words + block.words - block.linked_words
            )
            if block.element.name in _HEADING_TAGS:
                headings.append(
                    (
                        i,
                        prose_words > _MIN_ARTICLE_WORDS
                        and _COMMENTS_HEADING_PATTERN.fullmatch(block.text),
                    )
                )
    later_heading_tags, sections = set(), []
    for i, is_comments_heading in reversed(headings):
        heading = blocks[i].element
        if is_comments_heading and all(
            heading.name < tag for tag in later_heading_tags
        ):
            sections.append(
                (i, find_container(heading, len(blocks), 1).stop or len(blocks))
            )
        else:
            later_heading_tags.add(heading.name)
    next_index = 0
    for start, stop in reversed(sections):
        yield from blocks[max(start, next_index) : stop]
        next_index = max(next_index, stop)


def parse_page(html: str) -> list[Block]:
    """Parse a page into blocks with corrected hints, reparsing only if its headline is marked as boilerplate."""
    blocks = parse_blocks(html)
    if wrapper_offsets := _find_headline_wrappers(blocks):
        reparsed_blocks = parse_blocks(html, wrapper_offsets)
        words_gained = _count_unlinked_words(
            reparsed_blocks, ContentHint.CONTENT_NAME
        ) - _count_unlinked_words(blocks, ContentHint.CONTENT_NAME)
        blocks = (
            reparsed_blocks
            if words_gained
            > max(_count_unlinked_words(blocks, ContentHint.NONE), _MIN_ARTICLE_WORDS)
            else blocks
        )
    ad_labels = [
        block
        for block in blocks
        if block.element.name in ("div", "p")
        and _AD_LABEL_PATTERN.fullmatch(block.text)
    ]
    for block in [*_find_comment_blocks(blocks), *ad_labels]:
        if block.element.cue >= ContentHint.NONE:
            block.element = replace(
                block.element,
                cue=ContentHint.FURNITURE,
                inset=block.element.cue > ContentHint.NONE,
            )
    return blocks
