"""Main text extraction from HTML using two-pass, rule-based classification (Pomikálek, 2011).

The first pass classifies each block by length, stop-word density and link density. Long prose is
labeled good, and links and keyword lists bad. Short or borderline blocks cannot be classified in
isolation, so the second pass labels them from their nearest good or bad neighbors.

Markup serves as a prior. Boilerplate such as `<nav>` or `class="comments"` is always labeled bad.
Within article markup, thresholds are relaxed and the boundaries count as good neighbors. The
standard rules apply elsewhere, but require more prose above the article's headline. Reader
comments without dedicated markup are detected by their heading.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    Block,
    split_blocks,
    split_blocks_keeping_wrappers,
)
from coursecast.llm.workers import map_values, to_utf8_bytes

GOOD = "good"
BAD = "bad"
PLAUSIBLE = "plausible"
SHORT = "short"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in
    is it its not of on or she so that the their there they this to was we were when which who will
    with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht noch sich sie sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous par pas plus pour que qui
    se son sont sur un une vous à
    al como con del el ha las lo los más no para pero por su sus una y
    """.split())
_PUNCTUATION = ".,;:!?\"'()«»“”¿¡"
# Comment section headings in the same languages. "Comments" alone may be an article's topic.
_COMMENT_KEYWORDS_PATTERN = (
    "(comments?|repl(y|ies)|responses?|kommentare?|commentaires?|comentarios?)"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    rf"(\d+|reader\S*|(add|leave|post) a) {_COMMENT_KEYWORDS_PATTERN}( (on|to) .*)?|{_COMMENT_KEYWORDS_PATTERN} ?\(\d+\)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification.

    Attributes:
        stop_words: lowercase stop words for the pages' languages.
        short_chars: blocks below this length are too short to classify in isolation.
        long_chars: minimum length for a block with high stop-word density to be labeled good.
        low_stop_density: minimum stop-word ratio for a block to count as plausible prose.
        high_stop_density: minimum stop-word ratio for a long block to be labeled good.
        max_link_density: fraction of linked characters above which a block is labeled bad.
        max_article_link_density: the equivalent limit within article markup.
        min_preamble_chars: minimum prose length above a marked article's headline; anything
            shorter is dropped as a notice.
    """

    stop_words: frozenset[str] = STOP_WORDS
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6
    min_preamble_chars: int = 400


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the `html` column with the page's main text, `text`, and its length, `n_chars`.

    Good blocks are joined with single spaces in page order. Pages are parsed in full, even if long,
    deeply nested or malformed. Null or empty pages, and pages without an article, yield empty text.
    Rows are processed independently without a shuffle, so duplicates are preserved and empty input
    produces empty output. Other columns pass through, but `text` and `n_chars` are overwritten.
    """
    text = map_values(
        lambda html: extract_page_text(html.decode(errors="replace"), rules),
        "string",
        to_utf8_bytes("html"),
    )
    extracted_df = pages.withColumn("text", text).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract a page's main text, retrying with wrappers kept if it all looks like boilerplate."""
    blocks = split_blocks(html)
    text = _join_good_blocks(blocks, rules)
    if not text and any(
        block.tag == "h1" and block.zone == FURNITURE for block in blocks
    ):
        return _join_good_blocks(split_blocks_keeping_wrappers(html), rules)
    return text


def _join_good_blocks(blocks: Sequence[Block], rules: BlockRules) -> str:
    blocks = list(_mark_comments_as_boilerplate(blocks, rules))
    article = _find_article_blocks(blocks)
    labels = [
        classify_block(block, rules, i in article) for i, block in enumerate(blocks)
    ]
    # Resolve the article first so that surrounding blocks can inherit its labels.
    article_labels = resolve_labels_from_context(
        [*article.values()], [labels[i] for i in article], in_article=True
    )
    for i, label in zip(article, article_labels):
        labels[i] = label
    headline_idx = next((i for i, block in article.items() if block.tag == "h1"), 0)
    preamble = [i for i in range(headline_idx) if i not in article]
    prose_chars = sum(
        len(blocks[i].text) for i in preamble if labels[i] in (GOOD, PLAUSIBLE)
    )
    if prose_chars < rules.min_preamble_chars:
        for i in preamble:
            labels[i] = BAD
    labels = resolve_labels_from_context(blocks, labels, in_article=False)
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def _mark_comments_as_boilerplate(
    blocks: Sequence[Block], rules: BlockRules
) -> Iterator[Block]:
    """Mark comment sections after the body text, up to the next same- or higher-level heading."""
    seen_body_text, comments_tag = False, None
    for block in blocks:
        if block.zone != FURNITURE:
            if not block.is_heading:
                seen_body_text |= len(block.text) >= rules.short_chars
            elif block.tag == "h1":
                seen_body_text, comments_tag = False, None
            elif seen_body_text and block.tag <= (comments_tag or "h6"):
                comments_tag = (
                    block.tag
                    if _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
                    else None
                )
        yield replace(block, zone=FURNITURE) if comments_tag else block


def _find_article_blocks(blocks: Sequence[Block]) -> dict[int, Block]:
    """Return the article blocks keyed by index, or an empty dict if they are only teasers."""
    article = {i: block for i, block in enumerate(blocks) if block.zone == ARTICLE}
    candidate_chars = sum(
        len(block.text) for block in blocks if block.zone != FURNITURE
    )
    is_substantial = (
        4 * sum(len(block.text) for block in article.values()) >= candidate_chars
    )
    return (
        article
        if is_substantial or any(block.tag == "h1" for block in article.values())
        else {}
    )


def classify_block(block: Block, rules: BlockRules, in_article: bool) -> str:
    """Label a block independently of its neighbors (first pass)."""
    link_limit = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.zone == FURNITURE or (
        block.link_density > link_limit and block.tag != "h1"
    ):
        return BAD
    if "©" in block.text and not in_article:
        return BAD
    if len(block.text) < rules.short_chars or block.is_heading:
        return SHORT
    words = block.text.lower().split()
    density = sum(word.strip(_PUNCTUATION) in rules.stop_words for word in words) / len(
        words
    )
    if density >= rules.high_stop_density and len(block.text) >= rules.long_chars:
        return GOOD
    # Tables, code and unlisted languages lack stop words but are valid content inside an article.
    return PLAUSIBLE if density >= rules.low_stop_density or in_article else BAD


def resolve_labels_from_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[str]:
    """Resolve every label to good or bad using neighboring blocks (second pass).

    Plausible blocks need one good neighbor; if no block is good, the longest plausible one is
    promoted. Short blocks are resolved next and need two good neighbors. One is enough for a
    heading that precedes it, or for other text in the same article or parent element.
    """
    boundary_label = GOOD if in_article else BAD
    blocks, labels = [None, *blocks, None], [boundary_label, *labels, boundary_label]
    if GOOD not in labels and PLAUSIBLE in labels:
        plausible_indices = (i for i, label in enumerate(labels) if label == PLAUSIBLE)
        labels[max(plausible_indices, key=lambda i: len(blocks[i].text))] = GOOD

    for i, before, after in _find_decided_neighbors(labels, PLAUSIBLE):
        labels[i] = GOOD if GOOD in (labels[before], labels[after]) else BAD
    for i, before, after in _find_decided_neighbors(labels, SHORT):
        if labels[before] == labels[after]:
            is_content = labels[before] == GOOD
        elif blocks[i].is_heading:
            is_content = labels[after] == GOOD or before == 0
        else:
            good_neighbor = blocks[before if labels[before] == GOOD else after]
            is_content = in_article or good_neighbor.container == blocks[i].container
        labels[i] = GOOD if is_content else BAD
    return labels[1:-1]


def _find_decided_neighbors(
    labels: Sequence[str], target_label: str
) -> list[tuple[int, int, int]]:
    """Return the index of each `target_label` and of the nearest good or bad label on each side."""
    indices = range(len(labels))

    def find_nearest(order: range) -> list[int]:
        return list(
            accumulate(order, lambda last, i: i if labels[i] in (GOOD, BAD) else last)
        )

    before = find_nearest(indices)
    after = find_nearest(indices[::-1])[::-1]
    return [(i, before[i], after[i]) for i in indices if labels[i] == target_label]
