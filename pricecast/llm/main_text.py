"""Extract the main content of a web page using a conditional random field (CRF) over its leaf blocks.

Block features come from ancestor tags and attributes and from text statistics. The CRF combines these features with
the labels of neighbouring blocks, which have more influence the closer they are in the DOM tree.
"""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from pricecast.llm.batches import with_batch_columns
from pricecast.llm.columns import null_to_empty
from pricecast.llm.crf import Chain, Crf
from pricecast.llm.html_blocks import Element, Page, parse_page

# Tags and class name keywords, grouped by the role they usually indicate. Role weights are learned.
_ROLE_WORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar topbar",
    "header": "banner header masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr hidden modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo promoted sponsor sponsored",
    "form": "button form login newsletter search select signup subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "details": "author bio byline meta share sharing social tags",
    "article": "article content entry main post story",
}
_ROLES = {word: role for role, words in _ROLE_WORDS.items() for word in words.split()}
_TEXT_MARKUP = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_SAME_CONTAINER, _NEARBY, _APART = range(3)


class _Context(NamedTuple):
    """An element's inherited features and role. ``container`` is the nearest layout element, ignoring text markup."""

    inherited: frozenset[str]
    role: str
    container: Element


def train(labelled_pages: DataFrame, max_pages: int = 2000) -> Crf:
    """Train the CRF on pages with ``html`` and ground-truth ``main_text`` (one block per line).

    Samples the ``max_pages`` pages with the smallest hashes. Parsing runs on executors, and only features are collected.
    Rows with a null in either column are skipped. Raises ``ValueError`` if there are no blocks to train on.
    """

    def featurize_batch(pages: pa.StructArray) -> dict[str, list]:
        chains = []
        for row in pages.to_pylist():
            page = parse_page(row["html"])
            chains.append(
                describe(page)._replace(labels=_label_blocks(page, row["main_text"]))
            )
        return {
            name: [getattr(chain, name) for chain in chains] for name in Chain._fields
        }

    sample = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    schema = "features array<array<string>>, steps array<int>, labels array<boolean>"
    chains = with_batch_columns(
        sample, struct("html", "main_text"), schema, featurize_batch
    ).select(*Chain._fields)
    return Crf.fit([Chain(*row) for row in chains.collect()], n_step_kinds=_APART + 1)


def extract_main_text(
    pages: DataFrame, model: Crf, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all blocks classified as main content, one per line, in document order.

    Null pages, empty pages and pages without an article give empty text, and blocks with tied scores are excluded.
    Every row, including duplicates, is decoded independently, and empty input gives empty output. Other columns pass
    through unchanged, including nulls, but an existing ``text`` is overwritten. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> dict[str, list]:
        return {
            "text": [extract_article(markup, model) for markup in batch.to_pylist()]
        }

    return with_batch_columns(
        pages, null_to_empty(html_col), "text string", extract_batch
    )


def extract_article(markup: str, model: Crf) -> str:
    page = parse_page(markup)
    return "\n".join(
        block.text
        for block, is_main in zip(page.blocks, model.decode(describe(page)))
        if is_main
    )


def describe(page: Page) -> Chain:
    """Extract each block's features and its transition type, based on DOM proximity to the previous block."""
    contexts = _build_contexts(page)
    non_link_chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        container = contexts[block.element].container
        non_link_chars[container] += max(0, len(block.text) - block.link_chars)
        link_chars[container] += block.link_chars
    candidates = [
        container
        for container in non_link_chars
        if "furniture" not in contexts[container].inherited
    ]
    article_markers = {
        marker
        for marker in ("in:article", "in:main", "role:article")
        if any(marker in contexts[c].inherited for c in candidates)
    }
    article_candidates = [
        container
        for container in candidates
        if article_markers <= contexts[container].inherited
    ]
    core = max(article_candidates or candidates, key=non_link_chars.get, default=None)
    relations = _relate_to_core(page, core) if core else {}

    features, steps, prev_container = [], [], None
    for block in page.blocks:
        inherited, role, container = contexts[block.element]
        relation = (
            "furniture"
            if "furniture" in inherited
            else relations.get(container, "outside")
        )
        block_features = [
            f"nearest_role:{role}",
            f"place:{relation}",
            f"tag:{block.element.tag}",
            f"tag_in_place:{block.element.tag}:{relation}",
            f"length:{min(len(block.text).bit_length(), 9)}",
            f"links_in_place:{2 * block.link_chars > len(block.text)}:{relation}",
            f"links:{min(4 * block.link_chars // len(block.text), 3)}",
            f"ends_sentence:{block.text[-1] in '.!?。'}",
            f"has_copyright:{'©' in block.text}",
            f"container_links:{4 * link_chars[container] // (non_link_chars[container] + link_chars[container] + 1)}",
            f"container_share:{min(4 * non_link_chars[container] // (non_link_chars[core] + 1), 3)}",
        ]
        features.append(
            [
                *block_features,
                *inherited,
                *(f"not_{marker}" for marker in article_markers - inherited),
            ]
        )
        is_nearby = prev_container and (
            prev_container.parent in (container, container.parent)
            or prev_container is container.parent
        )
        steps.append(
            _SAME_CONTAINER
            if prev_container is container
            else _NEARBY if is_nearby else _APART
        )
        prev_container = container
    return Chain(features, steps)


def _relate_to_core(page: Page, core: Element) -> dict[Element, str]:
    """Map elements to their relation to ``core``, the container with the most non-link text.

    A "twin" is a sibling of ``core`` with the same tag and attribute words.
    """
    relations = {core.parent: "around", core: "core"}
    for element in page.elements[1:]:
        if element not in relations and (
            element.tag,
            element.names,
            element.parent,
        ) == (core.tag, core.names, core.parent):
            relations[element] = "twin"
        elif element.parent.parent and relations.get(element.parent) in (
            "core",
            "twin",
            "within",
        ):
            relations[element] = "within"
    return relations


def _build_contexts(page: Page) -> dict[Element, _Context]:
    """Build the inherited context of each element.

    An element that wraps the headline and most of the text is not treated as boilerplate ("furniture"), even if it is
    a form or has a class like "has-sidebar".
    """
    char_counts, headline_ancestors = Counter(), set()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    root = page.elements[0]
    contexts = {root: _Context(frozenset(), "none", root)}
    for element in page.elements[1:]:
        inherited, role, container = contexts[element.parent]
        roles = {
            _ROLES[word] for word in (element.tag, *element.names) if word in _ROLES
        }
        if (
            "header" in roles
            and element in headline_ancestors
            and ("article" in roles or role == "article")
        ):
            roles = {"article"}
        if (
            element in headline_ancestors
            and 2 * char_counts[element] > char_counts[root]
        ):
            roles &= {"article", "header"}
        element_features = {
            f"in:{element.tag}",
            *(f"role:{role_name}" for role_name in roles),
        }
        if boilerplate_roles := roles - {"article"}:
            element_features.add("furniture")
        container = (
            container
            if element.tag in _TEXT_MARKUP and not boilerplate_roles
            else element
        )
        contexts[element] = _Context(
            inherited | element_features,
            min(boilerplate_roles or roles or [role]),
            container,
        )
    return contexts


def _label_blocks(page: Page, main_text: str) -> list[bool]:
    """Label the blocks that match the lines of ``main_text``.

    Matches forward, then backward from the last match, so that a menu item repeating the title is not selected.
    """

    def match_lines(block_indices: range, lines: list[str]) -> list[int]:
        matches = []
        for index in block_indices:
            if (
                len(matches) < len(lines)
                and page.blocks[index].text == lines[len(matches)]
            ):
                matches.append(index)
        return matches

    block_texts = {block.text for block in page.blocks}
    block_indices = range(len(page.blocks))
    lines = [line for line in main_text.split("\n") if line in block_texts]
    forward_matches = match_lines(block_indices, lines)
    backward_matches = (
        set(
            match_lines(
                range(forward_matches[-1], -1, -1),
                lines[len(forward_matches) - 1 :: -1],
            )
        )
        if forward_matches
        else set()
    )
    return [index in backward_matches for index in block_indices]
