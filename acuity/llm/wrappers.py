"""Wrapper induction: align the pages of a host and use cross-page statistics to separate articles from the template.

Every page is aligned with one pivot page from its host (`tree_matching`), and aligned boxes share a slot. An unmatched
box derives its slot from its parent's slot and its own label, so it is still grouped with equivalent boxes on other
pages. Text that appears in a slot on nearly all of that slot's pages is template text. The article is the run of slots
around the one with the most varying text. Boilerplate marks are considered only after that, and are overridden when
the varying text is inside the marked box.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import compress, takewhile
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from acuity.llm.dom import NAMED, TextBlock, Page
from acuity.llm.tree_matching import Node, match_trees

# A text is constant if it appears in one slot on at least this many distinct pages and this percentage of the slot's
# pages. Two pages are not enough, because two articles can share a paragraph by chance.
CONSTANT_MIN_PAGES = 3
CONSTANT_MIN_PERCENT = 80

# A sibling box continues the body if its varying text reaches a paragraph's length, or this fraction of the body's.
PARAGRAPH_CHARS = 120
CONTINUATION_RATIO = 1 / 3

# A list of at least this many links is a menu if it starts or ends the article. Elsewhere it counts as content.
MIN_MENU_ITEMS = 3

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Boilerplate marks that some pages also put on the element wrapping the whole article.
WEAK_BOILERPLATE_MARKS = ("form", NAMED)


class SlotStats(NamedTuple):
    """Statistics for one slot across a host: the number of pages with text in it, and its mean varying text length.

    `constant` holds the hashes of constant texts. Those in `of_one_article` occur under only one set of headings, and
    therefore only on versions of the same article.
    """

    n_pages: int
    varying_chars: float
    constant: Collection[int] = ()
    of_one_article: Collection[int] = ()


class Outline(NamedTuple):
    """A page's structure without its text: a node per box, each text's non-link length, and a hash of the headings."""

    nodes: list[Node]
    sizes: list[list[int]]
    headings: int


def text_hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def build_outline(page: Page) -> Outline:
    """Build a page's outline. A page without headings counts as its own article, so all its nodes are hashed instead."""
    text_sizes = [Counter() for _ in page.boxes]
    regions = _assign_regions(page, lambda _, mark: mark not in ("", "header"))
    for block in page.blocks:
        text_sizes[block.box][text_hash(block.text)] += (
            0 if block.is_link else len(block.text)
        )
    nodes = [
        Node(f"{box.tag} {box.mark}", box.label, box.parent, [*sizes])
        for box, sizes in zip(page.boxes, text_sizes)
    ]
    headings = [
        block.text
        for block in page.blocks
        if block.tag in HEADING_TAGS and not regions[block.box]
    ]
    return Outline(
        nodes,
        [[*sizes.values()] for sizes in text_sizes],
        text_hash(repr(headings or nodes)),
    )


def layout_hash(nodes: Sequence[Node]) -> int:
    """Hash a tree's distinct label paths, so that the result does not depend on how often records repeat."""
    paths = [0]
    for node in nodes[1:]:
        paths.append(text_hash(f"{paths[node.parent]} {node.label}"))
    return text_hash(repr(sorted(set(paths))))


def assign_slot_ids(
    nodes: Sequence[Node], pivot: Sequence[Node], host: int
) -> list[int]:
    """Align the nodes with the pivot tree and return each node's slot ID."""
    matches = dict(match_trees(nodes, pivot)[1])
    slot_ids = []
    n_unmatched = Counter()
    for idx, node in enumerate(nodes):
        if idx in matches:
            slot_ids.append(text_hash(f"{host} {matches[idx]}"))
        else:
            n_unmatched[node.parent, node.label] += 1
            slot_ids.append(
                text_hash(
                    f"{slot_ids[node.parent]} {node.label} {n_unmatched[node.parent, node.label]}"
                )
            )
    return slot_ids


def extract_article_text(page: Page, slot_stats: Mapping[int, SlotStats]) -> str:
    """Return the article text, one line per block.

    `slot_stats` is keyed by box index, and covers the slots that also have text on other pages.
    """
    return "\n".join(
        block.text for block in _ArticleExtractor(page, slot_stats).article()
    )


class _ArticleExtractor:
    """Selects the article blocks of a page.

    `realms` holds each box's region: its innermost enclosing boilerplate box, or the page root. The article lies in a
    single region, `realm`.
    """

    def __init__(self, page: Page, slot_stats: Mapping[int, SlotStats]) -> None:
        self.page = page
        self.boxes = page.boxes
        self.slots = slot_stats
        self.constant = {
            block
            for block in page.blocks
            if block.box in slot_stats
            and text_hash(block.text) in slot_stats[block.box].constant
        }
        self.varying = [
            block
            for block in page.blocks
            if not block.is_link and block not in self.constant
        ]
        self.weights = self._weigh(self.varying)
        self.mains, self.articles = (self._tagged(tag) for tag in ("main", "article"))
        main_ancestors = self._around(self.mains)
        self.realms = _assign_regions(
            page, lambda box, mark: mark and box not in main_ancestors
        )
        self.realm = self._richest_realm()

    def article(self) -> list[TextBlock]:
        blocks = self._blocks_of_realm()
        h1_ancestors = self._around(
            block.box for block in blocks if block.tag == "h1" and not block.is_link
        )
        prose_blocks = [block for block in blocks if not block.is_link]
        for landmarks in (self.mains, self.articles, self.articles & h1_ancestors):
            descendants = self._within(landmarks)
            prose_blocks = [
                block for block in prose_blocks if block.box in descendants
            ] or prose_blocks
        if not prose_blocks:
            return []
        if self.constant.issuperset(prose_blocks):
            # The host's pages differ only outside this article, so do not treat its text as template.
            self.constant = set()
        weights = self._weigh(
            block for block in prose_blocks if block not in self.constant
        )
        top_box = max(weights, key=weights.get)
        article_boxes = self._region(top_box, weights, h1_ancestors)
        indices = [
            idx for idx, block in enumerate(blocks) if block.box in article_boxes
        ]
        return self._without_template(
            blocks[self._start(blocks, indices) : indices[-1] + 1], top_box
        )

    def _weigh(self, blocks: Iterable[TextBlock]) -> Counter[int]:
        """Weight each box by the length of its `blocks`, averaged with its slot's host-wide varying text length."""
        weights = Counter()
        for block in blocks:
            weights[block.box] += len(block.text)
        for box in weights.keys() & self.slots.keys():
            weights[box] = (weights[box] + self.slots[box].varying_chars) / 2
        return weights

    def _richest_realm(self) -> int:
        """Select the region that contains the article.

        This is the page root, unless a weakly marked box has over twice as much varying text and article signals that
        are at least as strong.
        """
        strong_regions = _assign_regions(
            self.page, lambda _, mark: mark not in ("", *WEAK_BOILERPLATE_MARKS)
        )
        totals, heading_ranks = Counter(), Counter()
        for box, weight in self.weights.items():
            totals[self.realms[box]] += weight
        body_regions = {
            self.realms[block.box]
            for block in self.varying
            if block.tag not in HEADING_TAGS
        }
        for block in self.varying:
            box = (
                self.boxes[block.box].parent
                if self.boxes[block.box].tag == "header"
                else block.box
            )
            if (
                block.tag in HEADING_TAGS
                and (region := self.realms[box]) in body_regions
            ):
                heading_ranks[region] = max(
                    heading_ranks[region],
                    len(HEADING_TAGS) - HEADING_TAGS.index(block.tag),
                )
        landmark_regions = {
            self.realms[box] for box in self._within(self.mains | self.articles)
        }
        regions_with_stats = {
            self.realms[box] for box in self.weights.keys() & self.slots.keys()
        }

        def get_signals(region: int) -> tuple[bool, int, bool]:
            is_varying_form = (
                self.boxes[region].tag == "form" and region in regions_with_stats
            )
            return region in landmark_regions, heading_ranks[region], is_varying_form

        candidates = [
            region
            for region in sorted(body_regions)
            if not strong_regions[region]
            and totals[region] > 2 * totals[0]
            and any(get_signals(region)[1:])
            and get_signals(region) >= get_signals(0)
        ]
        return max(
            candidates,
            key=lambda region: (get_signals(region), totals[region]),
            default=0,
        )

    def _blocks_of_realm(self) -> list[TextBlock]:
        """Return the selected region's blocks, plus the headings of its headers and its named sections.

        A named section is a `NAMED` box with a heading and body text, whose slot has no text on other pages.
        """
        heading_flags = defaultdict(set)
        for block in self.varying:
            heading_flags[block.box].add(block.tag in HEADING_TAGS)
        section_boxes = self._within(
            self.mains | self.articles | self._tagged("section")
        )

        def should_include(block: TextBlock) -> bool:
            region = self.realms[block.box]
            _, _, parent, mark = self.boxes[region]
            if region == self.realm or self.realms[parent] != self.realm:
                return region == self.realm
            if mark == "header":
                is_varying = block.box in self.slots and block not in self.constant
                is_nested = self.boxes[parent].tag not in ("", "body")
                return block.tag in HEADING_TAGS and (
                    region in section_boxes or is_varying and is_nested
                )
            return (
                mark == NAMED
                and parent in section_boxes
                and region not in self.slots
                and len(heading_flags[region]) == 2
            )

        return list(filter(should_include, self.page.blocks))

    def _region(
        self, top_box: int, weights: Counter[int], h1_ancestors: set[int]
    ) -> set[int]:
        """Return the boxes that make up the article.

        A `<main>` element may hold other content too, so within one, start from the innermost box with a headline.
        """
        container = None
        for box in sorted(self._around([top_box]), reverse=True):
            if box in self.articles or box in self.mains and container is None:
                return self._within([box])
            if box in self.mains:
                return self._run_around(container, top_box, weights, h1_ancestors)
            container = box if container is None and box in h1_ancestors else container
        return self._run_around(top_box, top_box, weights, h1_ancestors)

    def _run_around(
        self,
        container: int,
        top_box: int,
        weights: Counter[int],
        h1_ancestors: set[int],
    ) -> set[int]:
        """Expand `container` with the siblings that continue the article, excluding any before the headline."""
        max_weights = Counter(weights)
        n_weighted = Counter(weights.keys())
        for box in reversed(range(1, len(self.boxes))):
            parent = self.boxes[box].parent
            max_weights[parent] = max(max_weights[parent], max_weights[box])
            n_weighted[parent] += n_weighted[box]
        while (
            container
            and n_weighted[self.boxes[container].parent]
            == n_weighted[container]
            < n_weighted[0]
        ):
            container = self.boxes[container].parent
        container_box = self.boxes[container]
        min_weight = CONTINUATION_RATIO * weights[top_box]
        siblings = [
            box
            for box in range(1, len(self.boxes))
            if self.boxes[box].parent == container_box.parent
        ]
        # Plain divs and cells match only when used as paragraphs. Identical boxes above a headline indicate layout rows.
        is_plain = (
            container_box.label in ("div", "td")
            and sum(block.box == container for block in self.page.blocks) != 1
        )
        is_layout_row = (
            container in h1_ancestors and self.boxes.index(container_box) < container
        )
        continuations = [
            box
            for box in siblings
            if (box > container or container not in h1_ancestors)
            and (
                weights[box] >= PARAGRAPH_CHARS
                or max_weights[box] >= min_weight
                or (
                    weights[box]
                    and self.boxes[box] == container_box
                    and not is_plain
                    and not is_layout_row
                )
            )
        ]
        return self._within([container, *continuations]) | (
            {container_box.parent}
            if weights[container_box.parent] >= min_weight
            else set()
        )

    def _start(self, blocks: list[TextBlock], indices: list[int]) -> int:
        """Return the index of the article's first block or, if it has no h1, of the nearest preceding varying h1."""
        if not any(blocks[idx].tag == "h1" for idx in indices):
            for idx in reversed(range(indices[0])):
                if (
                    blocks[idx].tag == "h1"
                    and not blocks[idx].is_link
                    and blocks[idx] not in self.constant
                ):
                    return idx
        return indices[0]

    def _without_template(
        self, blocks: list[TextBlock], top_box: int
    ) -> list[TextBlock]:
        # Keep a heading above varying text, even if every article has the same heading.
        varying_ancestors = self._around(self.weights)

        def is_content(block: TextBlock) -> bool:
            if (
                block not in self.constant
                or text_hash(block.text) in self.slots[block.box].of_one_article
            ):
                return True
            box = (
                self.boxes[block.box].parent
                if self.boxes[block.box].tag == "header"
                else block.box
            )
            return block.tag in HEADING_TAGS and box in varying_ancestors

        # Keep an entire data table if any of its cells is kept.
        keep_mask = list(map(is_content, blocks))
        containers = [
            (
                self.boxes[block.box].parent
                if self.boxes[block.box].tag == "td"
                else block.box
            )
            for block in blocks
        ]
        kept_tables = self._tagged("table").intersection(
            compress(containers, keep_mask)
        ) - self._around([top_box])
        blocks = [
            block
            for block, box, is_kept in zip(blocks, containers, keep_mask)
            if is_kept or box in kept_tables
        ]
        return blocks[
            _count_leading_menu_items(blocks) : len(blocks)
            - _count_leading_menu_items(reversed(blocks))
        ]

    def _tagged(self, tag: str) -> set[int]:
        return {idx for idx, box in enumerate(self.boxes) if box.tag == tag}

    def _within(self, boxes: Iterable[int]) -> set[int]:
        """Return the given boxes and their descendants."""
        descendants = set(boxes)
        descendants.update(
            idx for idx, box in enumerate(self.boxes) if box.parent in descendants
        )
        return descendants

    def _around(self, boxes: Iterable[int]) -> set[int]:
        """Return the given boxes and their ancestors."""
        ancestors = set(boxes)
        ancestors.update(
            self.boxes[idx].parent
            for idx in reversed(range(len(self.boxes)))
            if idx in ancestors
        )
        return ancestors


def _assign_regions(
    page: Page, is_boilerplate: Callable[[int, str], bool]
) -> list[int]:
    """Map each box to its nearest ancestor-or-self that satisfies `is_boilerplate(index, mark)`, or else the root."""
    regions = [0]
    for idx, box in enumerate(page.boxes[1:], 1):
        regions.append(idx if is_boilerplate(idx, box.mark) else regions[box.parent])
    return regions


def _count_leading_menu_items(blocks: Iterable[TextBlock]) -> int:
    """Count the leading link list items, or return 0 if there are too few to form a menu."""
    n_items = len(
        list(takewhile(lambda block: block.is_link and block.tag == "li", blocks))
    )
    return n_items if n_items >= MIN_MENU_ITEMS else 0
