"""Simple tree matching (Yang 1991): the maximum-weight mapping between two trees that preserves parents and order.

Nodes can match only if they have the same kind. An equal label and a shared text each add weight. Results are memoized
for subtrees that are identical in these respects, so repeated records cost no more than one. The implementation is
iterative, so tree depth is unlimited.

Each child is compared with the other tree's children within `BAND_WIDTH` positions of its expected index, estimated
both forwards from the last child with a unique identical subtree there, and backwards from the end. This covers every
pair for lists of up to `BAND_WIDTH` children, and keeps the cost linear for longer lists.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

BAND_WIDTH = 24
LABEL_WEIGHT = TEXT_WEIGHT = 2

NodePairs = list[tuple[int, int]]


class Node(NamedTuple):
    """A tree node. Trees are lists of nodes in document order, root first. `texts` holds text hashes."""

    kind: str
    label: str
    parent: int
    texts: Sequence[int]


class _SubtreeShape(NamedTuple):
    kind: str
    label: str
    texts: frozenset[int]
    children: tuple[int, ...]


def match_trees(left: Sequence[Node], right: Sequence[Node]) -> tuple[int, NodePairs]:
    """Return the weight of the best mapping and its pairs of node indices. The roots always match."""
    shared_texts = frozenset(text for node in left for text in node.texts) & {
        text for node in right for text in node.texts
    }
    matcher = _TreeMatcher()
    (left_shapes, left_children), (right_shapes, right_children) = matcher.add(
        left, shared_texts
    ), matcher.add(right, shared_texts)
    weight = matcher.solve(left_shapes[0], right_shapes[0])
    pairs = [(0, 0)]
    for left_idx, right_idx in pairs:
        _, child_pairs = matcher.best[left_shapes[left_idx], right_shapes[right_idx]]
        pairs += [
            (left_children[left_idx][i], right_children[right_idx][j])
            for i, j in child_pairs
        ]
    return weight, pairs


class _TreeMatcher:
    """Memoized subtree matcher. `best` maps a pair of shape IDs to their mapping's weight and matched child pairs."""

    def __init__(self) -> None:
        self.shapes, self.numbers, self.best = [], {}, {}

    def add(
        self, tree: Sequence[Node], shared_texts: frozenset[int]
    ) -> tuple[list[int], list[list[int]]]:
        """Register a tree's subtree shapes, and return each node's shape ID and child indices.

        Texts that occur in only one tree cannot affect the match, so they are excluded from shapes.
        """
        shape_ids = [0] * len(tree)
        children = [[] for _ in tree]
        for idx in range(1, len(tree)):
            children[tree[idx].parent].append(idx)
        for idx in reversed(range(len(tree))):
            node, child_shapes = tree[idx], tuple(
                shape_ids[child] for child in children[idx]
            )
            shape = _SubtreeShape(
                node.kind,
                node.label,
                shared_texts.intersection(node.texts),
                child_shapes,
            )
            shape_ids[idx] = shape_id = self.numbers.setdefault(shape, len(self.shapes))
            if shape_id == len(self.shapes):
                self.shapes.append(shape)
                weight = _node_match_weight(shape, shape) + sum(
                    self.best[child, child][0] for child in child_shapes
                )
                self.best[shape_id, shape_id] = weight, [
                    (i, i) for i in range(len(child_shapes))
                ]
        return shape_ids, children

    def solve(self, *root_pair: int) -> int:
        stack = [root_pair]
        while stack:
            if (pair := stack.pop()) in self.best:
                continue
            left, right = (self.shapes[shape_id] for shape_id in pair)
            cells = {
                (i, j): (left.children[i], right.children[j])
                for i, j in self._cells(left.children, right.children)
            }
            if missing := {
                child_pair
                for child_pair in cells.values()
                if child_pair not in self.best
            }:
                stack += [pair, *missing]
            else:
                weight, matches = _heaviest_increasing_subsequence(
                    (*cell, self.best[child_pair][0])
                    for cell, child_pair in cells.items()
                )
                self.best[pair] = _node_match_weight(left, right) + weight, matches
        return self.best[root_pair][0]

    def _cells(
        self, left: Sequence[int], right: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate child pairs, ordered by left index ascending and then right index descending."""
        counts, offset = Counter(right), 0
        anchors = {
            shape_id: j for j, shape_id in enumerate(right) if counts[shape_id] == 1
        }
        for i, shape_id in enumerate(left):
            offset = anchors.get(shape_id, i + offset) - i
            centres = min(i + offset, len(right) - 1), max(
                i + len(right) - len(left), 0
            )
            band = {
                j
                for centre in centres
                for j in range(
                    max(centre - BAND_WIDTH, 0),
                    min(centre + BAND_WIDTH + 1, len(right)),
                )
            }
            kind = self.shapes[shape_id].kind
            yield from (
                (i, j)
                for j in sorted(band, reverse=True)
                if self.shapes[right[j]].kind == kind
            )


def _node_match_weight(left: _SubtreeShape, right: _SubtreeShape) -> int:
    return (
        1
        + LABEL_WEIGHT * (left.label == right.label)
        + TEXT_WEIGHT * bool(left.texts & right.texts)
    )


def _heaviest_increasing_subsequence(
    cells: Iterable[tuple[int, int, int]],
) -> tuple[int, NodePairs]:
    """Find the maximum-weight subsequence of cells that increases in both indices (Jacobson and Vo 1992).

    Ties go to the earliest subsequence.
    """
    ends, totals, chains = [-1], [0], [None]
    for i, j, weight in cells:
        pos = bisect_left(ends, j)
        total = totals[pos - 1] + weight
        if totals[bisect_right(ends, j) - 1] < total:
            dominated = slice(pos, bisect_right(totals, total))
            ends[dominated], totals[dominated], chains[dominated] = (
                [j],
                [total],
                [((i, j), chains[pos - 1])],
            )
    pairs, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        pairs.append(pair)
    return totals[-1], pairs[::-1]
