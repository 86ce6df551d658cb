"""Prune low-importance DOM branches from a page using node statistics from its site style tree."""

import math
from collections import Counter
from typing import NamedTuple

from shelfmill.llm.dom import HEADING_TAGS, PROSE_TAGS, Element, Page

# Decay factor, applied once per style, for the share of importance a node inherits from its descendants.
_ATTENUATION = 0.9
# Minimum importance of text marked up as an article.
_ARTICLE_IMPORTANCE = 0.4
# Weights for article text and for repeated records when selecting the main branch.
_ARTICLE_WEIGHT, _RECORD_WEIGHT = 4, 0.125
# A sibling container needs this fraction of the main branch's information to count as part of the main content.
_SIDE_BRANCH_SHARE = 0.5
_FLOW_TAGS = PROSE_TAGS - {"ul", "ol", "dl", "table"}


class NodeStats(NamedTuple):
    """Statistics for one style tree node across a host's pages. `length` is its mean text length per page."""

    style_entropy: float
    content_importance: float
    length: float


class ScoredPage:
    """A page with importance and information scores per branch. Information is importance times mean text length."""

    def __init__(
        self, page: Page, node_ids: dict[Element, int], style_tree: dict[int, NodeStats]
    ):
        self._page = page
        self._own = {}
        self._importance = {}
        self._information = Counter()
        boilerplate = page.furniture()
        text_lengths = Counter()
        runs_per_node = Counter(node_ids[element] for element, _, _ in page.runs)
        for element, _, _ in page.runs:
            if element not in boilerplate:
                stats = style_tree[node_ids[element]]
                n_runs = runs_per_node[node_ids[element]]
                base_importance, weight = (
                    (_ARTICLE_IMPORTANCE, _ARTICLE_WEIGHT)
                    if element.in_article
                    else (0, 1)
                )
                self._own[element] = (
                    base_importance + (1 - base_importance) * stats.content_importance
                )
                self._information[element] += (
                    weight * self._own[element] * stats.length / n_runs
                )
                text_lengths[element] += stats.length / n_runs

        self._standard = self._own.get(
            max(self._own, key=self._information.get, default=None), 1
        )
        self._records = self._find_records()
        weighted_importance = Counter(
            {
                element: text_importance * text_lengths[element]
                for element, text_importance in self._own.items()
            }
        )
        for element in filter(text_lengths.get, reversed(page.elements)):
            n_styles = math.exp(style_tree[node_ids[element]].style_entropy)
            inherited_share = _ATTENUATION**n_styles if element.children else 1
            importance = (1 - inherited_share) * (
                1 - 1 / n_styles
            ) + inherited_share * weighted_importance[element] / text_lengths[element]
            self._importance[element] = importance
            self._information[element] *= (
                _RECORD_WEIGHT if element in self._records else 1
            )
            self._information[element.parent] += self._information[element]
            weighted_importance[element.parent] += importance * text_lengths[element]
            text_lengths[element.parent] += text_lengths[element]

    def main_text(self, min_importance: float) -> str:
        """Return the page text after pruning branches below `min_importance`, relative to the most informative text."""
        threshold, headline_branches = (
            min_importance * max(self._standard, min_importance),
            set(),
        )
        for element in self._importance:
            if element in headline_branches or (
                element.tag == "h1" and self._importance[element] >= threshold
            ):
                headline_branches |= {element, element.parent}

        # The main branch follows the most informative child from the root. Keep it however much boilerplate it has.
        root = self._page.elements[0]
        retained, main_branch = {root}, {root}
        for parent in filter(retained.__contains__, self._page.elements):
            branches = [child for child in parent.children if child in self._importance]
            retained.update(headline_branches.intersection(branches))
            if branches and parent in main_branch:
                main, minor = self._rank(branches)
                main_branch.add(main)
                branches = set(branches) - {
                    child
                    for child in minor
                    if self._is_aside(child, main, main in headline_branches)
                }
            retained.update(
                child
                for child in branches
                if child in main_branch or self._importance[child] >= threshold
            )
        retained = {
            element for element in retained if self._own.get(element, 0) >= threshold
        }
        return " ".join(
            text for element, text, _ in self._page.runs if element in retained
        )

    def _find_records(self) -> set[Element]:
        """Find siblings with the same multi-part structure and no heading, such as comments with their authors."""
        signatures = {
            element: (
                element.parent,
                element.label,
                *(child.label for child in element.children),
            )
            for element in self._page.elements
            if element.tag in ("div", "li")
            and len(element.children) + (element in self._own) > 1
            and not (element.in_article or element.children[0].tag in HEADING_TAGS)
            and (
                element in self._own
                or any(child.label != "p" for child in element.children)
            )
        }
        counts = Counter(signatures.values())
        return {
            element
            for element, signature in signatures.items()
            if counts[signature] > 1
        }

    def _rank(self, branches: list[Element]) -> tuple[Element, list[Element]]:
        """Return the most informative sibling and those scoring far below it. Flow elements are scored as one group."""
        flow_information = sum(
            self._information[branch] for branch in branches if branch.tag in _FLOW_TAGS
        )
        weights = {
            branch: (
                flow_information
                if branch.tag in _FLOW_TAGS
                else self._information[branch]
            )
            for branch in branches
        }
        main = max(
            branches, key=lambda branch: (weights[branch], self._information[branch])
        )
        return main, [
            branch
            for branch in branches
            if weights[branch] < _SIDE_BRANCH_SHARE * weights[main]
        ]

    def _is_aside(self, branch: Element, main: Element, has_headline: bool) -> bool:
        """Return whether a minor sibling of the main branch is side content rather than part of the main text."""
        if branch.parent.in_article:
            return False
        if main.tag in PROSE_TAGS:
            return branch.tag not in PROSE_TAGS and not self._records.isdisjoint(
                [branch, *branch.children]
            )
        if branch.label == main.label and not main.in_article:
            return main.label in ("div", "td", "tr") and bool(main.children)
        return main.in_article or has_headline or branch.tag not in _FLOW_TAGS
