"""Per-node DOM features: subtree statistics, class/id names, ancestor context, sibling statistics and position."""

import re
import zlib
from collections.abc import Callable, Hashable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressgauge.llm import ragged
from pressgauge.llm.extraction.dom import INLINE, TEXT, Forest

TAG_GROUPS = {
    "text": {TEXT},
    "inline": {INLINE},
    "paragraph": {"p", "blockquote", "pre"},
    "title": {"h1"},
    "heading": {"h2", "h3", "h4", "h5", "h6"},
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "article": {"article"},
    "main": {"main"},
    "header": {"header"},
    "container": {"div", "section", "td"},
    "form": {"form", "fieldset"},
    "furniture": {"nav", "aside", "footer", "menu", "dialog"},
}
# Common keywords in class, id and role attributes, grouped by the page section they usually indicate.
NAME_GROUPS = {
    "content": "article articlebody body content entry main post prose story text",
    "comments": "comment comments discussion disqus feedback replies reply respond responses reviews thread",
    "navigation": """breadcrumb breadcrumbs contentinfo copyright foot footer links masthead menu nav navbar navigation
        pager pagination tags toolbar topbar""",
    "header": "head header top",
    "side": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": """ad ads advert advertisement alert banner consent cookie cookies dialog gdpr login modal newsletter
        notice popup promo share signup social sponsor sponsored subscribe""",
    "either": "paywall premium review",
}
NAME_WORD_PATTERN = re.compile("[a-z]+")
# Classes such as ``has-sidebar`` describe page state, not the element's role.
STATE_CLASS_PATTERN = re.compile(r"\b(?:has|is|no|with|without)[-_]\S+")
# Name tokens are also feature-hashed into this many buckets, so site-specific names can be learned from labelled pages.
NAME_HASH_BUCKETS = 32


class _TreeAggregator:
    """Aggregates over subtrees, ancestors and siblings.

    Subtrees are contiguous ranges in document order, so no recursion is needed.
    """

    def __init__(self, parents: list[int]):
        ends = list(range(1, len(parents) + 1))
        for node in reversed(range(len(parents))):
            if parents[node] >= 0 and ends[parents[node]] < ends[node]:
                ends[parents[node]] = ends[node]
        self.nodes = np.arange(len(parents))
        self.ends = np.array(ends)
        self.is_root = np.array(parents) < 0
        self.parents = np.where(self.is_root, self.nodes, parents)
        self.roots = np.maximum.accumulate(self.nodes * self.is_root)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes of the same page."""
        prefix_sums = ragged.offsets_from_lengths(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = ragged.offsets_from_lengths(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        totals = np.zeros(len(values))
        reducer.at(totals, self.parents, (values * ~self.is_root).astype(float))
        return totals


def node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node. Each page's features are independent of the other pages."""
    tree = _TreeAggregator(forest.parents)
    ones = np.ones(len(forest.tags), np.int64)
    parent, root = tree.parents, tree.roots
    has_tag = _match_groups(forest.tags, TAG_GROUPS, lambda tag: {tag})
    has_name = _match_groups(
        forest.names,
        {group: set(words.split()) for group, words in NAME_GROUPS.items()},
        _tokenize_names,
    )
    hash_flags = _match_groups(
        forest.names,
        {bucket: {bucket} for bucket in range(NAME_HASH_BUCKETS)},
        _hash_names,
    )

    texts = pa.array(forest.texts)
    own_chars = pc.utf8_length(texts).to_numpy()
    n_chars = tree.below(own_chars)
    n_blocks = tree.below(has_tag["text"])
    n_children = tree.of_children(ones)
    link_density = tree.below(np.array(forest.link_chars)) / np.maximum(n_chars, 1)
    page_share = n_chars / np.maximum(n_chars[root], 1)
    paragraph_share = tree.of_children(n_chars * has_tag["paragraph"]) / np.maximum(
        n_chars, 1
    )
    subtree = [
        n_chars,
        n_blocks,
        n_chars / np.maximum(n_blocks, 1),
        n_chars / tree.below(ones),
        link_density,
        page_share,
    ]
    subtree += [
        n_children,
        paragraph_share,
        tree.below(np.asarray(pc.match_substring(texts, "©"))),
    ]

    parent_share = n_chars / np.maximum(n_chars[parent], 1)
    siblings = [n_children[parent], parent_share, paragraph_share[parent]]
    siblings += [
        n_chars / np.maximum(tree.of_children(n_chars, np.maximum)[parent], 1),
        link_density[parent],
    ]
    # Comments and teasers span multiple text blocks, whereas a paragraph is a single block.
    child_counts = map(
        tree.of_children,
        (
            has_tag["paragraph"],
            has_tag["heading"],
            (n_blocks > 1) & (paragraph_share > 0),
        ),
    )
    siblings += [
        counts[nodes]
        for counts in child_counts
        for nodes in (tree.nodes, parent, parent[parent])
    ]

    is_boilerplate = (
        has_tag["furniture"]
        | has_name["comments"]
        | has_name["navigation"]
        | has_name["side"]
        | has_name["notice"]
    )
    # A page-level wrapper may be named after its sidebar. Containing the title distinguishes it from a real sidebar.
    n_titles = tree.below(has_tag["title"] & (link_density < 0.5))
    landmarks = [has_tag["article"], has_tag["main"], has_name["content"]]
    context = [
        tree.above(flag)
        for flag in (
            *landmarks,
            has_tag["header"] | has_name["header"],
            has_tag["form"],
            has_tag["list"],
        )
    ]
    context += [
        tree.above(flag & (n_titles == 0))
        for flag in (is_boilerplate, has_name["comments"], has_tag["article"], ones > 0)
    ]
    context += [
        tree.above(link_density > 0.5),
        n_titles,
        n_titles[parent],
        n_titles[parent[parent]],
        n_titles[root],
    ]
    context += [
        tree.below(flag)[nodes] for flag in landmarks for nodes in (tree.nodes, root)
    ]

    # Text following a title in the same element belongs to that title; a separate container may be unrelated.
    context += [
        tree.above(tree.of_children(has_tag["title"]) > 0),
        tree.above(has_tag["container"] & (n_titles == 0)),
    ]
    # Single-block wrappers carry no signal, so only count ancestors that contain multiple blocks.
    prose_chars = tree.below(
        own_chars
        * (tree.above(is_boilerplate & (n_titles == 0)) == 0)
        * (link_density < 0.5)
    )
    secondary_flags = (
        has_tag["container"] & (n_titles == 0),
        page_share < 0.5,
        2 * prose_chars < prose_chars[root],
    )
    context += [tree.above(flag & (n_blocks > 1)) for flag in secondary_flags]

    # An element containing the article, or most of the page plus a title, is a layout wrapper regardless of its name.
    n_headings = tree.below(has_tag["title"] | has_tag["heading"])
    is_wrapper = (
        tree.below((has_tag["article"] | has_tag["main"]) & (page_share > 0.4)) > 0
    ) & ~has_name["comments"]
    is_wrapper |= (page_share > 0.8) & (n_titles > 0)
    context += [
        tree.above(flag & ~is_wrapper)
        for flag in (
            is_boilerplate,
            has_tag["form"],
            has_name["either"] & (parent_share < 0.5),
        )
    ]
    context += [
        tree.above(flag)
        for flag in (
            has_tag["title"],
            has_tag["heading"],
            has_tag["inline"],
            has_tag["paragraph"],
        )
    ]
    context += [
        tree.above(
            (link_density > 0.5)
            & ~has_tag["inline"]
            & ~has_tag["text"]
            & (n_blocks > n_headings)
        )
    ]
    context += [is_wrapper, n_headings, tree.below(has_tag["title"])]
    position = [
        tree.above(ones),
        tree.before(own_chars) / np.maximum(n_chars[root], 1),
        tree.before(has_tag["title"]),
    ]
    flags = [*has_tag.values(), *has_name.values(), *hash_flags.values()]
    return np.array(
        [*subtree, *siblings, *context, *position, *flags], np.float32
    ).T.copy()


def node_labels(forest: Forest) -> np.ndarray:
    """Return 1 for nodes whose subtree contains labelled main text, and 0 otherwise."""
    is_main_text = np.array(forest.marked) & (np.array(forest.tags) == TEXT)
    return (_TreeAggregator(forest.parents).below(is_main_text) > 0).astype(float)


def _tokenize_names(names: str) -> list[str]:
    return NAME_WORD_PATTERN.findall(STATE_CLASS_PATTERN.sub("", names))


def _hash_names(names: str) -> list[int]:
    return [
        zlib.crc32(token.encode()) % NAME_HASH_BUCKETS
        for token in _tokenize_names(names)
    ]


def _match_groups(
    values: list[str], groups: dict[Hashable, set], tokenize: Callable[[str], Iterable]
) -> dict:
    """Return a boolean mask per group, true for values with at least one token in that group."""
    encoded = pa.array(values).dictionary_encode()
    tokenized = [tokenize(value) for value in encoded.dictionary.to_pylist()]
    codes = encoded.indices.to_numpy()
    return {
        name: np.array([not group.isdisjoint(tokens) for tokens in tokenized])[codes]
        for name, group in groups.items()
    }
