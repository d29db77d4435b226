"""Parse web pages into trees of block elements and text nodes, and compute per-node features.

Inline markup is flattened into the text nodes, and content a browser would not render is dropped.
Nodes from multiple pages are stored in one list in preorder, so a subtree is a contiguous range
and features can be vectorized. No recursion is used, so pages can be nested to any depth.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Tag names and class/id/role keywords, grouped by the type of content they suggest.
TAG_HINTS = {
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "prose": "p pre blockquote",
    "listing": "ul ol dl table",
    "header": "header",
    "form": "form",
    "chrome": "aside dialog footer menu nav",
}
WORD_HINTS = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "header masthead",
    "chrome": """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb
        breadcrumbs complementary consent contentinfo cookie cookies copyright dialog footer gdpr
        login menu modal nav navbar navigation newsletter notice pager pagination popup promo
        recommended related search share sharing sidebar signup social sponsor sponsored subscribe
        tags teaser toolbar topbar widget""",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
}
HINTS = tuple(TAG_HINTS | WORD_HINTS)
_CONTAINER_HINTS = ("article", "main", "content")
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_APPENDIX_TITLE = re.compile(
    r"(\d+ |reader )?(comments?|responses|replies|leave a reply|related (articles|posts|stories)"
    r"|kommentare|commentaires|comentarios)( \(\d+\))?:?",
    re.IGNORECASE,
)
_TAG_START = re.compile("<[A-Za-z/!?]")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _hint_bits(groups: dict[str, str]) -> dict[str, int]:
    return {
        word: 1 << HINTS.index(hint) for hint in groups for word in groups[hint].split()
    }


_TAG_BITS = _hint_bits(TAG_HINTS)
_WORD_BITS = _hint_bits(WORD_HINTS)


def _is_hiding_attribute(name: str, value: str | None) -> bool:
    if name == "style":
        return bool(_NOT_DISPLAYED.search(value or ""))
    return name == "hidden" or (name, value) == ("aria-hidden", "true")


class _DomBuilder(HTMLParser):
    """Parses HTML into ``(parent, depth, hints, look, chars, link_chars, tags)`` node rows.

    ``look`` is an ID shared by elements with the same tag and hint attribute tokens.
    """

    def __init__(self) -> None:
        super().__init__()
        self.nodes: list[tuple[int, ...]] = []
        self.texts: dict[int, str] = {}
        self._looks: dict[tuple, int] = {}

    def add_page(self, html: str) -> None:
        self.reset()
        # Stack of open elements: (tag, enclosing block's node, its tag, is_hidden, in_link).
        self._open = [("", len(self.nodes), "", False, False)]
        self._open_tags: Counter[str] = Counter()
        self._run, self._link_chars, self._tags = [], 0, 0
        self.nodes.append((-1, 0, 0, 0, 0, 0, 1))
        # Browsers treat "<![" as the start of a comment; some versions of HTMLParser raise.
        self.feed(html.replace("<![", "<! ["))
        # Any unparsed input is either text, which is flushed, or a truncated tag, which is dropped.
        if not _TAG_START.match(self.rawdata):
            self.close()
        self._end_run()

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                parent = self._open[-1][1]
                link_chars = min(self._link_chars, len(text))
                self.texts[len(self.nodes)] = text
                depth = self.nodes[parent][1] + 1
                self.nodes.append(
                    (parent, depth, 0, 0, len(text), link_chars, self._tags)
                )
            self._run, self._link_chars, self._tags = [], 0, 0

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost = self._open[-1][0]
            if innermost in BLOCK_TAGS:
                self._end_run()
            self._open.pop()
            self._open_tags[innermost] -= 1
            if innermost == tag:
                return

    def _add_block(self, tag: str, attrs: list, parent: int) -> int:
        hints, tokens = _TAG_BITS.get(tag, 0), ()
        if attrs:
            attr_text = " ".join(
                value for key, value in attrs if value and key in _HINT_ATTRIBUTES
            )
            tokens = tuple(map(str.lower, _NAME_WORD.findall(attr_text)))
            for token in tokens:
                hints |= _WORD_BITS.get(token, 0)
        selector_id = self._looks.setdefault((tag, tokens), len(self._looks) + 1)
        self.nodes.append(
            (parent, self.nodes[parent][1] + 1, hints, selector_id, 0, 0, 1)
        )
        return len(self.nodes) - 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            self._tags += 1
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_run()
            return
        if tag in BLOCK_TAGS and not self._open[-1][3]:
            self._end_run()
            self._close("p")
            while self._open[-1][2] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1][2])
        _, block, block_tag, is_hidden, in_link = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in NON_CONTENT_TAGS
            or any(_is_hiding_attribute(*attr) for attr in attrs)
        )
        if tag in BLOCK_TAGS and not is_hidden:
            block = self._add_block(tag, attrs, block)
            block_tag = tag
        else:
            self._tags += 1
        in_link = in_link or (tag == "a" and "href" in dict(attrs))
        self._open.append((tag, block, block_tag, is_hidden, in_link))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(
            self._open[-1][2] if {tag, self._open[-1][2]} <= HEADING_TAGS else tag
        )

    def handle_data(self, data: str) -> None:
        _, _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._run.append(data)
            self._link_chars += in_link and len(data)


class ParsedPages:
    """The DOM nodes of a batch of pages. ``texts`` maps each text node's index to its text."""

    def __init__(self, htmls: Iterable[str]) -> None:
        builder = _DomBuilder()
        for html in htmls:
            builder.add_page(html)
        self.texts = builder.texts
        columns = np.array(builder.nodes, np.int64).reshape(-1, 7).T.copy()
        (
            self.parent,
            self.depth,
            self.hints,
            self.look,
            self.chars,
            self.links,
            self.tags,
        ) = columns
        self.index = np.arange(len(self.parent))
        self.page = np.cumsum(self.parent < 0) - 1
        self.root = np.flatnonzero(self.parent < 0)[self.page]
        ends = list(range(1, len(self.parent) + 2))
        for node, parent in zip(self.index[::-1].tolist(), self.parent[::-1].tolist()):
            if ends[node] > ends[parent]:
                ends[parent] = ends[node]
        self.end = np.array(ends[:-1], np.int64)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self.end] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, for which ``mask`` is true."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts)

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node in its page, taking the first on ties."""
        return np.lexsort((-scores, self.page))[self.root]

    def _relation(self, other: np.ndarray) -> np.ndarray:
        """Encode position relative to ``other``: 0 before, 1 ancestor, 2 in subtree, 3 after."""
        bounds_passed = (self.index >= other).astype(int) + (
            self.index >= self.end[other]
        )
        return (self.end > other) + bounds_passed

    def _containers(self, text_counts: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self with multiple text nodes, or its root."""
        nearest = np.where(
            (text_counts > 1) | (self.parent < 0), self.index, self.parent
        )
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        return nearest

    def _appendices(self, containers: np.ndarray) -> np.ndarray:
        """Flag the nodes from a heading such as "3 comments" to the end of its container."""
        titles = [
            node for node, text in self.texts.items() if _APPENDIX_TITLE.fullmatch(text)
        ]
        deltas = np.zeros(len(containers) + 1, np.int64)
        np.add.at(deltas, titles, 1)
        np.add.at(deltas, self.end[containers[titles]], -1)
        return np.cumsum(deltas[:-1]) > 0

    def features(self) -> list[np.ndarray]:
        """Return one array per feature: density, hints, and position among siblings and in page."""
        parent = np.where(self.parent < 0, self.index, self.parent)
        num_nodes = len(self.parent)
        chars = self.below(self.chars)
        text_counts = self.below(self.chars > 0)
        container = self._containers(text_counts)
        outer_container = container[parent[container]]
        has_hint = {hint: self.hints >> bit & 1 > 0 for bit, hint in enumerate(HINTS)}

        def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        # Clear boilerplate hints on article wrappers, which may be named like a sidebar or form.
        has_title = self.below(has_hint["title"]) > 0
        is_wrapper = (self.below(has_hint["main"]) > 0) | (
            has_title & (ratio(chars, chars[self.root]) > 0.5)
        )
        for hint in ("header", "form", "chrome", "comments"):
            has_hint[hint] &= ~is_wrapper
        hint_depth = {hint: self.inside(mask) for hint, mask in has_hint.items()}
        boilerplate = (
            hint_depth["form"]
            + hint_depth["chrome"]
            + hint_depth["comments"]
            + self._appendices(container)
        )
        has_content = self.below(self.chars * (boilerplate == 0)) > 0

        # Reference nodes: the most likely headline and the container with the most plain text nearby.
        plain_chars = (self.chars - self.links) * has_content
        link_density = ratio(self.below(self.links), chars)
        subtree_plain_chars = self.below(plain_chars)
        in_content = sum(hint_depth[hint] for hint in _CONTAINER_HINTS) > 0
        headline_score = (
            3
            + 2 * in_content
            + 3 * has_hint["title"]
            - 2 * (hint_depth["header"] > 0)
            - 4 * link_density
        )
        headline = self._best_of_page(
            (has_hint["title"] | has_hint["heading"]) * has_content * headline_score
        )
        weight = (1 + 30 * in_content) * (
            1 + 2 * (self._relation(container[headline]) == 2)
        )
        content_score = plain_chars * weight * (hint_depth["header"] == 0)
        main_node = self._best_of_page(np.bincount(container, content_score, num_nodes))

        sibling_counts = np.bincount(parent, minlength=num_nodes)[parent]
        groups = np.unique_all(parent << 32 | self.look)
        sibling_similarity = ratio(
            groups.counts[groups.inverse_indices], sibling_counts
        )
        page_share = ratio(subtree_plain_chars, subtree_plain_chars[self.root])
        subtree_hints = [
            self.below(has_hint[hint] & (boilerplate == 0)) > 0
            for hint in _CONTAINER_HINTS
        ]
        return [
            self.chars > 0,
            self.depth,
            np.log1p(chars),
            np.log1p(ratio(chars, text_counts)),
            np.log1p(ratio(chars, self.below(self.tags))),
            np.log1p(ratio(chars, text_counts))[container],
            ratio(chars * sibling_counts, chars[parent]),
            ratio(subtree_plain_chars, chars),
            text_counts[container],
            ratio(self.below(plain_chars > 0), text_counts)[container],
            page_share[container],
            page_share[outer_container],
            *(
                link_density[nodes]
                for nodes in (self.index, container, outer_container)
            ),
            self.below(has_hint["heading"] & (link_density > 0.9))[container],
            sibling_counts,
            sibling_similarity,
            sibling_similarity[container],
            self.inside(
                (self.look == self.look[main_node]) & (parent == parent[main_node])
            ),
            ratio(self.index - parent, self.end[parent] - parent),
            has_content,
            *hint_depth.values(),
            *subtree_hints,
            *(mask[self.root] for mask in subtree_hints),
            in_content
            | (sum(subtree_hints) > 0)
            | (sum(subtree_hints)[self.root] == 0),
            *map(
                self._relation,
                (headline, container[headline], main_node, outer_container[main_node]),
            ),
            self.depth[headline] - self.inside(self._relation(headline) == 1),
        ]

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely node selection, where each node requires its parent.

        A node's gain is its own log odds plus the positive gains of its children. High-scoring
        paragraphs can therefore outweigh a low-scoring wrapper, while rejecting a container also
        rejects any paragraph inside it.
        """
        gains = [*log_odds.tolist(), 0.0]
        for node, parent in zip(self.index[::-1].tolist(), self.parent[::-1].tolist()):
            if gains[node] > 0:
                gains[parent] += gains[node]
        return self.inside(np.array(gains[:-1]) <= 0) == 0
