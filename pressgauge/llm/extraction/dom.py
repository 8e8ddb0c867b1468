"""Lenient HTML parser that retains the structure of visible text: block elements, named elements and text runs."""

import html
import re
from dataclasses import dataclass, field

# Matches a comment, declaration or tag (capturing slash, name and attributes). Unterminated markup runs to the end.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises an error when parsing very long integers, and no valid code point needs this many digits.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

# Element categories from the HTML standard that affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
IGNORED_TAGS = frozenset("body head html tbody tfoot thead".split())
# Maps each element with an optional end tag to (open elements its start tag closes, scope boundaries that stop this).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
}
ROOT, TEXT, INLINE = "#root", "#text", "#inline"
GAPS = ("", " ", "\n")
NO_GAP, SPACE, NEW_BLOCK = range(len(GAPS))
# In training pages, ``data-main="1"`` labels main content and ``data-main="0"`` excludes a subtree from it.
LABEL_ATTRIBUTE = "data-main"


@dataclass
class Forest:
    """DOM nodes for a batch of pages, in document order. Each page starts with a root node whose parent is -1.

    ``names`` holds an element's class, id, role and itemprop. Only text nodes have ``texts`` and ``link_chars``.
    A named or custom element inside a block is also a node, and splits the block's text. For a text node, ``gaps``
    holds the index in ``SEPARATORS`` of the separator that precedes it.
    """

    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    gaps: list[int] = field(default_factory=list)
    marked: list[bool] = field(default_factory=list)

    @classmethod
    def of(cls, pages: list[str]) -> "Forest":
        forest = cls()
        for page in pages:
            _PageParser(forest).read(page)
        return forest

    def joined(self, keep_mask: list[bool]) -> list[str]:
        """Concatenate the text of each page's selected nodes, using the strongest separator across skipped nodes."""
        pages: list[list[str]] = []
        max_gap = NO_GAP
        for parent, text, gap, is_selected in zip(
            self.parents, self.texts, self.gaps, keep_mask
        ):
            max_gap = max(max_gap, gap)
            if parent < 0:
                pages.append([])
            elif is_selected and text:
                pages[-1] += GAPS[max_gap], text
                max_gap = NO_GAP
        return ["".join(parts[1:]) for parts in pages]

    def add(
        self,
        tag: str,
        parent: int,
        names: str = "",
        label: str | None = None,
        text: str = "",
        links: int = 0,
    ) -> int:
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.texts.append(text)
        self.link_chars.append(links)
        self.gaps.append(NO_GAP)
        self.marked.append(
            label == "1" if label else parent >= 0 and self.marked[parent]
        )
        return len(self.tags) - 1


class _PageParser:
    """Parse one page into a forest in linear time, regardless of nesting depth or unclosed tags."""

    def __init__(self, forest: Forest):
        self.forest = forest
        # Open elements, each paired with the node that receives its text, or None if the text is hidden.
        self.stack: list[tuple[str, int | None]] = [(ROOT, forest.add(ROOT, -1))]
        self.depths: dict[str, list[int]] = {}
        self.pieces: list[str] = []
        self.link_chars, self.gap = 0, NEW_BLOCK

    def read(self, page: str) -> None:
        position = 0
        while match := MARKUP_PATTERN.search(page, position):
            self._text(page[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif match[1]:
                self._end_tag(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                position = (
                    position
                    if match[3].endswith("/")
                    else RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
                )
            elif tag and tag not in VOID_TAGS and tag not in IGNORED_TAGS:
                self._start_tag(tag, match[3])
        self._text(page[position:])
        self._close(1)
        self._end_block()

    def _text(self, text: str) -> None:
        if text and self.stack[-1][1] is not None:
            self.pieces.append(
                html.unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.link_chars += len(self.pieces[-1]) if self.depths.get("a") else 0

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name: "".join(values)
            for name, *values in ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
        }
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag in BLOCK_TAGS:
            self._close(self._innermost(("p",)))
            tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
            if (depth := self._innermost(tags_to_close)) > self._innermost(scope_tags):
                self._close(depth)
            self._end_block()
        elif raw_attributes.endswith("/") and tag != "a":
            return
        node = None if is_hidden else self.stack[-1][1]
        names = [
            attributes[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attributes
        ]
        # Only custom elements have hyphenated tag names, which are as informative as class names.
        names += [tag] if "-" in tag else []
        if node is not None and (tag in BLOCK_TAGS or names):
            self._end_run()
            node = self.forest.add(
                tag if tag in BLOCK_TAGS else INLINE,
                node,
                " ".join(names),
                attributes.get(LABEL_ATTRIBUTE),
            )
        self.depths.setdefault(tag, []).append(len(self.stack))
        self.stack.append((tag, node))

    def _end_tag(self, tag: str) -> None:
        self._close(self._innermost((tag,)))
        if tag == "p":
            self._end_block()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self.stack):
            if self.stack[-1][0] in BLOCK_TAGS:
                self._end_block()
            elif self.stack[-1][1] not in (None, self.stack[-2][1]):
                self._end_run()
            self.depths[self.stack.pop()[0]].pop()

    def _end_block(self) -> None:
        self._end_run()
        if self.stack[-1][1] is not None:
            self.gap = NEW_BLOCK

    def _end_run(self) -> None:
        if self.pieces and (node := self.stack[-1][1]) is not None:
            raw_text = "".join(self.pieces)
            self.gap = max(self.gap, SPACE if raw_text[:1].isspace() else NO_GAP)
            if text := " ".join(raw_text.split()):
                text_node = self.forest.add(
                    TEXT, node, text=text, links=min(self.link_chars, len(text))
                )
                self.forest.gaps[text_node], self.gap = self.gap, (
                    SPACE if raw_text[-1].isspace() else NO_GAP
                )
            self.pieces, self.link_chars = [], 0
