"""A lenient, non-recursive HTML parser that runs in linear time on any input."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator

# HTML element categories: void elements (no content), raw text elements (content is not markup),
# text blocks, and layout containers.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section td".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS

# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# No code point needs this many digits, and Python refuses to parse very long integers.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """An element, or a text node if ``tag`` is empty. Text nodes in one ``run`` share a block."""

    __slots__ = ("index", "parent", "block", "tag", "markup", "text", "run")

    def __init__(
        self, index: int, parent: "Node | None", tag: str, content: str, run: int
    ) -> None:
        self.index = index
        self.parent = parent
        self.tag = tag
        self.run = run
        self.markup, self.text = (content, "") if tag else ("", content)
        self.block = self if tag in BLOCK_TAGS else parent.block

    def attributes(self) -> dict[str, str]:
        """Return the element's attributes, keyed by lowercase name."""
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.markup)
        }


def _tokenize(page: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(tag, is_end_tag, attributes)`` for tags and ``("", False, text)`` for text."""
    pos = 0
    while pos < len(page):
        match = _MARKUP_PATTERN.search(page, pos)
        text = page[pos : match.start() if match else None]
        if text:
            yield "", False, html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if not match:
            return
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag not in _RAW_TEXT_TAGS:
            if tag not in ("", "html", "head", "body"):
                yield tag, bool(match["end"]), match["attributes"]
        elif not match["end"] and not match["attributes"].endswith("/"):
            end_match = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, pos)
            pos = end_match.start() if end_match else len(page)


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order, body first, omitting raw text such as scripts."""
    current = Node(0, None, "body", "", 0)
    nodes = [current]
    open_elements = defaultdict(list)
    run = 0

    def close_element(element: Node) -> Node:
        node = current
        while node is not element.parent:
            node = open_elements[node.tag].pop().parent
        return node

    for tag, is_end_tag, content in _tokenize(page):
        run += tag in BLOCK_TAGS
        if (is_end_tag or tag == "a") and open_elements[tag]:
            # A misnested inline end tag must not close blocks opened after its start tag.
            if (
                tag in BLOCK_TAGS
                or tag == "a"
                or open_elements[tag][-1].block is current.block
            ):
                current = close_element(open_elements[tag][-1])
        if is_end_tag:
            continue
        while tag in _IMPLICITLY_CLOSED_BY.get(current.block.tag, ()):
            current = close_element(current.block)
        nodes.append(Node(len(nodes), current, tag, content, run))
        if tag and tag not in _VOID_TAGS and not (content.endswith("/") and tag != "a"):
            current = nodes[-1]
            open_elements[tag].append(current)
    return nodes
