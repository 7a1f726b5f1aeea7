"""Extract the main text of web pages using composite text density.

The metric comes from Sun, Song and Liao, "DOM based content extraction via text density" (2011):
article content has many characters per tag, and few of them are inside links.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_slices
from tillbook.llm.documents import text_or_empty
from tillbook.llm.dom import CONTAINER_TAGS, HEADING_TAGS, TEXT_BLOCK_TAGS, Node, parse

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog foot "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply search share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ARTICLE_TAGS = ("article", "main")
_TABLE_TAGS = ("table", "tbody", "tr")
# When the markup indicates an article, text elsewhere must be this many times denser to outrank it.
_ARTICLE_SCORE_BOOST = 4


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column containing the ``main_text`` of each page.

    Each row is processed independently and in full, so ids and duplicates do not matter and there
    is no shuffle. A page that is null, empty or has no article yields an empty string, and
    malformed markup is parsed on a best-effort basis. Other columns pass through, but an existing
    ``text`` is replaced. Empty input yields empty output.
    """

    def extract_batch(markup: pa.Array) -> pa.Array:
        return pa.array(map(main_text, markup.to_pylist()), pa.string())

    markup = F.make_valid_utf8(text_or_empty(column))
    return pages.withColumn("text", map_slices(markup, extract_batch, "string"))


@dataclass(slots=True, eq=False)
class Subtree:
    """Statistics for a node's subtree. ``density_sum`` totals the densities of its children."""

    node: Node
    parent: "Subtree | None"
    children: list["Subtree"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False
    has_paragraph: bool = False
    furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def main_text(page: str) -> str:
    """Return the article's blocks in order, whitespace collapsed and separated by blank lines."""
    subtrees = compute_subtree_stats(parse(page))
    main_container = _find_main_container(subtrees)
    path = [main_container]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(subtree.density for subtree in path)
    selected = set(_content(path, threshold))
    for subtree in subtrees[1:]:
        if subtree.parent in selected and not _should_prune(subtree, threshold):
            selected.add(subtree)
    nodes = (subtree.node for subtree in subtrees if subtree in selected)
    runs = groupby(nodes, lambda node: node.run)
    blocks = (
        "".join(" " if node.tag == "br" else node.text for node in run)
        for _, run in runs
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def compute_subtree_stats(nodes: Sequence[Node]) -> list[Subtree]:
    """Count the characters, tags and links in every subtree and compute its text densities."""
    subtrees: list[Subtree] = []
    for node in nodes:
        subtrees.append(Subtree(node, node.parent and subtrees[node.parent.index]))
    for subtree in reversed(subtrees[1:]):
        tag, parent = subtree.node.tag, subtree.parent
        subtree.chars += len(subtree.node.text.strip())
        subtree.has_title |= tag == "h1"
        if tag == "a":
            subtree.link_chars = subtree.chars
        parent.children.append(subtree)
        parent.chars += subtree.chars
        parent.link_chars += subtree.link_chars
        parent.tags += subtree.tags + bool(tag)
        parent.link_tags += subtree.link_tags + (tag == "a")
        parent.has_title |= subtree.has_title or tag == "main"
        parent.has_paragraph |= subtree.has_paragraph or tag == "p"
    body, article_subtrees = subtrees[0], set()
    for subtree in subtrees:
        if subtree.parent in article_subtrees or subtree.node.tag in _ARTICLE_TAGS:
            article_subtrees.add(subtree)
        if subtree.chars:
            subtree.density = composite_density(subtree, body)
        if subtree.chars and subtree.parent:
            subtree.furniture = subtree.parent.furniture or (
                _is_boilerplate_markup(subtree.node, subtree in article_subtrees)
                and not _wraps_page(subtree, body)
            )
            subtree.parent.density_sum += 0 if subtree.furniture else subtree.density
    return subtrees


def composite_density(subtree: Subtree, body: Subtree) -> float:
    """Return characters per tag, penalized by the link density of the subtree and the page."""
    chars, tags = subtree.chars, subtree.tags or 1
    link_chars = subtree.link_chars or 1
    link_tags = subtree.link_tags or 1
    non_link_chars = chars - subtree.link_chars or 1
    expected_link_chars = body.link_chars / body.chars * chars
    base = math.log(chars / non_link_chars * link_chars + expected_link_chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


def _is_boilerplate_markup(node: Node, in_article: bool) -> bool:
    """Return whether the tag or attributes indicate boilerplate. Article headers are allowed."""
    allowed = {"header"} if in_article else set()
    if node.tag in _BOILERPLATE_TAGS:
        return node.tag not in allowed
    if not node.markup or node.tag == "main":
        return False
    attributes = node.attributes()
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    # Names on headings, table rows and inline elements describe the text, as in highlighted code.
    is_inline_text = node.block is not node and node.block.tag in TEXT_BLOCK_TAGS
    if is_inline_text or node.tag in HEADING_TAGS or node.tag in ("tr", "th"):
        return False
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
    }
    return not _BOILERPLATE_KEYWORDS.isdisjoint(words - allowed)


def _wraps_page(subtree: Subtree, body: Subtree) -> bool:
    """Return whether the subtree wraps the main content, like a page-wide form or unclosed menu."""
    has_most_text = (
        2 * (subtree.chars - subtree.link_chars) > body.chars - body.link_chars
    )
    return (
        has_most_text
        and subtree.has_title
        and subtree.has_paragraph
        and subtree.node.tag != "header"
    )


def _find_main_container(subtrees: Sequence[Subtree]) -> Subtree:
    """Return the container with the highest density sum.

    If an article element contains the title, the search is restricted to it. An untitled article
    element, or the smallest element containing a title and paragraphs, only gets a score boost,
    because it could be a teaser or the site name.
    """

    def has_title_and_paragraph(subtree: Subtree) -> bool:
        return subtree.has_title and subtree.has_paragraph

    candidates = [
        subtree for subtree in subtrees if subtree.chars and not subtree.furniture
    ]
    titled_article_subtrees = set()
    boosted_subtrees = set()
    for subtree in candidates:
        is_article = subtree.node.tag in _ARTICLE_TAGS
        if subtree.parent in titled_article_subtrees or (
            is_article and subtree.has_title
        ):
            titled_article_subtrees.add(subtree)
        is_innermost_match = has_title_and_paragraph(subtree) and not any(
            map(has_title_and_paragraph, subtree.children)
        )
        if (
            subtree.parent in boosted_subtrees
            or is_article
            or (is_innermost_match and subtree.parent)
        ):
            boosted_subtrees.add(subtree)

    def score_candidate(subtree: Subtree) -> tuple[bool, float]:
        boost = _ARTICLE_SCORE_BOOST if subtree in boosted_subtrees else 1
        return subtree in titled_article_subtrees, boost * subtree.density_sum

    best = max(candidates, key=score_candidate, default=subtrees[0])
    while best.node.tag not in CONTAINER_TAGS:
        best = best.parent
    return best


def _content(path: Sequence[Subtree], threshold: float) -> list[Subtree]:
    """Return the main container and the siblings that continue it along ``path`` up to the body."""
    for subtree in path:
        if subtree.node.tag == "article":
            return [subtree]
    content = [path[0]]
    for child, parent in zip(path, path[1:]):
        if child.node.tag == "main":
            break
        siblings = [
            sibling
            for sibling in parent.children
            if sibling is not child
            and not _should_prune(sibling, threshold)
            and _is_content_continuation(sibling, child)
        ]
        if any(
            sibling.has_title
            or sibling.node.tag == "section"
            or sibling.density >= threshold
            for sibling in siblings
        ):
            content += siblings
    return content


def _is_content_continuation(sibling: Subtree, content: Subtree) -> bool:
    """Return whether ``sibling`` continues ``content``.

    Sibling sections and elements with the same tag and class qualify. If ``content`` has no title
    yet, so do the title's container and any running text.
    """
    tag = content.node.tag
    css_class = content.node.attributes().get("class")
    if sibling.node.tag == tag and tag not in (*_TABLE_TAGS, "td"):
        if tag == "section" or (
            css_class and sibling.node.attributes().get("class") == css_class
        ):
            return True
    if content.has_title or tag in _TABLE_TAGS:
        return False
    # A title in a container directly under the body is the site name.
    return sibling.node.tag not in CONTAINER_TAGS or bool(
        sibling.has_title and sibling.parent.parent
    )


def _should_prune(subtree: Subtree, threshold: float) -> bool:
    """Return True for boilerplate, or a link-heavy container or list below the threshold."""
    tag = subtree.node.tag
    is_container_or_list = (tag in CONTAINER_TAGS and tag != "td") or tag in (
        "ol",
        "ul",
    )
    is_link_heavy = 2 * subtree.link_chars > subtree.chars and not subtree.has_title
    return subtree.furniture or (
        is_container_or_list and is_link_heavy and subtree.density < threshold
    )
