"""Extract the main text from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density is its characters
per tag, discounted by its link ratio. The node with the highest sum of child densities is the article's *core node*
(``Node.heart``), and the minimum density on its path to the body is the threshold for including other content.
Semantic markup resolves cases that density alone cannot, such as a text-heavy ad or comment, or a short article title.
``<article>`` is treated as a hint: one that encloses the core node is kept in full, and the search continues outside it.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.llm.html_tree import HEADING_TAGS, Node, parse_page
from graphkiln.llm.tables import make_arrow_udf, text_or_empty

# A block with several links is treated as a menu if they make up at least this fraction of its text.
_MENU_LINK_RATIO = 0.8
# Maximum length of a title plus byline. A titled section more than twice this long is an article candidate.
_MAX_TITLE_CHARS = 200

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_ARTICLE_WORDS = frozenset("article entry main post story".split())
# Class names such as "has-sidebar" or "tag-social" describe the content, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:tag|category)|(?:\S*?[-_])?(?:has|with|without|no))[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(pages_df: DataFrame, *, html: str = "html") -> DataFrame:
    """Add ``text``, the article extracted by :func:`main_text`, and ``n_chars``, its length in code points.

    There is no limit on page length or nesting depth, and malformed markup never raises an error. Null or empty pages
    and pages without an article yield an empty string. Rows are processed independently without a shuffle, so
    duplicate rows get identical results and empty input yields empty output. Other columns pass through unchanged,
    including nulls; existing ``text`` and ``n_chars`` columns are overwritten.
    """
    extract_udf = make_arrow_udf(pages_df.sparkSession, main_text, "string")
    return pages_df.withColumn("text", extract_udf(text_or_empty(html))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return a page's article text, one block per line. Ties for the core node go to the first in document order.

    Character references are decoded and whitespace within a block is collapsed. A line break starts a new block.
    """
    nodes = parse_page(html)
    body = nodes[0]
    _accumulate_counts(nodes)
    _mark_boilerplate(nodes)
    _sum_densities(nodes)
    if not body.heart.density_sum:
        return ""
    content_nodes = _select_content_nodes(body)
    blocks = (
        block
        for subtree in _find_outermost(body, content_nodes.__contains__)
        for block in _find_outermost(subtree, _is_text)
    )
    return "\n".join(block.text for block in blocks)


def _accumulate_counts(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts bottom-up. Parents must precede their children in ``nodes``."""
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (not node.text)
        parent.links += node.links
        parent.has_title |= node.has_title or node.tag in ("h1", "main")


def _mark_boilerplate(nodes: list[Node]) -> None:
    page_chars = nodes[0].chars
    for node in nodes[1:]:
        parent = node.parent
        keywords = {
            node.tag,
            *map(
                str.lower,
                _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", node.names)),
            ),
        }
        node.in_article = parent.in_article or not keywords.isdisjoint(_ARTICLE_WORDS)
        is_menu = (
            node.links >= 3
            and node.link_chars >= _MENU_LINK_RATIO * node.chars
            and not _contains_prose(node)
        )
        node.is_furniture = (
            parent.is_furniture
            or is_menu
            or _has_boilerplate_markup(node, keywords, page_chars)
        )


def _contains_prose(node: Node) -> bool:
    """Return True if a link-heavy node looks like a paragraph or an article wrapper rather than a menu."""
    return (
        node.has_title
        or "p" in (node.tag, node.parent.tag)
        or node.chars - node.link_chars > 40 + 4 * node.links
    )


def _has_boilerplate_markup(node: Node, keywords: set[str], page_chars: int) -> bool:
    matched_keywords = keywords & _BOILERPLATE_WORDS | keywords & _BOILERPLATE_TAGS
    if matched_keywords == {"header"} and node.in_article and node.has_title:
        return False
    is_page_wrapper = (
        node.tag == "main" or node.has_title and 2 * node.chars > page_chars
    )
    return (
        node.tag in _BOILERPLATE_TAGS
        or (bool(matched_keywords) or node.tag == "form")
        and not is_page_wrapper
    )


def _composite_text_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that increases as the share of link text and tags falls."""
    if not node.chars:
        return 0.0
    chars, tags = node.chars, max(node.tags, 1)
    link_weight = (
        chars / max(chars - node.link_chars, 1) * node.link_chars
        + page_link_ratio * chars
    )
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return (
        chars / tags * math.log(1 + inverse_link_ratio, math.log(link_weight + math.e))
    )


def _sum_densities(nodes: list[Node]) -> None:
    """Compute each node's density, its sum of child densities, and ``heart``, the subtree node with the highest sum.

    Boilerplate nodes are excluded from these sums and from ``kept_chars`` and ``keeps_title``.
    """
    # Clamp the ratio, since the logarithm base would be 1 on a page without links.
    page_link_ratio = max(nodes[0].link_chars / max(nodes[0].chars, 1), 0.05)
    for node in reversed(nodes):
        if node.is_furniture:
            continue
        children = [child for child in node.children if not child.is_furniture]
        node.kept_chars = len(node.text) + sum(child.kept_chars for child in children)
        node.keeps_title = (
            node.tag == "h1"
            and node.chars > 0
            or any(child.keeps_title for child in children)
        )
        node.density = _composite_text_density(node, page_link_ratio)
        node.density_sum = sum(child.density for child in children)
        node.heart = max(
            [node, *(child.heart for child in children)],
            key=lambda candidate: candidate.density_sum,
        )


def _select_content_nodes(body: Node) -> set[Node]:
    """Select the core node and the siblings along its ancestor path that meet the density threshold.

    The *container* is the nearest element enclosing the core node that has a title or is an ``<article>``, falling
    back to the core node's parent.
    """
    search_root = _find_search_root(body)
    core_node = search_root.heart
    path = list(_iter_self_and_ancestors(core_node))
    threshold = min(node.density for node in path)
    content_nodes = {core_node, *(node for node in path if node.tag == "article")}
    container = next(
        (node for node in path[:-1] if node.keeps_title or node.tag == "article"),
        core_node.parent,
    )
    in_container = in_search_root = True
    for node in itertools.takewhile(lambda node: node.tag != "main", path[:-1]):
        in_container &= node is not container
        in_search_root &= node is not search_root
        siblings = [
            child
            for child in node.parent.children
            if child is not node and not child.is_furniture
        ]
        dense_siblings = [
            sibling for sibling in siblings if sibling.density >= threshold
        ]
        if in_container:
            # Keep link-free text too: it only falls below the threshold when it is short, such as a heading.
            content_nodes.update(
                dense_siblings,
                (
                    sibling
                    for sibling in siblings
                    if sibling.keeps_title or not sibling.link_chars
                ),
            )
        else:
            content_nodes.update(
                sibling
                for sibling in dense_siblings
                if _is_titled_article(sibling)
                or in_search_root
                and not _is_implicit_boilerplate(sibling)
            )

    # Include the title and any other content around the core node if they add relatively little text.
    titled_ancestor = next((node for node in path if node.keeps_title), body)
    if (
        titled_ancestor is not body
        and titled_ancestor.kept_chars <= 2 * core_node.kept_chars + _MAX_TITLE_CHARS
    ):
        content_nodes.add(titled_ancestor)
    return content_nodes


def _find_search_root(body: Node) -> Node:
    """Return the subtree to search: the body, or the titled section if a separate comment thread outscores it."""
    article = body
    while candidates := [
        child
        for child in article.children
        if child.keeps_title and child.kept_chars > 2 * _MAX_TITLE_CHARS
    ]:
        article = max(candidates, key=lambda node: node.kept_chars)
    path = list(_iter_self_and_ancestors(body.heart))
    if article in path:
        article = max(
            _find_outermost(article, _is_titled_article),
            key=lambda node: node.heart.density_sum,
            default=article,
        )
    return (
        article
        if article not in path and any(map(_is_comment_thread, path[:3]))
        else body
    )


def _is_implicit_boilerplate(node: Node) -> bool:
    """Return True if a node outside the container is unlabeled boilerplate: one short line or a comment thread."""
    is_short_line = (
        node.kept_chars <= _MAX_TITLE_CHARS
        and len(list(_find_outermost(node, _is_text))) == 1
    )
    core_path = itertools.takewhile(
        lambda ancestor: ancestor is not node.parent,
        _iter_self_and_ancestors(node.heart),
    )
    return is_short_line or any(
        _is_comment_thread(subtree) and 2 * subtree.kept_chars > node.kept_chars
        for subtree in core_path
    )


def _is_titled_article(node: Node) -> bool:
    return node.tag == "article" and node.keeps_title


def _is_comment_thread(node: Node) -> bool:
    """Return True if most of a node's text is in similarly structured posts, each with a short line such as a byline."""
    posts = [
        child
        for child in node.children
        if len(child.children) > 1 and child.kept_chars and not child.keeps_title
    ]
    posts_with_byline = [
        post for post in posts if any(_is_signature(line) for line in post.children)
    ]
    is_uniform = (
        len(posts_with_byline) >= 2
        and len({(post.tag, post.children[0].tag) for post in posts_with_byline}) == 1
    )
    return (
        is_uniform
        and 2 * sum(post.kept_chars for post in posts_with_byline) > node.kept_chars
    )


def _is_signature(node: Node) -> bool:
    return 0 < node.kept_chars < _MAX_TITLE_CHARS / 4 and node.tag not in HEADING_TAGS


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _find_outermost(root: Node, predicate: Callable[[Node], bool]) -> Iterator[Node]:
    """Yield the outermost nodes matching ``predicate`` in document order, skipping boilerplate subtrees."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.is_furniture:
            continue
        if predicate(node):
            yield node
        else:
            stack += reversed(node.children)


def _is_text(node: Node) -> bool:
    return bool(node.text)
