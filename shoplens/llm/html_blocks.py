"""Cuts an HTML page into text blocks and tells the article from what surrounds it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# A comment, a closing or opening tag with its attributes, or text. A stray "<" is text.
_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-zA-Z][^\s>/]*)[^>]*>"
    r"|<([a-zA-Z][^\s>/]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|([^<]+|<)", re.DOTALL)
# The same for pages with a quotation mark that is never closed: quotation marks mean nothing.
_PLAIN_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([a-zA-Z][^\s>/]*)[^>]*>|<([a-zA-Z][^\s>/]*)([^>]*)>|([^<]+|<)", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)

# Elements whose content is not markup; everything up to their closing tag is skipped.
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "object"))
# Elements that hold page furniture, and words in class, id or role that say the same of any element.
FURNITURE = frozenset(("head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select",
                       "option", "label", "fieldset", "audio", "video", "canvas"))
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banners?|sponsor\w*|promo\w*|nav|navbar|navigation|menus?|breadcrumbs?|sidebars?"
    r"|site-header|page-header|masthead|site-footer|page-footer|footer|contentinfo|complementary|cookies?|consent"
    r"|notices?|alert|newsletter|subscribe|popup|modal|share|social|related|widget|comments?|replies|disqus|pagination"
    r"|search)(?:$|[\s_-])", re.IGNORECASE)
INLINE = frozenset(("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
                    "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
                    "time", "tt", "u", "var", "wbr", "img"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
                  "wbr"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_CLOSES_PARAGRAPH = frozenset(("p", "div", "section", "article", "ul", "ol", "table", "footer", "header", "aside", "nav",
                               "main", "form", "blockquote", "pre", "hr", *HEADINGS))


@dataclass
class Page:
    """Blocks of text in page order: those in the declared article, and all others that are not page furniture."""

    article: list[str] = field(default_factory=list)
    other: list[str] = field(default_factory=list)
    furniture: list[str] = field(default_factory=list)
    declared: bool = False


def read_blocks(html: str) -> Page:
    """Reads a page, however broken its markup is.

    The article is what ``<article>`` elements hold, or ``<main>`` where there
    is none. Character references are decoded and white space becomes single
    blanks. Headings inside an article's own ``<header>`` belong to it.
    """
    blocks: list[tuple[str, bool, bool, bool]] = []
    open_tags: list[tuple[str, bool]] = []
    open_names: Counter[str] = Counter()
    text: list[str] = []
    depth = {"article": 0, "main": 0}
    seen = {"article": False, "main": False}
    furniture = 0
    heading = 0

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                blocks.append((block, depth["article"] > 0, depth["main"] > 0, furniture > 0 and not heading))

    def pop() -> str:
        nonlocal furniture
        name, is_furniture = open_tags.pop()
        open_names[name] -= 1
        furniture -= is_furniture
        if name in depth:
            depth[name] -= 1
        return name

    # Behind the last ">" no tag ends; looking for one from every "<" would take time with the square of their number.
    last_end = html.rfind(">")
    parts = _PARTS
    position = 0
    while position < len(html):
        if position > last_end:
            text.append(html[position:].partition("<!--")[0])
            break
        part = parts.match(html, position)
        if part is None:  # a tag that never ends, because of an open quotation mark
            text.append(html[position])
            position += 1
            parts = _PLAIN_PARTS
            continue
        position = part.end()
        closing, opening, attributes, words = part.groups()
        if words is not None:
            text.append(words)
        elif closing is not None:
            name = closing.lower()
            if name not in INLINE:
                end_block()
            if name in HEADINGS:
                heading = 0
            if open_names[name]:
                end_block()
                while pop() != name:
                    pass
        elif opening is not None:
            name = opening.lower()
            if name == "br":
                text.append(" ")
                continue
            if name not in INLINE:
                end_block()
            if name in RAW and not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, position)
                position = close.end() if close else len(html)
                continue
            if name in VOID or attributes.endswith("/"):
                continue
            if name in _CLOSES_PARAGRAPH and open_tags and open_tags[-1][0] == "p":
                pop()
            named = " ".join(filter(None, (v for m in _NAMES.findall(attributes) for v in m))) if attributes else ""
            is_furniture = name in FURNITURE or bool(
                named and name not in ("html", "body", "article", "main") and _FURNITURE_NAMES.search(named)
                or name == "article" and named and re.search(r"comment|reply", named, re.IGNORECASE)
                or attributes and _HIDDEN.search(attributes))
            if name in HEADINGS and depth["article"] and open_tags and open_tags[-1][0] == "header" and furniture == 1:
                heading = 1
            if is_furniture or name in depth or name not in INLINE and name not in HEADINGS:
                if is_furniture:
                    end_block()
                open_tags.append((name, is_furniture))
                open_names[name] += 1
                furniture += is_furniture
                if name in depth:
                    depth[name] += 1
                    seen[name] = seen[name] or not furniture
    end_block()

    page = Page(declared=seen["article"] or seen["main"])
    for block, in_article, in_main, is_furniture in blocks:
        if is_furniture:
            page.furniture.append(block)
        elif in_article if seen["article"] else in_main:
            page.article.append(block)
        else:
            page.other.append(block)
    return page
