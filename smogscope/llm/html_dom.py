"""A small, forgiving HTML reader: the block structure of a page and its text.

Only what text extraction needs is kept: block elements, and the runs of text between their
tags.  Inline elements belong to the run they stand in.  Unclosed paragraphs, list items
and table cells end where the next one begins, as in browsers.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements whose content is no page text.  The head is not among them: its end tag may be missing, and
# all that can stand in it is silent or empty anyway.
_SILENT = "script|style|noscript|noframes|template|title|svg|iframe|object|canvas"
_INLINE = frozenset("a abbr area b base bdi bdo big cite code data del dfn em embed font i img input ins kbd label link mark "
                    "meta param q s samp small source span strike strong sub sup time track tt u var wbr".split())
_VOID = frozenset("br col hr".split())  # block elements without content
_ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select".split())
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:[\s/][^>]*)?/>|<({_SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"'=]++|=\s*+(?:"[^"]*"|'[^']*')|["'=])*+)>|<[!?/][^>]*>""", re.S | re.I)


@dataclass(slots=True)
class Node:
    """A block element, or a run of text (``tag`` is empty)."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    linked: int = 0
    children: list[int] = field(default_factory=list)


def read_page(page: str) -> list[Node]:
    """The nodes of a page in order; the first is the root.  Parents stand before their children."""
    nodes = [Node("html", -1)]
    stack, run, linked, links = [0], [], 0, 0

    def add(node: Node) -> int:
        nodes.append(node)
        nodes[node.parent].children.append(len(nodes) - 1)
        return len(nodes) - 1

    def end_run() -> None:
        nonlocal linked
        if run and (text := " ".join(html.unescape("".join(run)).split())):
            add(Node("", stack[-1], text=text, linked=min(linked, len(text))))
        run.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        run.append(text)
        if links:
            linked += len(text)

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            say(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            run.append(" ")
        elif tag not in _INLINE:
            if closing:
                level = next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].tag == tag), 0)
                if level:  # an end tag without a beginning means nothing
                    end_run()
                    del stack[level:]
                continue
            end_run()
            if tag in _VOID:
                continue
            links = 0
            if nodes[stack[-1]].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                stack.pop()
            if tag in _ITEMS:
                for i in range(len(stack) - 1, 0, -1):
                    if nodes[stack[i]].tag in _SCOPES:
                        break
                    if nodes[stack[i]].tag in _ITEMS[tag]:
                        del stack[i:]
                        break
            if tag not in ("html", "head", "body"):
                stack.append(add(Node(tag, stack[-1], m[4])))
    say(page[at:])
    end_run()
    return nodes
