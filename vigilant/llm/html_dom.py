"""Block elements of an HTML page, their texts, and what describes each of them.

Only elements that start a block of text are nodes; inline markup belongs to
the block around it. The reader follows no schema: missing end tags, unknown
elements and cut-off pages all give a tree.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

# A comment, a declaration, or a tag with its attributes. Only a quote right after "=" opens a
# quoted value. Nothing is read twice, and markup that never ends reaches to the end of the page.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
    r"((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
TOKEN = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their content is no text of the page. Without an end tag, the first two reach to the end of
# the page, and the others to the next block.
CODE = frozenset("script style".split())
UNREAD = frozenset("noscript template svg iframe title textarea select button".split())
NESTING = frozenset("template svg".split())
UNREAD_TAG = re.compile(rf"<(/?)({'|'.join(sorted(UNREAD))})(?=[\s/>])", re.I)
CODE_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in CODE}
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol"
    " li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th address details"
    " summary dialog center caption hgroup".split())
# A new element of the first kind ends an open one of the second kind.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
HOLDERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"},
           "th": {"tr", "table"}}

# Words in class names, ids and roles that tell what an element is for.
ASIDE_TOKENS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside footer header masthead banner ad ads"
    " advert advertisement sponsor sponsored promo promotion cookie cookies consent notice alert popup modal"
    " overlay newsletter subscribe signup login search share sharing social related recommended trending"
    " widget toolbar pagination pager tags disclaimer copyright legal complementary contentinfo toc".split())
REPLY_TOKENS = frozenset("comment comments reply replies respond discussion disqus thread feedback review".split())
TEXT_TOKENS = frozenset(
    "article content main post entry story text prose articlebody postbody maincontent page".split())


@dataclass
class Page:
    """Nodes in page order; ``pieces`` are (node, text) with white space already turned into single spaces."""

    parent: list[int]
    facts: np.ndarray
    pieces: list[tuple[int, str]]


FACTS = ["depth", "characters", "share of page", "link density", "words per piece", "marks per word",
         "start", "siblings", "place among siblings", "alike siblings", "children", "aside tokens",
         "reply tokens", "text tokens", "aside above", "reply above", "text above", "kind", "inputs",
         "piece of parent", "kind of parent", "words per piece of parent", "link density of parent"]
KINDS = {"article": 6, "main": 6, "p": 5, "blockquote": 5, "pre": 5, "h1": 4, "h2": 4, "h3": 4, "h4": 4,
         "section": 3, "div": 3, "td": 2, "li": 1, "ul": 1, "ol": 1, "nav": -3, "aside": -3, "footer": -3,
         "form": -2, "header": -1, "fieldset": -2, "dialog": -3, "address": -1}


def _unread_ends(source: str) -> dict[int, int]:
    """Where the end tag of each unread element stands, by the place of its start tag."""
    ends, waiting = {}, {name: [] for name in UNREAD}
    for tag in UNREAD_TAG.finditer(source):
        name = tag[2].lower()
        if not tag[1]:
            if name not in NESTING:
                waiting[name].clear()
            waiting[name].append(tag.start())
        elif waiting[name]:
            ends[waiting[name].pop()] = tag.start()
    return ends


def read_page(source: str) -> Page:
    """The block tree of a page and the facts that describe each node."""
    parent, tags, tokens, pieces = [-1], ["#page"], [(0, 0, 0)], []
    inputs, links = [0], {}
    open_nodes, link, at = [0], 0, 0
    open_tags: Counter[str] = Counter()
    unread_ends, unread = None, False
    run: list[str] = []

    def end_piece() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            pieces.append((open_nodes[-1], text))

    def close(upto: int) -> None:
        end_piece()
        open_tags.subtract(tags[node] for node in open_nodes[upto:])
        del open_nodes[upto:]

    def add_text(text: str) -> None:
        if unread:
            return
        run.append(text)
        if link:
            links[open_nodes[-1]] = links.get(open_nodes[-1], 0) + len(text)

    length = len(source)
    while at < length:
        tag = MARKUP.search(source, at)
        if tag is None:
            add_text(source[at:])
            break
        if tag.start() > at:
            add_text(source[at:tag.start()])
        at = tag.end()
        name = tag[2]
        if name is None:
            continue
        name = name.lower()
        if name in BLOCKS:
            unread = False
        if tag[1]:
            if name == "a":
                link = 0
            elif open_tags[name]:
                for i in range(len(open_nodes) - 1, 0, -1):
                    if tags[open_nodes[i]] == name:
                        close(i)
                        break
            continue
        if name in CODE and not tag[3].endswith("/"):
            end = CODE_END[name].search(source, at)
            at = end.start() if end else length
        if name in UNREAD:
            if name in ("textarea", "select", "button"):
                inputs[open_nodes[-1]] += 1
            if not tag[3].endswith("/"):
                unread_ends = _unread_ends(source) if unread_ends is None else unread_ends
                end = unread_ends.get(tag.start())
                at, unread = (at, True) if end is None else (end, unread)
        if name == "a":
            link = 1
        elif name == "br" or name == "hr":
            run.append(" ")
        elif name == "input":
            inputs[open_nodes[-1]] += 1
        if name not in BLOCKS or name in VOID:
            continue
        ended, holders = CLOSES.get(name, {"p"}), HOLDERS.get(name, ())
        first = len(open_nodes)
        for i in range(len(open_nodes) - 1 if any(open_tags[t] for t in ended) else 0, 0, -1):
            if tags[open_nodes[i]] in holders:
                break
            if tags[open_nodes[i]] in ended:
                first = i
        close(first)
        words = [name, *(w for value in ATTRIBUTE.findall(tag[3]) for w in TOKEN.findall(value.lower()))]
        tokens.append((sum(w in ASIDE_TOKENS for w in words), sum(w in REPLY_TOKENS for w in words),
                       sum(w in TEXT_TOKENS for w in words)))
        parent.append(open_nodes[-1])
        open_nodes.append(len(tags))
        tags.append(name)
        open_tags[name] += 1
        inputs.append(0)
    end_piece()
    return Page(parent, _facts(parent, tags, tokens, inputs, links, pieces), pieces)


def _facts(parent, tags, tokens, inputs, links, pieces) -> np.ndarray:
    n = len(tags)
    chars, words, count, marks, start = [0] * n, [0] * n, [0] * n, [0] * n, [None] * n
    linked = [links.get(i, 0) for i in range(n)]
    total = 0
    for node, text in pieces:
        if start[node] is None:
            start[node] = total
        chars[node] += len(text)
        words[node] += text.count(" ") + 1
        marks[node] += text.count(".") + text.count(",")
        count[node] += 1
        total += len(text)
    own = list(count)
    children: list[list[int]] = [[] for _ in range(n)]
    for node in range(n - 1, 0, -1):
        above = parent[node]
        for sums in (chars, words, count, marks, linked, inputs):
            sums[above] += sums[node]
        if start[node] is not None and (start[above] is None or start[node] < start[above]):
            start[above] = start[node]
        children[above].append(node)
    facts = np.zeros((n, len(FACTS)), np.float32)
    depth, above_tokens = [0] * n, [(0, 0, 0)] * n
    for node in range(n):
        kids = children[node][::-1]
        kinds: dict[str, int] = {}
        for kid in kids:
            kinds[tags[kid]] = kinds.get(tags[kid], 0) + 1
        flags = tuple(a + b for a, b in zip(above_tokens[node], tokens[node]))
        for place, kid in enumerate(kids):
            depth[kid], above_tokens[kid] = depth[node] + 1, flags
            facts[kid, 7:10] = len(kids), place / len(kids), kinds[tags[kid]]
        size = chars[node]
        facts[node, :7] = (depth[node], size, size / max(total, 1), linked[node] / max(size, 1),
                           words[node] / max(count[node], 1), marks[node] / max(words[node], 1),
                           (start[node] or 0) / max(total, 1))
        above = max(parent[node], 0)
        facts[node, 10:] = (len(kids), *tokens[node], *above_tokens[node], KINDS.get(tags[node], 0),
                            inputs[node], size / max(chars[above], 1), KINDS.get(tags[above], 0),
                            *facts[above, [4, 3]])
    facts[:, 1] = np.log1p(facts[:, 1])
    return facts
