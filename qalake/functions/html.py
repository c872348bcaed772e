"""A small HTML tree and selector matcher for the page-extraction jobs.

It is a per-row helper that runs inside Arrow batches on the executors: one
token pattern feeds a tree that tolerates unclosed and stray tags, and selectors support what the crawl pages need — tag, #id, .class,
:nth-child(n), and the descendant and child combinators.  Every element keeps
its source offsets, so an element's outer HTML is the exact page text.
"""

from __future__ import annotations

import re
from html import unescape
from operator import attrgetter

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that an opening tag of the same name closes implicitly.
SELF_NESTING_CLOSES = frozenset("p li option dt dd tr td th".split())
# Elements whose content is raw text up to their end tag.
RAW_TEXT_TAGS = frozenset(["script", "style"])

# HTML separates names, attributes and classes at ASCII white space only.
WHITE_SPACE = "\t\n\f\r "
_WORD = re.compile(r"[^\t\n\f\r ]+")

# One token: comment, declaration or instruction, end tag, start tag.  A quote opens a value only
# after '='.  Whatever is left open ends with the page, so each character is read once, and
# attributes are never given back ('*+').
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<[!?][^>]*(?:>|\Z)
    |</([a-zA-Z][a-zA-Z0-9:._-]*)[^>]*(?:>|\Z)
    |<([a-zA-Z][a-zA-Z0-9:._-]*)
      ((?:[^>=]+|=[\t\n\f\r ]*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\t\n\f\r >"'][^\t\n\f\r >]*)?)*+)
      (?:>|\Z)""",
    re.S | re.X,
)
_ATTR = re.compile(
    r"""([^\t\n\f\r =/>]+)
    (?:[\t\n\f\r ]*=[\t\n\f\r ]*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\t\n\f\r >"'][^\t\n\f\r >]*)))?""",
    re.X,
)


class Element:
    __slots__ = ("tag", "raw_attrs", "_attrs", "children", "elems", "start", "end", "index")

    def __init__(self, tag, raw_attrs, start, index):
        self.tag = tag
        self.raw_attrs = raw_attrs
        self._attrs = None
        self.children = []
        self.elems = []
        self.start = start
        self.end = None
        self.index = index

    @property
    def attrs(self) -> dict:
        """Attributes with lower-cased names and entity-decoded values (first one wins)."""
        if self._attrs is None:
            found = {}
            if self.raw_attrs:
                for name, dq, sq, bare in _ATTR.findall(self.raw_attrs):
                    name = name.lower()
                    if name not in found:
                        value = dq or sq or bare
                        found[name] = unescape(value) if "&" in value else value
            self._attrs = found
        return self._attrs

    @property
    def classes(self) -> frozenset:
        return frozenset(_WORD.findall(self.attrs.get("class", "")))

    def elements(self):
        return self.elems

    def descendants(self):
        """Every element under this one, in document order."""
        found, stack = [], self.elems[::-1]
        while stack:
            el = stack.pop()
            found.append(el)
            if el.elems:
                stack += reversed(el.elems)
        return found

    def texts(self):
        """Every text node under the element, in document order."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            else:
                out.append(node)
        return out


class Page(Element):
    """The root of a parsed page; it keeps the list of all elements, which most selectors start from."""

    __slots__ = ("all_elems",)

    def __init__(self):
        super().__init__("#root", "", 0, 0)
        self.all_elems = []

    def descendants(self):
        return self.all_elems


def parse_html(html: str) -> Page:
    """Parse a whole page into a tree; never raises on malformed markup.

    Stray end tags are ignored, an end tag closes the elements left open
    inside it, unclosed elements end where their parent does, and a '<' that
    does not start a tag stays text.
    """
    root = top = Page()
    stack = [root]
    pos, n = 0, len(html)
    search = _TOKEN.search
    while m := search(html, pos):
        start, end = m.span()
        if start > pos:
            text = html[pos:start]
            top.children.append(unescape(text) if "&" in text else text)
        pos = end
        end_name, start_name, raw = m.groups()
        if start_name:
            tag = start_name.lower()
            if top.tag == tag and tag in SELF_NESTING_CLOSES:
                top.end = start
                stack.pop()
                top = stack[-1]
            el = Element(tag, raw, start, len(top.elems) + 1)
            top.children.append(el)
            top.elems.append(el)
            root.all_elems.append(el)
            if tag in VOID_TAGS or raw.rstrip(WHITE_SPACE).endswith("/"):
                el.end = pos
            elif tag in RAW_TEXT_TAGS:
                close = re.compile(f"</{tag}[\\s/>]", re.I).search(html, pos)
                stop = close.start() if close else n
                if stop > pos:
                    el.children.append(html[pos:stop])
                gt = html.find(">", stop) if close else -1
                el.end = pos = gt + 1 if gt >= 0 else n
            else:
                stack.append(el)
                top = el
        elif end_name:
            tag = end_name.lower()
            depth = len(stack) - 1
            while depth and stack[depth].tag != tag:
                depth -= 1
            if depth:
                while len(stack) > depth + 1:
                    stack.pop().end = start
                stack.pop().end = end
                top = stack[-1]
    if pos < n:
        text = html[pos:]
        top.children.append(unescape(text) if "&" in text else text)
    for el in stack:
        el.end = n
    return root


_START = attrgetter("start")
_COMPOUND = re.compile(r"([a-zA-Z][a-zA-Z0-9-]*|\*)?((?:[#.][\w-]+|:nth-child\(\d+\))*)")
_PART = re.compile(r"([#.])([\w-]+)|:nth-child\((\d+)\)")


def _compile_compound(text: str):
    """A name that every matching element has among its attributes ('' if any will do), and the whole test."""
    m = _COMPOUND.fullmatch(text)
    if not m:
        raise ValueError(f"unsupported selector part: {text!r}")
    tag = m.group(1) if m.group(1) not in (None, "*") else None
    ident, classes, nth = None, [], None
    for kind, name, pos in _PART.findall(m.group(2)):
        if pos:
            nth = int(pos)
        elif kind == "#":
            ident = name
        else:
            classes.append(name)
    required = frozenset(classes)

    def test(el: Element) -> bool:
        return (
            (tag is None or el.tag == tag)
            and (nth is None or el.index == nth)
            and (ident is None or el.attrs.get("id") == ident)
            and (not required or required <= el.classes)
        )

    return ident or max(classes, key=len, default=""), test


def compile_selector(selector: str):
    """Compile a selector into (combinator, name, test) steps."""
    tokens = selector.replace(">", " > ").split()
    steps, combinator = [], " "
    for tok in tokens:
        if tok == ">":
            combinator = ">"
            continue
        steps.append((combinator, *_compile_compound(tok)))
        combinator = " "
    return steps


def select(context: Element, steps) -> list[Element]:
    """Elements under `context` matching compiled steps, in document order."""
    current = [context]
    for combinator, name, test in steps:
        found, searched = [], 0
        for el in current:
            if combinator == ">":
                below = el.elems
            elif el.start >= searched:
                below = el.descendants()
                searched = el.end
            else:  # it lies within an element whose descendants are found already
                continue
            # Few elements have the name at all; only theirs and encoded attributes are taken apart.
            found += [e for e in below if (name in e.raw_attrs or "&" in e.raw_attrs) and test(e)]
        if len(current) > 1:
            found.sort(key=_START)
        current = found
    return current


def select_first(context: Element, steps):
    found = select(context, steps)
    return found[0] if found else None


def first_text(el: Element | None):
    """First text node under an element, untrimmed; None when there is none."""
    if el is None:
        return None
    texts = el.texts()
    return texts[0] if texts else None


def outer_html(html: str, el: Element | None):
    """The page text of an element, from its start tag to its end."""
    if el is None:
        return None
    return html[el.start : el.end]
