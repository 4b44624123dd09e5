"""Parse HTML, including malformed markup, into text lines with structural metadata."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

LINE_TYPE = (
    "struct<text:string,joint:int,article:int,in_main:boolean,plain:boolean,headline:boolean,"
    "links:boolean,hint:int>"
)

# Boilerplate hints derived from the markup: no signal, possible boilerplate, definite boilerplate.
UNMARKED, DOUBTFUL, FURNITURE = range(3)

# Matches a comment, a declaration, an element without visible text, or a single tag.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<hidden>script|style|title|textarea|noscript|template)(?=[\s>]).*?"
    r"(?:</(?P=hidden)(?:\s[^>]*)?>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""display\s*:\s*none|\shidden(?:=|\s*/?$|\s+[\w-]+=)""", re.IGNORECASE
)
# Matches a numeric character reference with too many digits to be a valid code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{32,};?")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th caption figcaption article".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address aside body br center details dialog div dl fieldset figure footer form header hr html "
    "main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class/id/role tokens that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select svg iframe object".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "signup social sponsor sponsored subscribe widget".split()
)
# Generic layout tokens. A name with any other token may describe a topic, e.g. "related-work".
_LAYOUT_NAMES = set(
    "area article articles bar block body bottom box button buttons container content form global "
    "icons inline inner item items left link links list main page panel post posts primary reader "
    "right section site slot stories text thread tools top unit user wrap wrapper".split()
)
# Leading tokens that describe an element's contents or topic rather than its role.
_QUALIFIERS = set("category has no tag topic with without".split())


class Line(NamedTuple):
    """A block's text. ``joint`` is the depth of its lowest common ancestor with the previous line.

    ``article`` is the 1-based index of the enclosing article element. ``plain`` flags paragraphs,
    headings and items with no class, id or role. ``links`` flags lines that are mostly link text.
    """

    text: str
    joint: int
    article: int
    in_main: bool
    plain: bool
    headline: bool
    links: bool
    hint: int = UNMARKED

    @property
    def prose(self) -> bool:
        return self.plain and self.article > 0


@dataclass(slots=True)
class _Element:
    tag: str
    block: str
    block_depth: int
    is_plain: bool
    is_furniture: bool
    hint: int
    first_line: int
    landmarks_before: int
    articles_before: int


def text_lines(html: str) -> list[Line]:
    """Return a page's lines in order, each with the strongest hint of its enclosing elements."""
    parser, position = _LineParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["rest"])
    parser.add_text(html[position:])
    parser.close_to(0)
    for start, end, hint in sorted(parser.hinted, key=lambda span: span[-1]):
        parser.lines[start:end] = [
            line._replace(hint=hint) for line in parser.lines[start:end]
        ]
    return parser.lines


def _hint_from_names(names: str) -> int:
    hint = UNMARKED
    for name in names.split():
        tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
        if not _BOILERPLATE_NAMES.isdisjoint(tokens) and tokens[0] not in _QUALIFIERS:
            is_unambiguous = all(
                token in _BOILERPLATE_NAMES or token in _LAYOUT_NAMES
                for token in tokens
            )
            hint = max(hint, FURNITURE if is_unambiguous else DOUBTFUL)
    return hint


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.hinted: list[tuple[int, int, int]] = []
        self._stack = [_Element("", "", 0, False, False, UNMARKED, 0, 0, 0)]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._joint = self._articles = self._landmarks = 0

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if self._open["a"]:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        names = (
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ""
        )
        in_content = self._open["article"] or self._open["main"]
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or (tag == "header" and not in_content)
            or (
                tag != "body"
                and bool(attributes and _HIDDEN_ATTRIBUTE_PATTERN.search(attributes))
            )
        )
        hint = (
            UNMARKED
            if tag in ("html", "body") or self._open["pre"]
            else _hint_from_names(names)
        )
        if is_boilerplate or (tag == "article" and self._open["article"]):
            hint = FURNITURE
        elif tag == "form":
            hint = FURNITURE if in_content else max(hint, DOUBTFUL)
        is_block = tag in _BLOCK_TAGS or hint != UNMARKED
        if is_block:
            self._end_line()
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            tag in _BLOCK_TAGS
            and tag != "br"
            and self._stack[-1].block in ("p", *implied_end_tags)
        ):
            self.close_to(self._stack[-1].block_depth)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return

        parent = self._stack[-1]
        block_fields = (parent.block, parent.block_depth, parent.is_plain)
        if is_block:
            block_fields = (tag, len(self._stack), tag in _PROSE_TAGS and not names)
        hint_fields = (
            is_boilerplate,
            hint,
            len(self.lines),
            self._landmarks,
            self._articles,
        )
        self._stack.append(_Element(tag, *block_fields, *hint_fields))
        self._articles += tag == "article" and not self._open["article"]
        self._landmarks += tag in ("h1", "main")
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag] > 0:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self.close_to(depth + 1)
            self.close_to(depth, is_declared=True)

    def close_to(self, depth: int, is_declared: bool = False) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].block_depth == len(self._stack) - 1:
                self._end_line()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._joint = min(self._joint, len(self._stack))
            # The main content may be nested inside a form, a wrapper or an unclosed menu.
            has_content = self._landmarks > element.landmarks_before or (
                element.tag == "form" and self._articles > element.articles_before
            )
            if (element.is_furniture and is_declared) or (
                element.hint and not has_content
            ):
                self._mark(element.first_line, element.hint)

    def _mark(self, first_line: int, hint: int) -> None:
        while (
            self.hinted
            and self.hinted[-1][0] >= first_line
            and self.hinted[-1][2] <= hint
        ):
            self.hinted.pop()
        self.hinted.append((first_line, len(self.lines), hint))

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            article = self._articles if self._open["article"] else 0
            max_link_density = 0.8 if self._stack[-1].block == "p" else 0.5
            flags = (
                self._open["main"] > 0,
                self._stack[-1].is_plain,
                self._open["h1"] > 0,
            )
            is_link_heavy = self._link_chars > max_link_density * len(text)
            self.lines.append(Line(text, self._joint, article, *flags, is_link_heavy))
            self._joint = len(self._stack)
        self._parts, self._link_chars = [], 0
