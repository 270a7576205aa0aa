"""Executor-side HTML tokeniser that produces a balanced stream of block tags and text.

Inline markup is flattened into the text, omitted optional end tags are inserted, and content that is not rendered as
text (scripts, styles, comments, form controls) is dropped.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

# Element roles inferred from markup. FURNITURE is boilerplate; SUSPECT is possible boilerplate for the wrapper to resolve.
ARTICLE = "article"
FURNITURE = "furniture"
SUSPECT = "suspect"
PLAIN = ""

# HTML element categories, and the open elements each start tag implicitly closes. Other block tags close only a paragraph.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|select|button|svg"
)
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Tags and class, id and role keywords that distinguish article content from boilerplate. A name counts as boilerplate
# only if all its words are known, like "cookie-bar"; "market-share" is only SUSPECT. Advert classes are the exception
# and may contain unknown words. Names with a qualifier, like "has-sidebar", are ignored.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
ADVERT_WORDS = frozenset("ad ads adsbygoogle advert advertisement adverts".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    crumbs disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply respond share sharing sidebar signup sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Strong signals: these words are rarely the topic of an article section.
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads breadcrumbs comments disqus footer nav navbar newsletter related sidebar".split()
)
WEAK_BOILERPLATE_WORDS = frozenset(
    "advertising alert discussion foot popular rail recommended responses side social trending".split()
)
LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons container form global inline inner item leaderboard left links
    list outer page panel posts primary reader rectangle right secondary section site skyscraper slot stories text
    thread top unit user wrap wrapper""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
QUALIFIERS = frozenset("category has no tag with without".split())

_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "header", "main"}
_RELEVANT_ATTRIBUTES_RE = re.compile(
    r"\b(?:class|id|role|itemprop|style|hidden)\b", re.IGNORECASE
)
_NEVER_SUPPRESSED_TAGS = VOID_TAGS | {"html", "body"}
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_RE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({IGNORED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORDS_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_RE = re.compile(r"\d[A-Za-z]")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")


class StartTag(NamedTuple):
    """A start tag. `name` is the tag plus its first class or id, stripped of numbers that vary between pages."""

    tag: str
    name: str
    role: str


class Text(NamedTuple):
    text: str
    link_chars: int


def tokens(page_html: str) -> Iterator[StartTag | Text | None]:
    """Yield the page's start tags, text and end tags (as None). Text is unescaped and its whitespace collapsed."""
    open_blocks = []
    in_article_stack = [False]
    open_counts = defaultdict(int)
    for text, link_chars, is_end, tag, attributes in _iter_blocks(page_html):
        if text:
            yield Text(text, min(link_chars, len(text)))
        if tag in VOID_TAGS:
            continue
        target_depth = open_counts[tag] - 1
        implied_end_tags = IMPLIED_END_TAGS.get(tag, ("p",))
        while open_blocks and (
            0 <= target_depth < open_counts[tag]
            if is_end
            else open_blocks[-1] in implied_end_tags
        ):
            open_counts[open_blocks.pop()] -= 1
            in_article_stack.pop()
            yield None
        if not is_end:
            yield (start_tag := _parse_start_tag(tag, attributes, in_article_stack[-1]))
            in_article_stack.append(in_article_stack[-1] or start_tag.role == ARTICLE)
            open_blocks.append(tag)
            open_counts[tag] += 1
    yield from [None] * len(open_blocks)


def _iter_blocks(page_html: str) -> Iterator[tuple[str, int, str, str, str]]:
    """Yield each block's text and link character count, plus the next tag's closing slash, name and attributes.

    Custom elements are treated as inline unless their name implies a role and they do not start mid-text.
    """
    # The split returns each text segment followed by the four capture groups of the markup after it.
    segments = [*_MARKUP_RE.split(page_html), None, "", "br", ""]
    text_parts = []
    link_chars = 0
    in_link = False
    suppressed_tag = None
    suppressed_depth = 0
    boundary_tags = {*BLOCK_TAGS, "br", "hr"}
    for text, _, is_end, tag, attributes in batched(segments, 5):
        if text and not suppressed_depth:
            text_parts.append(
                html.unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            link_chars += len(text) * in_link
        tag = tag.lower() if tag else ""
        if (
            "-" in tag
            and not is_end
            and not any(map(str.strip, text_parts))
            and _infer_role_from_name(tag) in (ARTICLE, FURNITURE)
        ):
            boundary_tags.add(tag)
        if tag in boundary_tags:
            yield text_parts and _normalise_whitespace(
                "".join(text_parts)
            ), link_chars, is_end, tag, attributes
            text_parts = []
            link_chars = 0
            suppressed_depth = 0
            in_link = in_link and not is_end
        elif suppressed_depth:
            suppressed_depth += (tag == suppressed_tag) * (-1 if is_end else 1)
        elif tag not in _NEVER_SUPPRESSED_TAGS and _is_hidden_or_advert(
            _parse_attributes(attributes or "")
        ):
            suppressed_tag, suppressed_depth = tag, 1
        elif tag == "a":
            in_link = not is_end


def _normalise_whitespace(text: str) -> str:
    """Trim and collapse whitespace. A plain space is the only printable whitespace, so most text skips the split."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, or return an empty dict if none are relevant."""
    matches = (
        _ATTRIBUTE_RE.findall(text)
        if text and _RELEVANT_ATTRIBUTES_RE.search(text)
        else []
    )
    return {name.lower(): "".join(values) for name, *values in matches}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _is_hidden_or_advert(attributes: dict[str, str]) -> bool:
    """Check whether an inline element is hidden or has an explicit advert class. Others are kept as sentence text."""
    classes = attributes.get("class", "").lower().split()
    return bool(attributes) and (
        _is_hidden(attributes) or not ADVERT_WORDS.isdisjoint(classes)
    )


def _words(name: str) -> set[str]:
    words = {word.lower() for word in _NAME_WORDS_RE.findall(name)}
    return set() if words & QUALIFIERS or _GENERATED_NAME_RE.search(name) else words


def _infer_role_from_name(name: str, is_anchor: bool = False) -> str:
    """Infer a role from a name. In-article anchors are weak evidence, as they name a topic such as "advertising"."""
    words = _words(name)
    if not words & BOILERPLATE_WORDS:
        return (
            SUSPECT
            if words & WEAK_BOILERPLATE_WORDS
            else ARTICLE if words & ARTICLE_WORDS else PLAIN
        )
    all_words_known = (
        not words
        - BOILERPLATE_WORDS
        - WEAK_BOILERPLATE_WORDS
        - LAYOUT_WORDS
        - ARTICLE_WORDS
    )
    return (
        FURNITURE
        if all_words_known and (not is_anchor or words & STRONG_BOILERPLATE_WORDS)
        else SUSPECT
    )


def _parse_start_tag(tag: str, attribute_text: str, in_article: bool) -> StartTag:
    attributes = _parse_attributes(attribute_text)
    if not attributes and tag not in _SEMANTIC_TAGS and "-" not in tag:
        return StartTag(tag, tag, PLAIN)
    # On non-container elements, an id is only a link target and varies between pages.
    anchor = (
        attributes.pop("id", "")
        if tag in HEADING_TAGS or (in_article and tag != "div")
        else ""
    )
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in attributes.get(key, "").split()
    ]
    roles = {
        *map(_infer_role_from_name, [tag, *names]),
        (
            _infer_role_from_name(anchor, is_anchor=True)
            if tag not in HEADING_TAGS
            else PLAIN
        ),
    }
    words = set().union(*map(_words, [tag, *names]))
    is_site_header = (
        "header" in words and not in_article and not words & (ARTICLE_WORDS - {"main"})
    )
    is_advert = any(
        ADVERT_WORDS & _words(name) for name in attributes.get("class", "").split()
    )
    if _is_hidden(attributes) or is_site_header or is_advert or tag in BOILERPLATE_TAGS:
        roles.add(FURNITURE)
    role = next(role for role in (FURNITURE, ARTICLE, SUSPECT, PLAIN) if role in roles)
    return StartTag(
        tag,
        f"{tag}.{re.sub(r'[0-9]{3,}|(?<=[-_])[0-9]+', '', names[0])}" if names else tag,
        role,
    )
