"""Choosing which of a wrapper's slots hold a page's article, for use inside tasks.

An article is the part of a template where the most text changes from page to page. A page is aligned with its
template's wrapper, so each of its texts is judged by what that slot holds on all pages: a short article is still found
beside long comments. Where the wrapper has nothing to match, the page's own texts are the evidence.

Inside the article everything is content, unless its markup plainly calls it furniture or the wrapper shows that it is:
a box in which nothing varies, or signed remarks that follow the text on some pages only.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from termgrid.llm.html_tokens import ARTICLE, FURNITURE, HEADING_TAGS, SUSPECT
from termgrid.llm.wrappers import PROSE_TAGS, TEXT_TAG, Term, align, name_of, text_hash

# How much more a box appeals if it holds the headline, and again if it is marked as an article. Records count for that
# much less, and suspects for that much less twice over.
MARKED_WEIGHT = 4
# A region whose own paragraphs have this share of its best box's appeal is the body itself.
MIN_PROSE_RATIO = 0.15
# A slot is a menu from this share of links, and a stock of adverts below this share of the article's variety.
MAX_LINK_DENSITY = 0.7
MIN_RELATIVE_DIVERSITY = 0.5

_ITEM_TAGS = frozenset({"dd", "li", "td"})


@dataclass(eq=False, repr=False)
class _Part:
    """A term of the page, what is `known` of it from all pages, and its `weight` in changing characters per page."""

    term: Term
    known: Term
    parts: list["_Part"] = field(default_factory=list)
    weight: float = 0
    has_headline: bool = False
    is_marked: bool = False

    def appeal(self) -> float:
        return self.weight * MARKED_WEIGHT ** (self.has_headline + self.is_marked)

    def below(self) -> list["_Part"]:
        """This part and all inside it, each after the one that holds it."""
        found = [self]
        for part in found:
            found += part.parts
        return found


class _Block(NamedTuple):
    place: int
    text: str
    tag: str
    is_constant: bool
    is_links: bool


def extract_article_blocks(page: Term, wrapper: Term | None) -> list[str]:
    """The blocks of a page's article in page order: its body, and what leads from the headline to it."""
    root = _align_page(page, wrapper or page)
    body = _find_article_body(root)
    slots = [part for part in body.below() if part.term.tag == TEXT_TAG]
    if not slots:
        return []
    main = max(slots, key=lambda slot: slot.weight).known
    blocks = sorted(_iter_content_blocks(body, main))
    if body.term.tag != "article":
        blocks = _trim_boilerplate(blocks)
    if blocks and not any(block.tag == "h1" for block in blocks):
        blocks = _find_intro_blocks(root, main, blocks[0].place) + blocks
    return [block.text for block in blocks]


def _align_page(page: Term, wrapper: Term) -> _Part:
    """Align a page with its wrapper, leaving out the furniture."""
    parts = [_Part(page, wrapper)]
    for part in parts:
        for child, match in align(part.term.children, part.known.children):
            if child and not _is_boilerplate(child, page):
                match = match or next(
                    (
                        other
                        for other in part.known.children
                        if other.label == child.label
                    ),
                    child,
                )
                part.parts.append(_Part(child, match))
        parts += part.parts
    for part in reversed(parts):
        term, known = part.term, part.known
        if term.tag == TEXT_TAG:
            part.weight = (
                (known.chars - known.link_chars) / known.pages * known.variety()
            )
            continue
        is_headline = term.tag == "h1" and not all(
            _is_template_constant(inner.known) for inner in part.parts
        )
        part.has_headline = is_headline or any(
            inner.has_headline for inner in part.parts
        )
        part.is_marked = term.role == ARTICLE or any(
            inner.is_marked for inner in part.parts
        )
        part.weight = sum(inner.weight for inner in part.parts)
        if term.role == SUSPECT and not part.has_headline:
            part.weight /= MARKED_WEIGHT**2
        elif not part.has_headline and _find_author_slot(known):
            # However many comments there are, each is a text of its own.
            part.weight *= known.pages / known.occurrences / MARKED_WEIGHT
    return parts[0]


def _is_boilerplate(term: Term, page: Term) -> bool:
    """Marked as furniture, and not just a form or a box of that name around the titled article or most of the page."""
    if term.role != FURNITURE:
        return False
    tags = (
        {part.tag for part in term.walk()}
        if term.tag in ("article", "div", "form", "main", "section")
        else set()
    )
    is_page_wide = ("main" in tags or {"h1", "p"} <= tags) and 2 * _count_chars(
        term
    ) > _count_chars(page)
    return not (is_page_wide or {"article", "h1"} <= tags)


def _count_chars(term: Term) -> int:
    return sum(part.chars for part in term.walk())


def _is_template_constant(known: Term) -> bool:
    return known.pages > 1 and known.is_constant()


def _find_author_slot(known: Term) -> Term | None:
    """The author's slot, if this box is a *record*: one that repeats, always with a short line and a longer text."""
    if (
        known.tag not in ("article", "div", "li")
        or not known.repeated
        or len(known.children) < 2
    ):
        return None
    line = min(
        known.children,
        key=lambda child: (child.occurrences != known.occurrences, _count_chars(child)),
    )
    if (
        line.occurrences != known.occurrences
        or line.tag in ("h2", "h3")
        or 3 * _count_chars(line) > _count_chars(known)
    ):
        return None
    return next(part for part in line.walk() if part.tag == TEXT_TAG)


def _find_article_body(region: _Part) -> _Part:
    """Descend into the most appealing box, until the region is marked as a whole article or has prose of its own."""
    while region.parts and region.term.tag != "article":
        best = max(
            region.parts, key=lambda part: part.appeal() * (part.term.tag != "h1")
        )
        prose = [
            part
            for part in region.parts
            if part.term.tag in PROSE_TAGS and part.term.tag != "h1"
        ]
        has_prose = sum(part.weight for part in prose) > MIN_PROSE_RATIO * best.appeal()
        if best.term.tag in PROSE_TAGS or (
            (has_prose or _has_headline(region)) and best.term.tag != "article"
        ):
            break
        # Sections, and boxes of one class, are one body that headings or adverts interrupt.
        alike = [
            part
            for part in region.parts
            if part is best or _is_same_kind(part.term, best.term)
        ]
        if len(alike) > 1 or (best.term.repeated and prose):
            return replace(
                region,
                parts=[part for part in region.parts if part in alike or part in prose],
            )
        region = best
    return region


def _has_headline(region: _Part) -> bool:
    """Whether a box opens with the headline, or is marked as an article and has the headline as its own child."""
    if region.term.role == ARTICLE:
        return any(part.term.tag == "h1" for part in region.parts)
    return (
        region.term.tag != "body"
        and region.term.children[0].tag == "h1"
        and region.parts[0].has_headline
    )


def _is_same_kind(first: Term, second: Term) -> bool:
    return first.tag == second.tag == "section" or (
        name_of(first) == name_of(second) and "." in name_of(first)
    )


def _iter_content_blocks(region: _Part, main: Term) -> Iterator[_Block]:
    """The blocks of a region, without the boxes that are static or hold remarks.

    Where the markup says that this is the article, only a suspect can be static.
    """
    live, with_text = _find_text_parts(region, main)
    waiting = [region]
    while waiting:
        box = waiting.pop()
        last_prose = max(
            (
                n
                for n, part in enumerate(box.parts)
                if part.term.tag in PROSE_TAGS - HEADING_TAGS
            ),
            default=-1,
        )
        for number, part in enumerate(box.parts):
            term, known = part.term, part.known
            if term.tag == TEXT_TAG:
                fixed, is_links = (
                    set(known.constants)
                    if _is_variation_informative(known, main)
                    else ()
                ), _is_link_list(box.term, known)
                yield from (
                    _Block(*own, box.term.tag, text_hash(own[1]) in fixed, is_links)
                    for own in term.blocks
                )
                continue
            is_field = box.known.repeated and known.occurrences >= box.known.occurrences
            is_doubted = term.role == SUSPECT or (
                region.term.tag != "article" and _is_container(term) and not is_field
            )
            is_static = is_doubted and part in with_text and part not in live
            is_after_text = term.role == SUSPECT or (
                box is region and number > last_prose
            )
            if part.has_headline or not (
                is_static or (is_after_text and _is_comment_section(known, main))
            ):
                waiting.append(part)


def _find_text_parts(region: _Part, main: Term) -> tuple[set[_Part], set[_Part]]:
    """Headings aside, the parts that hold a text of this page's own, and those that hold any text."""
    live, with_text = set(), set()
    for box in reversed(region.below()):
        for part in box.parts if box.term.tag not in HEADING_TAGS else ():
            if part.term.tag == TEXT_TAG or part in with_text:
                with_text.add(box)
            if part in live or (
                part.term.tag == TEXT_TAG and _is_page_specific(box.term, part, main)
            ):
                live.add(box)
    return live, with_text


def _is_page_specific(holder: Term, slot: _Part, main: Term) -> bool:
    """Whether a text is more than a list of links, part of the template, or drawn from a small stock."""
    if _is_link_list(holder, slot.known):
        return False
    is_stock = (
        _is_container(holder)
        and slot.known.variety() < MIN_RELATIVE_DIVERSITY * main.variety()
    )
    return not _is_variation_informative(slot.known, main) or not (
        is_stock or {*slot.term.constants} <= {*slot.known.constants}
    )


def _is_variation_informative(known: Term, main: Term) -> bool:
    """Sameness tells only in a slot that most pages have, and only if their articles are not all copies."""
    return not main.is_constant() and 2 * known.pages > main.pages


def _is_container(term: Term) -> bool:
    return term.tag == "div" or term.label.startswith("p.")


def _is_link_list(holder: Term, known: Term) -> bool:
    is_prose = holder.tag == "h1" or holder.label in ("h2", "h3", "p")
    return not is_prose and known.link_chars > MAX_LINK_DENSITY * known.chars


def _is_comment_section(known: Term, main: Term) -> bool:
    """Whether a box is mostly records with ever new signatures, and is suspect or has them on some pages only.

    Articles that are nested in this way are comments by the HTML standard.
    """
    for record in (
        known.walk() if known.tag not in PROSE_TAGS or known.role == SUSPECT else ()
    ):
        if (
            record is not known
            and (signature := _find_author_slot(record))
            and 2 * _count_chars(record) > _count_chars(known)
        ):
            is_signed = (
                signature.variety() >= MIN_RELATIVE_DIVERSITY * main.variety()
                and not _is_template_constant(signature)
            )
            is_occasional = record.optional or (known.optional and known.pages > 1)
            return is_signed and (
                is_occasional or known.role == SUSPECT or record.tag == "article"
            )
    return False


def _trim_boilerplate(blocks: list[_Block]) -> list[_Block]:
    """Without markup to bound the article, the template's own lines can stand at its ends, and a menu before it."""
    own = [
        n
        for n, block in enumerate(blocks)
        if not block.is_constant or (block.tag in _ITEM_TAGS and not block.is_links)
    ]
    opens = (
        n
        for n, block in enumerate(blocks)
        if block.tag in HEADING_TAGS or not (block.is_constant or block.is_links)
    )
    return blocks[next(opens, len(blocks)) : own[-1] + 1] if own else blocks


def _find_intro_blocks(root: _Part, main: Term, body_start: int) -> list[_Block]:
    """The blocks from the last headline before the body up to it, or else a heading that stands right before it."""
    earlier = (
        block for block in _iter_content_blocks(root, main) if block.place < body_start
    )
    before = sorted(
        block for block in earlier if not (block.is_constant or block.is_links)
    )
    headlines = [number for number, block in enumerate(before) if block.tag == "h1"]
    return (
        before[headlines[-1] :]
        if headlines
        else [block for block in before[-1:] if block.tag == "h2"]
    )
