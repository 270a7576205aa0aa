"""Wrappers: union-free regular expressions over page tokens (RoadRunner; Crescenzi, Mecca and Merialdo, 2001).

A wrapper starts as one page and is generalised by aligning it with the next. Tags that mismatch become a repeated group
if they copy their neighbours, and an optional one otherwise. Texts that mismatch become a slot. Two wrappers align just
as a wrapper and a page do, so tasks can infer them apart and merge them. For use inside tasks.

Nothing here is recursive, so pages may be nested to any depth.
"""

import hashlib
import json
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, fields
from difflib import SequenceMatcher
from itertools import repeat
from operator import attrgetter

from termgrid.llm.html_tokens import (
    FURNITURE,
    HEADING_TAGS,
    PLAIN,
    SUSPECT,
    StartTag,
    Text,
    tokens,
)

TEXT_TAG = "#text"
LAYOUT_TAGS = frozenset({"article", "div", "section", "table", "tr", "td"})
PROSE_TAGS = HEADING_TAGS | frozenset(
    f"{TEXT_TAG} address blockquote dl figure ol p pre ul".split()
)
SAMPLED_TEXTS = 32

_LANDMARK_TAGS = ("h1", "h2", "p")
_ROLE_MARKS = {FURNITURE: "!", SUSPECT: "?"}


@dataclass(eq=False, repr=False)
class Term:
    """An element with the sequence of terms inside it, or a text, and what the aligned pages showed there.

    A repeated group is a term that is `repeated`, and the terms after it that are `joined` to it. A `renamed` element
    has had different class names. A text keeps the least hashes of its values as a `sample` to tell how varied it is,
    and as `constants` those that every page had. In a single page it also has its `blocks`: its places and values.
    """

    tag: str
    label: str
    role: str = PLAIN
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    renamed: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    sample: list[int] = field(default_factory=list)
    constants: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    children: list["Term"] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """This term and all inside it, in page order."""
        waiting = [self]
        while waiting:
            yield (term := waiting.pop())
            waiting += reversed(term.children)

    def is_constant(self) -> bool:
        """Whether the pages agree on more than half of this text's values."""
        return 2 * len(self.constants) * self.pages > self.occurrences

    def variety(self) -> float:
        """The share of a text's occurrences that differ, apart from its constants. It is estimated from the sample."""
        sampled_share = (
            1 if len(self.sample) < SAMPLED_TEXTS else (self.sample[-1] + 1) / 2**32
        )
        others = max(
            self.occurrences - len(self.constants) * (self.pages - 1), self.pages
        )
        return min(len(self.sample) / sampled_share / others, 1)


MergeFn = Callable[[Term, Term, bool], None]
_stored_fields = attrgetter(*(entry.name for entry in fields(Term)[:-2]))


def text_hash(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))


def build_page_wrapper(page: str) -> Term:
    """The wrapper of a single page."""
    path = [Term("body", "body")]
    for place, token in enumerate(tokens(page)):
        if isinstance(token, Text):
            value = text_hash(token.text)
            sizes = {"chars": len(token.text), "link_chars": token.link_chars}
            text = Term(
                TEXT_TAG,
                TEXT_TAG,
                sample=[value],
                constants=[value],
                blocks=[(place, token.text)],
                **sizes,
            )
            _append_and_collapse(path[-1].children, text, generalise)
        elif isinstance(token, StartTag):
            path.append(
                Term(
                    token.tag, token.name + _ROLE_MARKS.get(token.role, ""), token.role
                )
            )
        elif (element := path.pop()).children:
            if element.label in LAYOUT_TAGS:
                # Without a class, only what it begins with tells one box of a layout from the next.
                element.label += f">{text_hash(element.children[0].label):x}"
            _append_and_collapse(path[-1].children, element, generalise)
    return path[0]


def template_fingerprint(page: Term) -> str:
    """A digest of the boxes around a page's headline, which the pages of one template share."""
    parents, ranks = {}, {page: 0}
    for term in page.walk():
        for child in term.children:
            parents[child], ranks[child] = term, ranks[term] + (child.role == FURNITURE)
    landmarks = (term for term in page.walk() if term.tag in _LANDMARK_TAGS)
    spine = [
        min(
            landmarks,
            key=lambda term: (ranks[term], _LANDMARK_TAGS.index(term.tag)),
            default=page,
        )
    ]
    while spine[-1] is not page:
        spine.append(parents[spine[-1]])
    return hashlib.shake_128(
        " ".join(map(name_of, spine)).encode(errors="replace")
    ).hexdigest(8)


def name_of(term: Term) -> str:
    return term.label.partition(">")[0]


def generalise(wrapper: Term, other: Term, same_pages: bool = False) -> None:
    """Widen `wrapper` to match all that `other` does, using `other` up. `same_pages` merges two turns of a repeat."""
    waiting = deque([(wrapper, other, same_pages)])
    while waiting:
        _generalise_term(*waiting.popleft(), lambda *inner: waiting.append(inner))


def _generalise_term(
    wrapper: Term, other: Term, same_pages: bool, merge: MergeFn
) -> None:
    """Generalise one term, and leave it to `merge` to do so for the terms inside that match."""
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_pages else wrapper.pages + other.pages
    )
    wrapper.occurrences += other.occurrences
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.joined |= other.joined
    wrapper.renamed |= other.renamed or wrapper.label != other.label
    if wrapper.tag == TEXT_TAG:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        if len(wrapper.sample) < SAMPLED_TEXTS or other.sample[0] < wrapper.sample[-1]:
            wrapper.sample = sorted({*wrapper.sample, *other.sample})[:SAMPLED_TEXTS]
        if same_pages:
            wrapper.blocks += other.blocks
            wrapper.constants += other.constants
        else:
            wrapper.constants = sorted({*wrapper.constants} & {*other.constants})
    elif _labels(wrapper.children) == _labels(other.children):
        for own, others in zip(wrapper.children, other.children):
            merge(own, others, same_pages)
    else:
        pairs, wrapper.children = (
            align(wrapper.children, other.children, may_rename=not same_pages),
            [],
        )
        for own, others in pairs:
            if own and others:
                merge(own, others, same_pages)
            else:
                (own or others).optional = True
            _append_and_collapse(wrapper.children, own or others, merge)


def _labels(sequence: list[Term]) -> list[str]:
    return [term.label for term in sequence]


def align(
    left: list[Term], right: list[Term], may_rename: bool = True
) -> list[tuple[Term | None, Term | None]]:
    """Pair up the terms of two sequences in order. A term that mismatches is paired with None."""
    left_labels = _labels(left)
    right_labels = _labels(right)
    if left_labels == right_labels:
        return list(zip(left, right))
    if may_rename:
        shared = {*left_labels} & {*right_labels}
        left_labels, right_labels = (
            [_matching_label(term, shared) for term in side] for side in (left, right)
        )
    pairs = []
    for kind, *bounds in SequenceMatcher(
        None, left_labels, right_labels, autojunk=False
    ).get_opcodes():
        lefts = left[slice(*bounds[:2])]
        rights = right[slice(*bounds[2:])]
        pairs += (
            zip(lefts, rights)
            if kind == "equal"
            else [*zip(lefts, repeat(None)), *zip(repeat(None), rights)]
        )
    # The members of an irregular or repeated group can come in any order, so there a term also matches out of turn.
    unmatched = {
        own.label: place for place, (own, other) in enumerate(pairs) if not other
    }
    for place, (own, other) in enumerate(pairs):
        if not own and (partner := unmatched.get(other.label)) is not None:
            if _is_irregular(other) or other.repeated or pairs[partner][0].repeated:
                pairs[partner], pairs[place] = (
                    pairs[unmatched.pop(other.label)][0],
                    other,
                ), (None, None)
    return [pair for pair in pairs if any(pair)]


def _matching_label(term: Term, shared: set[str]) -> str:
    """Some sites make up a class name for every page. Such a box matches by its shape, to keep wrappers small."""
    is_one_off = (
        term.label not in shared
        and "." in name_of(term)
        and (term.pages == 1 or term.renamed)
    )
    return (
        f"{term.tag} {term.role} {term.children[0].tag}" if is_one_off else term.label
    )


def _is_irregular(term: Term) -> bool:
    """Prose, and the named blocks that pages are put together from, recur in no fixed order."""
    return term.tag in PROSE_TAGS or "." in name_of(term)


def _append_and_collapse(sequence: list[Term], term: Term, merge: MergeFn) -> None:
    """Add a term. If the sequence now ends in two copies of some terms, they become one repeated group.

    Where an irregular term recurs, all since its first occurrence is one repeated group of optional terms.
    """
    for length in range(1, len(sequence) + 1):
        if sequence[-length].label != term.label:
            continue
        split = len(sequence) - length + 1
        group = sequence[max(split - length, 0) : split]
        copy = [*sequence[split:], term]
        if _labels(group) == _labels(copy):
            del sequence[split:]
            for first, second in zip(group, copy):
                merge(first, second, True)
            return _mark_repeated(group)
        if _is_irregular(term):
            merge(sequence[-length], term, True)
            return _mark_repeated(sequence[-length:], optional=True)
    sequence.append(term)


def _mark_repeated(group: list[Term], optional: bool = False) -> None:
    group[0].repeated = True
    for term in group[1:]:
        term.repeated, term.joined, term.optional = (
            True,
            True,
            term.optional or optional,
        )


def expression(wrapper: Term) -> str:
    """The wrapper for people to read, such as `<h1>#slot</h1> (<p>#slot</p>)+ <footer>#constant</footer>?`."""
    spelt = {}
    for term in reversed(list(wrapper.walk())):
        groups: list[list[Term]] = []
        for child in term.children:
            if not (child.joined and groups):
                groups.append([])
            groups[-1].append(child)
        members = (" ".join(map(spelt.pop, group)) for group in groups)
        inner = " ".join(
            f"({terms})+" if group[-1].repeated else terms
            for group, terms in zip(groups, members)
        )
        text = "#constant" if term.is_constant() else "#slot"
        spelt[term] = (
            text if term.tag == TEXT_TAG else f"<{term.tag}>{inner}</{term.tag}>"
        ) + "?" * term.optional
    return inner


def dumps(wrapper: Term) -> str:
    """The wrapper without its blocks."""
    return json.dumps(
        [[len(term.children), *_stored_fields(term)] for term in wrapper.walk()],
        separators=(",", ":"),
    )


def dump_blocks(page: Term) -> str:
    return json.dumps(
        [term.blocks for term in page.walk()], ensure_ascii=False, separators=(",", ":")
    )


def loads(stored: str, blocks: str | None = None) -> Term:
    entries, finished = json.loads(stored), []
    for (n_children, *values), own in zip(
        reversed(entries), reversed(json.loads(blocks)) if blocks else repeat(())
    ):
        finished.append(
            Term(*values, list(own), [finished.pop() for _ in range(n_children)])
        )
    return finished.pop()
