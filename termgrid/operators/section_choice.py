"""The exact search for the most courses that one student can take, for use inside tasks.

An *option* is a bit mask of the minutes of the week that a section takes. A course is a tuple of *parts*, one per class
type, and a part is a tuple of options, of which one must be chosen.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain
from operator import or_

Part = tuple[int, ...]
Courses = dict[str, tuple[Part, ...]]
Choice = dict[str, tuple[int, ...]]


def leanest(options: Iterable[int]) -> Part:
    """The options that do not take all the minutes of another one, which would always do as well."""
    by_last_minute: dict[int, list[int]] = {}
    for option in sorted(set(options)):
        inside = (
            kept for last, kept in by_last_minute.items() if option & last == last
        )
        if all(other & ~option for other in chain.from_iterable(inside)):
            by_last_minute.setdefault(1 << option.bit_length() >> 1, []).append(option)
    return tuple(chain.from_iterable(by_last_minute.values()))


def best_choice(courses: Courses, solved: dict | None = None) -> Choice:
    """For as many courses as possible, one option per part, such that no two share a minute."""
    solved = {} if solved is None else solved
    choice = {}
    for rivals in _conflict_components(courses):
        if (key := frozenset(rivals.items())) not in solved:
            solved[key] = _branch_and_bound(rivals, solved)
        choice |= solved[key]
    return choice


def _branch_and_bound(courses: Courses, solved: dict) -> Choice:
    """Take the course with the fewest options in every way, then do without it, as long as more might be gained."""
    best, rest = {}, dict(courses)
    while len(best) < (limit := _upper_bound(rest)):
        code = min(
            rest,
            key=lambda name: (
                max(map(len, rest[name])),
                min(map(min, rest[name])),
                name,
            ),
        )
        for options in _valid_combinations(rest.pop(code)):
            possible = _prune_courses(rest, reduce(or_, options))
            if _upper_bound(possible) >= len(best):
                best = max(
                    best, best_choice(possible, solved) | {code: options}, key=len
                )
            if len(best) == limit:
                break
    return best


def _valid_combinations(parts: tuple[Part, ...]) -> Iterator[tuple[int, ...]]:
    """Every choice of one option per part that keeps clear of itself."""
    if not parts:
        yield ()
    elif all(parts):
        for option in parts[0]:
            yield from (
                (option, *others)
                for others in _valid_combinations(
                    _drop_conflicting_options(parts[1:], option)
                )
            )


def _drop_conflicting_options(parts: tuple[Part, ...], taken: int) -> tuple[Part, ...]:
    return tuple(
        tuple(option for option in part if not option & taken) for part in parts
    )


def _prune_courses(courses: Courses, taken: int) -> Courses:
    """The courses that still have an option for each part, with just those options."""
    return {
        code: left
        for code, parts in courses.items()
        if all(left := _drop_conflicting_options(parts, taken))
    }


def _upper_bound(courses: Courses) -> int:
    """Options that end in the same minute clash, so each such minute serves the scarcest part of at most one course."""
    scarcest = [
        min(parts, key=lambda part: (0 in part, len(part)))
        for parts in courses.values()
    ]
    last_minutes = {
        option.bit_length() for part in scarcest for option in part if option
    }
    return min(len(courses), len(last_minutes) + sum(0 in part for part in scarcest))


def _conflict_components(courses: Courses) -> list[Courses]:
    """Split the courses into groups that could never clash with each other."""
    groups: list[tuple[int, Courses]] = []
    for code, parts in courses.items():
        own = reduce(or_, chain.from_iterable(parts))
        touched = [(own, {code: parts}), *(group for group in groups if group[0] & own)]
        groups = [group for group in groups if not group[0] & own]
        groups.append(tuple(reduce(or_, side) for side in zip(*touched)))
    return [members for _, members in groups]
