"""Tests for licence detection. All repositories, names and notices are synthetic."""

import math
import re
import textwrap
from collections import Counter
from functools import cache
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from termgrid.llm import licences
from termgrid.llm.licence_templates import (
    GRANTS,
    LICENCE_NAMES,
    RIGHTS_RESERVED,
    TEMPLATES,
    FULL_TEXTS,
)
from termgrid.llm.licence_vectors import TemplateVectors
from tests.llm.samples import generate_text, run_concurrently, with_conflicting_columns

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
MIT = f"MIT License\n\nCopyright (c) 2020 Ann Ash\n\n{GRANTS['MIT']}\n\n{DISCLAIMER}"


def header(licence, comment_prefix="# "):
    lines = [
        "Copyright 2019 The Example Authors.",
        "All rights reserved.",
        "",
        *GRANTS[licence].splitlines(),
    ]
    return (
        "".join(f"{comment_prefix}{line.strip()}\n" for line in lines) + "\nimport os\n"
    )


# Each case is (repo, path, text, expected licence, path of the file that declares it).
CASES = [
    ("a", "LICENSE", MIT, "MIT", "LICENSE"),
    ("a", "src/deep/down/main.py", "print(1)", "MIT", "LICENSE"),
    ("a", "src/gnu.py", header("GPL-3.0"), "GPL-3.0", "src/gnu.py"),
    ("a", "src/old.c", header("GPL-2.0", "// "), "GPL-2.0", "src/old.c"),
    (
        "a",
        "src/lesser.c",
        f"/*\n{header('LGPL-2.1', ' * ')}*/",
        "LGPL-2.1",
        "src/lesser.c",
    ),
    ("a", "src/three.py", header("BSD-3-Clause"), "BSD-3-Clause", "src/three.py"),
    ("a", "src/two.py", header("BSD-2-Clause"), "BSD-2-Clause", "src/two.py"),
    (
        "a",
        "src/tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\nfn main() {}",
        "MPL-2.0",
        "src/tag.rs",
    ),
    (
        "a",
        "src/license.py",
        "def check_license(key):\n    return permission_of(key)",
        "MIT",
        "LICENSE",
    ),
    (
        "a",
        "vendor/lib/COPYING.txt",
        GRANTS["Apache-2.0"],
        "Apache-2.0",
        "vendor/lib/COPYING.txt",
    ),
    ("a", "./vendor//lib/x/y.js", "", "Apache-2.0", "vendor/lib/COPYING.txt"),
    ("a", "vendor/library/y.js", None, "MIT", "LICENSE"),
    ("a", "secret/LICENCE", "Ask us first.", "NOASSERTION", "secret/LICENCE"),
    (
        "a",
        "secret/plan.txt",
        "A driving licence is required.",
        "NOASSERTION",
        "secret/LICENCE",
    ),
    (
        "a",
        "book.txt",
        f"{generate_text(1, 200_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "book.txt",
    ),
    (
        "a",
        "photo.txt",
        "© 2021 Bo Birch. All rights reserved.",
        RIGHTS_RESERVED,
        "photo.txt",
    ),
    ("a", None, "no path", "MIT", "LICENSE"),
    (
        "a",
        "src/later.c",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "GPL-2.0",
        "src/later.c",
    ),
    (
        "a",
        "src/sold.go",
        f"// SPDX-License-Identifier: BUSL-1.1\n\n{header('MIT')}",
        "NOASSERTION",
        "src/sold.go",
    ),
    (
        "a",
        "src/dual.rs",
        "// SPDX-License-Identifier: MIT OR SSPL-1.0",
        "NOASSERTION",
        "src/dual.rs",
    ),
    (
        "a",
        "src/older.c",
        header("GPL-2.0").replace("version 2", "version 7"),
        "NOASSERTION",
        "src/older.c",
    ),
    (
        "a",
        "src/own.py",
        "# This work is licensed under the Frobnitz License",
        "NOASSERTION",
        "src/own.py",
    ),
    (
        "a",
        "src/paid.py",
        "# All rights reserved.\n# Licensed under the Pay Us License 2",
        "NOASSERTION",
        "src/paid.py",
    ),
    (
        "a",
        "sa.md",
        f"It is licensed under {LICENCE_NAMES['CC-BY-NC-SA-4.0'][1]}.",
        "CC-BY-NC-SA-4.0",
        "sa.md",
    ),
    (
        "a",
        "nd.md",
        f"It is licensed under {LICENCE_NAMES['CC-BY-NC-ND-4.0'][1]}.",
        "CC-BY-NC-ND-4.0",
        "nd.md",
    ),
    ("a", "docs/terms.txt", FULL_TEXTS["MPL-1.1"], "MPL-1.1", "docs/terms.txt"),
    (
        "a",
        "net/COPYING",
        FULL_TEXTS["GPL-3.0"].replace("GNU G", "GNU AFFERO G"),
        "AGPL-3.0",
        "net/COPYING",
    ),
    (
        "a",
        "art/LICENSE",
        f"{generate_text(2, 300)}\nLicensed under CC BY 4.0.",
        "CC-BY-4.0",
        "art/LICENSE",
    ),
    (
        "a",
        "biz/LICENSE",
        f"{generate_text(3, 300)}\nChange License: Apache License, Version 2.0",
        "NOASSERTION",
        "biz/LICENSE",
    ),
    (
        "a",
        "tool/LICENSE",
        f"{generate_text(4, 20)}\nReleased under the ISC License.",
        "ISC",
        "tool/LICENSE",
    ),
    ("b", "brief.txt", "Komm doch mit.\nMit.", None, None),
    ("b", "src/main.py", "print(1)", None, None),
    ("c", "LICENSE-B", MIT, "MIT", "LICENSE-B"),
    ("c", "LICENSE-A", MIT, "MIT", "LICENSE-A"),
    ("c", "tie.py", "", "MIT", "LICENSE-A"),
    (None, "UNLICENSE", GRANTS["Unlicense"], "Unlicense", "UNLICENSE"),
    (None, "x/y", "", "Unlicense", "UNLICENSE"),
]
CUSTOM_TEMPLATES = [(f"L{n % 5}", generate_text(n, 14)) for n in range(8)]


def generate_files():
    """Yield files with random paths. Each line is noise or a `CUSTOM_TEMPLATES` entry with some words replaced."""
    rng = Random(4)

    def generate_line():
        words = (
            rng.choice(CUSTOM_TEMPLATES)[1].split() if rng.random() < 0.3 else [""] * 9
        )
        keep_rate = rng.random()
        return " ".join(
            (
                word
                if word and rng.random() < keep_rate + 0.3
                else generate_text(rng.random(), 1)
            )
            for word in words
        )

    for doc_id in range(300):
        directories = rng.choices("xy", k=rng.randint(0, 4))
        filename, n_lines = (
            (f"LICENSE-{doc_id}", 1) if doc_id % 8 == 0 else (f"{doc_id}.txt", 3)
        )
        yield doc_id, rng.choice("ab"), "/".join([*directories, filename]), "\n".join(
            generate_line() for _ in range(n_lines)
        )


@pytest.fixture(scope="module")
def runs(spark):
    rows = [(n, *case[:3]) for n, case in enumerate(CASES)] + [
        (0, *CASES[0][:3]),
        (None, *CASES[2][:3]),
    ]
    files = with_conflicting_columns(
        spark.createDataFrame(rows, FILES_SCHEMA),
        "licence file directory passages score own",
    )
    synthetic_files = spark.createDataFrame(generate_files(), FILES_SCHEMA)
    return run_concurrently(
        scan=lambda: licences.scan_licences(files).collect(),
        empty=lambda: licences.scan_licences(files.limit(0)).collect(),
        made_up=lambda: licences.scan_licences(
            synthetic_files, CUSTOM_TEMPLATES
        ).collect(),
    )


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[str(case[1]) for case in CASES]
)
def test_file_uses_own_licence_or_inherits_from_nearest_ancestor(runs, number):
    _, path, _, licence, stated_in = CASES[number]
    origin = "none" if licence is None else "own" if stated_in == path else "inherited"
    actual = {
        (row.licence, row.origin, row.stated_in)
        for row in runs["scan"].result()
        if row.doc_id == number
    }
    assert actual == {(licence, origin, stated_in)}


def test_scan_handles_duplicate_rows_null_ids_and_empty_table(runs):
    counts = Counter((row.doc_id, row.licence) for row in runs["scan"].result())
    assert (counts[0, "MIT"], counts[None, "GPL-3.0"], counts.total()) == (
        2,
        1,
        len(CASES) + 2,
    )
    assert runs["empty"].result() == []


@cache
def unit_vector(text):
    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    licence_freq = Counter(
        term
        for _, term in {
            (name, term)
            for name, template in CUSTOM_TEMPLATES
            for term in count_terms(template)
        }
    )
    weights = {
        term: (1 + math.log(tf)) * (1 + math.log(5 / licence_freq.get(term, 5)))
        for term, tf in count_terms(text).items()
    }
    return {
        term: weight / math.hypot(*weights.values()) for term, weight in weights.items()
    }


def reference_licence_statements(path, text):
    """Yield candidate statements by comparing every passage with every template. The smallest takes precedence."""
    is_licence_file = "LICENSE" in path
    for vector in map(
        unit_vector, [text] if is_licence_file else [text, *text.split("\n")]
    ):
        ranked = sorted(
            (
                round(
                    sum(
                        weight * vector.get(term, 0)
                        for term, weight in template_vector.items()
                    ),
                    6,
                ),
                len(template_vector),
                name,
            )
            for name, template_vector in (
                (name, unit_vector(template)) for name, template in CUSTOM_TEMPLATES
            )
        )
        cosine, n_terms, name = ranked[-1]
        is_unambiguous = all(
            other_name == name or cosine >= other_cosine + 0.01
            for other_cosine, _, other_name in ranked
        )
        if is_unambiguous and cosine >= (0.8 if is_licence_file else 0.6):
            yield 1, -n_terms, -cosine, name, path
        elif is_licence_file or cosine >= 0.6:
            yield 2, -n_terms * (cosine >= 0.6), 0, "NOASSERTION", path


def test_scan_with_custom_templates_matches_reference_implementation(runs):
    files = [
        (*file[:3], min(reference_licence_statements(*file[2:]), default=None))
        for file in generate_files()
    ]
    expected = {}
    for doc_id, repo, path, statement in files:
        while not statement and path:
            path = path.rpartition("/")[0]
            candidates = (
                candidate
                for _, r, p, candidate in files
                if (r, p.rpartition("/")[0]) == (repo, path) and "LICENSE" in p
            )
            statement = min(candidates, default=None)
        expected[doc_id] = (
            (*statement[3:], -statement[2]) if statement else (None, None, None)
        )
    assert {
        row.doc_id: (row.licence, row.stated_in, row.score)
        for row in runs["made_up"].result()
    } == expected
    assert len({licence for licence, *_ in expected.values()}) >= 6


def detect_licence(text, templates):
    matches = TemplateVectors(templates, licences.MIN_COSINE).matches(
        pa.array([text]), np.array([True])
    )
    return next((match.licence for _, match in matches), "NOASSERTION")


@pytest.mark.parametrize("licence", FULL_TEXTS)
def test_detects_reflowed_licence_text_without_appendix(licence):
    paragraphs = (
        FULL_TEXTS[licence].partition("END OF TERMS AND CONDITIONS")[0].split("\n\n")
    )
    reflowed = (
        textwrap.fill(" ".join(paragraph.replace('"', "”").split()), 50)
        for paragraph in paragraphs
    )
    assert (
        detect_licence(
            "\n\n".join(["Copyright (c) 2020 Ann Ash", *reflowed]), TEMPLATES
        )
        == licence
    )


@pytest.mark.parametrize(
    "licence", [name for name in FULL_TEXTS if not name.startswith("BSD")]
)
def test_licence_without_template_does_not_match_similar_licence(licence):
    other_templates = [template for template in TEMPLATES if template[0] != licence]
    assert detect_licence(FULL_TEXTS[licence], other_templates) == "NOASSERTION"
