"""Test license detection and inheritance. The files and their copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from rosterpost.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from rosterpost.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    drop_conflicting_columns,
)
from tests.support import bag

FILES_SCHEMA = "path string, text string"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def test_similarity_matches_tf_idf_cosine(spark):
    def count_terms(text: str) -> Counter:
        return Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower()))

    def vectorize(text: str) -> Counter:
        weights = {
            t: (1 + math.log(n))
            * (1 + math.log((len(TEMPLATES) + 1) / (doc_freq[t] + 1)))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    rng = random.Random(1)
    doc_freq = Counter(term for _, text in TEMPLATES for term in count_terms(text))
    license_vectors = [
        (name, vectorize(text)) for name, text in TEMPLATES if name != RIGHTS_RESERVED
    ]
    texts = [
        " ".join(
            [
                "license",
                generate_text(rng, 1),
                *(word for word in text.split() if rng.random() < 0.8),
            ]
        )
        for _, text in TEMPLATES
    ]
    for row in scan_licenses(
        table(spark, (("a", text) for text in texts), FILES_SCHEMA), min_similarity=0
    ).collect():
        doc_vector = vectorize(row.text)
        similarity, name = max(
            (round(sum(doc_vector[t] * w for t, w in vector.items()), 9), name)
            for name, vector in license_vectors
        )
        assert (row.license, row.similarity) == (name, pytest.approx(similarity))


def test_detects_every_license_in_wrapped_comment(spark):
    def make_source_file(notice: str) -> str:
        lines = [
            "Copyright 2001 Nobody",
            "",
            *textwrap.wrap(" ".join(notice.split()), 70),
        ]
        return (
            "".join(f" * {line}\n" for line in lines)
            + "\n"
            + generate_text(random.Random(2), 500)
        )

    actual = scan_licenses(
        table(
            spark,
            ((name, make_source_file(text)) for name, text in TEMPLATES),
            FILES_SCHEMA,
        )
    )
    assert bag(actual.select("path", "license")) == bag(
        (name, name) for name, _ in TEMPLATES
    )


def test_multi_paragraph_notice_is_matched_as_a_whole(spark):
    def make_source_file(notice: str) -> str:
        clauses = re.split(
            r" (?=\d\. |This software is provided)", " ".join(notice.split())
        )
        header = "#\n".join(
            "".join(f"# {line}\n" for line in textwrap.wrap(clause, 70))
            for clause in clauses
        )
        return f"# Copyright 2001 Nobody\n# All rights reserved.\n#\n{header}\n{generate_text(random.Random(4), 500)}"

    names = ["BSD-2-Clause", "BSD-3-Clause"]
    actual = scan_licenses(
        table(
            spark,
            ((name, make_source_file(LONGEST_TEMPLATES[name])) for name in names),
            FILES_SCHEMA,
        )
    )
    assert bag(actual.select("path", "license")) == bag(zip(names, names))


def test_license_file_title_takes_precedence_over_cited_license(spark):
    title = "   GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007"
    text = f"{title}\n\nSee version 3 of the GNU General Public License.\n\n{generate_text(random.Random(5), 500)}"
    assert (
        scan_licenses(table(spark, [("COPYING.LESSER", text)], FILES_SCHEMA))
        .first()
        .license
        == "LGPL-3.0"
    )


def test_files_inherit_from_the_nearest_licensed_folder(spark):
    filler = generate_text(random.Random(3), 50_000)
    expected = [
        (
            "a/LICENSE.md",
            f"Copyright 2001 Nobody\n\n{LONGEST_TEMPLATES['MIT']}",
            "MIT",
            "license_file",
            None,
        ),
        ("a/b/c/d.txt", "We spoke of the license plate.", "MIT", "inherited", "a/"),
        ("a/b/LICENSE", "Ask us for a license.", "MIT", "inherited", "a/"),
        (
            "a/b/license.py",
            "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
            None,
        ),
        ("a/v/COPYING", LONGEST_TEMPLATES["GPL-2.0"], "GPL-2.0", "license_file", None),
        *[
            ("a/v/w/x.c", text, "GPL-2.0", "inherited", "a/v/")
            for text in EDGE_CASE_TEXTS * 2
        ],
        (
            "a/v/y.c",
            f"All rights reserved.\n{filler}\nReleased under the MIT license",
            "MIT",
            "notice",
            None,
        ),
        ("a/vw/z.c", "", "MIT", "inherited", "a/"),
        (
            "b.c",
            "// SPDX-License-Identifier: GPL-3.0-or-later",
            "GPL-3.0",
            "notice",
            None,
        ),
        ("c.c", "// SPDX-License-Identifier: Zlib", None, "none", None),
        ("ab/z.c", "", None, "none", None),
        ("z.c", "All rights reserved", RIGHTS_RESERVED, "notice", None),
        (None, "", None, "none", None),
        (None, LONGEST_TEMPLATES["ISC"], "ISC", "notice", None),
    ]
    files = with_conflicting_columns(
        table(spark, (row[:2] for row in expected), FILES_SCHEMA), "license"
    )
    assert bag(
        drop_conflicting_columns(scan_licenses(files).drop("similarity"))
    ) == bag(expected)


def test_root_license_is_inherited_and_ties_break_by_name_descending(spark):
    files = [
        ("LICENSE-MIT", LONGEST_TEMPLATES["MIT"]),
        ("LICENSE-ISC", LONGEST_TEMPLATES["ISC"]),
        ("x", ""),
        ("d/e/f", ""),
    ]
    actual = scan_licenses(table(spark, files, FILES_SCHEMA)).filter(
        "origin = 'inherited'"
    )
    assert bag(actual.select("path", "license", "inherited_from")) == bag(
        [("x", "MIT", ""), ("d/e/f", "MIT", "")]
    )


def test_detects_notice_without_license_keyword(spark):
    filler = generate_text(random.Random(6), 200)
    expected = [
        ("LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "license_file"),
        ("a/LICENSE", "CC BY-NC 4.0", "CC-BY-NC-4.0", "license_file"),
        ("a/b.txt", filler, "CC-BY-NC-4.0", "inherited"),
        ("c.txt", f"{filler}\nCC BY-SA 4.0", "CC-BY-SA-4.0", "notice"),
        (
            "d.txt",
            "Copyright Nobody\n\nThis work is released under CC BY-NC-ND 4.0.",
            "CC-BY-NC-ND-4.0",
            "notice",
        ),
        (
            "e.txt",
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            "notice",
        ),
        ("f.txt", "This work is dedicated to the public domain.", "CC0-1.0", "notice"),
        (
            "g.txt",
            f"{filler}\n\nCreative Commons\n\nAttribution-ShareAlike\n\n4.0",
            "CC-BY-SA-4.0",
            "notice",
        ),
    ]
    actual = scan_licenses(table(spark, (row[:2] for row in expected), FILES_SCHEMA))
    assert bag(actual.select("path", "license", "origin")) == bag(
        (row[0], *row[2:]) for row in expected
    )


@pytest.mark.parametrize(
    "templates",
    [
        TEMPLATES,
        [(f"made-up-{n}", generate_text(random.Random(n), 5 * n)) for n in range(1, 9)],
    ],
)
def test_passage_filter_has_no_false_negatives(spark, templates):
    rng = random.Random(7)
    texts = [
        " ".join(
            [
                *(
                    word
                    for word in text.split() * repeats
                    if rng.random() < sample_rate
                ),
                generate_text(rng, rng.randrange(3)),
            ]
        )
        for _, text in templates
        for sample_rate in (0.3, 0.6, 0.9)
        for repeats in (1, 3)
    ]
    files = table(spark, ((str(n), text) for n, text in enumerate(texts)), FILES_SCHEMA)

    def collect_license_matches(min_similarity: float) -> list:
        rows = scan_licenses(files, templates, min_similarity).collect()
        return [row for row in rows if row.license not in (None, RIGHTS_RESERVED)]

    unfiltered = collect_license_matches(0)
    for threshold in (0.7, 0.9):
        expected = [row for row in unfiltered if row.similarity >= threshold]
        assert 0 < len(expected) < len(unfiltered) and bag(
            collect_license_matches(threshold)
        ) == bag(expected)


def test_detects_notice_in_multi_sentence_line(spark):
    filler = generate_text(random.Random(8), 200)
    expected = [
        ("Copyright (c) 2020 Acme Inc. Released under the MIT License.", "MIT", 1.0),
        ("Copyright 2020 Acme Inc. All rights reserved.", RIGHTS_RESERVED, 1.0),
        (
            f"{filler}\nLicensed under the Apache License, Version 2.0. {filler}",
            "Apache-2.0",
            1.0,
        ),
        (f"# ({filler}!) Released under\n# the MIT License. {filler}", "MIT", 1.0),
        ("版权所有。Released under the MIT License。谢谢", "MIT", 1.0),
        (f"{filler}. We spoke of the license plate. {filler}", None, None),
    ]
    actual = scan_licenses(
        table(spark, (("a", row[0]) for row in expected), FILES_SCHEMA)
    )
    assert bag(actual.select("text", "license", "similarity")) == bag(expected)


def test_single_word_in_prose_is_not_detected_as_notice(spark):
    expected = [
        ("a.txt", "Mit oder ohne Zucker?\n\nMit.", None),
        ("b.txt", "Ohne Zucker? MIT! Danke.", None),
        ("c.md", "## License\n\nMIT", "MIT"),
        ("d.txt", "Unlicense", "Unlicense"),
        ("e.txt", "Hello there. Teaware.", "made-up"),
        ("f/LICENSE", "MIT\n\nCopyright 2001 Nobody", "MIT"),
    ]
    actual = scan_licenses(
        table(spark, (row[:2] for row in expected), FILES_SCHEMA),
        [*TEMPLATES, ("made-up", "Teaware")],
    )
    assert bag(actual.select("path", "text", "license")) == bag(expected)
