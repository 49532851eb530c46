"""Test license detection on a synthetic file tree, and cosine similarity against a reference."""

import math
import re
import textwrap
from collections import Counter

import pytest

from quayside.llm.license_templates import HEADERS, RIGHTS_RESERVED
from quayside.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.helpers import assert_same_rows


def make_files_df(spark, rows):
    conflicting_columns = "license string, directory string, passage string"
    return spark.createDataFrame(
        [(*row, *"xyz") for row in rows],
        f"path string, text string, {conflicting_columns}",
    )


def as_comment(header):
    lines = ["Copyright 2020 Mira Holt", "", *textwrap.wrap(header, 60)]
    return "".join(f"# {line}\r\n" for line in lines) + "\nimport os\n"


def test_resolves_license_from_notice_or_nearest_license_file(spark):
    filler = "plain words\n" * 50_000
    tree = [
        (
            "a/LICENSE",
            f"All rights reserved.\n\n{HEADERS['MIT']}",
            "MIT",
            "license_file",
        ),
        ("a/x.py", "x = 1", "MIT", "inherited"),
        ("a/b/c/deep.py", None, "MIT", "inherited"),
        ("a/license.py", "", "MIT", "inherited"),
        (
            "a/talk.txt",
            "The licence of a pub depends on the rights of its owner.",
            "MIT",
            "inherited",
        ),
        (
            "a/end.txt",
            f"{filler}So it ends. Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "notice",
        ),
        ("a/tag.c", "/* SPDX-License-Identifier: GPL-2.0 */", "GPL-2.0", "notice"),
        (
            "a/mine.txt",
            "Copyright 2021 Ines Dorn. All rights reserved.",
            RIGHTS_RESERVED,
            "notice",
        ),
        ("a/v/COPYING.txt", HEADERS["GPL-3.0"], "GPL-3.0", "license_file"),
        ("a/v/w/y.py", "y = 1", "GPL-3.0", "inherited"),
        ("a/odd/licence", "Ask the baker first.", UNRECOGNIZED, "license_file"),
        ("a/odd/z.py", "z = 1", UNRECOGNIZED, "inherited"),
        ("tie/LICENSE-MIT", HEADERS["MIT"], "MIT", "license_file"),
        ("tie/LICENSE-APACHE", HEADERS["Apache-2.0"], "Apache-2.0", "license_file"),
        ("tie/t.rs", "", "Apache-2.0", "inherited"),
        ("ab/beside.py", "", None, "none"),
        ("top.py", "", None, "none"),
        *(
            (f"a/{name}.py", as_comment(text), name, "notice")
            for name, text in HEADERS.items()
        ),
    ]
    files_df = make_files_df(
        spark, [row[:2] for row in [*tree, tree[1], (None, "no path")]]
    )
    assert_same_rows(
        scan_licenses(files_df).select("path", "license", "origin"),
        [(path, *expected) for path, _, *expected in tree],
    )


def test_cosine_similarity_matches_tf_idf_reference(spark):
    templates = [
        ("Red", "red licence for red things"),
        ("Blue", "blue licence for all"),
    ]
    texts = ["a red licence for things", "the licence for blue blue things"]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log(2 / sum(term in doc for doc in corpus)))
            for term, n in count_terms(text).items()
            if any(term in doc for doc in corpus)
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(a, b):
        return sum(
            weight * vectorize(b).get(term, 0) for term, weight in vectorize(a).items()
        )

    corpus = [count_terms(text) for text in dict(templates).values()]
    files_df = make_files_df(
        spark, [("LICENSE", texts[0]), ("own", texts[1]), ("x/heir", "")]
    )
    by_path = {
        row.path: row
        for row in scan_licenses(files_df, templates, min_cosine=0).collect()
    }
    for path, text in [("x/heir", texts[0]), ("own", texts[1])]:
        score, name = max(
            (cosine_similarity(text, template), name) for name, template in templates
        )
        assert (by_path[path].license, by_path[path].cosine) == (
            name,
            pytest.approx(score),
        )
    assert by_path["x/heir"].found_in == "LICENSE"


def detect_licenses_by_text(spark, texts, **options):
    result_df = scan_licenses(
        make_files_df(spark, [(str(n), t) for n, t in enumerate(texts)]), **options
    )
    return {
        texts[int(row.path)]: (row.license, row.cosine) for row in result_df.collect()
    }


def test_detects_reworded_notices_regardless_of_copyright_holder_count(spark):
    # All copyright holders are fictional.
    holders = ", ".join(f"Holder{n} Name{n}" for n in range(50))
    notices = {
        "Copyright (c) 2019 Ines Dorn, licensed under the MIT License.": "MIT",
        f"Copyright 2019 {holders}, licensed under the ISC License.": "ISC",
        "This source code is licensed under the MIT license found in the\n"
        "LICENSE file in the root directory of this source tree.": "MIT",
        "Copyright 2021 Ines Dorn, all rights reserved.": RIGHTS_RESERVED,
        "Copyright Ines Dorn, all rights reserved, licensed under the MIT License.": "MIT",
        "Distributed under the MIT License.": "MIT",
        HEADERS["BSD-3-Clause"].replace(
            "the copyright holder", "Dorn Ltd."
        ): "BSD-3-Clause",
    }
    mit_texts = [
        f"Copyright {n} Holder{n}, licensed under the MIT License."
        for n in range(20_000)
    ]
    baseline = detect_licenses_by_text(spark, [*notices])
    combined = detect_licenses_by_text(spark, [*notices, *mit_texts])
    assert {text: combined[text][0] for text in notices} == notices
    assert {text: combined[text] for text in notices} == baseline
    assert {combined[text][0] for text in mit_texts} == {"MIT"}


def test_detects_wrapped_notices_and_bare_names_without_false_positives(spark):
    filler = "plain words of the text " * 500
    expected = {
        "This work is licensed under\nCC BY-NC 4.0.": "CC-BY-NC-4.0",
        "# This work is licensed under\r\n#\r\n# CC BY-\r\n# ND 4.0": "CC-BY-ND-4.0",
        "Licensed under the GNU General Public License,\nversion 3.": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Available under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        f"{filler} CC BY-SA 4.0 {filler}": "CC-BY-SA-4.0",
        "This work is licensed under": None,
        "SPDX-License-Identifier: EPL-1.0": None,
        "Prices rose by 4.0 percent.": None,
        "They studied at the MIT.": None,
        "Kaffee mit Milch": None,
        "All rights have their limits.": None,
    }
    assert {
        text: name
        for text, (name, _) in detect_licenses_by_text(spark, [*expected]).items()
    } == expected


def test_ignores_license_citations_and_similar_wording(spark):
    # Both texts are synthetic.
    texts = [
        "These rules complement the GNU General Public License, which is meant for software.",
        HEADERS["Apache-2.0"].replace("Apache", "Harbour").replace("apache", "harbour"),
    ]
    assert set(detect_licenses_by_text(spark, texts).values()) == {(None, None)}


def test_custom_templates_match_without_legal_keywords(spark):
    templates = [
        ("Tea", "Do as you please, but bring tea."),
        ("Cake", "Ask the baker first."),
    ]
    text = "x = 1\n# Do as you please,\n# but bring tea."
    assert detect_licenses_by_text(spark, [text], templates=templates) == {
        text: ("Tea", 1.0)
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
