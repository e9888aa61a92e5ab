from castellan.llm import licenses

SCHEMA = "path STRING, text STRING, dir STRING, score INT"

# Made-up files of a source tree.
FILES = [
    ("a/LICENSE", "Released under the MIT License.", "MIT", "stated", None),
    ("a/one.py", "x = 1", "MIT", "inherited", "a"),
    ("a/b/two.py", "words\n" * 3000 + "Licensed under CC BY-NC 4.0.\nmore", "CC-BY-NC-4.0", "stated", None),
    ("a/b/c/three.py", "", "MIT", "inherited", "a"),
    ("a/d/COPYING.txt", "intro\n\nThis work is licensed under the GNU General Public License, version 3.", "GPL-3.0", "stated", None),
    ("a/d/e/four.py", None, "GPL-3.0", "inherited", "a/d"),
    ("ab/five.py", "This work is free and the general version of it is public", None, "none", None),
    ("six.py", "A license to print money", None, "none", None),
    ("f/LICENSE", "All rights reserved", None, "none", None),
    ("f/seven.py", "licensed under the apache license version 2.0", "Apache-2.0", "stated", None),
    (None, "Released under the MIT License.", "MIT", "stated", None),
    (None, "nothing", None, "none", None),
]


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([(p, t, "x", 1) for p, t, *_ in [*FILES, FILES[1]]], SCHEMA)
    rows = licenses.file_licenses(files).collect()
    assert len(rows) == len(FILES) + 1
    found = {(r.path, r.license, r.origin, r.license_dir) for r in rows}
    assert found == {(path, name, origin, where) for path, _, name, origin, where in FILES}
    assert all((r.score is not None) == (r.origin == "stated") for r in rows)
    assert licenses.file_licenses(files.limit(0)).count() == 0


def test_every_template_matches_itself_only():
    matcher = licenses.TemplateMatcher(licenses.TEMPLATES, {}, 1000, licenses.THRESHOLD)
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            found, score = matcher.best(f"before\n{text}\nafter")
            assert found == name and score > 0.999


GNU = """This {} is free software; you can redistribute it and/or
modify it under the terms of the GNU {} as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
CLAUSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_related_licences_are_told_apart():
    families = {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
    notices = {f"CC-{code}-4.0": f"Text under a Creative Commons Attribution{name} 4.0 International License." for code, name in families.items()} | {
        "GPL-1.0": GNU.format("program", "General Public License", "1"),
        "GPL-2.0": GNU.format("program", "General Public License", "2"),
        "GPL-3.0": GNU.format("program", "General Public License", "3"),
        "LGPL-2.1": GNU.format("library", "Lesser General Public License", "2.1"),
        "LGPL-3.0": GNU.format("library", "Lesser General Public License", "3"),
        "AGPL-3.0": GNU.format("program", "Affero General Public License", "3"),
        "BSD-2-Clause": BSD,
        "BSD-3-Clause": BSD + CLAUSE,
    }
    for frequencies in ({}, {"2": 700, "3": 700, "1": 700, "the": 990, "license": 300}):
        matcher = licenses.TemplateMatcher(licenses.TEMPLATES, frequencies, 1000, licenses.THRESHOLD)
        assert {name: matcher.best(f"Copyright 2020\n\n{text}\n\nmore")[0] for name, text in notices.items()} == {name: name for name in notices}


def test_skipped_passages_could_not_have_matched():
    matcher = licenses.TemplateMatcher(licenses.TEMPLATES, {"the": 900, "this": 800, "license": 20}, 1000, licenses.THRESHOLD)
    common = {t for _, w in matcher.templates for t in w} - matcher.telling
    mine = matcher.weights(" ".join(sorted(common)))
    assert all(sum(w * mine.get(t, 0) for t, w in theirs.items()) < matcher.threshold for _, theirs in matcher.templates)


def test_unknown_versions_are_no_licence():
    matcher = licenses.TemplateMatcher(licenses.TEMPLATES, {}, 1000, licenses.THRESHOLD)
    for text in (GNU.format("program", "General Public License", "9"), "Licensed under CC BY-SA 2.5.", "This work is licensed under the GNU General Public License."):
        assert matcher.best(text) == (None, None)
