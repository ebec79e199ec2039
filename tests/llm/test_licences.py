"""Known licences are found however their lines are broken."""

from __future__ import annotations

import os
import re
import textwrap
import time

import pytest

from qsoline.llm import licences

FOLDER = "/usr/share/common-licenses"  # part of Debian
FILES = {"Apache-2.0": "Apache-2.0", "BSD-3-Clause": "BSD", "CC0-1.0": "CC0-1.0", "GPL-1.0": "GPL-1",
         "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.0": "LGPL-2", "LGPL-2.1": "LGPL-2.1",
         "LGPL-3.0": "LGPL-3", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
# The holder is made up for the test.
TEXTS = {"MIT": """Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""", "ISC": """Copyright (c) 2020 Jane Doe

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""}


def _licence(text: str) -> str | None:
    known = {d: name for name, d in licences.LICENCE_DIGESTS.items()}
    return known.get(licences.digest(licences.canonical_text(text)))


@pytest.mark.parametrize("name", licences.LICENCE_DIGESTS)
def test_line_breaks_make_no_difference(name):
    if name in TEXTS:
        text = TEXTS[name]
    elif os.path.exists(f"{FOLDER}/{FILES[name]}"):
        with open(f"{FOLDER}/{FILES[name]}", encoding="utf-8") as f:
            text = f.read()
    else:
        pytest.skip("no copy of the licence on this machine")
    paragraphs = [" ".join(p.split()) for p in re.split(r"\n\s*\n", text)]
    assert _licence(text) == _licence(" ".join(paragraphs)) == name
    for width in (40, 72, 100, 10**6):
        assert _licence("\n\n".join(textwrap.fill(p, width) for p in paragraphs)) == name


def test_notice_after_a_copyright_statement(spark):
    # Holders made up for the test.
    texts = ["Some words.\nCopyright 2020 Jane Doe. All rights reserved.\nMore words.",
             "Copyright Jane Doe\n\nReleased under the MIT License.", "© Jane Doe", "(c) You must retain notices"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan_licences(df).collect()}
    assert got == {0: (None, ["LicenseRef-all-rights-reserved"]), 1: ("MIT", ["MIT"]), 2: (None, []), 3: (None, [])}
    assert licences.canonical_text(texts[3]) == "c you must retain notices"


@pytest.mark.parametrize("filler", ["\n", " ", "-", "\n\n-", ". ", "©. ", "(c) ", "copyright ", "(c):", "x", "Copyright \n\n"])
def test_long_fillers_take_little_time(filler):
    # Made-up texts: a notice between very long stretches of the same characters.
    text = f"copyright{filler * 50_000}\n\nReleased under the MIT License.\n\n{filler * 50_000}"
    started = time.process_time()
    licences.canonical_text(text)
    licences.canonical_lines(text)
    assert time.process_time() - started < 10


def test_copyright_at_the_start_of_a_paragraph():
    # Holders made up for the test.
    want = "some words released under the mit license"
    for gap in ("\n\n", "\n \t\n", "\n\n * ", " *\n *\n\n"):
        text = f"Some words.{gap}Copyright 2020 Jane Doe.{gap}Copyright Jane Doe{gap}Released under the MIT License."
        assert licences.canonical_text(text) == want
    assert licences.canonical_text("Some words. Copyright Jane") == "some words copyright jane"
