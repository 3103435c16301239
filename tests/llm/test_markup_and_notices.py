"""Pages of any size and markup, several licenses in one place, and secrets."""

import re
import time

import pytest

from shelfscope.llm import html_text, licenses, pii
from tests.llm.tables import documents

MATCHER = licenses.Matcher(licenses.NOTICES)


@pytest.mark.parametrize("part", ["<a ", '<a ">"', "<a x='>", '<a x=">', "<!-- ", "<b>x ", "</script ", "<script>", "a > <b ", "<? ", "<td>x", "&lt", "<ul><li>"])
def test_time_grows_with_the_length_of_the_page(part):
    began = time.perf_counter()
    html_text.visible_text(part * (1_000_000 // len(part)))
    assert time.perf_counter() - began < 30


def test_unfinished_markup_is_text_or_nothing():
    for page, shown in {"a <b": "a <b", "a <!-- b": "a", "a <!-- b > c": "a", "x<!-- > -->y": "xy", "<a \">\"<a \">\">z": "z", "1 < 2 > 1": "1 < 2 > 1",
                        "<script>a</scripts>b</script >c": "c", "<script>a": "", "a</>b": "a</>b", "<p>a</p": "a</p"}.items():
        assert html_text.visible_text(page) == shown, page


def test_drawings_show_their_text():
    assert html_text.visible_text("<svg><title>t</title><defs><text>no</text></defs><text>Sales</text></svg>") == "Sales"


def test_wide_cells_are_not_padded_in_every_row():
    page = "<table><tr><td>" + "w" * 50_000 + "<td>b" + "<tr><td>a<td>b" * 20_000 + "</table>"
    assert len(html_text.visible_text(page)) < 200_000


def names(text):
    return [row[2] for row in licenses.notices(text, MATCHER)]


def test_every_license_of_a_line_is_named():
    assert names("Licensed under the MIT License. Images are licensed under CC BY 4.0.") == ["MIT", "CC-BY-4.0"]
    assert names("SPDX-License-Identifier: MIT OR Apache-2.0") == ["MIT", "Apache-2.0"]
    assert names("Licensed under either of Apache License, Version 2.0 or MIT license at your option.") == ["Apache-2.0", "MIT"]
    text = "Licensed under the MIT License. Images are licensed under CC BY 4.0."
    assert ["CC BY 4.0" in text[a:b] for a, b, *_ in licenses.notices(text, MATCHER)] == [False, True]


def test_a_usual_header_is_one_notice():
    header = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
    assert names(header) == ["Apache-2.0"]


def test_clauses_count_however_far_they_are():
    text = licenses.BSD_TEXT + " provided that the conditions are met.\n" + "1. Keep this.\n" * 1000 + "2. Neither the name may be used to endorse products.\n"
    assert names(text) == ["BSD-3-Clause"]
    assert names(licenses.BSD_TEXT + ".\nthe possibility of such damage.\n\nNeither the name of this town is known.")[0] == "BSD-2-Clause"


def test_notices_in_very_long_lines_are_found():
    filler = "Some words about fishing and a warranty. " * 500
    assert names(filler + "Released under the MIT License. " + filler) == ["MIT"]


def test_secrets_are_told_from_other_values(spark):
    value = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    rows = {f'token = "{value}"': [value], f"API_KEY: {value}, next": [value], f"authorization: Bearer {value}": [value], f"'password':'{value}'": [value],
            f"commit {value}": [], "token = aaaaaaaaaaaaaaaaaaaaaaaa1": [], "password = internationalization": [], "key = 12345678901234567890": [],
            "token = short1": [], None: [], f"é token={value} and secret={value[::-1]}": [value, value[::-1]], "token=" + "a1" * 100_000: []}
    found = {r.doc_id: r.pii for r in pii.find_pii(documents(spark, list(enumerate(rows)))).collect()}
    for i, (text, wanted) in enumerate(rows.items()):
        assert [text[s.start:s.end] for s in found[i] if s.kind == "secret"] == wanted, re.sub(r"(.{80}).*", r"\1", text or "")
