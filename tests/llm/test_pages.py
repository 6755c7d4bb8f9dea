"""What readers see of awkward web pages; all pages are made up."""

from __future__ import annotations

import time

import pytest

from cubereport.llm.pages import visible_text


@pytest.mark.parametrize("page, text", [
    ("<p title=Bob's>Hello there, it's me</p><p>after", "Hello there, it's me\n\nafter"),
    ('<p title="a > b" class = \'x"y\' data-x=1/2>a<a href=/x/>b</a>', "ab"),
    ("<p a=\"b>one<p>two", "one\n\ntwo"),
    ("<svg><title>no</title><text>North</text><text>South</text></svg>", "North\nSouth"),
    ("Size <select><option>S<option selected>M<option>L</select> now", "Size M now"),
    ("<select><option>first<option>second</select>", "first"),
    ("<select multiple><option>a<option>b</select>", "a b"),
    ("<object>instead</object><object data=x.png>no</object>", "instead"),
    ("<div style=visibility:hidden>no<b style=visibility:visible>yes</b>no</div>after", "yes\nafter"),
    ("<div style='display:none'>no<b style='visibility:visible'>no</b></div>after", "after"),
    ("<details><summary>More</summary>no<details open>no</details></details>x<details open><summary>Less</summary>yes</details>", "More\nx\nLess\nyes"),
    ("<dialog>no</dialog><dialog open>yes</dialog>", "yes"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  b  c\n   d  e\nf  g"),
    ("<table><tr><td rowspan=2 colspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
    ("<!-->a<!--->b<!-- no --!>c<!no>d</ no>e<?no>f", "abcdef"),
    ("a < b <3 <", "a < b <3 <"),
])
def test_awkward_markup(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("part", ["a<b ", "<div>", "<span>x", "<p><table><td><div>", "<b a='", "<a b=\">", "</script", "<!", "<td colspan=1000>x",
                                  "<td rowspan=9999 colspan=1000>x<tr>", "<script>", "<pre>\n", "<ul><li>", "<option>", "&amp", "<b/"])
def test_time_grows_with_length_only(part):
    """A quarter of a million characters take a moment; by the square of the length they would take minutes."""
    start = time.process_time()
    visible_text(part * (250_000 // len(part)))
    assert time.process_time() - start < 20
