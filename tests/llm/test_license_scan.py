"""Licence notices as people write them, in small texts made up for the test."""

import random
import textwrap

from dimflow.llm.license_scan import TEMPLATES, TemplateMatcher, align, find_licenses


def found(text):
    return [(notice.license, text[notice.start : notice.end]) for notice in TemplateMatcher().notices(text)]


def test_every_template_is_found_however_it_is_wrapped():
    for license_, _, text in TEMPLATES:
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(text, 40))
        for notice in (text, wrapped, text.upper()):
            assert [name for name, _ in found(f"Some words before.\n{notice}\nAnd after it.")] == [license_], notice


def test_a_line_may_hold_several_notices():
    text = "Released under the MIT License. The pictures are by others. Licensed under CC BY 4.0. All rights reserved."
    assert found(text) == [("MIT", "Released under the MIT License"), ("CC-BY-4.0", "Licensed under CC BY 4.0"), ("all-rights-reserved", "All rights reserved")]


def test_a_changed_notice_after_other_prose_has_its_differences():
    text = f"{'this is prose ' * 50}. This project is licensed under the GNU General Public License, version 3. {'more of this ' * 50}"
    (notice,) = TemplateMatcher().notices(text)
    assert (notice.license, sorted(notice.differences)) == ("GPL-3.0", ["+project", "-work"])


def test_talk_about_licences_is_no_notice():
    assert found("The licence to fish was dear. An MIT license plate hung there. We compared the Apache License 2.0 with others.") == []


def test_alignment_costs_as_much_as_the_best_stretch():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j - 1] + (x != y), above[j] + 1, row[j - 1] + 1))
        return row[-1]

    pick = random.Random(0)
    for _ in range(100):
        own, words = pick.choices("abc", k=pick.randint(1, 5)), pick.choices("abc", k=pick.randint(0, 8))
        start, end, _ = align(own, words)
        assert distance(own, words[start:end]) == min(distance(own, words[i:j]) for i in range(len(words) + 1) for j in range(i, len(words) + 1))


def test_rows_without_text_have_no_notice(spark):
    long_text = "word " * 300_000 + "\nAll rights\nreserved."
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, long_text, "x"), (3, long_text, "x"), (None, "All rights reserved", "x")], "doc_id int, text string, line string")
    result = sorted((r.doc_id or 0, r.line, r.notice) for r in find_licenses(rows).collect())
    assert result == [(0, 0, "All rights reserved"), (3, 1, "All rights\nreserved"), (3, 1, "All rights\nreserved")]
