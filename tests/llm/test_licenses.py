import textwrap

import pytest

from regionlens.llm import licenses
from tests.llm.rows import SCHEMA, documents, words


def shingled(text):
    for mark in ".,;:!?\"'()[]<>*#/\\%|-=+~{}":
        text = text.replace(mark, "")
    own = text.lower().split()
    return [tuple(own[i : i + 5]) for i in range(len(own) - 4)]


def expected(text, share=0.8):
    """Notices held by some stretch of the text, by trying every place."""
    own, found = shingled(text or ""), set()
    for name, notice in licenses.NOTICES.items():
        parts = set(shingled(notice))
        if len(parts & set(own)) < share * len(parts):
            continue
        for i in range(len(own)):
            window = own[max(0, i - len(parts) + 1) : i + len(parts)]
            if len(parts & set(window)) >= share * len(parts):
                found.add(name)
                break
    return found


def test_notices_are_found_wherever_they_stand(spark):
    rows = documents()
    for n, notice in enumerate(licenses.NOTICES.values()):
        own = notice.split()
        cut = " ".join(own[1:]) if len(own) > 9 else notice
        changed = " ".join([*own[: len(own) // 2], "other", *own[len(own) // 2 + 1 :]])
        for k, text in enumerate((notice, cut.upper(), changed)):
            around = words(n * 3 + k, 400)
            rows.append((2000 + n * 3 + k, " ".join(around[: n * 50]) + "\n" + text + "\n" + " ".join(around), "", "", 0, "", ""))
    found = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted(((r.doc_id, {own.license for own in r.licenses}) for r in found), key=repr)
    assert got == sorted(((r[0], expected(r[1])) for r in rows), key=repr)
    assert sum(bool(names) for _, names in got) >= 2 * len(licenses.NOTICES)


def test_notices_in_comments_and_whole_licenses(spark):
    wrapped = {
        name: textwrap.wrap(licenses.NOTICES[name], 60)
        for name in ("BSD", "MIT-permission", "MPL-2.0", "ISC", "LGPL-2.1-or-later", "GPL-2.0-or-later", "AGPL-3.0-or-later")
    }
    marks = [("# ", ""), ("//", ""), (" * ", ""), ("-- ", ""), ("/* ", " */"), ("dnl ", ""), ("REM ", ""), ('.\\" ', ""), ("## ", " ##")]
    rows = [("\n".join(a + line + b for line in lines), {name}) for name, lines in wrapped.items() for a, b in marks]
    rows += [(text, {name}) for name, text in licenses.NOTICES.items() if name.endswith("-text")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id int, text string")
    for r in licenses.find_licenses(docs).collect():
        got, wanted = {own.license for own in r.licenses}, rows[r.doc_id][1]
        # A whole license may also quote the notice that it asks for.
        assert got >= wanted if r.doc_id >= len(wrapped) * len(marks) else got == wanted, rows[r.doc_id]
        assert sum(name.endswith("-text") for name in got) <= 1


def test_odd_input(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert licenses.find_licenses(docs).count() == 0
    with pytest.raises(ValueError, match="fewer"):
        licenses.find_licenses(docs, {"x": "too short"})
