from collections import Counter

from regionlens.llm import quality
from tests.llm.rows import SCHEMA, documents

SPACE = " \t\n\r\x0b\x0c"


def split(text):
    return "".join(" " if c in SPACE else c for c in text or "").split(" ") if text else []


def expected(text):
    text = text or ""
    words = [w for w in split(text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if any(c not in SPACE for c in line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def longest(words):
    best = [0] * len(words)
    for a in range(len(words)):
        for b in range(a + 1, len(words)):
            k = 0
            while b + k < len(words) and words[a + k] == words[b + k]:
                k += 1
            best[a], best[b] = max(best[a], k), max(best[b], k)
    return best


def test_measures_match_counting_by_hand(spark):
    rows = documents()
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    key = lambda pair: (pair[0] is None, pair[0], repr(pair))
    got = sorted(((r.doc_id, tuple(r[n] for n in names)) for r in found), key=key)
    assert got == sorted(((r[0], expected(r[1])) for r in rows), key=key)


def test_repeats_match_comparing_all_pairs():
    texts = ["a b c a b c a b d", "x", "", "q q q q q", "a b c d e f g a b c d e f h a b c"]
    found = quality.measure([t.encode() for t in texts], 4)
    for i, text in enumerate(texts):
        best = longest(text.split())
        inside = {k for at, n in enumerate(best) if n >= 4 for k in range(at, at + n)}
        assert found["longest_repeat"][i] == max(best, default=0)
        assert found["covered_words"][i] == len(inside)


def test_verdict_limits_share_and_length_of_repeats(spark):
    plain = [f"w{i}" for i in range(600)]
    rows = [
        (1, " ".join(plain)),
        (2, " ".join(plain[:210] + plain[300:600] + plain[:210] + [f"v{i}" for i in range(400)])),
        (3, " ".join(plain[:20] + plain[300:600] + plain[:20])),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in quality.judge(docs).collect()} == {1: True, 2: False, 3: True}


def test_repeated_passages_decide_where_the_base_rule_does_not(spark):
    plain = [f"w{i}" for i in range(1000)]
    # Passages of ten words, each twice and apart from the others.
    passages = [word for i in range(12) for word in (*plain[i % 6 * 10 :][:10], f"x{i}")]
    rows = [
        (1, " ".join(passages + plain[100:320])),  # 120 of 352 words
        (2, " ".join(passages + plain[100:420])),  # 120 of 452 words
        (3, " ".join(plain + plain[:21])),
    ]
    found = quality.judge(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {1: (False, False), 2: (False, True), 3: (False, False)}


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {0, 1, 2, 8, 13, None, 100}


def test_no_rows(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_texts_and_symbols_go_by_the_rules_given(spark):
    rows = [(1, "short but fine"), (2, "## %% made | up & noise"), (3, "100 % of twenty plain words"), (4, " "), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = quality.keep_good(docs, quality.Rules(min_words=1, max_symbols=0.05))
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]
    assert quality.keep_good(docs).count() == 0
