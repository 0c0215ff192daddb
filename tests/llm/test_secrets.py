import hashlib
import random
import re

from regionlens.llm import secrets

SCHEMA = "doc_id bigint, text string, blob string, spans string"
KINDS = ["assign", "access", "hex"]


def texts():
    """Texts with made-up credentials: cut short, run together, between other scripts, and none at all."""
    rng = random.Random(5)
    parts = [
        "token", "Password", "api_key", "APIKEY", "secret", '"', "'", " ", "  ", ":", "=", "é😀", "\n", "AKIA", "AKIAABCDEFGHIJKLMN",
        "0123456789abcdef", "abcdefabcdefabc", "Zz/+_.-9", "longer-than-twelve", "deadbeef" * 5, "-----", "://u:p@h",
    ]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)]
    fixed = ["", None, "token: secret: abcdefghijklmnop", "é password = 'abcdefghijkl'", "AKIA" * 5, "a" * 100_000, "token=abcdefghijkl " * 5000]
    fixed.append("-----BEGIN RSA PRIVATE KEY-----\nMADE/UP+\n-----END RSA PRIVATE KEY-----")
    return fixed + made


def by_hand(text):
    found = []
    for order, (kind, rule) in enumerate(secrets.RULES.items()):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group]) >= rule.least:
                found.append((match.start(), order, kind, match.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_spans_of_every_row_equal_a_plain_search(spark, tmp_path):
    rows = [(n % 300 if n != 9 else None, text, "clash", None) for n, text in enumerate(texts() + texts()[:20])]
    found = secrets.summarize(secrets.scan(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/ledger"), KINDS).collect()
    expected = []
    for key, text, *_ in rows:
        spans = by_hand(text)
        base = [span for span in spans if span.split(":")[0] in KINDS]
        counts = [sum(span.startswith(f"{kind}:") for span in base) for kind in KINDS]
        expected.append((key, *counts, hashlib.sha256(",".join(base).encode()).hexdigest(), ",".join(spans)))
    order = lambda row: (row[0] is None, *map(str, row))
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_a_blob_is_searched_once_with_each_rule(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    versions = lambda *rows: spark.createDataFrame(list(rows), "path string, text string")
    made_up = "password=abcdefghijklmn"  # a made-up credential
    few = {"hex": secrets.RULES["hex"]}
    first = secrets.scan(versions(("a", made_up), ("b", made_up), ("c", "clean")), ledger, few, key="path").collect()
    assert [row.spans for row in first] == [[], [], []]
    read = lambda: spark.read.parquet(ledger).collect()
    assert len(read()) == 2
    later = secrets.scan(versions(("moved/a", made_up), ("d", "new")), ledger, few, key="path")
    assert later.count() == 2 and len(read()) == 3
    more = few | {"assign": secrets.RULES["assign"]}
    again = {row.path: row.spans for row in secrets.scan(versions(("a", made_up), ("c", "clean")), ledger, more, key="path").collect()}
    assert [span.kind for span in again["a"]] == ["assign"] and again["c"] == []
    added = [row.rules for row in read() if row.rules != [secrets.rule_id("hex", few["hex"])]]
    assert added == [[secrets.rule_id("assign", more["assign"])]] * 2
    # An edited rule no longer counts what its old version found.
    edited = {"assign": secrets.Rule(secrets.RULES["assign"].pattern, group=2, least=20)}
    assert secrets.scan(versions(("a", made_up)), ledger, edited, key="path").first().spans == []


def test_no_rows(spark, tmp_path):
    assert secrets.scan(spark.createDataFrame([], SCHEMA), f"{tmp_path}/ledger").count() == 0
