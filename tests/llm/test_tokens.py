import os

from tokenizers import Tokenizer

from regionlens.llm import tokens
from tests.llm.rows import SCHEMA, documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_counts_match_the_library(spark):
    rows = documents()
    plain = Tokenizer.from_file(VOCABULARY)
    found = tokens.count_tokens(spark.createDataFrame(rows, SCHEMA), VOCABULARY, 100).collect()
    expected = []
    for i, text, *_ in rows:
        n = len(plain.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 100))
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in found), key=repr) == sorted(expected, key=repr)
    assert spark.createDataFrame([], SCHEMA).transform(tokens.count_tokens, VOCABULARY).count() == 0


def test_pieces_of_a_long_text_compose():
    own = tokens.transducer(VOCABULARY)
    text = "  Some words,\twith é accents\n\nand averyverylongwordwithoutanyspace <|endoftext|> end ".encode() * 3
    whole = own.count(text)
    assert all(own.count(text, size) == whole for size in (1, 2, 3, 7, 50))
