import os

from sentencepiece import SentencePieceProcessor

from regionlens.llm import pieces
from tests.llm.rows import SCHEMA, documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_pieces_match_the_library_and_decode(spark):
    extra = [(900, "  two  spaces \n\n\nlines 中文字 ０é ", "", "", 0, "", ""), (901, "\n", "", "", 0, "", "")]
    rows = documents() + extra
    library = SentencePieceProcessor(model_file=MODEL)
    encoded = pieces.encode(spark.createDataFrame(rows, SCHEMA), MODEL)
    found = encoded.collect()
    assert sorted(((r.doc_id, r.piece_ids) for r in found), key=repr) == sorted(
        ((r[0], library.encode(r[1] or "")) for r in rows), key=repr
    )
    marked = {r[0] for r in rows if pieces.SPACE in (r[1] or "")}
    assert {r.doc_id for r in found if not r.restored} == marked
    texts = pieces.decode(encoded.select("doc_id", "piece_ids"), MODEL).collect()
    assert sorted(((r.doc_id, r.text) for r in texts if r.doc_id not in marked), key=repr) == sorted(
        ((r[0], r[1] or "") for r in rows if r[0] not in marked), key=repr
    )


def test_no_rows(spark):
    assert pieces.encode(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
