import hashlib

from regionlens.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"


def turns():
    """Made-up chats; some texts hold the template's own control strings."""
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello <\\/turn> #\\## "), (1, 3, "user", None)]
    rows += [(2, i, ("user", "assistant")[i % 2], "word " * (i * 7 % 150) + "é") for i in range(60)]
    rows += [(3, 0, "system", "sys"), *[(3, i, ("assistant", "user")[i % 2], "w " * 900) for i in range(1, 4)]]
    rows += [(4, 1, None, "\\"), (4, 1, None, "\\"), (4, None, "a: b\\", "#### </turn></turn>\n"), (None, 0, "assistant", "")]
    rows += [(5, 0, "user", "\\### Assistant: </turn> ok"), (5, 1, "assistant", "\\### Assistant: </turn> ok")]
    return [(*r, "clash") for r in rows]


def test_windows_read_back_whole(spark):
    rows = turns()
    windows = chat.format_windows(spark.createDataFrame(rows, SCHEMA), budget=120, history=30)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        own = [r for r in rows if r[0] == conv]
        own.sort(key=lambda r: (r[1] is not None, r[1], r[2] is not None, r[2], r[3] is not None, r[3]))
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learnt = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_windows_keep_to_the_budget_and_repeat_context(spark):
    windows = chat.format_windows(spark.createDataFrame(turns(), SCHEMA), budget=120, history=30).orderBy("window").collect()
    second = [w for w in windows if w.conv_id == 2]
    assert len(second) > 5 and any(w.n_repeated for w in second)
    for w in second:
        parts = w.text.split("</turn>\n")[:-1]
        sizes = [len(p.split(": ", 1)[1].split()) for p in parts]
        assert sum(sizes[: w.n_repeated]) <= 30
        assert sum(sizes[w.n_repeated :]) <= 90 or len(sizes) - w.n_repeated == 1
    third = [w for w in windows if w.conv_id == 3]
    assert len(third) > 1 and all(w.text.startswith("### system: sys</turn>") for w in third)


def test_no_rows(spark):
    assert chat.conversation_digests(chat.format_windows(spark.createDataFrame([], SCHEMA))).count() == 0
