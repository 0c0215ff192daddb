"""Conversations as windows of formatted text with a loss mask.

A window holds whole turns.  Running sums of the turns' words cut a
conversation into spans; each window repeats the system turn and the last
turns before its span as context.  Only assistant texts that are new in a
window are under its loss mask, so each is learnt once.

A turn reads ``### role: text</turn>`` and a line break.  A backslash splits
control strings that stand inside roles and texts, and is itself doubled, so
the turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, AFTER_ROLE, END = "### ", ": ", "</turn>"
_WORD = r"[^\x20\x09-\x0D]+"
_ESCAPES = [("\\", "\\\\"), (END, "<\\/turn>"), (HEAD, "#\\## ")]
_ROLE_ESCAPE = (AFTER_ROLE, ":\\ ")


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column, role: bool = False) -> Column:
    """The text with its control strings split by backslashes."""
    return _replaced(text, _ESCAPES + [_ROLE_ESCAPE] * role)


def unescape(text: Column, role: bool = False) -> Column:
    """The text that ``escape`` was given."""
    return _replaced(text, [(new, old) for old, new in reversed(_ESCAPES + [_ROLE_ESCAPE] * role)])


def format_windows(turns: DataFrame, budget: int = 512, history: int = 64, learnt: str = "assistant") -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``n_repeated`` (turns
    at its start that an earlier window has) and ``loss`` (start and length in
    code points of each text to learn).  New turns of a window have at most
    ``budget`` words less ``history``, or are one longer turn; the repeated
    turns before them have at most ``history`` words, besides the system turn
    that opens the conversation.

    Turns are ordered by number, ties by role and text, nulls first; repeated
    rows stay.  Null roles and texts are empty; turns of a null ``conv_id``
    form one conversation.  Other columns are ignored.
    """
    room = max(1, budget - history)
    half = max(1, room // 2)
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumns({"n": F.row_number().over(talk), "words": F.regexp_count("text", F.lit(_WORD))})
    ordered = Window.partitionBy("conv_id").orderBy("n")
    upto = F.sum("words").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    whole = Window.partitionBy("conv_id")
    fits = F.sum("words").over(whole) <= room
    longest = F.coalesce(F.max(F.when(F.col("words") <= half, F.col("words"))).over(whole), F.lit(0))
    # Spans end where the running sum passes a multiple of the room less the conversation's longest turn, since the
    # turn at the start of a span may lie across such a multiple.  Turns of over half the room stand alone.
    step = F.when(fits, 0).otherwise(F.floor(F.col("upto") / F.greatest(room - longest, F.lit(1))))
    rows = rows.withColumns({"upto": upto, "fits": fits}).withColumn("step", step)
    alone = (F.col("words") > half) & ~F.col("fits")
    cut = (F.col("step") != F.lag("step").over(ordered)) | alone | F.lag(alone).over(ordered)
    rows = rows.withColumn("cut", F.coalesce(cut, F.lit(False)).cast("int"))
    rows = rows.withColumn("window", F.sum("cut").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    opens = (F.col("n") == 1) & (F.col("role") == "system")
    span = Window.partitionBy("conv_id", "window")
    rows = rows.withColumns({
        "span_end": F.max("upto").over(span),
        "last": F.max("window").over(Window.partitionBy("conv_id")),
        "piece": F.concat(F.lit(HEAD), escape(F.col("role"), True), F.lit(AFTER_ROLE), escape(F.col("text")), F.lit(END + "\n")),
    })
    recent = F.col("span_end") - F.col("upto") + F.col("words") <= history
    again = (
        F.when(opens, F.sequence(F.col("window"), F.col("last")))
        .when(recent & (F.col("window") < F.col("last")), F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    shown = rows.withColumn("shown", F.explode(again)).withColumn("repeated", F.col("shown") > F.col("window"))
    inside = Window.partitionBy("conv_id", "shown").orderBy("n")
    offset = F.coalesce(F.sum(F.length("piece")).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    body = F.length(escape(F.col("text")))
    start = offset + F.length("piece") - body - len(END) - 1
    target = (F.col("role") == learnt) & ~F.col("repeated")
    shown = shown.withColumn("target", F.when(target, F.struct(start.alias("start"), body.cast("long").alias("length"))))
    part = F.array_sort(F.collect_list(F.struct("n", "piece", "target")))
    return (
        shown.groupBy("conv_id", F.col("shown").alias("window"))
        .agg(part.alias("parts"), F.sum(F.col("repeated").cast("int")).alias("n_repeated"))
        .select(
            "conv_id",
            "window",
            F.array_join(F.col("parts.piece"), "").alias("text"),
            "n_repeated",
            F.array_compact("parts.target").alias("loss"),
        )
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """Per window, its new turns as ``turns`` (role, text) and the texts under its mask as ``learnt``."""
    parts = F.split("text", END + "\n", -1)
    new = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - F.col("n_repeated") - 1)

    def turn(part: Column) -> Column:
        colon = F.instr(part, AFTER_ROLE)
        role = F.substring(part, len(HEAD) + 1, colon - len(HEAD) - 1)
        return F.struct(
            unescape(role, True).alias("role"),
            unescape(F.substring(part, colon + len(AFTER_ROLE), F.length(part))).alias("text"),
        )

    def masked(span: Column) -> Column:
        return unescape(F.substring(F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int")))

    return windows.withColumns({"turns": F.transform(new, turn), "learnt": F.transform("loss", masked)})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation, read back from its windows.

    ``n_turns``, ``turns_sha256`` (role, line break, text, line break of each
    turn), ``loss_chars`` and ``loss_sha256`` (the texts under the mask) and
    ``formatted_chars`` (all windows).
    """
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = read_turns(windows).select(
        "conv_id",
        F.size("turns").alias("n"),
        F.length("text").alias("chars"),
        F.struct("window", F.array_join(said, "").alias("said"), F.array_join("learnt", "").alias("learnt")).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    learnt = F.array_join("parts.learnt", "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        "formatted_chars",
    )
