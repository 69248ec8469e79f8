"""Chat formatting: conversations become training windows within a token budget.

Running sums of turn tokens cut a conversation into spans that begin and end at
turns. Every window starts with the conversation's system turn, repeats as much
of the preceding turns as the history budget allows, and then holds its span.
The loss mask covers the assistant texts of the span only, so a turn that is
repeated as history is never learned twice.

A turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed. Control strings inside roles and texts are escaped with a
backslash, which :func:`unescape` undoes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 2048
HISTORY = 512
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash, then part ``<|`` with one, so no control string remains."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    joined = F.replace(text, F.lit("<\\|"), F.lit("<|"))
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def turn_tokens(role: Column, text: Column) -> Column:
    """Estimated tokens of a turn: one for four characters, and four for its control strings."""
    return F.ceil((F.length(role) + F.length(text)) / 4) + 4


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as budgeted windows.

    Returns one row per window:

    - conv_id, window (from 0)
    - text: the formatted window
    - new_from: character position in ``text`` where the window's own span begins;
      all before it is the repeated system turn and history
    - mask: the (start, length) ranges of characters to learn from, in order

    A window holds at most ``budget`` tokens, except that a system turn or a single
    turn beyond its share is kept whole. ``tokens`` names a column with the number
    of tokens of each written turn; without it, or where it is null, the number is
    estimated from the characters. Turns are ordered by their
    number, nulls first, and ties by role and text. Null roles and texts count as
    empty, and line feeds in a role become blanks; null conversation ids form one
    conversation. Repeated rows are
    repeated turns. Only a first turn with the role ``system`` is retained.
    """
    by_conversation = Window.partitionBy("conv_id")
    in_order = by_conversation.orderBy("turn", "role", "text")
    given = F.lit(None) if tokens is None else turns[tokens]
    clean = (
        turns.select("conv_id", "turn", given.cast("long").alias("given"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("counted", F.greatest(F.coalesce("given", turn_tokens(F.col("role"), F.col("text"))), F.lit(1)))
    )
    written = F.concat(F.lit(START), escape(F.replace(F.col("role"), F.lit("\n"), F.lit(" "))), F.lit("\n"), escape(F.col("text")), F.lit(END))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    sized = clean.select(
        "conv_id",
        "place",
        written.alias("written"),
        F.when(F.col("role") == TARGET_ROLE, F.length(escape(F.col("text")))).alias("learn"),
        F.max(F.when(is_system, written)).over(by_conversation).alias("system"),
        F.coalesce(F.max(F.when(is_system, F.col("counted"))).over(by_conversation), F.lit(0)).alias("system_tokens"),
        F.when(is_system, 0).otherwise(F.col("counted")).alias("tokens"),
    )
    # Room for a window's own span: the budget without the system turn and the history.
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(1))
    upto = by_conversation.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = sized.withColumn("room", room).withColumn("end", F.sum("tokens").over(upto)).withColumn("begin", F.col("end") - F.col("tokens"))
    # Turns that begin in the same stretch of ``room`` tokens share a window; a turn that leaves it stands alone.
    stretch = F.floor(F.col("begin") / F.col("room"))
    alone = F.col("end") > (stretch + 1) * F.col("room")
    spanned = summed.withColumn("span", F.struct(stretch.alias("stretch"), alone.alias("alone")))

    # Preceding turns within the history budget, looked up once per turn by their running sum.
    before = by_conversation.orderBy("begin").rangeBetween(-history, -1)
    turn = F.struct("place", "written", "tokens")
    opened = spanned.withColumn("earlier", F.collect_list(turn).over(before)).withColumn(
        "first", F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("place")) == 1
    )
    windows = opened.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct("place", "written", "learn"))).alias("own"),
        F.max("system").alias("system"),
        F.max(F.when(F.col("first"), F.col("earlier"))).alias("earlier"),
    )
    system = F.when(F.col("own")[0]["place"] > 1, F.coalesce("system", F.lit(""))).otherwise(F.lit(""))
    repeated = F.transform(
        F.filter(F.array_sort("earlier"), lambda t: (t["tokens"] > 0) & (t["place"] < F.col("own")[0]["place"])), lambda t: t["written"]
    )
    framed = windows.select(
        "conv_id",
        (F.row_number().over(by_conversation.orderBy("span")) - 1).alias("window"),
        "own",
        F.concat(system, F.array_join(F.coalesce(repeated, F.array().cast("array<string>")), "")).alias("lead"),
    )
    # Start of every own turn in the window's text, as a running sum over the turns.
    mask = F.aggregate(
        "own",
        F.struct(F.length("lead").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("ranges")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(t["written"])).alias("at"),
            F.when(
                t["learn"].isNotNull(),
                F.concat(
                    acc["ranges"],
                    F.array(F.struct((acc["at"] + F.length(t["written"]) - len(END) - t["learn"]).alias("start"), t["learn"].alias("length"))),
                ),
            ).otherwise(acc["ranges"]).alias("ranges"),
        ),
    )["ranges"]
    own = F.array_join(F.transform("own", lambda t: t["written"]), "")
    return framed.select("conv_id", "window", F.concat("lead", own).alias("text"), F.length("lead").alias("new_from"), mask.alias("mask"))


def read_turns(text: Column) -> Column:
    """Turns of a formatted text, as an array of (role, text) in order."""
    parts = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    body = lambda p: F.substring(p, F.lit(1), F.length(p) - len(END))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(body(p).substr(F.instr(p, "\n") + 1, F.length(p))).alias("text"),
        ),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Rebuild each conversation from its windows: its turns, and the text under the loss mask.

    Returns conv_id, turns (array of role and text), learned (string), and
    formatted_chars, the length of all its windows.
    """
    own = read_turns(F.col("text").substr(F.col("new_from") + 1, F.length("text")))
    learned = F.array_join(F.transform("mask", lambda m: unescape(F.col("text").substr(m["start"] + 1, m["length"]))), "")
    parts = windows.select("conv_id", F.length("text").alias("chars"), F.struct("window", own.alias("turns"), learned.alias("learned")).alias("part"))
    return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id",
        F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.array_join(F.transform("parts", lambda p: p["learned"]), "").alias("learned"),
        "formatted_chars",
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and state, from the formatted windows alone, what each conversation holds."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_windows(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
