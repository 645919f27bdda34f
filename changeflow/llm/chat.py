"""Conversations as training text, in windows of a bounded number of tokens.

Every turn becomes ``<|role|>text<|end|>``. By prefix sums of the turns' tokens,
each window takes turns as long as they fit; a conversation that fits stays
whole. Each window opens with the conversation's system turn and the last turns of the
window before it, as far as ``history`` tokens go. The loss mask covers what
the assistant says, but not where it is repeated.

All of this is DataFrame functions: windows and aggregates by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = "<|end|>"
#: Signs that are escaped in roles, where | would end them.
IN_ROLES = r"<\[|"
#: Budgets of tokens that are dealt into windows at a time; a window also ends where such a part of a long conversation does.
PART = 256


def escape(text: Column, signs: str = r"<\[") -> Column:
    """Text in which no control string can stand: every < and [ is followed by a backslash, every backslash is doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"([{signs}])", r"$1\\")


def unescape(text: Column, signs: str = r"<\[") -> Column:
    return F.replace(F.regexp_replace(text, rf"([{signs}])\\", "$1"), F.lit("\\\\"), F.lit("\\"))


def turn_tokens(text: Column) -> Column:
    """An estimate that needs no tokenizer: a token for every four bytes, and four for the turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def _first_places(history: int) -> Column:
    """The places of the turns in ``turns`` that begin a window: those that no longer fit into ``room`` with the turns before them."""
    first = F.element_at("turns", 1)
    state = lambda start, base, places: F.struct(start.alias("start"), base.alias("base"), places.alias("places"))

    def step(s: Column, t: Column) -> Column:
        full = (t["stop"] - s["base"] > F.col("room")) & (t["start"] > s["start"])
        return F.when(full, state(t["start"], F.greatest(t["near"], s["start"]), F.concat(s["places"], F.array(t["place"])))).otherwise(s)

    opening = state(first["start"], first["start"] - F.when(F.col("part") > 0, F.lit(history)).otherwise(0), F.array(first["place"]))
    return F.aggregate("turns", opening, step, lambda s: s["places"])


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens=turn_tokens) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns ``conv_id``, ``window`` (ascending, not gapless), ``formatted``,
    ``repeated_turns`` (how many turns at its start repeat earlier ones) and
    ``loss``, the spans of new assistant text in code points.

    Turns follow their number; equal numbers are ordered by role and text, and
    repeated rows stay turns of their own. A null text or role is empty, a null
    conversation id is a conversation. Only a system turn at the very start is
    kept in every window. A turn that leaves no room for its system turn and
    history stands in a window with them alone, over the budget if need be.
    Other columns play no part.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    turns = turns.withColumn("place", F.row_number().over(ordered)).withColumn("size", tokens(F.col("text")).cast("long"))
    turns = turns.withColumn("system", (F.col("place") == 1) & (F.col("role") == "system")).withColumn("own", F.when(F.col("system"), 0).otherwise(F.col("size")))
    turns = turns.withColumn("stop", F.sum("own").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).withColumn("start", F.col("stop") - F.col("own"))
    turns = turns.withColumn("total", F.max("stop").over(whole)).withColumn("room", budget - F.max(F.when(F.col("system"), F.col("size")).otherwise(0)).over(whole))
    turns = turns.withColumn("part", F.floor(F.col("start") / (PART * budget)))
    # where the turns start that a window repeats if it begins with this turn
    near = F.min("start").over(Window.partitionBy("conv_id", "part").orderBy("start").rangeBetween(-history, 0))
    turn = F.struct("place", "start", "stop", near.alias("near"), "role", "text", "system")
    parts = turns.withColumn("t", turn).groupBy("conv_id", "part", "total", "room").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    turns = parts.withColumn("firsts", _first_places(history)).select("conv_id", "total", "firsts", F.explode("turns").alias("t")).select("conv_id", "total", "firsts", "t.*")
    turns = turns.withColumn("window", F.array_max(F.filter("firsts", lambda p: p <= F.col("place")))).drop("firsts")
    window = Window.partitionBy("conv_id", "window")
    turns = turns.withColumn("after", F.max("stop").over(window)).withColumn("next", F.max("place").over(window) + 1)  # where the next window starts
    turns = turns.withColumn("windows", F.when(F.col("system"), F.collect_set("window").over(whole)))

    again = (F.col("after") < F.col("total")) & (F.col("after") - F.col("start") <= history)
    into = F.when(F.col("system"), F.col("windows")).when(again, F.array("window", "next")).otherwise(F.array("window"))
    placed = turns.withColumn("into", F.explode(into)).withColumn("repeated", F.col("into") > F.col("window"))
    opening, body = F.concat(F.lit("<|"), escape(F.col("role"), IN_ROLES), F.lit("|>")), escape(F.col("text"))
    placed = placed.withColumn("opening", opening).withColumn("body", body).withColumn("piece", F.concat("opening", "body", F.lit(END)))
    before = F.sum(F.length("piece")).over(Window.partitionBy("conv_id", "into").orderBy("place")) - F.length("piece")
    placed = placed.withColumn("at", before + F.length("opening"))
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.length("body")).alias("end"))
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece")))
    return placed.groupBy("conv_id", F.col("into").alias("window")).agg(
        F.concat_ws("", F.transform(pieces, lambda p: p["piece"])).alias("formatted"),
        F.count_if("repeated").alias("repeated_turns"),
        F.sort_array(F.collect_list(F.when((F.col("role") == "assistant") & ~F.col("repeated"), span))).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """What each window adds to its conversation: ``turns`` (role, text) and ``learnt``, the texts under its loss mask."""
    parts = F.split("formatted", r"<\|end\|>")
    new = F.slice(parts, F.col("repeated_turns") + 1, F.size(parts) - 1 - F.col("repeated_turns"))
    mark = lambda p: F.instr(p, "|>")
    turns = F.transform(new, lambda p: F.struct(unescape(F.substring(p, F.lit(3), mark(p) - 3), IN_ROLES).alias("role"),
                                                unescape(F.substring(p, mark(p) + 2, F.length(p))).alias("text")))
    learnt = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    return windows.withColumn("turns", turns).withColumn("learnt", learnt)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each from its formatted windows.

    Per conversation: its turns and a digest of them, characters and digest of
    all text under the loss mask, and the characters of its windows.
    """
    read = read_turns(chat_windows(turns))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    parts = read.select("conv_id", "window", F.size("turns").alias("n"), said.alias("said"), F.concat_ws("", "learnt").alias("learnt"), F.length("formatted").alias("chars"))
    ordered = F.sort_array(F.collect_list(F.struct("window", "said", "learnt")))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), ordered.alias("w"), F.sum("chars").alias("formatted_chars"))
    text = lambda field: F.concat_ws("", F.transform("w", lambda w: w[field]))
    return whole.select("conv_id", "n_turns", F.sha2(text("said"), 256).alias("turns_sha256"), F.length(text("learnt")).cast("long").alias("loss_chars"),
                        F.sha2(text("learnt"), 256).alias("loss_sha256"), "formatted_chars")
