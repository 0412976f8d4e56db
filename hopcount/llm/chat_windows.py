"""Conversations as training texts within a token budget.

Prefix sums of the turns' token costs choose spans of whole turns. Each span
is formatted with the conversation's system turn and as much history before it
as the budget leaves room for. Only assistant turns that are new in a span are under the loss
mask, so each is trained on once.

A conversation is handled in blocks of turn numbers, so that a very long one
is spread over tasks; a span ends at the latest with its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopcount.llm.quality_rules import let

BUDGET, HISTORY = 2048, 512
BLOCK_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# What follows the first character, < or [, of the strings that chat
# tokenizers take as control: the marks above, <s>, </s>, [INST], [/INST],
# <<SYS>> and <</SYS>>.
TAILS = r"(?=\|im_start\|>|\|im_end\|>|s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Puts a backslash after the first character of control strings, and one more where there are some already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAILS, "$1$2")


def escape_role(role: Column) -> Column:
    """Roles end at a line break, so theirs are written as \\n, and backslashes as \\b."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


# What a turn without role and text costs.
LEAST_COST = len(OPEN + "\n" + CLOSE)


def token_cost(role: Column, text: Column, n_tokens: Column) -> Column:
    """The most tokens that a written turn can have. Byte-level tokens hold a
    byte at least, so that is its bytes, or for a text of known length and
    without control strings ``n_tokens`` and the bytes around it."""
    written = escape(text)
    inner = F.when(written == text, n_tokens.cast("long"))
    return F.coalesce(inner, F.octet_length(written).cast("long")) + F.octet_length(escape_role(role)) + LEAST_COST


def window_starts(sums: Column, first: Column, budget: Column) -> Column:
    """Positions (from 1) of the turns that begin a window, from the turns'
    prefix sums (with a leading 0). A turn above the budget has its own window."""
    state = F.struct(F.array(first).alias("starts"), F.get(sums, first - 1).alias("base"))

    def step(a: Column, i: Column) -> Column:
        full = (F.get(sums, i) - a["base"] > budget) & (i > F.element_at(a["starts"], -1))
        return F.when(full, F.struct(F.concat(a["starts"], F.array(i)).alias("starts"), F.get(sums, i - 1).alias("base"))).otherwise(a)

    return F.aggregate(F.sequence(first, F.size(sums) - 1), state, step, lambda a: a["starts"])


def turn_windows(turns: Column, system: Column, budget: int, history: int) -> Column:
    """Array of windows over one block's turns. Each is an array of turns
    (role, text, repeated), those repeated first."""

    def piece(t: Column, repeated: bool) -> Column:
        return F.struct(t["role"].alias("role"), t["text"].alias("text"), F.lit(repeated).alias("repeated"))

    def cut(sums: Column) -> Column:
        first = F.size(F.filter(turns, lambda t: t["earlier"])) + 1
        # A system turn that leaves no room for others is not repeated for their sake.
        room = F.lit(budget - history) - F.when(system["cost"] < budget - history, system["cost"]).otherwise(0)

        def window(starts: Column, start: Column, k: Column) -> Column:
            stop = F.coalesce(F.get(starts, k + 1), F.size(turns) + 1)
            left = F.lit(budget) - (F.get(sums, stop - 1) - F.get(sums, start - 1))
            fits = F.coalesce((system["turn"] < F.get(turns, start - 1)["turn"]) & (system["cost"] <= left), F.lit(False))
            spare = F.greatest(left - F.when(fits, system["cost"]).otherwise(0), F.lit(0))
            # The turns before the start that fit into what is left: those after which little enough follows.
            since = F.size(F.filter(sums, lambda s: F.get(sums, start - 1) - s > spare)) + 1
            told = fits & (system["turn"] < F.get(turns, since - 1)["turn"])
            return F.concat(F.when(told, F.array(piece(system, True))).otherwise(F.array().cast("array<struct<role:string,text:string,repeated:boolean>>")),
                            F.transform(F.slice(turns, since, start - since), lambda t: piece(t, True)),
                            F.transform(F.slice(turns, start, stop - start), lambda t: piece(t, False)))

        return let(window_starts(sums, first, room), lambda starts: F.transform(starts, lambda s, k: window(starts, s, k)))

    sums = F.aggregate(turns, F.array(F.lit(0).cast("long")), lambda a, t: F.concat(a, F.array(F.element_at(a, -1) + t["cost"])))
    return let(sums, cut)


def format_window(pieces: Column) -> Column:
    """The text of a window, how many of its first turns are repeated, and the
    code point spans (``start`` from 0, ``length``) under the loss mask."""
    written = F.transform(pieces, lambda t: F.struct(
        F.concat(F.lit(OPEN), escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        ((t["role"] == "assistant") & ~t["repeated"]).alias("trained")))

    def whole(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

        def step(a: Column, p: Column) -> Column:
            body = a["at"] + F.length(p["head"])
            span = F.array(F.struct(body.alias("start"), F.length(p["body"]).alias("length")))
            return F.struct((body + F.length(p["body"]) + len(CLOSE)).alias("at"),
                            F.when(p["trained"], F.concat(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

        return F.struct(F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "").alias("text"),
                        F.size(F.filter(pieces, lambda t: t["repeated"])).alias("n_repeated"),
                        F.aggregate(parts, start, step, lambda a: a["spans"]).alias("loss_spans"))

    return let(written, whole)


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: ``conv_id``, ``block`` and ``window`` (its order in
    the conversation), ``text``, ``n_repeated`` and ``loss_spans``.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``,
    ``text``, and may have ``n_tokens``, the text's length in tokens; without
    it a turn counts with its bytes, which no byte-level vocabulary exceeds, and
    windows are shorter than they could be. Other columns are ignored. New turns
    leave ``history`` tokens free for earlier ones. Null texts and roles count as empty,
    and turns without a number come first. Turns with one number are ordered
    by role and text, and repeated rows are turns of their own. A null
    ``conv_id`` is a conversation like any other. An empty table gives no rows.
    Only a turn that is longer than the budget by itself makes a longer window.
    """
    text = F.coalesce("text", F.lit(""))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long"))
    role = F.coalesce("role", F.lit(""))
    n_tokens = F.col("n_tokens") if "n_tokens" in conversations.columns else F.lit(None)
    rows = conversations.select("conv_id", F.struct(turn.alias("turn"), role.alias("role"), text.alias("text"),
                                                    token_cost(role, text, n_tokens).alias("cost")).alias("t"))
    systems = rows.where("t.role = 'system'").groupBy("conv_id").agg(F.min("t").alias("system")).withColumnRenamed("conv_id", "of")
    # The last turns of a block are also history of the next one, as many as the budget can hold.
    carried = budget // LEAST_COST
    block_turns = max(BLOCK_TURNS, carried)
    block = F.floor(F.col("t.turn") / block_turns)
    late = F.col("t.turn") >= (block + 1) * block_turns - carried
    places = F.when(late, F.array(F.struct(block.alias("block"), F.lit(False).alias("earlier")),
                                  F.struct((block + 1).alias("block"), F.lit(True).alias("earlier")))
                    ).otherwise(F.array(F.struct(block.alias("block"), F.lit(False).alias("earlier"))))
    blocks = (rows.select("conv_id", "t", F.inline(places))
              .groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list(F.struct("t.turn", "t.role", "t.text", "t.cost", "earlier"))).alias("turns"),
                   F.bool_and("earlier").alias("passed"))
              .where("not passed"))
    windows = (blocks.join(systems, F.col("conv_id").eqNullSafe(F.col("of")), "left")
               .select("conv_id", "block", F.posexplode(turn_windows(F.col("turns"), F.col("system"), budget, history)).alias("window", "pieces")))
    return windows.select("conv_id", "block", "window", format_window(F.col("pieces")).alias("f")).select("conv_id", "block", "window", "f.*")


def read_turns(text: Column, n_repeated: Column) -> Column:
    """The new turns (role, text) of a formatted window."""

    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        return F.struct(unescape_role(F.substring(part, F.lit(1), head - 1)).alias("role"),
                        unescape(F.substring(part, head + 1, F.length(part) - head - len(CLOSE))).alias("text"))

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(let(parts, lambda p: F.slice(p, n_repeated + 2, F.size(p))), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the windows of each conversation say when they are read back.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break,
    text, line break of each turn; ``loss_chars`` and ``loss_sha256`` of all
    text under the loss mask; ``formatted_chars`` of all windows."""
    turns = read_turns(F.col("text"), F.col("n_repeated"))
    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = chat_windows(conversations).select(
        "conv_id", "block", "window", F.length("text").alias("chars"), F.array_join(masked, "").alias("loss"),
        let(turns, lambda t: F.struct(F.size(t).alias("n"), F.array_join(
            F.transform(t, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "").alias("text"))).alias("turns"))
    whole = read.groupBy("conv_id").agg(
        F.sum("turns.n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("block", "window", F.col("turns.text").alias("turns"), "loss"))).alias("w"))
    loss = F.array_join("w.loss", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
