"""Chat formatting into training windows of a bounded size.

Prefix sums of the turns' sizes cut a conversation into spans of whole turns.
Each span becomes one window: the system turn, as much of the preceding turns
as the history budget allows, then the span's own turns.  A loss mask marks
the assistant texts of the span; repeated turns are never marked, so every
assistant text is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.text import SPACE, filled

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Stands for a line feed inside a role, whose line the first line feed ends.
ROLE_BREAK = "<|br|>"
#: Tokens that the markers of one turn take.
TURN_OVERHEAD = 5


def escape(text: Column) -> Column:
    """Lengthen every ``<|``, ``<||`` ... by one bar, so that no text can contain a control string."""
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)\|", "<$1")


def estimated_tokens(text: Column) -> Column:
    """One token per four characters of each word, started ones included."""
    return F.regexp_count(text, F.lit(f"[^{SPACE}]{{1,4}}"))


def format_chats(turns: DataFrame, max_tokens: int = 2048, history_tokens: int = 384, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 tokens=estimated_tokens) -> DataFrame:
    """Training windows from one row per turn.

    Returns: conversation id, window (from 0), text, n_tokens, new_from (offset
    at which turns that no earlier window holds begin), n_new_turns, and loss,
    an array of (start, end) code-point offsets into text.

    The budget left by the system turn and the history is halved; a span's
    turns start within one half, and a last turn of up to the other half fits.
    A longer turn is never cut: its window exceeds ``max_tokens``, which
    n_tokens shows.  Within the history budget the latest turns are repeated.

    A first turn with role ``system`` is the system turn; further ones are
    ordinary turns.  Null roles and texts count as empty.  Turns with equal
    numbers are ordered by role and text, null numbers first, and repeated rows
    are turns of their own.  Rows with a null conversation id form one
    conversation.  An empty input gives no windows.

    One shuffle by conversation serves all steps, and the running sums spill to
    disk; only a window's own turns are ever gathered in one row.
    """
    role, text = F.regexp_replace(escape(filled(role_col)), "\n", ROLE_BREAK), escape(filled(text_col))
    row = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), filled(role_col).alias("role"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"), text.alias("body"),
        (tokens(filled(text_col)) + TURN_OVERHEAD).cast("long").alias("tokens"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "body")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    numbered = (row.withColumn("nr", F.row_number().over(order))
                .withColumn("is_system", (F.col("nr") == 1) & (F.col("role") == "system"))
                .withColumn("system_tokens", F.first(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(order)))
    size = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    stride = F.greatest(F.lit(history_tokens), F.lit(1),
                        F.floor((F.lit(max_tokens - history_tokens) - F.col("system_tokens")) / 2))
    spans = (numbered.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
             .withColumn("span", F.floor(F.col("at") / stride)))
    by_span = Window.partitionBy("conv", "span").orderBy("nr")
    whole_span = by_span.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = (spans.withColumn("span_end", F.max(F.col("at") + size).over(whole_span))
             .withColumn("opens", (F.lag("span", 1, -1).over(order) != F.col("span")).cast("int"))
             .withColumn("window", F.sum("opens").over(order) - 1)
             .withColumn("last_window", F.max("window").over(Window.partitionBy("conv")))
             .withColumn("system", F.first(F.when(F.col("is_system"), F.struct("head", "body", "tokens"))).over(order)))

    part = lambda window, kind, source="": F.struct(
        window.alias("window"), F.lit(kind).alias("kind"), F.col("nr").alias("nr"),
        F.col(f"{source}head").alias("head"), F.col(f"{source}body").alias("body"),
        F.col(f"{source}tokens").cast("long").alias("tokens"))
    # Kinds sort as they stand in a window: 0 system turn, 1 history, 2 new turns.
    again = (F.col("window") < F.col("last_window")) & (F.col("span_end") - F.col("at") <= history_tokens)
    parts = F.array_compact(F.array(
        part(F.col("window"), 2),
        F.when(again & ~F.col("is_system"), part(F.col("window") + 1, 1)),
        F.when((F.col("opens") == 1) & (F.col("window") > 0) & F.col("system").isNotNull(),
               part(F.col("window"), 0, "system."))))
    pieces = spans.select("conv", "role", F.explode(parts).alias("p")).select("conv", "role", "p.*")
    piece = F.concat("head", "body", F.lit(TURN_END + "\n"))
    in_window = Window.partitionBy("conv", "window").orderBy("kind", "nr")
    placed = (pieces.withColumn("piece", piece)
              .withColumn("start", F.sum(F.length("piece")).over(in_window) - F.length("piece")))
    begin = F.col("start") + F.length("head")
    target = F.when((F.col("kind") == 2) & (F.col("role") == "assistant"),
                    F.struct(begin.alias("start"), (begin + F.length("body")).alias("end")))
    ordered = F.array_sort(F.collect_list(F.struct("start", "piece")))
    return (placed.withColumn("target", target).groupBy("conv", "window")
            .agg(F.array_join(F.transform(ordered, lambda x: x["piece"]), "").alias("text"),
                 F.sum("tokens").alias("n_tokens"),
                 F.min(F.when(F.col("kind") == 2, F.col("start"))).alias("new_from"),
                 F.count(F.when(F.col("kind") == 2, 1)).alias("n_new_turns"),
                 F.array_sort(F.collect_list("target")).alias("loss"))
            .withColumnRenamed("conv", conv_col))


def read_back(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests of what the windows say: every turn once, and every text under the loss mask.

    Returns per conversation: n_turns, turns_sha256 (of role, line feed, text,
    line feed per turn), loss_chars, loss_sha256, formatted_chars (of all
    windows, repeated turns included) and n_windows.
    """
    new = F.expr("substring(text, new_from + 1)")
    plain = F.regexp_replace(F.regexp_replace(new, r"<\|im_(start|end)\|>", ""), r"<\|br\|>", "\n")
    # Texts are unescaped one by one: joined first, two of them could form a control string.
    masked = F.array_join(F.transform("loss", lambda s: unescape(
        F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))), "")
    one = windows.select(F.col(conv_col), "window", F.length("text").alias("chars"), unescape(plain).alias("turns"),
                         F.regexp_count(new, F.lit(r"<\|im_start\|>")).alias("n"), masked.alias("masked"))
    joined = lambda column: F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("window", column))), lambda x: x[column]), "")
    return (one.groupBy(conv_col)
            .agg(F.sum("n").cast("long").alias("n_turns"), joined("turns").alias("turns"),
                 joined("masked").alias("masked"), F.sum("chars").cast("long").alias("formatted_chars"),
                 F.count(F.lit(1)).alias("n_windows"))
            .select(conv_col, "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                    F.length("masked").cast("long").alias("loss_chars"), F.sha2("masked", 256).alias("loss_sha256"),
                    "formatted_chars", "n_windows"))
