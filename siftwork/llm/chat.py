"""Chat formatting with one training example per assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The template: each turn is START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Replaced inside roles and texts, in this order, and put back in reverse. Control strings
#: of chat templates contain one of the brackets, so none survives inside a text.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write each conversation in the template once, and mark its replies.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns per conversation
    ``conv_id``, ``formatted`` and ``replies``: for each assistant turn, the span of its
    text in ``formatted`` (``start`` from 1, ``length``, in code points) and ``until``,
    the length of the example that ends with that turn. The example's context is all
    that comes before the reply, so examples share one text until
    :func:`prefix_examples` writes them out.

    Turns are ordered by number (null first), then role and text; repeated rows stay.
    Null roles and texts are empty, and rows of the null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    written = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"),
        escape(t["text"]).alias("body")))
    sized = F.transform("written", lambda t: F.struct(
        t["reply"].alias("reply"), F.length(t["head"]).cast("long").alias("head"),
        F.length(t["body"]).cast("long").alias("body")))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,length:bigint,until:bigint>>")
                     .alias("replies"))
    end = len(END)

    def step(done: Column, t: Column) -> Column:
        text_at = done["at"] + t["head"]
        until = text_at + t["body"] + end
        span = F.struct((text_at + 1).alias("start"), t["body"].alias("length"),
                        until.alias("until"))
        return F.struct(until.alias("at"),
                        F.when(t["reply"], F.array_append(done["replies"], span))
                        .otherwise(done["replies"]).alias("replies"))

    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", written.alias("written"))
            .select("conv_id",
                    F.array_join(F.transform("written", lambda t: F.concat(
                        t["head"], t["body"], F.lit(END))), "").alias("formatted"),
                    F.aggregate(sized, start, step, lambda done: done["replies"]).alias("replies")))


def prefix_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 0), ``text`` (all turns up to
    and including the reply) and the span of the reply in it, the only trainable part
    (``loss_start`` from 1, ``loss_length``)."""
    return (formatted.select("conv_id", "formatted", F.posexplode("replies").alias("example", "r"))
            .select("conv_id", "example",
                    F.substring(F.col("formatted"), F.lit(1), F.col("r.until").cast("int"))
                    .alias("text"),
                    F.col("r.start").alias("loss_start"), F.col("r.length").alias("loss_length")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns, taken from the formatted output, and of the trainable text, taken
    from the examples.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text, newline of each
    turn; ``loss_chars`` and ``loss_sha256`` of the unescaped trainable text of all its
    examples, in order; and ``formatted_chars``.
    """
    part = lambda t, i: unescape(F.split(t, F.lit(r"<\|im_sep\|>"), F.lit(-1)).getItem(i))
    turns = F.transform(
        F.filter(F.split("formatted", r"<\|im_start\|>", -1), lambda t: t != ""),
        lambda t: F.replace(t, F.lit(END), F.lit("")))
    whole = (formatted.select("conv_id", "formatted", turns.alias("turns"))
             .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                     F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                         part(t, 0), F.lit("\n"), part(t, 1), F.lit("\n"))), ""), 256)
                     .alias("turns_sha256"),
                     F.length("formatted").cast("long").alias("formatted_chars")))
    reply = unescape(F.substring(F.col("text"), F.col("loss_start").cast("int"),
                                 F.col("loss_length").cast("int")))
    trained = (prefix_examples(formatted).select("conv_id", "example", reply.alias("reply"))
               .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("example", "reply")))
                                       .alias("replies"))
               .select("conv_id", F.array_join("replies.reply", "").alias("loss"))
               .select("conv_id", F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss"), 256).alias("loss_sha256")))
    # grouped and not joined, as the null conversation has both parts too
    return (whole.unionByName(trained, allowMissingColumns=True).groupBy("conv_id")
            .agg(*[F.max(c).alias(c) for c in ("n_turns", "turns_sha256", "loss_chars",
                                               "loss_sha256", "formatted_chars")])
            .withColumns({"loss_chars": F.coalesce("loss_chars", F.lit(0).cast("long")),
                          "loss_sha256": F.coalesce("loss_sha256", F.sha2(F.lit(""), 256))}))
