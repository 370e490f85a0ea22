"""Write conversations in a chat template, with the parts that a model learns from marked."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands around a turn, whose texts count in the loss, and which role may follow which."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: From the role of the last turn ("" at the start) to the roles that may come next.
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last_roles: tuple[str, ...] = ("assistant",)


CHATML = Template()


def escape(text: Column) -> Column:
    r"""Put a backslash between < and | so that no text holds a control string; reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _valid(turns: Column, template: Template) -> Column:
    """Run the roles through the template's state machine; a step that isn't allowed leads nowhere."""
    steps = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.next_roles.items() for b in after))
    end = F.aggregate(turns, F.lit(""), lambda state, t: F.when(
        F.array_contains(steps, F.concat(state, F.lit("\n"), t["role"])), t["role"]))
    return F.coalesce(end.isin(*template.last_roles), F.lit(False))


def format_chats(rows: DataFrame, template: Template = CHATML, *, id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: id, n_turns, valid, segments and formatted.

    ``segments`` are the pieces of ``formatted`` in order, each with a loss flag that is true for
    the texts of the loss roles only. ``valid`` says whether the roles follow the template's
    order; other conversations are formatted too. Turns are in order of their number, those
    without one last, ties by role and text. Null roles and texts are empty. Control strings in
    texts and roles are escaped, so ``read_chats`` gets back what was put in.
    """
    rows = rows.select(F.col(id).alias("id"), F.struct(
        F.col(turn).isNull().alias("unplaced"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).alias("t"))
    turns = rows.groupBy("id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    fixed = lambda s: F.struct(s.alias("text"), F.lit(False).alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        fixed(F.concat(F.lit(template.before_role), F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|n|>")), F.lit(template.after_role))),
        F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
        fixed(F.lit(template.after_text)))))
    return (turns.select(F.col("id").alias(id), F.size("turns").cast("bigint").alias("n_turns"),
                         _valid(F.col("turns"), template).alias("valid"), segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_chats(formatted: Column, template: Template = CHATML) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, r"\Q" + template.after_text + r"\E", -1)
    head, mark = len(template.before_role) + 1, template.after_role

    def turn(part: Column) -> Column:
        name = F.substring_index(part, mark, 1)
        return F.struct(unescape(F.replace(F.substr(name, F.lit(head)), F.lit("<|n|>"), F.lit("\n"))).alias("role"),
                        unescape(F.substr(part, F.length(name) + len(mark) + 1)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text that counts in the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Digests of the turns and loss texts read back from formatted conversations, to compare corpora."""
    chats = format_chats(rows).withColumn("read", read_chats(F.col("formatted")))
    turns = F.array_join(F.transform("read", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = loss_text(F.col("segments"))
    return chats.select("conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
