"""Bring chats of different layouts into one form and write them for training."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TURN = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How the turns of a chat lie in the fields of a row.

    ``turns`` names, for each turn, its role and the fields that make up its text.
    Alternatively ``items`` names a list with a turn in each element (or "" if the
    row itself is one turn), ``role`` and ``text`` the fields in it, and ``roles``
    the roles with other names. A ``text`` in parts is named like content[].text. A
    list without ``role`` and ``text`` holds texts, of the user and the assistant by
    turns. Fields in ``optional`` may be null.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: str | None = None
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.items is None:
            return [name for _, names in self.turns for name in names]
        if not self.text:
            return [f"{self.items}[]"]
        return [f"{self.items}[].{name}" if self.items else name for name in (self.role, self.text)]

    def column(self) -> Column:
        """The turns of a row as a list of role and text."""
        if self.items is None:
            return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *names).alias("text"))
                             for role, names in self.turns]).cast(TURN)

        if not self.text:
            return F.transform(self.items, lambda text, k: F.struct(
                F.when(k % 2 == 0, "user").otherwise("assistant").alias("role"), F.coalesce(text, F.lit("")).alias("text"))).cast(TURN)

        def said(get) -> Column:
            name, *parts = self.text.split("[].")
            return F.array_join(F.transform(get(name), lambda part: part[parts[0]]), "") if parts else get(name)

        def turn(get) -> Column:
            role = F.coalesce(get(self.role), F.lit(""))
            for theirs, ours in self.roles.items():
                role = F.when(role == theirs, ours).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(said(get), F.lit("")).alias("text"))

        return (F.transform(self.items, lambda item: turn(lambda name: item[name])) if self.items else F.array(turn(F.col))).cast(TURN)


# Where a row fits several layouts, the first one reads it.
LAYOUTS = (
    Layout(items="messages", role="role", text="content"),
    Layout(items="messages", role="role", text="content[].text"),
    Layout(items="dialog", role="role", text="content"),
    Layout(items="dialog"),
    Layout(items="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",))), optional=("input",)),
    Layout(turns=(("user", ("instruction", "context")), ("assistant", ("response",))), optional=("context",)),
    Layout(turns=(("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))), optional=("system",)),
    Layout(items="", role="role", text="text", optional=("role", "text")),
)


def field_paths(schema: T.DataType, above: str = "") -> list[str]:
    """The paths of all leaves of a schema, with [] for the elements of a list."""
    if isinstance(schema, T.StructType):
        return [path for f in schema for path in field_paths(f.dataType, f"{above}.{f.name}" if above else f.name)]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{above}[]")
    return [above]


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def turns_by_layout(chats: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of each row, read by the first layout whose own fields are filled in it; null if none is.

    Each layout looks at the fingerprint of its own fields only, so rows of different
    layouts can share a table, and other columns do not matter. An empty list is
    no filled field. A text in the field ``system`` beside a whole chat opens it,
    unless the chat has a system turn.
    """
    known = {path for layout in layouts for path in layout.paths()}
    here = known & set(field_paths(chats.schema))

    def filled(paths) -> Column:
        def present(path: str) -> Column:
            name, *listed = path.split("[]")
            return F.size(name) > 0 if listed else F.col(name).isNotNull()

        return F.concat_ws("\n", *[F.when(present(path), path) for path in sorted(paths)])

    turns = F.lit(None).cast(TURN)
    for layout in reversed(layouts):
        paths, absent = set(layout.paths()), [p for p in layout.paths() if p in layout.optional]
        if paths - set(absent) <= here:
            prints = {fingerprint(paths - set(gone)) for n in range(len(absent) + 1) for gone in combinations(absent, n) if paths - set(gone)}
            fits = F.sha2(filled(paths & here), 256).isin(*sorted(prints))
            if paths == set(absent):
                fits |= filled(here) == ""
            own = layout if paths <= here else Layout(
                tuple((role, tuple(n for n in names if n in here)) for role, names in layout.turns if set(names) & here))
            said = own.column()
            if "system" in here - paths and layout.items != "":
                opening = F.array(F.struct(F.lit("system").alias("role"), F.col("system").alias("text"))).cast(TURN)
                apart = F.col("system").isNotNull() & ~F.exists(said, lambda t: t["role"] == "system")
                said = F.when(apart, F.concat(opening, said)).otherwise(said)
            turns = F.when(fits, said).otherwise(turns)
    return turns


def rows_without_layout(chats: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The rows that no layout can read, counted by the names of the columns filled in them."""
    filled = F.concat_ws(", ", *[F.when(F.col(f"`{c}`").isNotNull(), F.lit(c)) for c in chats.columns])
    return chats.where(turns_by_layout(chats, layouts).isNull()).groupBy(filled.alias("filled")).agg(F.count("*").alias("rows"))


def escape(text: Column) -> Column:
    """Put a backslash into whatever could be read as a mark; all other text stays as it is."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(*sources: DataFrame) -> DataFrame:
    """Write each chat (conv_id, layout fields and perhaps turn) as one text for training.

    Rows of one conv_id, also from different sources, form one chat in the order of
    ``turn`` (null first; ties by role and text). Null roles and texts are empty.
    Returns conv_id and segments: pieces of the text in order, each with ``loss``,
    true only for the assistant's words. Chats without any turn have no segment, nor
    have rows that fit no layout; ``rows_without_layout`` counts those.
    """
    rows = None
    for chats in sources:
        turn = F.col("turn").cast("bigint") if "turn" in chats.columns else F.lit(None).cast("bigint")
        part = (chats.select("conv_id", turn.alias("turn"), F.posexplode_outer(turns_by_layout(chats)).alias("place", "said"))
                .select("conv_id", F.struct("turn", "place", "said").alias("row")))
        rows = part if rows is None else rows.union(part)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def pieces(row: Column) -> Column:
        said = row["said"]
        head = F.concat(F.lit(START), escape(said["role"]), F.lit(MESSAGE))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(said["text"]).alias("text"), (said["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    spoken = F.filter("rows", lambda row: row["said"].isNotNull())
    return ordered.select("conv_id", F.flatten(F.transform(spoken, pieces)).alias("segments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted chats back: conv_id, formatted, turns (role and text) and loss_text."""
    whole = formatted.select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))
    parts = F.split("formatted", r"<\|end\|>")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, MESSAGE, 1)
        return F.struct(unescape(F.replace(role, F.lit(START))).alias("role"),
                        unescape(F.substring_index(part, MESSAGE, -1)).alias("text"))

    learned = F.filter("segments", lambda s: s["loss"])
    return whole.select("conv_id", "formatted", F.transform(F.slice(parts, 1, F.size(parts) - 1), turn).alias("turns"),
                        F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "").alias("loss_text"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and checksums of formatted chats, taken from what can be read back from them."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(formatted).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
