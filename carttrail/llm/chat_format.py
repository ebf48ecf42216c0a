"""Chat records of different layouts, formatted as training text.

Records arrive as JSON in whatever layout their source uses.  A fingerprint of
the nested field paths of a record selects a declared mapping, which turns the
record into canonical turns.  Turns are then written with a template that marks
where each begins and ends; control strings inside a text are escaped so that
the text can be read back exactly.  Assistant texts carry the training loss.

Defined cases: a record that is no JSON, or whose layout is not declared, has
null turns and null text, and keeps its fingerprint; null texts and roles are
empty; a conversation without turns is an empty text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
# each control string and its escaped form; the backslash itself comes first
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"), (": ", "\\c"))
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


@dataclass(frozen=True)
class Layout:
    """``paths`` are a record's nested field names, sorted.  A list layout names its list and the fields of a
    turn; a flat layout names the fields whose texts make the user's turn, and the one with the answer."""

    paths: str
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    asked: tuple[str, ...] = ()
    answer: str | None = None


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", turns="messages", role="role", text="content"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", turns="conversations", role="from", text="value"),
    Layout("OBJECT<completion, prompt>", asked=("prompt",), answer="completion"),
    Layout("OBJECT<prompt, response>", asked=("prompt",), answer="response"),
    Layout("OBJECT<instruction, output>", asked=("instruction",), answer="output"),
    Layout("OBJECT<input, instruction, output>", asked=("instruction", "input"), answer="output"),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant value, whatever the values' types."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]+\))?", "")
    return F.when(record.isNotNull(), F.xxhash64(paths))


def _turn(role: Column, text: Column) -> Column:
    named = reduce(lambda rest, name: F.when(role == name, ROLE_NAMES[name]).otherwise(rest), ROLE_NAMES, role)
    return F.struct(F.coalesce(named, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(record: Column, layout: Layout) -> Column:
    """The turns of a record as the layout declares them."""
    if layout.turns:
        kind = f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>"
        return F.transform(F.try_variant_get(record, f"$.{layout.turns}", kind),
                           lambda t: _turn(t[layout.role], t[layout.text]))
    text = lambda field: F.try_variant_get(record, f"$.{field}", "string")
    asked = [F.when(text(field) != "", text(field)) for field in layout.asked]
    return F.array(_turn(F.lit("user"), F.concat_ws("\n\n", *asked)), _turn(F.lit("assistant"), text(layout.answer)))


def escape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def format_records(records: DataFrame) -> DataFrame:
    """``records`` has ``conv_id`` and ``record`` (JSON text).  Adds ``layout`` (the fingerprint), ``formatted`` and
    ``loss``, the spans of ``formatted`` (code points, end exclusive) that hold assistant texts."""
    parsed = records.select("conv_id", F.try_parse_json("record").alias("record"))
    marked = parsed.withColumn("layout", fingerprint(F.col("record")))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in LAYOUTS:
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(layout.paths)),
                       canonical_turns(F.col("record"), layout)).otherwise(turns)
    written = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(START), escape(t["role"]), F.lit(AFTER_ROLE)).alias("head"),
        escape(t["text"]).alias("text")))

    def place(done: Column, turn: Column) -> Column:
        start = done["length"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("length"), F.when(
            turn["role"] == "assistant", F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("length"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("loss"))
    return (marked.select("conv_id", "layout", turns.alias("turns")).withColumn("turns", written)
            .select("conv_id", "layout",
                    F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
                    F.aggregate("turns", nothing, place)["loss"].alias("loss")))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted text holds: its turns, and the texts under the loss mask, unescaped."""
    parts = F.filter(F.split("formatted", END), lambda part: part != "")
    heads = F.transform(parts, lambda part: F.struct(
        F.substring_index(F.substr(part, F.lit(len(START) + 1)), AFTER_ROLE, 1).alias("role"), part.alias("part")))
    turns = F.transform(heads, lambda t: F.concat(
        unescape(t["role"]), F.lit("\n"),
        unescape(F.substr(t["part"], F.length(t["role"]) + len(START + AFTER_ROLE) + 1)), F.lit("\n")))
    loss = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    return (formatted.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation from rows by turn: ``conv_id`` and ``turns``, by turn, then role and text."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
