"""Brings chat records of many layouts into one form, and formats them for training, on built-in Spark SQL functions.

A record is a JSON text. The nested paths of its fields, without their types, are hashed; the hash selects a declared
layout that says where the turns are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """fields: the record's own fields, as field_paths() shows them. turns: an SQL expression over the variant column `record`."""

    name: str
    fields: tuple[str, ...]
    turns: str

    def shapes(self) -> list[str]:
        """The field paths of records of this layout, without and with an `id`."""
        return [f"OBJECT<{', '.join(sorted(fields))}>" for fields in (self.fields, (*self.fields, "id"))]


def _listed(name: str, role: str, text: str) -> Layout:
    fields = ", ".join(sorted((role, text)))
    turns = f"transform(variant_get(record, '$.{name}', 'array<struct<{role}:string,{text}:string>>'), t -> named_struct('role', t.`{role}`, 'text', t.`{text}`))"
    return Layout(name, (f"{name}: ARRAY<OBJECT<{fields}>>",), turns)


def _paired(*fields: tuple[str, str]) -> Layout:
    names = [f for f, _ in fields]
    each = ", ".join(f"named_struct('role', '{role}', 'text', variant_get(record, '$.{name}', 'string'))" for name, role in fields)
    return Layout("+".join(names), tuple(names), f"array({each})")


#: Messages whose content is a list of parts; their texts are joined.
_IN_PARTS = Layout(
    "messages in parts",
    ("messages: ARRAY<OBJECT<content: ARRAY<OBJECT<text, type>>, role>>",),
    "transform(variant_get(record, '$.messages', 'array<struct<role:string,content:array<struct<text:string>>>>'), "
    "t -> named_struct('role', t.role, 'text', array_join(t.content.text, '')))",
)

#: An instruction and what it is about, which may be empty; together they are the user's turn.
_WITH_INPUT = Layout(
    "instruction+input+output",
    ("instruction", "input", "output"),
    "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
    "nullif(variant_get(record, '$.input', 'string'), ''))), "
    "named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))",
)


LAYOUTS = (
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
    _paired(("prompt", "user"), ("response", "assistant")),
    _paired(("prompt", "user"), ("completion", "assistant")),
    _paired(("instruction", "user"), ("output", "assistant")),
    _paired(("system", "system"), ("prompt", "user"), ("response", "assistant")),
    _IN_PARTS,
    _WITH_INPUT,
)

#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(record: Column) -> Column:
    """The nested field names of a variant; types of plain values are left out, so a null or a number changes nothing."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z_]+(\([0-9,]*\))?", "")


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """records (with a JSON column `record`) with layout (its name) and turns (role and text, in order; null text: empty).

    A record that is null, no JSON or of an unknown layout gets null in both. Other columns stay.
    """
    parsed = records.withColumn("record", F.try_parse_json("record")).withColumn("_shape", F.xxhash64(field_paths(F.col("record"))))
    name, turns = F.when(F.lit(False), F.lit("")), F.when(F.lit(False), F.lit(None).cast(TURNS))
    for layout in layouts:
        fits = F.col("_shape").isin(*(F.xxhash64(F.lit(shape)) for shape in layout.shapes()))
        name, turns = name.when(fits, layout.name), turns.when(fits, F.expr(layout.turns).cast(TURNS))
    role = lambda r: F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair)), r), r, F.lit(""))
    clean = F.transform(turns, lambda t: F.struct(role(t["role"]).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumn("layout", name).withColumn("turns", clean).drop("record", "_shape")


#: A turn reads <|role|>text<|end|> and a line end. Inside texts, a backslash breaks these marks and those of other
#: common templates behind their first character; backslashes of the text itself are doubled.
_CONTROL = r"(\\|<(?=\||/?s>|</?SYS>)|\[(?=/?INST\]|/?SYS)|\|(?=>))"
_END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(turns: Column, trained_role: str = "assistant") -> Column:
    """The formatted conversation as segments of text, each with whether the loss counts there; joined they are the text."""
    parts = F.transform(
        turns,
        lambda t: F.array(
            F.struct(F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
            F.struct(F.lit(_END).alias("text"), F.lit(False).alias("loss")),
        ),
    )
    return F.flatten(parts)


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: the inverse of format_turns()."""
    parts = F.filter(F.split(text, r"<\|end\|>\n", -1), lambda p: p != "")
    role = lambda p: unescape(F.regexp_extract(p, r"^<\|([\s\S]*?)\|>", 1))
    return F.transform(parts, lambda p: F.struct(role(p).alias("role"), unescape(F.regexp_replace(p, r"^<\|[\s\S]*?\|>", "")).alias("text")))


def format_conversations(records: DataFrame) -> DataFrame:
    """canonical_turns() with segments, the formatted conversation and its loss mask."""
    return canonical_turns(records).withColumn("segments", format_turns(F.col("turns")))


def formatting_report(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its segments: turns, digests of turns and of all text under the loss, and length."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    texts = formatted.select("conv_id", formatted_text(F.col("segments")).alias("text"), unescape(formatted_text(F.filter("segments", lambda s: s["loss"]))).alias("loss"))
    read = texts.withColumn("turns", read_turns(F.col("text")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha(F.col("loss")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
