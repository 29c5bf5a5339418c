"""Chat records of differing layouts to one training format with a loss mask.

The nested field paths of a record, without the types of its values, name its
layout.  Every known layout is a declaration of the fields that hold turns, roles
and texts; the hash of the paths picks the declaration.  The canonical turns are
written between turn markers.  Markers inside texts are escaped, so reading the
result back gives the exact turns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class TurnList:
    """A record whose field ``turns`` lists messages with a role and a text."""

    turns: str
    role: str
    text: str

    @property
    def paths(self) -> str:
        return f"OBJECT<{self.turns}: ARRAY<OBJECT<{', '.join(sorted([self.role, self.text]))}>>>"

    @property
    def schema(self) -> str:
        return f"`{self.turns}` array<struct<`{self.role}`:string,`{self.text}`:string>>"

    def read(self, record: Column) -> Column:
        return F.transform(record[self.turns], lambda m: _turn(_role(m[self.role]), m[self.text]))


@dataclass(frozen=True)
class Exchange:
    """A flat record: the fields of one request, and the field of its answer.

    Several request fields are joined by an empty line; empty ones are left out.
    """

    request: tuple[str, ...]
    answer: str

    @property
    def paths(self) -> str:
        return f"OBJECT<{', '.join(sorted([*self.request, self.answer]))}>"

    @property
    def schema(self) -> str:
        return ", ".join(f"`{field}` string" for field in (*self.request, self.answer))

    def read(self, record: Column) -> Column:
        texts = [record[field] for field in self.request]
        asked = texts[0] if len(texts) == 1 else F.concat_ws("\n\n", *[F.nullif(t, F.lit("")) for t in texts])
        return F.array(_turn(F.lit("user"), asked), _turn(F.lit("assistant"), record[self.answer]))


LAYOUTS = (
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value"),
    Exchange(("prompt",), "completion"),
    Exchange(("prompt",), "response"),
    Exchange(("instruction", "input"), "output"),
    Exchange(("instruction",), "output"),
)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _role(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)


def field_paths(record: Column) -> Column:
    """Nested field names of a JSON record, sorted, without the types of scalar values."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.regexp_replace(schema, r": (?!OBJECT|ARRAY)[A-Z_]+(\([0-9, ]+\))?", "")


def canonical_turns(record: str | Column, layouts: tuple[TurnList | Exchange, ...] = LAYOUTS) -> Column:
    """Turns (role and text) of a JSON record of any known layout.

    Null roles and texts become empty.  A null, malformed or unknown record gives null.
    """
    record = F.col(record) if isinstance(record, str) else record
    fingerprint = F.xxhash64(field_paths(record))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        own = layout.read(F.from_json(record, layout.schema)).cast(TURNS)
        turns = F.when(fingerprint == F.xxhash64(F.lit(layout.paths)), own).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    """Add a bar to every ``<|``, which leaves no marker in a text."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def formatted(turns: Column) -> Column:
    """Struct of ``text`` (all turns with their markers) and ``loss``.

    ``loss`` lists the ranges (``start``, ``length``, in characters) whose tokens are
    trained on: the texts of assistant turns.  Null turns give null.
    """

    def add(done: Column, turn: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escaped(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        body = escaped(turn["text"])
        span = F.struct((done["size"] + F.length(head)).alias("start"), F.length(body).alias("length"))
        return F.struct(
            F.concat(done["parts"], F.array(F.concat(head, body, F.lit(END + "\n")))).alias("parts"),
            (done["size"] + F.length(head) + F.length(body) + len(END) + 1).alias("size"),
            F.when(turn["role"] == "assistant", F.concat(done["loss"], F.array(span))).otherwise(done["loss"]).alias("loss"),
        )

    empty = F.expr("named_struct('parts', cast(array() as array<string>), 'size', 0, 'loss', cast(array() as array<struct<start:int,length:int>>))")
    return F.aggregate(
        turns, empty, add, lambda done: F.struct(F.array_join(done["parts"], "").alias("text"), done["loss"].alias("loss"))
    )


def turns_of(text: Column) -> Column:
    """Read the turns back from a formatted text."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda part: part != "")
    role = lambda part: F.substring_index(part, "\n", 1)
    body = lambda part: part.substr(F.length(role(part)) + 2, F.length(part) - F.length(role(part)) - len(END) - 2)
    return F.transform(
        parts,
        lambda part: F.struct(
            unescaped(F.replace(role(part), F.lit(LINE), F.lit("\n"))).alias("role"), unescaped(body(part)).alias("text")
        ),
    )


def text_under_loss(text: Column, loss: Column) -> Column:
    """The unescaped text in the ranges of a loss mask, joined."""
    return F.array_join(F.transform(loss, lambda span: unescaped(text.substr(span["start"] + 1, span["length"]))), "")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``formatted`` and ``loss`` to JSON chat records; columns of these names are replaced.

    A record of an unknown layout keeps its row, with nulls.
    """
    kept = [F.col(f"`{c}`") for c in records.columns if c.lower() not in ("formatted", "loss")]
    found = records.select(*kept, formatted(canonical_turns(F.col(record))).alias("_chat"))
    return found.select(*kept, F.col("_chat.text").alias("formatted"), F.col("_chat.loss").alias("loss"))
