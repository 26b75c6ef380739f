"""Chat formatting: one template for conversations that arrive in many layouts.

The nested field paths that a row fills are hashed to a fingerprint, and the
fingerprint selects a declarative mapping to canonical turns,
``array<struct<role, text>>``. One table may so hold rows of several layouts.
The template marks each turn and escapes control strings inside texts, so the
formatted text can be read back without loss::

    <|turn|>user<|text|>How are you?<|end|>
    <|turn|>assistant<|text|>Fine.<|end|>

Everything is a Spark expression; conversations stored as one row per turn need
one shuffle on the conversation id.

Defined results: a null text or role is empty; turns without a number come
first; turns with the same number are ordered by role, then text, and repeated
rows stay; an empty table gives an empty result; columns that no mapping names
are ignored. A row may leave fields of its layout null. If it fills fields of
several layouts, the first in ``MAPPINGS`` that it fills whole is taken, and if
there is none, the first of which it fills a field; a row that fills nothing has
the first layout of the table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

#: What may follow "<" or "[" in a control string: the marks above, sentence ends, instruction and system marks.
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"
#: One more backslash goes behind the first character of each control string, and one less comes back.
_ESCAPE, _UNESCAPE = r"([<\[])(\\*)" + _CONTROL, r"([<\[])\\(\\*)" + _CONTROL

_SPEAKERS = "CASE lower({0}) WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' WHEN 'bot' THEN 'assistant' ELSE {0} END"


@dataclass(frozen=True)
class Mapping:
    """``turns``: SQL for the canonical turns. ``rows``: each row is a single turn, ordered by this field."""

    fields: tuple[str, ...]
    turns: str
    rows: str = ""


MAPPINGS = (
    Mapping(("turn", "role", "text"), "struct(role, text)", rows="turn"),
    Mapping(("messages", "messages.role", "messages.content"), "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Mapping(
        ("conversations", "conversations.from", "conversations.value"),
        f"transform(conversations, m -> struct({_SPEAKERS.format('m.from')} AS role, m.value AS text))",
    ),
    Mapping(
        ("instruction", "input", "output"),
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
    ),
    Mapping(("instruction", "output"), "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Mapping(("prompt", "completion"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Mapping(("prompt", "response"), "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
)


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """Dotted paths of all fields; the elements of an array have the array's path."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, at)
    if not isinstance(kind, T.StructType):
        return set()
    inner = ((f"{at}.{f.name}" if at else f.name, f.dataType) for f in kind)
    return {p for path, k in inner for p in {path, *field_paths(k, path)}}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def find_mappings(schema: T.StructType) -> list[Mapping]:
    """The mappings whose fields the table has; one whose fields are all part of another's is left out."""
    paths = field_paths(schema)
    found = [m for m in MAPPINGS if paths >= set(m.fields)]
    if not found:
        raise ValueError(f"no chat layout has the fields {sorted(paths)}")
    return [m for m in found if not any(set(m.fields) < set(other.fields) for other in found)]


def filled(path: str, schema: T.StructType) -> Column:
    """Whether a row has a value at ``path``; an array without elements is none."""
    if "." in path:
        outer, inner = path.split(".")
        return F.exists(outer, lambda m: m[inner].isNotNull())
    return F.size(path) > 0 if isinstance(schema[path].dataType, T.ArrayType) else F.col(path).isNotNull()


def choose(mappings: list[Mapping], schema: T.StructType, results: list[Column]) -> Column:
    """For each row the result that belongs to the mapping its fingerprint selects."""
    if len(mappings) == 1:
        return results[0]
    has = {path: filled(path, schema) for m in mappings for path in m.fields}
    code = F.sha2(F.concat_ws("\n", *[F.when(has[path], F.lit(path)) for path in sorted(has)]), 256)
    cases = []
    for mapping, result in zip(mappings, results):
        codes = [fingerprint(part) for n in range(1, len(mapping.fields) + 1) for part in combinations(mapping.fields, n)]
        cases.append((code.isin(codes), result))
    for join in (Column.__and__, Column.__or__):
        cases += [(F.coalesce(reduce(join, [has[path] for path in m.fields]), F.lit(False)), result) for m, result in zip(mappings, results)]
    return F.coalesce(*[F.when(*case) for case in cases], results[0])


def canonical_turns(table: DataFrame, key: str) -> DataFrame:
    """(``key``, turns): one row per conversation.

    If the table can hold one row per turn, rows with the same ``key`` are one conversation.
    """
    mappings = find_mappings(table.schema)
    none = F.array().cast("array<struct<at:bigint,role:string,text:string>>")

    def turns(mapping: Mapping) -> Column:
        if mapping.rows:
            return F.array(F.struct(F.col(mapping.rows).cast("long").alias("at"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))
        numbered = F.transform(F.expr(mapping.turns), lambda t, i: F.struct(i.cast("long").alias("at"), t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text")))
        return F.coalesce(numbered, none)

    found = table.select(key, choose(mappings, table.schema, [turns(m) for m in mappings]).alias("turns"))
    if any(m.rows for m in mappings):
        found = found.groupBy(key).agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    return found.select(key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def format_chats(table: DataFrame, key: str, learn: str = "assistant") -> DataFrame:
    """(``key``, formatted, loss_runs).

    ``loss_runs`` is the loss mask as run lengths: for each turn the number of
    characters before, under and after the mask. Only texts of the role
    ``learn`` are under it.
    """

    def parts(turn: Column) -> Column:
        return F.struct(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)).alias("head"), escaped(turn["text"]).alias("text"), (F.coalesce(turn["role"], F.lit("")) == learn).alias("learn"))

    def runs(part: Column) -> Column:
        head, text = F.length(part["head"]), F.length(part["text"])
        return F.struct(
            F.when(part["learn"], head).otherwise(head + text).alias("before"),
            F.when(part["learn"], text).otherwise(0).alias("under"),
            F.lit(len(END)).alias("after"),
        )

    return (
        canonical_turns(table, key)
        .select(key, F.transform("turns", parts).alias("parts"))
        .select(
            key,
            F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("formatted"),
            F.transform("parts", runs).alias("loss_runs"),
        )
    )


def _pieces(formatted: Column) -> Column:
    found = F.split(formatted, r"<\|end\|>\n")
    return F.slice(found, 1, F.size(found) - 1)


def read_turns(formatted: Column) -> Column:
    """The canonical turns of a formatted text."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        return F.struct(
            unescaped(F.substring(role, len(TURN) + 1, 1 << 30)).alias("role"),
            unescaped(F.substr(piece, F.length(role) + len(TEXT) + 1)).alias("text"),
        )

    return F.transform(_pieces(formatted), turn)


def read_learned(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    under = F.zip_with(_pieces(formatted), loss_runs, lambda p, r: unescaped(F.substr(p, r["before"] + 1, r["under"])))
    return F.array_join(under, "")


def conversation_digests(table: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format every conversation and describe what a reader of the output gets back.

    Hashes of the turns and of the text under the loss mask show, without
    storing the texts twice, that formatting lost nothing.
    """
    chats = format_chats(table, key)
    turns, learned = read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss_runs"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(key, turns.alias("turns"), learned.alias("learned"), F.length("formatted").alias("chars")).select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
