"""Conversations of any known layout as training text with a loss mask.

Records of different layouts (prompt and completion, instruction, lists of
messages, one row per turn) are told apart by the hash of their nested field
paths, which selects a declarative mapping to canonical turns. Turns are then
written in one template. Control strings inside a text are escaped, so the
written text can always be read back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts: the turns that a record holds, as (role, text) pairs. A value in
#: braces is a field path, anything else is the role itself; "[]" steps into a
#: list, each item of which gives a turn.
LAYOUTS = {
    "turn": [("{role}", "{text}")],
    "messages": [("{messages[].role}", "{messages[].content}")],
    "dialogue": [("{conversations[].from}", "{conversations[].value}")],
    "instruction with input": [("system", "{instruction}"), ("user", "{input}"), ("assistant", "{output}")],
    "instruction": [("user", "{instruction}"), ("assistant", "{output}")],
    "completion": [("user", "{prompt}"), ("assistant", "{completion}")],
    "response": [("user", "{prompt}"), ("assistant", "{response}")],
    "question": [("user", "{question}"), ("assistant", "{answer}")],
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: What follows the first character of strings that steer common models.
CONTROLS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"


def fingerprint(paths: frozenset[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _used(turns: list[tuple[str, str]]) -> frozenset[str]:
    return frozenset(part[1:-1] for turn in turns for part in turn if part.startswith("{"))


#: Mappings by fingerprint, those that use most fields first.
MAPPINGS = {fingerprint(_used(t)): (name, t) for name, t in sorted(LAYOUTS.items(), key=lambda x: -len(_used(x[1])))}


def field_paths(record: object, at: str = "") -> Iterator[str]:
    """Nested field paths of a record; items of a list share the path of the list followed by ``[]``."""
    if isinstance(record, dict):
        for name, value in record.items():
            yield from field_paths(value, f"{at}.{name}" if at else name)
    elif isinstance(record, list):
        for item in record:
            yield from field_paths(item, f"{at}[]")
    else:
        yield at


@lru_cache(maxsize=10_000)
def mapping_of(paths: frozenset[str]) -> tuple[str, list[tuple[str, str]]] | None:
    """The mapping whose fingerprint the record has, fields that the mapping does not use left out."""
    for mark, (name, turns) in MAPPINGS.items():
        if fingerprint(paths & _used(turns)) == mark:
            return name, turns
    return None


def _values(record: dict, part: str) -> list:
    if not part.startswith("{"):
        return [part]
    listed, _, field = part[1:-1].rpartition("[].")
    return [item.get(field) for item in record[listed]] if listed else [record[field]]


def canonical_turns(records: DataFrame, key: str, record: str | Column, position: str | None = None) -> DataFrame:
    """Turns of JSON records: ``key``, ``turn`` (long), ``role``, ``text`` and ``layout``.

    ``turn`` is the column ``position``, where given, or else the place in the
    record. Null roles and texts become empty. A record that is not an object
    or has no known layout gives one row with a null ``layout`` and the record
    as its text, so nothing is lost unseen. Other fields are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for at, place, text in zip(*(batch.column(n).to_pylist() for n in ("key", "place", "record")), strict=True):
                try:
                    found = json.loads(text or "null", strict=False)
                except ValueError:
                    found = None
                chosen = mapping_of(frozenset(field_paths(found))) if isinstance(found, dict) else None
                if not chosen:
                    rows = [(None, text)]
                else:
                    rows = [
                        turn for role, words in chosen[1]
                        for turn in zip(_values(found, role), _values(found, words), strict=True)
                    ]
                for n, (role, words) in enumerate(rows):
                    role = "" if role is None else str(role)
                    row = (at, place if position else n, ROLES.get(role, role), words, chosen and chosen[0])
                    for column, value in zip(out, row, strict=True):
                        column.append(value)
            out[3] = ["" if t is None else t if isinstance(t, str) else json.dumps(t) for t in out[3]]
            kinds = [batch.schema.field("key").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["key", "turn", "role", "text", "layout"]
            )

    place = F.col(position).cast("long") if position else F.lit(None).cast("long")
    rows = records.select(
        F.col(key).alias("key"), place.alias("place"), (F.col(record) if isinstance(record, str) else record).alias("record")
    )
    kind = records.schema[key].dataType.simpleString()
    return rows.mapInArrow(convert, f"key {kind}, turn long, role string, text string, layout string").withColumnRenamed(
        "key", key
    )


def escape(text: str | Column) -> Column:
    """Put a backslash into control strings (one more, where there are some), so none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROLS, r"$1\\$2$3")


def unescape(text: str | Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROLS, r"$1$2$3")


def format_turns(turns: DataFrame, key: str) -> DataFrame:
    """Write each turn in the template.

    Returns ``key``, ``turn``, ``segment`` (the turn's text; the segments of a
    conversation in order are its training text), ``loss_start`` and
    ``loss_length`` (what the loss covers, in characters of the segment: the
    text of assistant turns, nothing elsewhere).
    """
    role = F.regexp_replace(F.regexp_replace(escape("role"), r"\\", r"\\\\"), "\n", r"\\n")
    lead, text = F.concat(F.lit(START), role, F.lit(BREAK)), escape("text")
    learned = F.col("role") == "assistant"
    return turns.select(
        key, "turn", F.concat(lead, text, F.lit(END)).alias("segment"), F.length(lead).alias("loss_start"),
        F.when(learned, F.length(text)).otherwise(0).alias("loss_length"),
    )


def read_turns(formatted: DataFrame, key: str) -> DataFrame:
    """Read turns back from what ``format_turns`` wrote: ``role``, ``text`` and the text under the ``loss`` mask."""
    inner = f"substring(segment, {len(START) + 1}, length(segment) - {len(START) + len(END)})"
    role = F.substring_index("body", BREAK, 1)
    plain = F.regexp_replace(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    return formatted.withColumn("body", F.expr(inner)).select(
        key, "turn", "segment", unescape(plain).alias("role"),
        unescape(F.expr("substring(body, instr(body, '\n') + 1)")).alias("text"),
        unescape(F.expr("substring(segment, loss_start + 1, loss_length)")).alias("loss"),
    )


def conversation_digests(turns: DataFrame, key: str) -> DataFrame:
    """Sizes and digests of every conversation, from turns read back.

    Rows stream through in order of turn, so a conversation of any length
    needs no memory of its own. Turns of equal number are ordered by their text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kind, current, state, done = None, None, None, []

        def finished() -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names
            )

        def closed() -> tuple:
            return current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            kind = batch.schema.field("key").type
            for at, role, text, loss, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (at,):
                    if current:
                        done.append(closed())
                    current, state = (at,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += size
            if len(done) >= 10_000:
                yield finished()
                done = []
        if current:
            done.append(closed())
            yield finished()

    rows = (
        turns.repartition(key).sortWithinPartitions(key, "turn", "segment")
        .select(F.col(key).alias("key"), "role", "text", "loss", F.length("segment").alias("size"))
    )
    kind = turns.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(digest, schema).withColumnRenamed("key", key)


def formatted_conversations(conversations: DataFrame, key: str = "conv_id", position: str = "turn") -> DataFrame:
    """Format a table of turns (or of whole records) and digest what is read back from the result."""
    record = F.to_json(F.struct(*conversations.columns), {"ignoreNullFields": "false"})
    turns = canonical_turns(conversations, key, record, position)
    return conversation_digests(read_turns(format_turns(turns, key), key), key)
