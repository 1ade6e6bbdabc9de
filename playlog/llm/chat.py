r"""Chat formatting: conversations in many layouts become one marked-up text with a loss mask.

A record's layout is recognised by a fingerprint, the hash of the nested field paths that matter. It
selects one of the declared mappings, which turns the record into turns of role and text.

The template writes each turn as ``<turn>``, role, line break, text, ``</turn>``. Inside roles and
texts ``&`` and ``<`` are escaped, and the line break in roles, so no text can imitate a marker and
every turn reads back exactly as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.common import let

OPEN, CLOSE = "<turn>", "</turn>"
TRAINED_ROLE = "assistant"
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    ``paths`` are the field paths that it needs, with ``[]`` for list items. A layout has either a list of
    turns, ``items`` with the fields ``role`` and ``text``, or ``fixed`` turns: a role and the fields
    whose texts, joined by an empty line where not empty, make its text. A system turn needs a text.
    """
    paths: tuple[str, ...]
    items: str | None = None
    role: str = "role"
    text: str = "content"
    fixed: tuple[tuple[str | None, tuple[str, ...]], ...] = ()


# A layout is the first of these whose fields a record has, so those with more fields come first.
MAPPINGS = (
    Mapping(("messages[].content", "messages[].role"), items="messages"),
    Mapping(("conversations[].from", "conversations[].value"), items="conversations", role="from", text="value"),
    Mapping(("instruction", "output"), fixed=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Mapping(("completion", "prompt"), fixed=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    Mapping(("prompt", "response"), fixed=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Mapping(("answer", "question"), fixed=(("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",)))),
    Mapping(("content", "role"), fixed=((None, ("content",)),)),
    Mapping(("role", "text"), fixed=((None, ("text",)),)),
)


def field_paths(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """The field paths of a variant record: its own fields, and those of the items of lists that mappings name."""
    names = lambda path, kind: F.try_variant_get(record, path, kind)
    own = F.coalesce(F.map_keys(names("$", "map<string,variant>")), F.array().cast("array<string>"))
    for items in sorted({m.items for m in mappings if m.items}):
        keys = F.flatten(F.transform(names(f"$.{items}", "array<map<string,variant>>"), F.map_keys))
        prefix = F.lit(f"{items}[].")
        inner = F.transform(F.array_distinct(keys), lambda k: F.concat(prefix, k))
        own = F.when(F.array_contains(own, items) & inner.isNotNull(), F.concat(own, inner)).otherwise(own)
    return own


def fingerprint(paths: Column) -> Column:
    """Hash of a set of field paths, whatever their order."""
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def turns(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """The turns of a variant record as an array of (role, text); null if no mapping knows its layout.

    A mapping fits if the record's paths, without those that the mapping does not name, have the
    mapping's fingerprint; further fields don't matter. Null roles and texts are empty. Other names of
    the usual roles are translated in lists of turns.
    """
    def known(paths):
        out = F.lit(None).cast("array<struct<role:string,text:string>>")
        for m in reversed(mappings):
            named = F.array(*map(F.lit, m.paths))
            out = F.when(fingerprint(F.array_intersect(paths, named)) == fingerprint(named), _mapped(record, m)).otherwise(out)
        return out

    return let(field_paths(record, mappings), known)


def unknown_layouts(records: DataFrame, record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> DataFrame:
    """The layouts that no mapping knows: ``fingerprint``, ``paths`` and the number ``n`` of their records."""
    rows = records.select(F.array_sort(field_paths(record, mappings)).alias("paths"), turns(record, mappings).alias("turns"))
    return (rows.where("turns IS NULL").groupBy("paths").agg(F.count("*").alias("n"))
            .select(fingerprint(F.col("paths")).alias("fingerprint"), "paths", "n"))


def _mapped(record: Column, m: Mapping) -> Column:
    def get(value, path):
        # A text may come in parts, each a string or an object with a text; other parts are left out.
        said = lambda p: F.coalesce(F.try_variant_get(p, "$.text", "string"),
                                    F.when(F.schema_of_variant(p) == "STRING", F.try_variant_get(p, "$", "string")))
        parts = F.transform(F.try_variant_get(value, "$." + path, "array<variant>"), said)
        return F.coalesce(F.array_join(parts, "\n"), F.try_variant_get(value, "$." + path, "string"), F.lit(""))

    if m.items:
        names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        role = lambda v: F.coalesce(F.try_element_at(names, get(v, m.role)), get(v, m.role))
        items = F.try_variant_get(record, "$." + m.items, "array<variant>")
        return F.transform(items, lambda v: F.struct(role(v).alias("role"), get(v, m.text).alias("text")))
    text = lambda fields: F.array_join(F.filter(F.array(*(get(record, f) for f in fields)), lambda x: x != ""), "\n\n")
    fixed = F.array(*(F.struct((F.lit(role) if role else get(record, m.role)).alias("role"), text(fields).alias("text"))
                      for role, fields in m.fixed))
    return F.filter(fixed, lambda t: (t["role"] != "system") | (t["text"] != "")) if len(m.fixed) > 1 else fixed


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_turns(conversation: Column) -> Column:
    """An array of (role, text) as an array of segments (text, loss) whose texts, joined, are the formatted
    conversation. ``loss`` marks what a model learns to write: the texts of the assistant."""
    def segments(t):
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit("&#10;"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(OPEN), role, F.lit("\n")), F.lit(False)),
                       part(escape(t["text"]), t["role"] == TRAINED_ROLE), part(F.lit(CLOSE), F.lit(False)))
    return F.flatten(F.transform(conversation, segments))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation was made from."""
    def turn(part):
        cut = F.instr(part, "\n")
        role = F.replace(F.substring(part, F.lit(1), cut - 1), F.lit("&#10;"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substring(part, cut + 1, F.length(part))).alias("text"))
    parts = F.split(formatted, OPEN)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda p: turn(F.left(p, F.length(p) - len(CLOSE))))


def format_conversations(rows: DataFrame, record: Column, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """``key``, ``segments``, ``formatted`` and ``unknown`` of each conversation.

    ``record`` is a variant in any of the declared layouts. The records of a key follow each other by
    ``order``, ties by role and text; repeated rows stay. ``unknown`` counts the records that have no turns
    because no mapping knows their layout; see ``unknown_layouts``. A conversation is one text and so has to
    fit in a task.
    """
    flat = rows.select(F.col(key).alias("key"), F.col(order).alias("order"), turns(record).alias("turns"))
    unknown = F.col("turns").isNull()
    flat = flat.select("key", "order", unknown.alias("unknown"), F.posexplode_outer("turns").alias("nth", "t"))
    turn = F.when(F.col("t").isNotNull(), F.struct("order", "nth", "t"))
    whole = flat.groupBy("key").agg(F.sort_array(F.collect_list(turn)).alias("all"), F.count_if("unknown").alias("unknown"))
    marked = whole.select(F.col("key").alias(key), format_turns(F.col("all.t")).alias("segments"), "unknown")
    return marked.select(key, "segments", F.array_join("segments.text", "").alias("formatted"), "unknown")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What reads back from the formatted ``conversations`` (conv_id, turn, role, text): conv_id, n_turns,
    SHA-256 of the turns and of the text under the loss mask, and the lengths of that text and of the whole."""
    done = format_conversations(conversations, F.to_variant_object(F.struct("role", "text")))
    back = done.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
