"""XBRL instance documents to nested rows.

Every document is read once, by the standard library's ``expat`` parser, inside its Arrow
batch. Spark's own XML functions lose the order of elements, cut texts at comments and accept
documents that go on after their root element.

* Bytes are read as UTF-8 whatever the declared charset, invalid sequences becoming U+FFFD.
* Elements are known by their case-sensitive local name, whatever their prefix.
* Only contexts and the catalogue's facts are kept, in document order.
* A document that is not well-formed is marked ``well_formed = false`` and has neither.

``parse_instances`` is narrow: one output row per delivered row, no shuffle, and the XML is
dropped as soon as it is parsed. ``documents`` then removes repeated deliveries with a single
shuffle on ``doc_id`` of the parsed (much smaller) rows, combining copies map-side first; every
per-document and per-(document, tag) step downstream reuses that partitioning.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE_TAGS
from ledgerlens.functions.text import strip_ws

DOC_META = ["doc_id", "cik", "index_year", "index_quarter", "seq", "form_type"]

CONTEXT_FIELDS = "context_id:string,start_text:string,end_text:string,instant_text:string,has_segment:boolean"
FACT_FIELDS = "tag:string,pos:int,context_ref:string,value_text:string,n_tag:int"

# What documents hold takes many times their bytes as Python objects, so a worker reads only
# this many before it hands them on.
DOCUMENTS_AT_ONCE = 100

# Where a context's dates stand, and the fields they go to.
DATES = {"startDate": "start_text", "endDate": "end_text", "instant": "instant_text"}


@dataclass
class Instance:
    """What one document holds. ``elements`` counts the root's children by local name."""

    contexts: list[dict] = field(default_factory=list)
    facts: list[dict] = field(default_factory=list)
    elements: Counter = field(default_factory=Counter)


def read_instance(content: bytes | None, tags: Collection[str]) -> Instance | None:
    """The document's contexts and its facts of ``tags``, or None if it isn't well-formed."""
    found, path = Instance(), []
    text: list[str] | None = None  # of the element that is being read, if it counts
    seen: Counter = Counter()

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal text
        path.append(name.rpartition(":")[2])
        own = {k.rpartition(":")[2]: v for k, v in attributes.items()} if len(path) == 2 else {}
        match path[1:]:
            case ["context"]:
                found.contexts.append(dict.fromkeys(DATES.values()) | {"context_id": own.get("id"), "has_segment": False})
            case [tag] if tag in tags:
                found.facts.append({"tag": tag, "pos": seen[tag], "context_ref": own.get("contextRef")})
                seen[tag] += 1
                text = []
            case ["context", "entity", "segment"]:
                found.contexts[-1]["has_segment"] = True
            case ["context", "period", date] if date in DATES and found.contexts[-1][DATES[date]] is None:
                text = []
        if len(path) == 2:
            found.elements[path[1]] += 1
        elif text is not None and len(path) == 3 and path[1] != "context":
            found.facts[-1]["has_children"] = True

    def end(_: str) -> None:
        nonlocal text
        if text is not None and len(path) == 2:
            found.facts[-1]["value_text"], text = "".join(text), None
        elif text is not None and len(path) == 4 and path[1] == "context":
            found.contexts[-1][DATES[path[3]]], text = "".join(text), None
        path.pop()

    def characters(data: str) -> None:
        # Text of elements further inside isn't the fact's own.
        if text is not None and len(path) == (4 if path[1] == "context" else 2):
            text.append(data)

    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    try:
        parser.Parse((content or b"").decode("utf-8", "replace").encode(), True)
    except expat.ExpatError:
        return None
    for fact in found.facts:
        fact["n_tag"] = seen[fact["tag"]]
    return found


def _spread(rows: DataFrame, partitions: int | None) -> DataFrame:
    return rows.repartition(partitions) if partitions else rows


def _parsed(
    tags: Collection[str], columns: Callable[[list[Instance | None]], list[pa.Array]], names: Sequence[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, the documents' bytes, with ``columns`` made of what they hold."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                few = batch.slice(start, DOCUMENTS_AT_ONCE)
                found = [read_instance(content.as_py(), tags) for content in few.columns[-1]]
                kept = [*few.columns[:-1], *columns(found)]
                yield pa.RecordBatch.from_arrays(kept, names=[*few.schema.names[:-1], *names])

    return parse


_CONTEXTS = pa.list_(
    pa.struct([("context_id", pa.string()), *((name, pa.string()) for name in DATES.values()), ("has_segment", pa.bool_())])
)
_FACTS = pa.list_(
    pa.struct(
        [("tag", pa.string()), ("pos", pa.int32()), ("context_ref", pa.string()), ("value_text", pa.string()), ("n_tag", pa.int32())]
    )
)


def parse_instances(
    instance_docs: DataFrame, catalogue: Sequence[str] = CATALOGUE_TAGS, partitions: int | None = None
) -> DataFrame:
    """Parse every delivered row (repeats included) into contexts and catalogue facts.

    Columns: doc meta, landed_at, well_formed, has_context, contexts (raw texts, document
    order) and facts (tag, pos, context_ref, value_text, n_tag) in document order. pos is
    the 0-based position among the document's facts of the same tag; n_tag is how many
    facts that tag has in the document.

    Parsing is bound by CPU. Where a table comes in fewer splits than there are cores,
    ``partitions`` spreads its rows first; large tables need none.
    """
    columns = lambda found: [
        pa.array([f is not None for f in found]),
        pa.array([f and f.contexts for f in found], _CONTEXTS),
        pa.array([f and f.facts for f in found], _FACTS),
    ]
    rows = _spread(instance_docs, partitions).select(*DOC_META, "landed_at", "content")
    meta = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "content")
    parsed = rows.mapInArrow(
        _parsed(frozenset(catalogue), columns, ["well_formed", "contexts", "facts"]),
        f"{meta}, well_formed boolean, contexts array<struct<{CONTEXT_FIELDS}>>, facts array<struct<{FACT_FIELDS}>>",
    )
    has_context = F.exists("contexts", lambda c: c["context_id"].isNotNull() & (c["context_id"] != ""))
    trimmed = F.transform("facts", lambda f: f.withField("context_ref", strip_ws(f["context_ref"])))
    return parsed.select(
        *DOC_META,
        "landed_at",
        "well_formed",
        F.coalesce(has_context, F.lit(False)).alias("has_context"),
        "contexts",
        trimmed.alias("facts"),
    )


def documents(
    instance_docs: DataFrame, catalogue: Sequence[str] = CATALOGUE_TAGS, partitions: int | None = None
) -> DataFrame:
    """One parsed row per distinct doc_id (repeated deliveries are exact copies).

    The only shuffle is by doc_id, and it carries parsed contexts and catalogue facts,
    never XML text. Copies are dropped map-side first (partial aggregation), so even a
    document delivered millions of times sends at most one row per task to its reducer;
    the result stays hash-partitioned by doc_id for the per-document steps after it."""
    return parse_instances(instance_docs, catalogue, partitions).dropDuplicates(["doc_id"])


# Names of top-level elements that are structure, not facts.
STRUCTURAL_ELEMENTS = ("context", "unit", "schemaRef")


def element_counts(instance_docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """(doc_id, element, n) for every top-level element name of every well-formed delivered row."""
    counts = lambda found: [
        pa.array([list(f.elements.items()) if f else None for f in found], pa.map_(pa.string(), pa.int64()))
    ]
    parsed = _spread(instance_docs, partitions).select("doc_id", "content")
    parsed = parsed.mapInArrow(_parsed(frozenset(), counts, ["elements"]), "doc_id bigint, elements map<string,bigint>")
    return parsed.select("doc_id", F.explode("elements").alias("element", "n"))


class _AllBut(frozenset):
    """Every name that isn't in the set."""

    def __contains__(self, name: object) -> bool:
        return not super().__contains__(name)


def unmapped_values(
    instance_docs: DataFrame, catalogue: Sequence[str] = CATALOGUE_TAGS, partitions: int | None = None
) -> DataFrame:
    """(doc_id, values): names and texts of every delivered row's top-level elements that are
    neither structure nor in ``catalogue`` and have no child elements; null if the document isn't
    well-formed."""
    values = lambda found: [
        pa.array([f and [x for x in f.facts if "has_children" not in x] for f in found], _VALUES)
    ]
    tags = _AllBut([*catalogue, *STRUCTURAL_ELEMENTS])
    parsed = _spread(instance_docs, partitions).select("doc_id", "content")
    return parsed.mapInArrow(_parsed(tags, values, ["values"]), "doc_id bigint, values array<struct<tag: string, value_text: string>>")


_VALUES = pa.list_(pa.struct([("tag", pa.string()), ("value_text", pa.string())]))
