"""A plain-Python model of document parsing and fact selection, used to check the Spark
operators document by document."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

from ledgerlens.functions.catalogue import CATALOGUE_TAGS, VARIABLE_PERIOD_TAGS

WS = " \t\n\r\x0b\x0c"


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parse(content: bytes):
    text = content.decode("utf-8", "replace")
    parser = ET.XMLParser(encoding="utf-8")
    try:
        parser.feed(text.encode("utf-8"))
        return parser.close()
    except ET.ParseError:
        return None


def strict_date(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def parse_long(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def _child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def contexts(root):
    """[(id, start, end, instant, has_segment)] raw, in document order."""
    out = []
    for c in root:
        if local(c.tag) != "context":
            continue
        period = _child(c, "period")
        entity = _child(c, "entity")

        def txt(name):
            if period is None:
                return None
            e = _child(period, name)
            return None if e is None else (e.text or None)

        out.append((c.attrib.get("id"), txt("startDate"), txt("endDate"), txt("instant"),
                    entity is not None and _child(entity, "segment") is not None))
    return out


def dated_contexts(root):
    ctx = {}
    for cid, s, e, i, seg in contexts(root):
        if cid:
            ctx[cid] = (strict_date(s), strict_date(e), strict_date(i), seg)
    return ctx


def facts(root, catalogue=CATALOGUE_TAGS):
    """[(tag, pos, context_ref, value, value_ok, n_tag)] in document order."""
    seen: dict[str, int] = {}
    rows = []
    for c in root:
        name = local(c.tag)
        if name not in catalogue:
            continue
        pos = seen.get(name, 0)
        seen[name] = pos + 1
        ref = c.attrib.get("contextRef")
        ref = ref.strip(WS) if ref is not None else None
        v = parse_long(c.text)
        rows.append([name, pos, ref, 0 if v is None else v, v is not None])
    return [(*r, seen[r[0]]) for r in rows]


def select(root, strict=False):
    """{tag: (pos, value, value_ok, start, period_date)} for a usable document."""
    ctx = dated_contexts(root)
    by_tag: dict[str, list] = {}
    for tag, pos, ref, value, ok, n in facts(root):
        var = tag in VARIABLE_PERIOD_TAGS
        c = ctx.get(ref) if ref is not None else None
        if c is None and not (n == 1 and not var):
            continue
        start, end, inst = (c[0], c[1], c[2]) if c else (None, None, None)
        if strict:
            span = None if end is None else end.month - (start.month if start else 1) + 12 * (
                end.year - (start.year if start else end.year))
            cand = var or end is None or span == 2
        else:
            span = None if end is None else end.month - (start.month if start else 1)
            cand = pos == 0 or var or end is None or span == 2
        if cand:
            by_tag.setdefault(tag, []).append((pos, value, ok, start, end, inst))
    out = {}
    for tag, cands in by_tag.items():
        shapes = {(s is not None, e is not None, i is not None) for _, _, _, s, e, i in cands}
        if len(shapes) > 1:
            continue
        best = max(cands, key=lambda r: ((r[4] or r[5] or dt.date.min), r[0]))
        out[tag] = (best[0], best[1], best[2], best[3], best[4] or best[5])
    return out
