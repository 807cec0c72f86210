"""Member lookup in the JSON text of request and response headers.

Log headers are one JSON object per row, but real exports are dirty: members
come in any order, some rows repeat a member, some headers are cut off in the
middle of a value, and a member may sit inside another object. The lookup rule
used throughout the library is

* the top-level member when the text parses as one JSON object and has it
  (the first of repeated members wins);
* otherwise the first complete occurrence of the member anywhere in the text,
  cut-off text included;
* ``''`` when the header is null, the member is absent, its value is JSON
  ``null`` or the value is cut off.

Strings come back decoded, numbers as text, objects as their JSON text.

Everything here is a built-in Spark expression. A header is parsed once (see
:func:`parse_header`) and each field is a struct lookup; the regular-expression
search over the raw text only runs for rows where the parse cannot answer.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number only counts as complete when a delimiter follows it; a number that
# ends the text may have been cut off.
_NUM = r"^(-?\d[\d.eE+-]*+)(?=\s*+[,}\]])"


def parse_header(h: Column, names: list[str], objects: dict[str, list[str]] | None = None) -> Column:
    """Parse a header once into a struct of the wanted top-level members.

    ``from_json`` reads only those members; ``objects`` maps an embedded
    object member (such as ``Token``) to the fields wanted from it, which are
    read as a nested struct in the same pass. Text that is not one JSON object
    gives NULL members. Like every JSON reader it keeps the last of repeated
    members, while the lookup rule wants the first - :func:`member` and
    :func:`nested_member` handle that case without the struct.
    """
    parts = [f"`{n}`:string" for n in names]
    for obj, fields in (objects or {}).items():
        parts.append(f"`{obj}`:struct<" + ",".join(f"`{f}`:string" for f in fields) + ">")
    return F.from_json(h, "struct<" + ",".join(parts) + ">")


def search_member(h: Column, name: str) -> Column:
    """First complete occurrence of member ``name`` anywhere in ``h``, decoded.

    The text after each ``"name":`` is read as a JSON value of any depth,
    whatever follows it. A cut-off value is passed over; ``null`` and a missing
    member become ``''``.
    """
    rests = F.regexp_extract_all(h, F.lit('(?s)"' + re.escape(name) + r'"\s*+:\s*+(?=(.*))'), F.lit(1))
    values = F.transform(rests, lambda r: (
        F.when(r.rlike(r"^null(?!\w)"), F.lit(""))
        .when(r.rlike(r"^-?\d"), F.when(r.rlike(_NUM), F.regexp_extract(r, _NUM, 1)))
        .otherwise(F.get_json_object(r, "$"))))
    return F.coalesce(F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0)), F.lit(""))


def first_top_member(h: Column, name: str) -> Column:
    """The first top-level member ``name`` of ``h``: ``''`` for ``null``, NULL when there is none.

    A map keeps repeated members in text order, and lookups take the first.
    """
    members = F.from_json(h, "map<string,string>")
    return F.when(F.map_contains_key(members, name), F.coalesce(members[name], F.lit("")))


def as_written(value: Column, h: Column, name: str) -> Column:
    """``value``, a fraction or exponent in the characters of the text (the parser rewrites those)."""
    return F.get(F.transform(F.array(value), lambda v: F.when(
        v.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$") & v.rlike("[.eE]"), search_member(h, name)).otherwise(v)), F.lit(0))


def member(h: Column, name: str, parsed: Column | None = None) -> Column:
    """Value of member ``name`` of header text ``h`` under the lookup rule.

    ``parsed`` is :func:`parse_header` of the same header (it must include
    ``name``); pass it when several fields come from one header so that the
    header is parsed once.

    * The quoted name does not occur: ``''``.
    * It occurs once: the parsed top-level value. When that is NULL, either the
      value is JSON ``null`` (``''``), or the text does not parse or holds the
      member at depth, and the text search gives the answer.
    * It occurs more than once (a repeated member, or a nested one as well):
      the first top-level one, else the text search.

    The parsed struct is referenced once, so a filter that the optimizer pushes
    below the parse still parses the header only once per row.
    """
    if parsed is None:
        parsed = parse_header(h, [name])
    quoted = '"' + name + '"'
    first = F.instr(h, quoted)
    again = F.call_function("locate", F.lit(quoted), h, first + 1) > 0
    top = F.when(again, first_top_member(h, name)).otherwise(as_written(parsed[name], h, name))
    null = F.when(F.array_contains(F.json_object_keys(h), name), F.lit(""))
    return F.when(F.coalesce(first, F.lit(0)) == 0, F.lit("")).otherwise(F.coalesce(top, null, search_member(h, name)))


def _occurs_once(h: Column, quoted: str) -> Column:
    first = F.instr(h, quoted)
    return (first > 0) & (F.call_function("locate", F.lit(quoted), h, first + 1) == 0)


def nested_member(h: Column, obj: str, name: str, parsed: Column | None = None) -> Column:
    """Member ``name`` of the object held in member ``obj`` of header ``h``.

    The object's own members are searched, so a ``uid`` outside ``Token`` never
    counts, and objects nested inside ``obj`` before ``name`` do not matter.

    ``parsed`` is :func:`parse_header` of ``h`` with ``obj`` among its objects.
    When ``obj`` and ``name`` each occur once in the text and the parse found
    the field, that is the answer, from the single parse of the header;
    otherwise the lookup rule is applied to the text in two steps.
    """
    quoted = '"' + obj + '"'
    # The object's own text: the first top-level one when the header parses and
    # has it, else the first complete occurrence anywhere.
    obj_text = (F.when(F.instr(h, quoted) == 0, F.lit(""))
                .otherwise(F.coalesce(first_top_member(h, obj), search_member(h, obj))))
    by_text = F.coalesce(first_top_member(obj_text, name), F.lit(""))
    if parsed is None:
        return by_text
    fast = parsed[obj][name]
    simple = _occurs_once(h, '"' + obj + '"') & _occurs_once(h, '"' + name + '"')
    return (F.when(F.instr(h, '"' + obj + '"') == 0, F.lit(""))
            .when(simple & fast.isNotNull(), fast)
            .otherwise(by_text))


def integer_text(c: Column) -> Column:
    """A whole number written as optional minus and digits, else NULL."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def with_header_fields(df: DataFrame, header: str, fields: dict[str, str],
                       nested: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add one string column per header field.

    ``fields`` maps an output column to a member name of ``header``; ``nested``
    maps an output column to ``(object member, field)`` inside ``header``. The
    header is parsed once for all of them.
    """
    nested = nested or {}
    objects: dict[str, list[str]] = {}
    for obj, name in nested.values():
        objects.setdefault(obj, [])
        if name not in objects[obj]:
            objects[obj].append(name)
    parsed = f"__{header}_parsed"
    out = df.withColumn(parsed, parse_header(F.col(header), sorted(set(fields.values())), objects))
    cols = {c: member(F.col(header), m, F.col(parsed)) for c, m in fields.items()}
    for c, (obj, name) in nested.items():
        cols[c] = nested_member(F.col(header), obj, name, F.col(parsed))
    return out.withColumns(cols).drop(parsed)
