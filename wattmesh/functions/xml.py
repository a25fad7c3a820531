"""Parsing one XML record held in a column.

``xml_children`` is the only Python on the hot path: an Arrow UDF that turns a record's XML
text into its direct children, in document order, as ``array<struct<tag, text>>``. Tags are
local names (namespace dropped, case kept); text is the child's character content with
entities, character references and CDATA decoded, stripped of Unicode white space. Attributes
are ignored, and so are children that the caller has no use for. A record that is not
well-formed raises, which fails the job, unless the caller asks for NULL instead. Folding, alias choice and hashing happen in Spark
expressions over this array (see ``wattmesh.operators.normalize``).
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHILD_TYPE = T.StructType([T.StructField("tag", T.StringType()), T.StructField("text", T.StringType())])
CHILDREN_TYPE = T.ArrayType(CHILD_TYPE)

#: A record's children as (tag, text) pairs in document order.
Children = list[tuple[str, str]]


def local_name(tag: str) -> str:
    """The tag without its namespace."""
    return tag.rsplit("}", 1)[-1]


def element_text(element: ET.Element) -> str:
    """All character content of an element, stripped of Unicode white space. A leaf's
    content is its ``text``; nested markup contributes every descendant's text."""
    if len(element) == 0:
        return (element.text or "").strip()
    return "".join(element.itertext()).strip()


def child_texts(element: ET.Element, wanted: frozenset[str] | None = None) -> Children:
    """The direct element children of the wanted tags, or of all."""
    named = ((local_name(c.tag), c) for c in element if isinstance(c.tag, str))
    return [(tag, element_text(c)) for tag, c in named if wanted is None or tag in wanted]


def children_array(records: Iterable[Children | None]) -> pa.Array:
    """Records' children as one Arrow array; NULL for a missing record."""
    offsets, tags, texts = [0], [], []
    missing = []
    for children in records:
        missing.append(children is None)
        for tag, text in children or ():
            tags.append(tag)
            texts.append(text)
        offsets.append(len(tags))
    pairs = pa.StructArray.from_arrays([pa.array(tags, pa.string()), pa.array(texts, pa.string())], ["tag", "text"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs, mask=pa.array(missing, pa.bool_()))


def parsed_or_none(record_xml: str) -> ET.Element | None:
    """The record's root element; None when it is not well-formed."""
    try:
        return ET.fromstring(record_xml)
    except ET.ParseError:
        return None


def xml_children(record_xml: Column, wanted: frozenset[str] | None = None, damaged_as_null: bool = False) -> Column:
    """The parsed direct children of a column of record XML, as array<struct<tag, text>>;
    with ``wanted`` only those of these tags. ``damaged_as_null`` gives NULL for a record that
    is not well-formed."""
    read = parsed_or_none if damaged_as_null else ET.fromstring

    def parse(records: pa.Array) -> pa.Array:
        roots = (None if x is None else read(x) for x in records.to_pylist())
        return children_array(None if root is None else child_texts(root, wanted) for root in roots)

    parse.__annotations__ = {"records": pa.Array, "return": pa.Array}
    # Marked nondeterministic so the optimizer evaluates it once per record: a deterministic
    # UDF may be copied into a filter pushed below an exchange and so parse every record twice.
    return F.arrow_udf(parse, CHILDREN_TYPE).asNondeterministic()(record_xml)
