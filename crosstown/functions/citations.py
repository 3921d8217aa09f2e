"""XML citation parsing.

Spark's XPath functions fail the job on a malformed record and split an element's text at nested
markup, so records are parsed with Python's expat parser instead, in Arrow batches.
"""

from dataclasses import dataclass
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CITATION_TYPE = pa.struct(
    {
        "error": pa.string(),
        "topics": pa.list_(pa.string()),
        "pmid": pa.string(),
        "title": pa.string(),
    }
)


@dataclass(frozen=True)
class CitationLayout:
    """XML element and attribute names for a citation's fields. The defaults match the article index."""

    record: str = "MedlineCitation"
    topic: str = "DescriptorName"
    flag: str = "MajorTopicYN"
    flag_value: str = "Y"
    key: str = "PMID"
    title: str = "ArticleTitle"


def parse_citation(record: Column | str, layout: CitationLayout) -> Column:
    """Parse a record into a struct of major `topics`, `pmid` and `title`. A malformed record sets only `error`."""

    def parse_record(text: str | None) -> dict:
        try:
            root = _parse_xml(text or "")
        except expat.ExpatError as error:
            return {"error": str(error)}
        return {
            "topics": [
                _element_text(e)
                for e in root.iter(layout.topic)
                if e.get(layout.flag) == layout.flag_value
            ],
            "pmid": _element_text(root.find(layout.key)),
            "title": _element_text(next(root.iter(layout.title), None)),
        }

    @F.arrow_udf(from_arrow_type(CITATION_TYPE))
    def citation(records: pa.Array) -> pa.Array:
        return pa.array([parse_record(text.as_py()) for text in records], CITATION_TYPE)

    # Mark the UDF nondeterministic so Catalyst does not evaluate it for both a filter and the projection.
    return citation.asNondeterministic()(record)


def _parse_xml(text: str) -> Element:
    """Parse XML without namespace processing, so names match as written."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(text, True)
    return builder.close()


def _element_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())
