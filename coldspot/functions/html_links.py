"""HTML link extraction. Runs as a Python UDF because malformed markup and entities need a real tokenizer."""

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from coldspot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Python rejects very long integer strings. Eight digits already exceed the Unicode range, so truncating is safe.
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _LinkCollector(HTMLParser):
    """Collects anchors that have an ``href``. An unclosed anchor ends at the start of the next one."""

    def __init__(self):
        super().__init__()
        self.links = []
        self.open_text = None
        self.in_script = False

    def handle_starttag(self, tag, attrs):
        self.in_script = tag == "script"
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self.open_text = []
            if hrefs:
                self.links.append((hrefs[0], self.open_text))

    def handle_startendtag(self, tag, attrs):
        """Treat a self-closing anchor as a start tag, as browsers do."""
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...]>`` as a comment ending at the next ``>``, since HTML has no marked sections."""
        return self.parse_bogus_comment(i, report)

    def handle_endtag(self, tag):
        self.in_script = False
        if tag == "a":
            self.open_text = None

    def handle_data(self, data):
        if self.open_text is not None and not self.in_script:
            self.open_text.append(data)


def _extract_page_links(page: str) -> list[tuple[str, str]]:
    collector = _LinkCollector()
    collector.feed(_DECIMAL_ENTITY.sub(r"&#\1", page))
    collector.close()
    return [(href, "".join(text)) for href, text in collector.links]


def html_links(page: Column | str) -> Column:
    """Return a page's links in order, as an array of (``href``, ``link_text``) structs with entities decoded."""

    @arrow_udf("array<struct<href: string, link_text: string>>")
    def extract_links(pages: pa.Array) -> pa.Array:
        link_type = pa.struct([("href", pa.string()), ("link_text", pa.string())])
        return pa.array(
            [_extract_page_links(text) if text else [] for text in pages.to_pylist()],
            pa.list_(link_type),
        )

    return extract_links(page)
