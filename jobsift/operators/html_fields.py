"""Raw field texts of stored posting pages.

This is the one step that runs Python per row, inside ``mapInArrow``. A page is
read once from top to bottom with the standard library's ``html.parser``. No
tree is built: the reader notes where each known place of a page begins and
ends in the text so far. Unclosed and crossed tags therefore do no harm, however
deep they are. Everything after this step is native Spark expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

SENTINELS = {
    "title": "Titre non disponible", "company": "Entreprise non disponible", "location": "Lieu non disponible",
    "contract_type": "Type de contrat non disponible", "description": "Description non disponible",
    "category": "Secteur non disponible", "experience": "Expérience non spécifiée",
    "salary": "Salaire non disponible", "publication_date": "Date non disponible",
}

#: Where each field stands on a page; the first place with text gives it.
PLACES = {
    "title": ("heading", "page title"),
    "company": ("company link",),
    "location": ("icon-location",),
    "contract_type": ("icon-contract",),
    "salary": ("icon-salary",),
    "experience": ("icon-suitcase",),
    "published": ("time", "age"),
    "description": ("long description", "long section", "description", "section"),
    "body_text": ("page",),
}
#: A shorter text may be only a heading, and counts where the page has no longer one.
LONG = {"description": 50, "section": 200}
LINE_TAGS = {"br", "dd", "div", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "header", "li", "main", "ol", "p", "section", "table", "tr", "ul"}
UNSEEN_TAGS = {"script", "style", "noscript", "template"}
SIMILAR_OFFERS = "Offres similaires"
AGE = re.compile(r"il y a \d+ \w+", re.IGNORECASE)


def clean_lines(text: str) -> str:
    """``text`` without blank lines, and with single spaces inside lines."""
    return "\n".join(line for raw in text.split("\n") if (line := " ".join(raw.split())))


class PageReader(HTMLParser):
    """Collects the first text of each place of a page in ``found``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.begun: dict[str, int] = {}
        self.found: dict[str, str] = {}
        self.unseen = ""

    def begin(self, place: str) -> None:
        self.begun.setdefault(place, len(self.parts))

    def end(self, *places: str) -> None:
        for place in places:
            if place in self.begun:
                text = clean_lines("".join(self.parts[self.begun.pop(place):]))
                if text and not (place == "section" and text.startswith(SIMILAR_OFFERS)):
                    self.found.setdefault(place, text)
                    if len(text) > LONG.get(place, len(text)):
                        self.found.setdefault(f"long {place}", text)

    def end_item(self) -> None:
        self.end(*[place for place in self.begun if place.startswith("icon-")])

    def handle_starttag(self, tag, attrs):
        have = {name: value or "" for name, value in attrs}
        if tag in LINE_TAGS:
            self.parts.append("\n")
        if tag in UNSEEN_TAGS:
            self.unseen = tag
        elif tag == "title":
            self.begin("page title")
        elif tag == "body":
            self.end("page title")
            self.parts.clear()
        elif tag == "h1":
            self.begin("heading")
        elif tag == "a" and "/companies/" in have.get("href", "") and "/jobs/" not in have["href"]:
            self.begin("company link")
        elif tag == "li":
            self.end_item()
        elif tag == "i" and have.get("class", "").startswith("icon-"):
            self.begin(have["class"])
        elif tag == "time" and have.get("datetime"):
            self.found.setdefault("time", have["datetime"])
        elif tag == "section":
            self.end_item()
            self.end("heading", "company link", "description", "section")
            if "age" not in self.found and (age := AGE.search("".join(self.parts))):
                self.found["age"] = age[0]
            self.begin("description" if have.get("data-section") == "description" else "section")

    def handle_endtag(self, tag):
        if tag in LINE_TAGS:
            self.parts.append("\n")
        if tag == self.unseen:
            self.unseen = ""
        elif tag in ("li", "ul"):
            self.end_item()
        elif tag in ENDS:
            self.end(*ENDS[tag])

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(re.sub(r"\s", " ", data))


ENDS = {"title": ["page title"], "h1": ["heading"], "a": ["company link"], "section": ["description", "section"]}


def read_page(html: str | None) -> dict[str, str | None]:
    """The text of each field of :data:`PLACES`, null where the page has none."""
    reader = PageReader()
    try:
        reader.feed(html or "")
        reader.close()
    except AssertionError:  # html.parser gives up at a malformed declaration such as <![x; what came before it counts
        pass
    reader.end_item()
    reader.end(*list(reader.begun))
    reader.found["page"] = clean_lines("".join(reader.parts))
    return {field: next((reader.found[p] for p in places if reader.found.get(p)), None) for field, places in PLACES.items()}


#: Pages read at a time. An Arrow batch holds up to 10,000, whose texts take many times the memory as Python objects.
PAGES = 64


def page_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most :data:`PAGES` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES):
            yield batch.slice(start, PAGES)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in page_slices(batches):
        pages = [read_page(html) for html in batch.column(3).to_pylist()]
        fields = [pa.array([page[field] for page in pages], pa.string()) for field in PLACES]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *fields], [*batch.schema.names[:3], *PLACES])


def extract_raw_fields(pages: DataFrame) -> DataFrame:
    """One row per page with the text of each field (null where the page has none).

    This module is shipped to the Python workers by value, so executors need
    only PySpark and PyArrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = ", ".join(f"{field} string" for field in PLACES)
    return (pages.selectExpr("cast(fetch_id as bigint) fetch_id", "url", "cast(fetched_at as timestamp_ntz) fetched_at", "html")
            .mapInArrow(_read_batches, f"fetch_id bigint, url string, fetched_at timestamp_ntz, {fields}"))


#: Elements that never have content, so no end tag closes them.
EMPTY_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class PaginationReader(HTMLParser):
    """Collects the text of links inside elements whose class names a pagination, at any depth."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []  # from the outermost pagination element on
        self.labels: list[str] = []
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        named = any(name == "class" and "pagination" in (value or "").lower() for name, value in attrs)
        if tag not in EMPTY_TAGS and (self.open or named):
            self.open.append(tag)
        if tag == "a":
            self.in_link = bool(self.open)
            if self.in_link:
                self.labels.append("")

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in self.open:
            while self.open.pop() != tag:
                pass

    def handle_data(self, data):
        if self.in_link:
            self.labels[-1] += data


def _read_pagination(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in page_slices(batches):
        labels = []
        for html in batch.column("html").to_pylist():
            reader = PaginationReader()
            reader.feed(html or "")
            reader.close()
            labels.append([label.strip() for label in reader.labels])
        yield pa.RecordBatch.from_arrays([batch.column("fetch_id"), pa.array(labels, pa.list_(pa.string()))], ["fetch_id", "labels"])


def pagination_labels(pages: DataFrame) -> DataFrame:
    """(fetch_id, labels): the trimmed texts of the pagination links of each page, in page order."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pages.selectExpr("cast(fetch_id as bigint) fetch_id", "html").mapInArrow(_read_pagination, "fetch_id bigint, labels array<string>")
