"""Element facts of a profile page: the raw texts that depend on element nesting.

A regular expression cannot tell which ``<a>`` lies inside the first element
whose class mentions ``contact``, or which ``<span>`` is the first inside the
first ``<h1>``. This module walks the page once with the standard library's
``html.parser`` (void tags never open an element; an end tag closes back to the
most recent open element of that name) and returns only raw pieces. Every
precedence, fallback and clean-up rule stays in Spark expressions
(:mod:`bizprofile.operators.extract`).

Most pages hold only plain tags, which one regular expression tells apart much
faster than the parser. A page with anything else in it is left to the parser as a whole.

It runs as one Arrow UDF, after script bodies have been removed in the JVM. Pages
are taken out of an Arrow batch one by one, so a worker's memory does not depend
on how many of them are parsed.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_S = StringType()

ELEMENT_FACTS = StructType([
    StructField("h1_text", _S),          # first h1: its first span's text, else its own
    StructField("rating_text", _S),      # first [data-rating-typography], stripped
    StructField("count_text", _S),       # first [data-reviews-count-typography], raw
    StructField("contact_hrefs", ArrayType(_S)),  # hrefs of <a> in the first contact block
    StructField("address_pieces", ArrayType(_S)),  # first <address> (else class*=address)
    StructField("summary_text", _S),     # first class*=aiSummary|summaryText
    StructField("details_text", _S),     # first class*=aboutCompany|companyDescription
    StructField("article_p", _S),        # first <p> of the first <article>
    StructField("article_time", _S),     # datetime of the first <time> of the first <article>
])

# Elements that never have content, so a start tag never opens them.
VOID = frozenset("""area base basefont bgsound br col command embed frame hr image img input
isindex keygen link menuitem meta nextid param source spacer track wbr""".split())
# Elements whose text is not page text.
RAW_TEXT = frozenset(("script", "style", "template"))
# Elements in which the parser reads only text up to the end tag, or may do so.
ONLY_TEXT = frozenset(("script", "style", "title", "textarea"))
UNUSUAL = frozenset(("iframe", "noembed", "noframes", "noscript", "plaintext", "xmp"))
# Text, and after it a plain start tag (name, attributes, closing slash), end tag, comment, document type or the page's end.
PLAIN = re.compile(
    r"""([^<]*+)(?:<([a-zA-Z][a-zA-Z0-9]*+)((?:[ \n]++[a-zA-Z][a-zA-Z0-9-]*+="[^"]*+")*+) ?(/?)>"""
    r"""|</([a-zA-Z][a-zA-Z0-9]*+)>|<!--(?:[^->]|-(?!-))(?:[^-]|-(?!-))*+-->|<!(?i:doctype) [^<>]*+>|\Z)""")
PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9-]*+)="([^"]*+)\"""")
SLICE_ROWS = 64
# Tags that can give a fact without any attribute.
TELLING_TAGS = frozenset(("h1", "span", "address", "article", "p", "time"))
# What the markup of a fact cannot lack, in lower case.
MARKERS = {"h1": ("<h1",), "rating": ("data-rating-typography",), "count": ("data-reviews-count-typography",),
           "address_tag": ("address",), "summary": ("aisummary", "summarytext"), "details": ("aboutcompany", "companydescription")}


def _strip_join(pieces, sep):
    return sep.join(p.strip() for p in pieces if p.strip())


class _TagParser(HTMLParser):
    """The attributes of a single start tag."""

    def handle_starttag(self, tag, attrs):
        self.attrs = attrs


def _attributes(tag, text):
    """Attributes of a plain start tag as the parser gives them."""
    if "&" in text:  # references in attributes have rules of their own
        parser = _TagParser()
        parser.feed(f"<{tag}{text}>")
        return dict(parser.attrs)
    return {name.lower(): value for name, value in PLAIN_ATTRIBUTE.findall(text)}


class _FactParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = []              # tags of the open elements
        self.caps = {}               # fact name -> text pieces of the element chosen for it
        self.live = []               # (stack depth, text pieces) of those elements that are open
        self.h1_depth = None         # stack depth of the first h1 (0 once closed)
        self.article_depth = None    # stack depth of the first article (0 once closed)
        self.contact_depth = None    # stack depth of the first contact block (0 once closed)
        self.contact_hrefs = None
        self.article_time = None

    # -- helpers --
    def _open(self, name):
        self.caps[name] = pieces = []
        self.live.append((len(self.stack), pieces))

    def _all_found(self, rest):
        """Whether the rest of the page cannot change any fact, now that the first article is closed."""
        if self.live or self.h1_depth or self.contact_depth or "&" in rest:
            return False
        rest = rest.lower()
        missing = [m for name, markers in MARKERS.items() if name not in self.caps for m in markers]
        if self.contact_hrefs is None:
            missing.append("contact")
        return not any(m in rest for m in missing)

    def read_plain(self, html):
        """Read a page of plain tags only; False if it holds anything else."""
        only_text, end, stack, live = None, 0, self.stack, self.live
        for token in iter(PLAIN.scanner(html).match, None):
            end = token.end()
            if live and token[1]:
                self.handle_data(unescape(token[1]))
            kind = token.lastindex
            if kind == 5:
                tag = token[5].lower()
                if only_text not in (None, tag):
                    return False
                only_text = None
                in_article = self.article_depth
                self.handle_endtag(tag)
                if in_article and not self.article_depth and self._all_found(html[end:]):
                    return True
            elif only_text is not None:
                return False
            elif kind == 4:
                tag, attrs, slash = token.group(2, 3, 4)
                tag = tag.lower()
                if tag in UNUSUAL or (slash and tag in ONLY_TEXT):
                    return False
                only_text = tag if tag in ONLY_TEXT else None
                stack.append(tag)
                if attrs and not (tag == "a" and self.contact_depth) and tag != "time":
                    names = attrs.lower()
                    if "class" not in names and "data-r" not in names:
                        attrs = ""
                if attrs or tag in TELLING_TAGS:
                    self._start(tag, _attributes(tag, attrs) if attrs else {})
                if slash or tag in VOID:
                    self._close_top()
        return end == len(html)

    def handle_starttag(self, tag, attrs):
        self.stack.append(tag)
        self._start(tag, {k: "" if v is None else v for k, v in attrs})
        if tag in VOID:
            self._close_top()

    def handle_startendtag(self, tag, attrs):
        self.stack.append(tag)
        self._start(tag, {k: "" if v is None else v for k, v in attrs})
        self._close_top()

    def _start(self, tag, attrs):
        caps = self.caps
        depth = len(self.stack)
        cls = attrs.get("class")
        if tag == "a" and self.contact_depth and "href" in attrs:
            self.contact_hrefs.append(attrs["href"])
        if tag == "h1" and "h1" not in caps:
            self._open("h1")
            self.h1_depth = depth
        elif tag == "span" and self.h1_depth and "h1_span" not in caps:
            self._open("h1_span")
        if "rating" not in caps and "data-rating-typography" in attrs:
            self._open("rating")
        if "count" not in caps and "data-reviews-count-typography" in attrs:
            self._open("count")
        if cls is not None:
            if self.contact_hrefs is None and "contact" in cls:
                self.contact_hrefs = []
                self.contact_depth = depth
            if "address_cls" not in caps and "address" in cls:
                self._open("address_cls")
            if "summary" not in caps and ("aiSummary" in cls or "summaryText" in cls):
                self._open("summary")
            if "details" not in caps and ("aboutCompany" in cls or "companyDescription" in cls):
                self._open("details")
        if tag == "address" and "address_tag" not in caps:
            self._open("address_tag")
        if tag == "article" and self.article_depth is None and "article" not in caps:
            self.caps["article"] = None
            self.article_depth = depth
        elif tag == "p" and self.article_depth and "article_p" not in caps:
            self._open("article_p")
        if tag == "time" and self.article_depth and self.article_time is None:
            self.article_time = attrs.get("datetime", "")

    def _close_top(self):
        depth = len(self.stack)
        self.stack.pop()
        while self.live and self.live[-1][0] == depth:
            self.live.pop()
        if self.h1_depth == depth:
            self.h1_depth = 0
        if self.article_depth == depth:
            self.article_depth = 0
        if self.contact_depth == depth:
            self.contact_depth = 0

    def handle_endtag(self, tag):
        if tag in self.stack:
            while self.stack[-1] != tag:
                self._close_top()
            self._close_top()

    def handle_data(self, data):
        if self.stack and self.stack[-1] in RAW_TEXT:
            return
        for _, pieces in self.live:
            pieces.append(data)

    def facts(self):
        caps = self.caps

        def text(name, sep=None, raw=False):
            pieces = caps.get(name)
            if pieces is None:
                return None
            return "".join(pieces) if raw else _strip_join(pieces, sep)

        h1 = None
        if caps.get("h1") is not None:
            h1 = text("h1_span", "") if caps.get("h1_span") is not None else text("h1", "")
        if caps.get("address_tag") is not None:
            addr = [p.strip() for p in caps["address_tag"] if p.strip()]
        elif caps.get("address_cls") is not None:
            addr = [p.strip() for p in caps["address_cls"] if p.strip()]
        else:
            addr = None
        return (h1, text("rating", ""), text("count", raw=True), self.contact_hrefs, addr,
                text("summary", " "), text("details", " "), text("article_p", ""),
                self.article_time)


def page_element_facts(html):
    """Element facts of one page (a tuple in the field order of ELEMENT_FACTS)."""
    if html is None:
        return (None,) * len(ELEMENT_FACTS.fields)
    parser = _FactParser()
    if parser.read_plain(html):
        return parser.facts()
    parser = _FactParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        pass
    return parser.facts()


def _facts_batch(html: pa.Array) -> pa.Array:
    strings = pa.string()
    names = [f.name for f in ELEMENT_FACTS.fields]
    kind = pa.struct([(f.name, strings if f.dataType == _S else pa.list_(strings)) for f in ELEMENT_FACTS.fields])
    parts = []
    for first in range(0, len(html), SLICE_ROWS):
        rows = [dict(zip(names, page_element_facts(page.as_py()))) for page in html.slice(first, SLICE_ROWS)]
        parts.append(pa.array(rows, kind))
    pa.default_memory_pool().release_unused()  # the worker lives on
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def element_facts(html: Column) -> Column:
    """Struct column of element facts (see ELEMENT_FACTS) for each page."""
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass
    udf = arrow_udf(_facts_batch, returnType=ELEMENT_FACTS)
    return udf(html)
