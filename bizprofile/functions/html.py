"""Flat page facts computed in the JVM with regular expressions.

These cover what does not need element nesting: the first title, the embedded
``__NEXT_DATA__`` JSON, the list of anchors with their attributes and text, and
the visible page text. Facts that depend on nesting (the span inside the first
h1, text inside a contact block, ...) come from :mod:`element_facts`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizprofile.functions.text import computed_once, decode_entities, is_json_object, ustrip
from bizprofile.schemas import PAGE_JSON

# Each pattern starts with one fixed "<", and contents are read by possessive loops
# from one "<" to the next: a page costs a few steps per tag, not several per character,
# and the Java regex does not recurse on long ones.
_COMMENT = r"!--(?:[^-]++|-(?!->))*+(?:-->)?"


def _content(end_tag: str) -> str:
    """Everything up to the given end tag."""
    return rf"(?:[^<]++|<(?!{end_tag}))*+"


# Comments, and script and style elements with their raw content.
INVISIBLE = (rf"(?is)<(?:{_COMMENT}|script(?=[\s>/])[^>]*+>{_content(r'/script\s*>')}(?:</script\s*>)?"
             rf"|style(?=[\s>/])[^>]*+>{_content(r'/style\s*>')}(?:</style\s*>)?)")
# Comments only (scripts are kept: the embedded JSON lives in one).
COMMENTS = rf"(?s)<{_COMMENT}"
# A start tag's attribute list may quote '>' characters.
_ATTRS = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# Any markup token that html.parser treats as a tag, declaration or instruction.
TAG = r"(?s)<(?:/?[a-zA-Z]" + _ATTRS + r">|![^>]*+>|\?[^>]*+>)"
# An anchor element: its start tag and its content up to its end tag, or up to
# the next anchor start when it is never closed.
ANCHOR = r"(?is)<a(?=[\s>/])" + _ATTRS + ">" + _content(r"/a\s*>|a[\s>/]") + r"(?:</a\s*>)?"
ANCHOR_START = r"(?is)^<a" + _ATTRS + r">"
_TITLE_START = r"<title(?=[\s>/])[^>]*+>"
_TITLE_TEXT = rf"(?:[^<]++|{INVISIBLE[5:]}|<(?!/title\s*>))*+"
TITLE = rf"(?is){_TITLE_START}({_content(r'/title\s*>')})</title\s*>"
# The page up to its first title, and the title: what follows is not read.
FIRST_TITLE = (rf"(?is)\A(?:[^<]++|{INVISIBLE[5:]}|(?!{_TITLE_START}{_TITLE_TEXT}</title\s*>)<)*+"
               rf"({_TITLE_START}{_TITLE_TEXT}</title\s*>)")
NEXT_DATA = (r"(?is)<script(?=[^>]*\sid\s*=\s*[\"']?__NEXT_DATA__[\"'\s>])[^>]*+>"
             rf"({_content(r'/script\s*>')})</script\s*>")


def without_invisible(html: Column) -> Column:
    """The page with comments, scripts and styles removed."""
    return F.regexp_replace(html, INVISIBLE, "")


def title_element(html: Column) -> Column:
    """The first <title> element outside comments and scripts; NULL if none."""
    return without_invisible(F.nullif(F.regexp_extract(html, FIRST_TITLE, 1), F.lit("")))


def contains_any(c: Column, needles) -> Column:
    out = F.lit(False)
    for needle in needles:
        out = out | c.contains(needle)
    return F.coalesce(out, F.lit(False))


def page_text(html: Column) -> Column:
    """All text outside scripts, styles and comments, element texts separated by a space."""
    spaced = F.regexp_replace(F.regexp_replace(html, INVISIBLE, " "), TAG, " ")
    return decode_entities(spaced)


def embedded_json_text(html: Column) -> Column:
    """Raw content of the first ``<script id="__NEXT_DATA__">``; NULL if absent or empty."""
    no_comments = F.when(html.contains("<!--"), F.regexp_replace(html, COMMENTS, "")).otherwise(html)
    return F.nullif(F.regexp_extract(no_comments, NEXT_DATA, 1), F.lit(""))


def parse_page_json(json_text: Column) -> Column:
    """The JSON parsed with the partial page schema; NULL when it is not valid JSON."""
    return F.when(is_json_object(json_text), F.from_json(json_text, PAGE_JSON, {"mode": "PERMISSIVE"}))


def _attr(start_tag: Column, name: str) -> Column:
    """Decoded value of an <a> tag's first attribute of that name; NULL if absent, '' if valueless."""
    value = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
    others = rf"""(?:[\s"'>/=]++|(?!{name}(?:[\s"'>/=]|\z))[^\s"'>/=]++{value})*+"""
    found = F.regexp_extract(start_tag, rf"(?is)\A<a{others}({name}{value})", 1)
    raw = F.regexp_replace(F.nullif(found, F.lit("")), rf"(?is)\A{name}(?:\s*+=\s*+)?+", "")
    return decode_entities(F.regexp_replace(raw, r"""(?s)^"(.*)"$|^'(.*)'$""", "$1$2"))


def links(html: Column) -> Column:
    """Every <a> element outside comments, scripts and styles, in document order.

    Returns ``array<struct<href, content>>``: href is the decoded attribute value
    (NULL when absent), and :func:`link_text` gives the text of the content.
    """
    elements = F.regexp_extract_all(without_invisible(html), F.lit(ANCHOR), F.lit(0))
    return F.transform(elements, lambda el: computed_once(F.regexp_extract(el, ANCHOR_START, 0), lambda start: F.struct(
        _attr(start, "href").alias("href"), F.substring(el, F.length(start) + 1, 1 << 30).alias("content"))))


def link_text(content: Column) -> Column:
    """A link's text without tags, entities decoded, outer white space stripped."""
    inner = F.regexp_replace(content, r"(?is)</a\s*>$", "")
    return ustrip(decode_entities(F.regexp_replace(inner, TAG, "")))


def anchors(html: Column) -> Column:
    """The :func:`links` of a page with their texts, as ``array<struct<href, text>>``."""
    return F.transform(links(html), lambda a: F.struct(a["href"].alias("href"), link_text(a["content"]).alias("text")))


def _start_tags(html: Column) -> Column:
    """The start tags of every <a> outside comments, scripts and styles."""
    return F.regexp_extract_all(without_invisible(html), F.lit(r"(?is)<a(?=[\s>/])" + _ATTRS + ">"), F.lit(0))


def anchor_starts(html: Column) -> Column:
    """Href and name of every <a> outside comments, scripts and styles, as
    ``array<struct<href, name>>`` (cheaper than :func:`anchors` when text is not needed)."""
    return F.transform(_start_tags(html), lambda tag: F.struct(_attr(tag, "href").alias("href"), _attr(tag, "name").alias("name")))


def first_named_href(html: Column, name: str) -> Column:
    """The href of the first <a> of that ``name`` outside comments, scripts and styles; NULL if it has none."""
    starts = _start_tags(html)
    # Tags that spell the name neither plainly nor by references are not taken apart.
    named = F.filter(starts, lambda tag: (tag.contains(name) | tag.contains("&")) & (_attr(tag, "name") == name))
    return _attr(F.get(named, 0), "href")


def strip_script_bodies(html: Column) -> Column:
    """Empty every script and style element but keep its tags.

    Script and style text never counts as element text, so removing it before
    the element-facts pass changes no fact and halves the bytes sent to Python.
    Links and page text stay the same too unless the page has comments, which
    may hold the start of a script.
    """
    return F.regexp_replace(
        html, rf"(?is)<((script|style)(?=[\s>/])[^>]*+>){_content(r'/\2\s*>')}(</\2\s*>)?", "<$1$3")
