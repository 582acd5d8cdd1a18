"""Dates and texts of all <article> elements of a page, by one Arrow-batched pass."""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from bizprofile.functions.element_facts import RAW_TEXT, VOID


class _Articles(HTMLParser):
    """Collects the first paragraph and the first time of each article.

    Elements nest as in :mod:`element_facts`: void tags never open one, and an end
    tag closes back to the last open element of its name.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[dict] = []
        self.stack: list[tuple[str, dict | None, list[dict]]] = []  # tag, its article, articles whose first <p> it is

    def handle_starttag(self, tag: str, attrs: list) -> None:
        around = [article for _, article, _ in self.stack if article is not None]
        if tag == "time":
            for article in around:
                article.setdefault("date", next((v or "" for k, v in attrs if k == "datetime"), ""))
        if tag in VOID:
            return
        article = {} if tag == "article" else None
        if article is not None:
            self.found.append(article)
        first_of = [a for a in around if "pieces" not in a] if tag == "p" else []
        for a in first_of:
            a["pieces"] = []
        self.stack.append((tag, article, first_of))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.stack.pop()

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k][0] == tag:
                del self.stack[k:]
                return

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1][0] not in RAW_TEXT:
            for _, _, articles in self.stack:
                for article in articles:
                    article["pieces"].append(data.strip())


def page_articles(html: str | None) -> list[dict] | None:
    if html is None:
        return None
    parser = _Articles()
    parser.feed(html)
    parser.close()
    return [{"date": a.get("date"), "text": "".join(a.get("pieces", []))} for a in parser.found]


def articles(html: Column) -> Column:
    """``array<struct<date, text>>`` of a page's articles in order; NULL for NULL."""
    def batch(pages: pd.Series) -> pd.Series:
        return pages.map(page_articles, na_action="ignore")

    return pandas_udf(batch, "array<struct<date:string,text:string>>")(html)
