"""Rules for CSV records, markup, JSON and typed text, on small rows with known results."""

from __future__ import annotations

import csv
import math

import pytest
from pyspark.sql import functions as F

from bizprofile.functions import element_facts, html
from bizprofile.functions.text import csv_cells, decode_entities, is_json_object
from bizprofile.operators.quality import INT_RE, numeric_summary, pair_correlations


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t"))).first()[0]


@pytest.mark.parametrize("record", [
    ",a,b", "a,,b,", ",", '"x, ""y""",z', 'a,"two\nlines",', '""', 'plain', ",,,", '"' + "q" * 100_000 + '",end',
])
def test_csv_cells_equal_the_csv_module(spark, record):
    csv.field_size_limit(1_000_000)
    assert one(spark, record, csv_cells) == next(csv.reader([record], strict=False) if "\n" not in record
                                                 else csv.reader(record.splitlines(keepends=True)))


def test_long_tags_and_many_attributes(spark):
    page = f'<a {" " * 100_000} href="/x">one</a><a {"k=1 " * 5000} href="/y">two</a>'
    assert [(a.href, a.text) for a in one(spark, page, html.anchors)] == [("/x", "one"), ("/y", "two")]
    assert [a.href for a in one(spark, page, html.anchor_starts)] == ["/x", "/y"]


def test_html5_character_references(spark):
    text = "info&commat;a&period;fr &amp; &plus;33 &eacute;&apos; &amp;commat; &nope; &#64;"
    assert one(spark, text, decode_entities) == "info@a.fr & +33 é' &commat; &nope; @"


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), ('{"a": {"b": []}} \n', True), ('{"a": 1}}', False), ('{"a": 1', False),
    ('{"a": 1},{"b": 2}', False), ("[1]", False), ("", False), (None, False),
])
def test_only_one_whole_json_object_is_valid(spark, text, valid):
    assert one(spark, text, is_json_object) is valid


@pytest.mark.parametrize("pattern, text, fits", [
    (INT_RE, "12", True), (INT_RE, "12\n", False)])
def test_a_final_newline_is_part_of_the_value(spark, pattern, text, fits):
    assert one(spark, text, lambda c: c.rlike(pattern)) is fits


def test_void_elements_decide_like_others():
    parser = element_facts._FactParser()
    parser.feed('<img class="contact-icon"><div class="contact"><a href="tel:1">1</a></div>'
                '<img class="address-icon"><p class="address">1 rue A</p>')
    assert parser.contact_hrefs == []
    assert "address_cls" in parser.caps and len(parser.stack) == 0


@pytest.mark.parametrize("values, median", [
    ([1.0, 2.0, math.inf, 3.0], 2.5), ([-math.inf, math.inf, 5.0], 5.0), ([math.inf] * 3, math.inf),
    ([-1.7e308, 1.7e308, 0.5], 0.5), ([7.0, 7.0, 7.0, 9.0], 7.0), ([float("nan"), 4.0, None], 4.0),
])
def test_median_of_any_values(spark, values, median):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert numeric_summary(df, ["v"]).first()["median"] == median


def test_one_numeric_column_has_no_pairs(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    assert pair_correlations(df, ["v"]).count() == 0
