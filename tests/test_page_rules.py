"""Page extraction on small pages made up for these tests, with the values written out."""

from __future__ import annotations

import pytest

from bizprofile.functions import element_facts
from bizprofile.operators import extract as X

MARKUP = """<title>Boulangerie</title><h1><span> Chez Léa </span>Avis 12</h1>
<p data-rating-typography>4.2</p><p data-reviews-count-typography>1\u00a0234 avis</p>
<div class="contact-block"><a href="tel: 0102 ">t</a><a href="mailto:lea&commat;chez.example">m</a>
<a href="https://facebook.com/lea">f</a><a href="https://out.example/?url=chez.example&x=1">w</a></div>
<a href="/categories/pain"> Pain </a><address>1 rue A<br> 75001 <b>Paris</b></address>
<div class="aiSummary">Bon <i>pain</i></div><div class="aboutCompany">Pour protéger</div>
<p>5 étoiles</p><p>49\u00a0%</p><p>1-star 3 %</p>
<article><time datetime="2026-01-02"></time><p> Parfait </p></article>"""
JSON = """<h1>Other</h1><script id="__NEXT_DATA__">{"props": {"pageProps": {"businessUnit": {"displayName": "Léa SARL",
"trustScore": 4.0, "numberOfReviews": 0, "isClaimed": true, "contactInfo": {"city": "Lyon", "country": "FR"},
"categories": [{"name": "A"}, {"name": "B", "isPrimary": true}]}, "reviews": [{"text": "ok\\n"}]}}}</script>"""
VOID = """<img class="contact-icon"><div class="contact"><a href="https://facebook.com/x">f</a></div>
<img class="address-icon"><p class="address">1 rue B</p><h1>Avis X</h1>"""

EXPECTED = {
    MARKUP: {"business_name": "Chez Léa", "rating": "4,2", "review_count": "1234", "phone_number": "0102",
             "email": "lea@chez.example", "website_url": "chez.example", "social_media_links": "https://facebook.com/lea",
             "category": "Pain", "address": "1 rue A, 75001, Paris", "location_country": None, "is_claimed": "False",
             "review_summary": "Bon pain", "company_details": None, "five_star_percentage": "49\u00a0%",
             "one_star_percentage": "3%", "latest_review_date": "2026-01-02", "latest_review_text": "Parfait"},
    JSON: {"business_name": "Léa SARL", "rating": "4,0", "review_count": "0", "category": "B", "address": "Lyon",
           "location_country": "FR", "is_claimed": "True", "latest_review_date": None, "latest_review_text": "ok\n"},
    JSON.replace("}}}<", "}}}}<"): {"business_name": "Other", "is_claimed": "False", "category": None},
    VOID: {"business_name": None, "social_media_links": None, "address": None},
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(i, f"https://reviews.example/review/{i}", 1, html, None, None) for i, html in enumerate(EXPECTED)]
    pages = spark.createDataFrame(rows, "fetch_id long, url string, attempt int, html string, error string, fetched_at timestamp")
    return {r.fetch_id: r.asDict() for r in X.extract_fields(X.profile_pages(pages)).collect()}


@pytest.mark.parametrize("page, plain", [
    ('<!DOCTYPE html><title>A</title><h1 class="t"><span>B &amp; C</span></h1><br/><!-- no --><a href="x?a=1&amp;b">d</a>', True),
    ('<div class="contact"><a href="x?a=1&copy=2">d</a><img src="i"></div><script></script>', True),
    ("<h1>A<b title='>'>B</b></h1>", False), ("<title><h1>A</h1></title>", False), ("<h1>a < b</h1>", False), ("<noscript><h1>A</h1></noscript>", False)])
def test_plain_pages_are_read_as_the_parser_reads_them(page, plain):
    quick, whole = element_facts._FactParser(), element_facts._FactParser()
    assert quick.read_plain(page) == plain
    whole.feed(page)
    whole.close()
    assert element_facts.page_element_facts(page) == whole.facts()


def test_reviews_after_the_first_are_not_read():
    """The plain reader stops where nothing can change a fact, so odd signs in later reviews don't matter to it."""
    page = ('<h1>A</h1><p data-rating-typography="1">4</p><p data-reviews-count-typography="1">9</p><div class="contact"></div>'
            '<address>B</address><p class="aiSummary">C</p><p class="aboutCompany">D</p><article><p>E</p></article>')
    later = "<article><p>1 < 2</p></article>"
    assert element_facts._FactParser().read_plain(page + later)
    for rest in (later, '<p class="contact">1 < 2</p>', "<h1>F</h1> < <address>G</address>"):
        whole = element_facts._FactParser()
        whole.feed(page + rest)
        whole.close()
        assert element_facts.page_element_facts(page + rest) == whole.facts()
    # Without a summary before, the rest may hold one.
    assert not element_facts._FactParser().read_plain(page.replace("aiSummary", "x") + later + '<p class="aiSummary">H</p>')
