"""Jobs over saved web pages: register blocks, review texts, listing links and place fields.

Each job takes a DataFrame of saved pages (one row per page, the HTML as a
string) and returns rows; pages are parsed by JVM regular expressions one
row at a time, so the work spreads over as many tasks as there are page
partitions and no page set is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawgrid.functions import html
from pawgrid.operators.records import fold_records

# Fields of one vet licence record, in the order its seven blocks appear on the register page.
VET_FIELDS = ["name", "license", "license_date", "vet", "tel", "address", "service"]
# Class of the divs holding one register text block each.
REGISTER_BLOCK_CLASS = "col-md-12"
# Class of the divs holding one review text on a saved review page.
REVIEW_TEXT_CLASS = "MyEned"
# Keyword the review filter looks for unless told otherwise ("pet").
REVIEW_KEYWORD = "寵物"


def register_blocks(pages: DataFrame, page_col: str = "page_id", html_col: str = "html",
                    css_class: str = REGISTER_BLOCK_CLASS) -> DataFrame:
    """One row per text block of a register page: (page, pos, block), pos 0-based in page order.

    Each block's text is its stripped text pieces joined without a separator.
    """
    texts = html.element_texts(html_col, css_class, sep="")
    return pages.select(F.col(page_col).alias("page"), F.posexplode(texts).alias("pos", "block"))


def vet_block_records(pages: DataFrame, page_col: str = "page_id", html_col: str = "html",
                      names: Sequence[str] = VET_FIELDS) -> DataFrame:
    """Licence records from saved register pages: every seven blocks of a page make one record."""
    blocks = register_blocks(pages, page_col, html_col)
    return fold_records(blocks, names).select("page", "record_no", *names, "complete")


def reviews_mentioning(pages: DataFrame, keyword: str = REVIEW_KEYWORD, key_cols: Sequence[str] = ("place_id",),
                       html_col: str = "html", css_class: str = REVIEW_TEXT_CLASS) -> DataFrame:
    """Review texts holding ``keyword``: (keys..., review_no, review), review_no the 0-based position on its page.

    A review's text is its text pieces joined without a separator, so markup
    inside a word does not hide the keyword.
    """
    texts = html.element_texts(html_col, css_class, sep="")
    reviews = pages.select(*key_cols, F.posexplode(texts).alias("review_no", "review"))
    return reviews.filter(F.contains(F.col("review"), F.lit(keyword)))


def listing_links(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                  must_contain: str = "/place/") -> DataFrame:
    """Absolute place links of every listing page, distinct per page: (url, link_no, link).

    Relative links are joined to the scheme and host of the page's own url.
    """
    base = F.regexp_extract(F.col(url_col), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    links = html.absolute_links(html_col, base, must_contain)
    return pages.select(url_col, F.posexplode(links).alias("link_no", "link"))


def listing_fields(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Name, address, phone, rating, review count and pet rules of every saved place page."""
    f = html.listing_fields(html_col)
    return pages.select(url_col, f["name"].alias("name"), f["address"].alias("address"),
                        f["phone"].alias("phone"), f["rating"].alias("rating"),
                        f["rating_count"].alias("rating_count"), f["pet_rules"].alias("pet_rules"))


# Class of the table listing shelters on a saved page.
SHELTER_TABLE_CLASS = "table-hover"


def shelter_table_rows(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                       css_class: str = SHELTER_TABLE_CLASS) -> DataFrame:
    """One row per shelter in the listing table of each saved page.

    serial_number and org_name are the first two cells' text; url, address
    and phone_number come from the third (contact) cell.
    """
    rows = pages.select(url_col, F.posexplode(html.table_rows(html_col, css_class)).alias("row_no", "_cells"))
    contact = html.contact_fields(F.element_at("_cells", 3))
    return rows.select(
        F.col(url_col).alias("page_url"), "row_no",
        html.tag_text(F.element_at("_cells", 1), "").alias("serial_number"),
        html.tag_text(F.element_at("_cells", 2), "").alias("org_name"),
        contact["url"].alias("url"), contact["address"].alias("address"),
        contact["phone_number"].alias("phone_number"))
