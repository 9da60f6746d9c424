"""HTML column functions and page jobs on hand-made pages, including null, empty and broken ones."""
from pawgrid.plans import pages


def test_page_jobs_on_null_empty_and_broken_pages(spark):
    # Made-up pages: null, empty, unclosed tags and a page without any of the wanted parts.
    df = spark.createDataFrame([("u1", None), ("u2", ""), ("u3", "<div class='MyEned'><h1>x"),
                                ("u4", "<html><body><p>nothing here</p></body></html>")],
                               "url string, html string")
    assert pages.listing_links(df).count() == 0
    fields = {r.url: r for r in pages.listing_fields(df).collect()}
    assert all(fields[u].name is None and fields[u].rating is None and fields[u].pet_rules is None
               for u in ("u1", "u2", "u3", "u4"))
    assert pages.reviews_mentioning(df.withColumnRenamed("url", "place_id")).count() == 0
    assert pages.vet_block_records(df.withColumnRenamed("url", "page_id")).count() == 0
    assert pages.shelter_table_rows(df).count() == 0
