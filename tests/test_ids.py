from pyspark.sql import functions as F

from litmine.functions.ids import doi_prefix, lookup_url, normalize_id


def _one(spark, expr, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} string" for k in cols))
    return df.select(expr.alias("x")).first()["x"]


def test_normalize_cuts_version_and_upper_cases(spark):
    assert _one(spark, normalize_id("db", "id"), db="pfam", id="12345.3") == "12345"
    assert _one(spark, normalize_id("db", "id"), db="gen", id="ab123456.1") == "AB123456"


def test_normalize_doi_keeps_dots_drops_one_paren(spark):
    assert _one(spark, normalize_id("db", "id"), db="doi", id="10.1/a.b)") == "10.1/A.B"
    assert _one(spark, normalize_id("db", "id"), db="doi", id="10.1/a))") == "10.1/A)"


def test_normalize_is_idempotent_and_empty_is_null(spark):
    once = _one(spark, normalize_id("db", "id"), db="pfam", id="pf00003.2)")
    assert _one(spark, normalize_id("db", "id"), db="pfam", id=once) == once
    assert _one(spark, normalize_id("db", "id"), db="pfam", id="") is None


def test_normalize_full_unicode_upper(spark):
    assert _one(spark, normalize_id("db", "id"), db="x", id="straße") == "STRASSE"


def test_doi_prefix(spark):
    assert _one(spark, doi_prefix("d"), d="10.5061/dryad.pk045") == "10.5061"
    assert _one(spark, doi_prefix("d"), d="abc") == ""
    assert _one(spark, doi_prefix("d"), d="https://doi.org/10.1/x") == "https:"


def test_lookup_url_escapes_only_three_characters(spark):
    assert _one(spark, lookup_url(F.col("dom"), F.col("i")), dom="doi", i="10.1/a#b") == "https://doi.org/10.1/a%23b"
    url = _one(spark, lookup_url(F.col("dom"), F.col("i")), dom="pfam", i="PF[1]")
    assert url == "https://registry.example/search/pfam?query=acc:PF%5B1%5D%20OR%20id:PF%5B1%5D"
    assert _one(spark, lookup_url(F.col("dom"), F.col("i")), dom="", i="X") is None
