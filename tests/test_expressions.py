"""Literal expectations for the column expressions, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.feed import body_state, parse_body, product_elements, record_array, record_columns, typed_fields
from larder.functions.quantity import with_parsed_quantity
from larder.functions.text import alias_key, first_country, first_piece, kept_pieces, list_length, strip_edges
from larder.functions.time import iso_stamp, iso_to_ts, utc_date


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_primary_category_is_text_before_first_comma_untrimmed(spark):
    df = one_column(spark, ["Drinks, Sodas", " A , B", ",B", "", None, "Solo"], "c string")
    got = [r[0] for r in df.select(first_piece(F.col("c"))).collect()]
    assert got == ["Drinks", " A ", "", "", None, "Solo"]


def test_primary_country_and_list_length(spark):
    lists = [
        ["en:nation-6", "en:world", "en:world"],
        ["fr:belgique"],
        ["en:golden:en:x"],
        ["en:"],
        [None, "en:france"],
        [],
        None,
    ]
    df = one_column(spark, lists, "c array<string>")
    got = [(r[0], r[1]) for r in df.select(first_country(F.col("c")), list_length(F.col("c"))).collect()]
    assert got == [
        ("nation-6", 3),
        ("fr:belgique", 1),
        ("goldx", 1),
        ("", 1),
        ("unknown", 2),
        ("unknown", 0),
        ("unknown", None),
    ]


def test_iso_stamps_honour_offsets_and_optional_fraction(spark):
    df = one_column(
        spark,
        ["2026-03-05T10:20:30.123456+00:00", "2026-03-05T10:20:30+00:00", "2026-03-05T01:20:30+02:00", None],
        "s string",
    )
    got = [r[0] for r in df.select(F.unix_micros(iso_to_ts(F.col("s")))).collect()]
    base = int(dt.datetime(2026, 3, 5, 10, 20, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base + 123456, base, base - 11 * 3600 * 1_000_000, None]


def test_malformed_stamp_is_an_error(spark):
    # Deliberately malformed stamp text, made up for the test.
    df = one_column(spark, ["junk"], "s string")
    with pytest.raises(Exception, match="malformed"):
        df.select(iso_to_ts(F.col("s"))).collect()


def test_utc_date_does_not_follow_session_time_zone(spark):
    df = one_column(spark, ["2025-12-31T23:59:59.999999+00:00", "2026-01-01T00:30:00+01:00"], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(utc_date(iso_to_ts(F.col("s")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.date(2025, 12, 31), dt.date(2025, 12, 31)]


def test_epoch_minus_one_is_last_second_of_1969(spark):
    df = one_column(spark, [-1, 0, None], "t bigint")
    got = [r[0] for r in df.select(F.unix_micros(F.timestamp_seconds("t"))).collect()]
    assert got == [-1_000_000, 0, None]


def test_iso_stamp_text_drops_zero_fraction():
    utc = dt.timezone.utc
    assert iso_stamp(dt.datetime(2026, 3, 5, 10, 20, 30, tzinfo=utc)) == "2026-03-05T10:20:30+00:00"
    assert iso_stamp(dt.datetime(2026, 3, 5, 10, 20, 30, 5, tzinfo=utc)) == "2026-03-05T10:20:30.000005+00:00"
    plus_two = dt.timezone(dt.timedelta(hours=2))
    assert iso_stamp(dt.datetime(2026, 3, 5, 1, 0, 0, tzinfo=plus_two)) == "2026-03-04T23:00:00+00:00"


def test_kept_pieces_trim_and_drop_empty(spark):
    df = one_column(spark, [" a , b,,c ", ",", None, "x"], "s string")
    got = [r[0] for r in df.select(kept_pieces(F.col("s"))).collect()]
    assert got == [["a", "b", "c"], [], None, ["x"]]


def test_strip_and_alias_key(spark):
    df = one_column(spark, ["  Coca-Cola ", "COCA COLA", "Lumacré!"], "s string")
    got = [(r[0], r[1]) for r in df.select(strip_edges(F.col("s")), alias_key(F.col("s"))).collect()]
    assert got == [("Coca-Cola", "cocacola"), ("COCA COLA", "cocacola"), ("Lumacré!", "lumacré")]


# Page bodies below are made up for the test, including the broken ones.
BODIES = [
    ("", "empty", None),
    ("   \n", "empty", None),
    ("<html><body>Service Unavailable</body></html>", "invalid", None),
    ('{"count": 1, "products": [{"id": "1"', "invalid", None),
    ('{"products": null}', "products_null", None),
    ('{"count": 0, "page": 1}', "no_products", 0),
    ("[1, 2]", "invalid", None),
    ('{"products": "none"}', "invalid", None),
    ('{"products": [{"id": 1}, {"id": "2"}]}', "ok", 2),
    ('{"products": [{"id": "1"}, "stray", null]}', "ok", 3),
]


def test_body_states(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in BODIES], "body string")
    doc, records = parse_body(F.col("body")), record_array(F.col("body"))
    got = [(r[0], r[1]) for r in df.select(body_state(F.col("body"), doc, records), F.array_size(records)).collect()]
    assert [g[0] for g in got] == [s for _, s, _ in BODIES]
    assert [g[1] if g[0] == "ok" else None for g in got] == [n if s == "ok" else None for _, s, n in BODIES]


def test_record_fields_are_typed_from_json(spark):
    # A made-up record exercising numeric ids, numeric text and escapes.
    body = (
        '{"products": [{"id": 236035651, "product_name": "P\\u00e2te  ", "created_t": "1650631680",'
        ' "last_modified_t": 1651679863, "countries_tags": ["en:france", null], "code": "x", "brands": null}]}'
    )
    df = spark.createDataFrame([(body,)], "body string")
    rec = df.select(F.explode(product_elements(parse_body(F.col("body")))).alias("e")).select(*record_columns(F.col("e")))
    r = rec.collect()[0]
    assert r.id == "236035651"
    assert r.product_name == "Pâte  "
    assert r.created_t == 1650631680 and r.last_modified_t == 1651679863
    assert r.countries_tags == ["en:france", None]
    assert r.brands is None and r.categories is None
    assert "code" not in rec.columns


def test_quantities(spark):
    texts = ["500 g", "6 x 33 cl", "1,5 kg", "400 G", "100 g (4 x 25 g)", "12 pièces", "1.5 L", "250g", "", None, "lot"]
    df = one_column(spark, texts, "quantity string")
    got = {
        r.quantity: (r.pack_count, r.total_amount, r.base_unit)
        for r in with_parsed_quantity(df, "quantity").collect()
    }
    assert got["500 g"] == (1, 500.0, "g")
    assert got["6 x 33 cl"] == (6, 1980.0, "ml")
    assert got["1,5 kg"] == (1, 1500.0, "g")
    assert got["400 G"] == (1, 400.0, "g")
    assert got["100 g (4 x 25 g)"] == (1, 100.0, "g")
    assert got["12 pièces"] == (12, 12.0, "piece")
    assert got["1.5 L"] == (1, 1500.0, "ml")
    assert got["250g"] == (1, 250.0, "g")
    assert got[""] == (None, None, None)
    assert got[None] == (None, None, None)
    assert got["lot"] == (None, None, None)


def test_typed_records_match_variant_records(spark):
    # A made-up record exercising numeric ids, numeric text and escapes.
    body = (
        '{"products": [{"id": 236035651, "product_name": "P\\u00e2te  ", "created_t": "1650631680",'
        ' "last_modified_t": 1651679863, "countries_tags": ["en:france", null], "code": "x", "brands": null},'
        ' "stray"]}'
    )
    df = spark.createDataFrame([(body,)], "body string")
    typed = df.select(F.explode(record_array(F.col("body"))).alias("r")).select(*typed_fields(F.col("r"))).collect()
    from_variant = df.select(F.explode(product_elements(parse_body(F.col("body")))).alias("e")).select(
        *record_columns(F.col("e"))
    ).collect()
    assert typed == from_variant
    assert typed[0].id == "236035651" and typed[0].created_t == 1650631680 and typed[1].id is None
