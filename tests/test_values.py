"""Every output column of jobs that have no reference SQL, against plain Python over the odd tables."""

from __future__ import annotations

import json
from urllib.parse import quote_plus

import pytest
from shelfwatch.plans import catalog_jobs, ingest_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.sources import payloads


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def fetches(tables):
    """(seq, fetched_at, body) of every accepted fetch, decoded by Python's own JSON reader."""
    accepted = {r.seq for r in payloads.parse_products(tables.raw("product_pages")).collect()}
    rows = {r.seq: (r.seq, r.fetched_at, json.loads(r.body)) for r in tables.raw("product_pages").collect() if r.seq in accepted}
    return list(rows.values())


def rows(df) -> list[tuple]:
    return sorted((tuple(tuple(map(tuple, v)) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def ordered(found) -> list[tuple]:
    return sorted(found, key=repr)


def text(item: dict, key: str) -> str:
    value = item.get(key)
    return "" if value is None else str(value)


def number(item: dict, key: str):
    return item.get(key) or 0


def value_key(attribute: dict) -> str:
    return f"{text(attribute, 'id')}-{quote_plus(text(attribute, 'value'))}"


def test_product_rows_and_update_events(spark, tables, fetches):
    assert rows(ingest_jobs.extract_products_job(spark, tables.location)) == ordered(
        (seq, text(d, "id"), text(d, "name"), text(d, "description"), text(d, "url"), bool(d.get("isInStock")), text(d, "categoryId"), text(d, "brandId"),
         text(d, "sellerId"), float(number(d, "rating")), number(d, "ratingCount"), number(d, "favoriteCount"), number(d, "commentCount"), at)
        for seq, at, d in fetches)
    assert rows(ingest_jobs.product_update_events_job(spark, tables.location)) == ordered(
        (seq, text(d, "id"), text(d, "id"), text(d, "name"), bool(d.get("isInStock")), at) for seq, at, d in fetches)


def test_media_variant_and_attribute_rows(spark, tables, fetches):
    def parts(key):
        return [(seq, k, text(d, "id"), part, d) for seq, _, d in fetches for k, part in enumerate(d.get(key) or [])]

    location = tables.location
    assert rows(ingest_jobs.extract_images_job(spark, location)) == ordered(
        (seq, k, p, text(i, "id"), text(i, "url"), bool(i.get("isMain"))) for seq, k, p, i, _ in parts("images"))
    assert rows(ingest_jobs.extract_videos_job(spark, location)) == ordered(
        (seq, k, p, text(v, "id"), text(v, "url")) for seq, k, p, v, _ in parts("videos"))
    assert rows(ingest_jobs.extract_variants_job(spark, location)) == ordered(
        (seq, k, p, text(v, "id"), float(number(v, "price")), float(number(v, "originalPrice")), number(v, "discountRate"), number(v, "stockCount"),
         bool(v.get("isInStock")), number(d, "installmentCount") > 0, number(d, "installmentCount"), 0) for seq, k, p, v, d in parts("variants"))
    assert rows(ingest_jobs.extract_product_attributes_job(spark, location)) == ordered(
        (seq, k, p, text(a, "id"), text(a, "name"), text(a, "value"), value_key(a)) for seq, k, p, a, _ in parts("attributes"))
    assert rows(ingest_jobs.extract_variant_attribute_values_job(spark, location)) == ordered(
        (seq, k, n, p, text(v, "id"), text(a, "id"), text(a, "value"), value_key(a))
        for seq, k, p, v, _ in parts("variants") for n, a in enumerate(v.get("attributes") or []))


def stored_variants(tables) -> dict:
    products = {p.id: p.external_id for p in tables.live("products").collect()}
    return {(products[v.product_id], v.external_id): v for v in tables.live("variants").collect() if v.product_id in products}


def test_stock_changes_and_merged_variants(spark, tables, fetches):
    stored = stored_variants(tables)
    in_order = sorted(fetches, key=lambda f: (f[1], f[0]))
    first, latest = {}, {}
    for seq, at, d in in_order:
        variants = {text(v, "id"): v for v in d.get("variants") or []}
        first.setdefault(d["id"], (seq, at, variants))
        latest |= {(text(d, "id"), v): (item, number(d, "installmentCount")) for v, item in variants.items()}
    changes = []
    for product, (seq, at, variants) in first.items():
        for variant, item in variants.items():
            old = stored.get((str(product), variant))
            if old and old.stock_count is not None and old.stock_count != number(item, "stockCount"):
                new = number(item, "stockCount")
                changes.append((old.product_id, old.id, str(product), variant, seq, at, old.stock_count, new, new - old.stock_count))
    assert rows(ingest_jobs.stock_changes_job(spark, tables.location)) == ordered(changes) and changes

    merged = {}
    for key in stored.keys() | latest.keys():
        old, (item, months) = stored.get(key), latest.get(key, (None, 0))
        values = ((float(number(item, "price")), float(number(item, "originalPrice")), number(item, "discountRate"), number(item, "stockCount"),
                   bool(item.get("isInStock")), months > 0, months, 0) if item is not None else
                  (old.price, old.original_price, old.discount_rate, old.stock_count, old.is_active, old.available, old.max_months, old.bank_options))
        merged[key] = (old and old.id, old is None, values)
    found = ingest_jobs.upsert_variants_job(spark, tables.location).collect()
    assert {(r.product_external_id, r.external_id): (None if r.is_new else r.id, r.is_new, tuple(r)[4:]) for r in found} == merged
    assert len({r.id for r in found}) == len(found) == len(merged)


def test_product_details(spark, tables):
    categories = {c.id: c for c in tables.live("categories").collect()}
    variants = {}
    for v in tables.live("variants").collect():
        variants.setdefault(v.product_id, []).append((v.id, v.external_id, v.price, v.stock_count))
    expected = []
    for p in tables.live("products").collect():
        c = categories.get(p.category_id)
        expected.append((p.id, p.external_id, p.name, p.brand_id, p.seller_id, c and c.external_id, c and c.name, tuple(sorted(variants.get(p.id, [])))))
    assert rows(catalog_jobs.product_details_job(spark, tables.location)) == ordered(expected)
