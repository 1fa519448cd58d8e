"""The exported catalog, against a plain lookup over the merged tables."""

from __future__ import annotations

import pytest

from shelfwatch.plans import ingest_jobs
from shelfwatch.plans.context import Tables
from shelfwatch.sources.payloads import product_documents


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_matches_a_plain_lookup(spark, data_root, folder, scratch):
    t = Tables(spark, f"{data_root}/{folder}")
    docs = sorted(product_documents(t.raw("product_pages")).drop("description").collect(), key=lambda r: (r.fetched_at, r.seq))
    latest = {d.external_id: d for d in docs}
    first = sorted(docs, key=lambda d: -d.seq)
    stored = {r.external_id: r for r in t.all("products").collect()}
    categories = ingest_jobs.upsert_categories_job(spark, t.location).collect()
    by_id, by_external = {c.id: c for c in categories}, {c.external_id: c for c in categories}
    stubs = {d.category_external_id: d.category_name for d in first}

    def path(category):
        seen = []
        while category and category not in seen:
            seen.insert(0, category)
            category = by_id.get(category.parent_id)
        return [c.name for c in seen]

    names, ids = {}, {}
    for kind in ("brand", "seller"):
        rows = t.all(f"{kind}s").collect()
        ids[kind] = {r.id: r.name for r in rows}
        names[kind] = {d[f"{kind}_external_id"]: d[f"{kind}_name"] for d in first} | {r.external_id: r.name for r in rows}
    prices = {}
    for v in ingest_jobs.upsert_variants_job(spark, t.location).collect():
        if v.is_active:
            prices.setdefault(v.product_external_id, []).append(v.price)

    expected = {}
    for p in ingest_jobs.upsert_products_job(spark, t.location).collect():
        d, s = latest.get(p.external_id), stored.get(p.external_id)
        if d:
            brand, seller = names["brand"][d.brand_external_id], names["seller"][d.seller_external_id]
            known = by_external.get(d.category_external_id)
            above = path(known) if known else [stubs[d.category_external_id]]
        else:
            brand, seller, above = ids["brand"].get(s.brand_id), ids["seller"].get(s.seller_id), path(by_id.get(s.category_id))
        image = next((i.url for i in d.images if i.is_main), None) if d else None
        cheap = [x for x in prices.get(p.external_id, []) if x is not None]
        expected[p.external_id] = (p.name, p.is_active, brand, seller, above, image, len(prices.get(p.external_id, [])), min(cheap, default=None))
    found = ingest_jobs.catalog_export_job(spark, t.location, scratch)
    assert {r.external_id: tuple(r)[1:] for r in found.collect()} == expected
    assert spark.read.schema(found.schema).json(f"{scratch}/catalog").exceptAll(found).isEmpty()
