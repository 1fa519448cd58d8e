-- Every live price change with its newest-first position within the product.
SELECT product_id, id, created_at, variant_id, previous_price, new_price, change_percent,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER)
         AS position
FROM price_histories WHERE deleted_at IS NULL
