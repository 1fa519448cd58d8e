-- Every live stock change with its newest-first position within the product.
SELECT product_id, id, created_at, variant_id, previous_stock, new_stock, change_quantity,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER)
         AS position
FROM stock_histories WHERE deleted_at IS NULL
