-- All-time summary of live price changes.
SELECT coalesce(avg(change_percent), 0) AS avg_change,
       count(*) FILTER (WHERE change_percent > 0) AS increases,
       count(*) FILTER (WHERE change_percent < 0) AS decreases
FROM price_histories WHERE deleted_at IS NULL
