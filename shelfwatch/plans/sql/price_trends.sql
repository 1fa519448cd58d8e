-- Daily price-change summary of the 30 days before the snapshot.
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, avg(change_percent) AS avg_change,
       count(*) FILTER (WHERE change_percent > 0) AS increases,
       count(*) FILTER (WHERE change_percent < 0) AS decreases,
       count(*) FILTER (WHERE change_percent = 0) AS no_change,
       count(*) AS total_changes
FROM price_histories WHERE created_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
