-- Each product-updates record once.
SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM topic_records WHERE topic = 'product-updates'
