-- Orders per calendar month (no time zone shift), null month last.
SELECT CAST(trunc(CAST(created_at AS DATE), 'MM') AS TIMESTAMP_NTZ) AS month,
       COUNT(*) AS total_orders
FROM orders
GROUP BY 1
ORDER BY month ASC NULLS LAST;
