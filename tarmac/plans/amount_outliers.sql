, rows AS (
  SELECT booking_id, seat_class, currency, amount, CAST(amount AS DECIMAL(24, 6)) AS x
  FROM silver_bookings
  WHERE amount IS NOT NULL AND currency IN ('EUR', 'USD', 'GBP')
),
med AS (SELECT seat_class, currency, median(x) AS m FROM rows GROUP BY 1, 2),
dev AS (
  SELECT r.*, m.m, abs(r.x - m.m) AS d
  FROM rows AS r JOIN med AS m ON r.seat_class IS NOT DISTINCT FROM m.seat_class AND r.currency = m.currency
),
mad AS (SELECT seat_class, currency, median(d) AS mad FROM dev GROUP BY 1, 2)
SELECT d.booking_id, d.seat_class, d.currency, d.amount, CAST(d.m AS DOUBLE) AS median_amount,
       CAST(a.mad AS DOUBLE) AS mad, CAST(d.x - d.m AS DOUBLE) / CAST(a.mad AS DOUBLE) AS robust_z
FROM dev AS d JOIN mad AS a ON d.seat_class IS NOT DISTINCT FROM a.seat_class AND d.currency = a.currency
WHERE a.mad > 0 AND abs((d.x - d.m) / a.mad) > 5
