, dated AS (
  SELECT currency, CAST(rate_date AS DATE) AS rate_date, CAST(rate_to_eur AS DECIMAL(12, 6)) AS rate
  FROM exchange_rate_feed
  WHERE rate_to_eur IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY drop_date DESC) = 1
),
priced AS (
  SELECT f.booking_date, f.eur, ROUND(CAST(f.amount AS DECIMAL(24, 6)) * d.rate, 2) AS dated_eur
  FROM fact AS f ASOF LEFT JOIN dated AS d ON f.currency = d.currency AND f.booking_date >= d.rate_date
),
days AS (
  SELECT booking_date, count(*) AS n, count(eur + dated_eur) AS converted,
         sum(eur) FILTER (dated_eur IS NOT NULL) AS fixed, sum(dated_eur) FILTER (eur IS NOT NULL) AS dated
  FROM priced GROUP BY 1
)
SELECT booking_date, n, converted, CAST(fixed AS DOUBLE), CAST(dated AS DOUBLE), CAST(dated - fixed AS DOUBLE),
       CASE WHEN fixed <> 0 THEN 100 * CAST(dated - fixed AS DOUBLE) / CAST(fixed AS DOUBLE) END
FROM days
