SELECT *
FROM (
    SELECT region,
           sum(sales_amount) AS total_sales,
           count(DISTINCT product_category) AS categories,
           rank() OVER (ORDER BY sum(sales_amount) DESC) AS place
    FROM orders
    WHERE ordered_at BETWEEN %DATESTART% AND %DATEEND%
    GROUP BY region
)
WHERE place <= %PLACES%
ORDER BY place, region
