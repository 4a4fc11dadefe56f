WITH quarters AS (
    SELECT region, category, order_year, order_quarter, count(*) AS order_lines, sum(sales) AS total_sales
    FROM {{silver_sales}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, total_sales / prior_year_sales AS growth_factor
FROM (
    SELECT
        this.*,
        sum(other.total_sales) FILTER (
            other.order_year = this.order_year AND other.order_quarter <= this.order_quarter
        ) AS year_to_date_sales,
        sum(other.total_sales) FILTER (
            other.order_year = this.order_year - 1 AND other.order_quarter = this.order_quarter
        ) AS prior_year_sales
    FROM quarters AS this
    JOIN quarters AS other
        ON this.region IS NOT DISTINCT FROM other.region AND this.category IS NOT DISTINCT FROM other.category
    GROUP BY ALL
)
