SELECT
    sub_category,
    count(*) AS line_count,
    if(count(DISTINCT discount) > 1, regr_intercept(profit_margin, discount), NULL) AS intercept,
    if(count(DISTINCT discount) > 1, regr_slope(profit_margin, discount), NULL) AS slope,
    if(slope < 0 AND intercept > 0, -intercept / slope, NULL) AS break_even_discount
FROM {{silver_sales}}
WHERE discount IS NOT NULL AND profit_margin IS NOT NULL
GROUP BY sub_category
