WITH spellings AS (
    SELECT field_name, spelling, count(*) AS order_lines, sum(sales) AS total_sales
    FROM (SELECT sales, region, category, sub_category, segment, ship_mode FROM {{silver_sales}})
    UNPIVOT (spelling FOR field_name IN (region, category, sub_category, segment, ship_mode))
    GROUP BY ALL
)
SELECT variant.*, first(usual.spelling ORDER BY usual.order_lines DESC, usual.spelling) AS usual_spelling
FROM spellings AS variant
JOIN spellings AS usual
    ON usual.field_name = variant.field_name AND lower(trim(usual.spelling, ' ')) = lower(trim(variant.spelling, ' '))
GROUP BY variant.field_name, variant.spelling, variant.order_lines, variant.total_sales
HAVING usual_spelling <> variant.spelling
