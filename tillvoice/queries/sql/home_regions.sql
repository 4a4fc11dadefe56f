-- The region that stands for each product category.
FROM (
    VALUES ('Furniture', 'West'), ('Technology', 'Central'), ('Office Supplies', 'East'), ('Unknown', 'East')
) AS homes(product_category, home_region)
