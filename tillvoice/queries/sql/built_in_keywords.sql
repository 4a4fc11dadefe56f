-- The built-in keywords of each complaint category, product category and mood.
SELECT rule_set, priority, rule_label, unnest(string_split(keywords, ' ')) AS keyword
FROM (VALUES
    ('complaint', 1, 'Shipping Issue', 'delivery ship late delayed arrive tracking package courier'),
    ('complaint', 2, 'Product Defect', 'broken damage defect quality wrong missing faulty'),
    ('complaint', 3, 'Customer Service', 'service support help response rude staff contact'),
    ('complaint', 4, 'Payment Issue', 'refund money charge payment bill price expensive'),
    ('product', 1, 'Furniture', 'chair table desk furniture cabinet shelf bookcase'),
    ('product', 2, 'Technology', 'phone computer laptop tablet printer machine technology tech'),
    ('product', 3, 'Office Supplies', 'paper pen binder envelope supplies office'),
    ('mood', 1, 'Negative',
        'bad terrible worst awful poor horrible disappointing broken damage late never hate angry frustrated'),
    ('mood', 1, 'Positive', 'good great excellent love best perfect amazing thank')
) AS lists(rule_set, priority, rule_label, keywords)
