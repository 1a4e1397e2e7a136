-- The operators with their number prefix and porting code.
FROM (VALUES ('Home', '2011', 'QPM'), ('Vodafone', '2010', 'QPI'), ('Orange', '2012', 'QPE'),
             ('WE', '2015', 'QPQ')) AS carriers (operator_name, own_prefix, own_code)
