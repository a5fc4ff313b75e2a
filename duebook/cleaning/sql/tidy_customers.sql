-- Customers with their stripped name and the proper form of their city.
SELECT *,
       regexp_replace(full_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped_name,
       regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped_city,
       upper(stripped_city[1]) || lower(stripped_city[2:]) AS proper_city
FROM customers
