-- DuckDB reference SQL: product names that differ only in case, spacing or punctuation
-- Tables are registered as views under their own names.
SELECT normalized_name, count(*) AS products, list_sort(list_distinct(list(product_name))) AS names,
       list_sort(list_distinct(list(source_product_id))) AS source_ids
FROM (SELECT regexp_replace(upper(product_name), '[^\pL\p{Nd}]', '', 'g') AS normalized_name, product_name, source_product_id
      FROM dim_product WHERE product_name IS NOT NULL)
GROUP BY normalized_name HAVING count(DISTINCT product_name) >= 2
