SELECT spelling, min(entry_id) AS entry_id, arg_min(canonical, entry_id) AS canonical
FROM product_aliases
GROUP BY spelling
