SELECT p.*, coalesce(d.extras, []) AS extras,
       CASE WHEN d.product_id IS NULL THEN 'INSERTED'
            WHEN (p.brand, p.product_name, p.description, p.price, p.stock) IS DISTINCT FROM
                 (d.brand, d.product_name, d.description, d.price, d.stock) THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS merge_result
FROM products p LEFT JOIN product_docs d ON d.product_id = p.product_id
UNION ALL
SELECT *, 'KEPT' FROM product_docs ANTI JOIN products USING (product_id)
