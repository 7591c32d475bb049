-- Serves the enclosing statement's `queue` of valid requests one by one, in the order of `turn`.
-- Only requests for a product that could refuse somebody need a step of the recursion.
WITH RECURSIVE contested AS (
    SELECT *
    FROM queue JOIN {{consolidate_items}} USING (request_id) JOIN products USING (product_id)
    QUALIFY quantity <= 0.5 OR sum(ceil(quantity)) OVER (PARTITION BY product_id) > stock
), orders AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY turn) AS step, request_id, takes_stock,
           list(struct_pack(product_id, quantity, stock)) AS lines
    FROM contested
    GROUP BY turn, request_id, takes_stock
), served AS (
    SELECT 0::BIGINT AS step, NULL::BIGINT AS request_id, NULL::BIGINT AS short_product_id,
           MAP()::MAP(BIGINT, BIGINT) AS remaining
    UNION ALL
    SELECT orders.step, orders.request_id,
           list_min([
               line.product_id FOR line IN lines
               IF line.quantity <= 0.5
                   OR line.quantity > coalesce(remaining[line.product_id], line.stock)
           ]) AS short,
           CASE WHEN short IS NULL AND takes_stock THEN map_concat(remaining, MAP(
               [line.product_id FOR line IN lines],
               [round(coalesce(remaining[line.product_id], line.stock) - line.quantity)::BIGINT
                FOR line IN lines]
           )) ELSE remaining END
    FROM served JOIN orders ON orders.step = served.step + 1
)
SELECT * FROM queue LEFT JOIN (SELECT request_id, short_product_id FROM served) USING (request_id)
