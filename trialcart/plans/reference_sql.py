"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is a plain SQL statement over the stored tables registered
as views under their own names.  They are used to check the Spark jobs on
small data; the jobs themselves never run them.  The period queries use
``period = 'month'`` and ``as_of = 2026-06-17 12:00:00``, the jobs' defaults.
"""

IN_STOCK_VARIANTS_SQL = """
SELECT v.id AS variant_id FROM variants v
WHERE EXISTS (SELECT 1 FROM stock_items i WHERE i.variant_id = v.id AND COALESCE(i.qty, 0) > 0)
"""

CATALOG_LISTING_SQL = """
WITH roll AS (
  SELECT variant_id, COUNT(*) AS all_items,
         COUNT(*) FILTER (WHERE COALESCE(qty, 0) > 0) AS in_stock_items
  FROM stock_items GROUP BY variant_id),
addr AS (SELECT company_id, MIN(id) AS address_id FROM addresses
         WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT v.id AS variant_id, p.id AS product_id, p.company_id, p.category_id,
       p.name AS product_name, a.address_id, r.in_stock_items, r.all_items
FROM variants v
JOIN roll r ON r.variant_id = v.id AND r.in_stock_items > 0
JOIN products p ON p.id = v.product_id
JOIN shops s ON s.id = p.company_id
LEFT JOIN addr a ON a.company_id = p.company_id
WHERE v.status AND len(v.images) > 0
"""

CATALOG_SORTED_SQL = """
WITH elig AS (
  SELECT v.id AS variant_id, p.company_id, v.d_price, v.created_at
  FROM variants v JOIN products p ON p.id = v.product_id JOIN shops s ON s.id = p.company_id
  WHERE v.status AND len(v.images) > 0
    AND EXISTS (SELECT 1 FROM stock_items i WHERE i.variant_id = v.id AND COALESCE(i.qty, 0) > 0))
SELECT company_id, 'newest' AS sort, variant_id,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY created_at DESC, variant_id) AS INTEGER) AS rank
FROM elig
UNION ALL
SELECT company_id, 'price_low', variant_id,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY d_price ASC NULLS LAST, variant_id) AS INTEGER)
FROM elig
UNION ALL
SELECT company_id, 'price_high', variant_id,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY d_price DESC NULLS FIRST, variant_id) AS INTEGER)
FROM elig
"""

SHOP_CATEGORIES_SQL = """
SELECT company_id, id AS category_id, name,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY created_at DESC, id) AS INTEGER) AS rank
FROM categories
"""

CLIENT_PROFILES_SQL = "SELECT id, name, gender, dob, phone, deleted FROM shoppers"

CLIENT_ADDRESSES_SQL = """
SELECT client_id, id AS address_id, name, formatted_address, house_details, landmark, type, lat, lng,
       active,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, id) AS INTEGER) AS rank
FROM addresses WHERE client_id IS NOT NULL
"""

ORDER_HEADERS_SQL = """
SELECT id AS trynbuy_id, client_id, order_number, created_at, checkout_method, subtotal, total_discount,
       shipping, delivery_type, delivery_time, order_status, packing_status,
       COALESCE(waiting_fee, 0) AS waiting_fee, COALESCE(waiting_time, 0) AS waiting_time
FROM trynbuys WHERE client_id IS NOT NULL
"""

DELIVERY_ORDER_LIST_SQL = """
SELECT delivery_partner_id, id AS trynbuy_id, created_at, order_status,
       CAST(row_number() OVER (PARTITION BY delivery_partner_id ORDER BY created_at DESC, id) AS INTEGER) AS rank
FROM trynbuys WHERE delivery_partner_id IS NOT NULL
"""

ORDERS_BY_DELIVERY_DAY_SQL = """
SELECT id AS trynbuy_id, delivery_partner_id, delivery_time,
       CAST(row_number() OVER (ORDER BY delivery_time DESC NULLS FIRST, id) AS INTEGER) AS rank
FROM trynbuys
"""

PARTNER_LAST_ORDER_SQL = """
SELECT delivery_partner_id, trynbuy_id, delivery_time, order_status FROM (
  SELECT delivery_partner_id, id AS trynbuy_id, delivery_time, order_status,
         row_number() OVER (PARTITION BY delivery_partner_id ORDER BY delivery_time DESC NULLS FIRST, id) AS rn
  FROM trynbuys WHERE delivery_partner_id IS NOT NULL) WHERE rn = 1
"""

PARTNER_LATEST_ADDRESS_SQL = """
SELECT delivery_partner_id, address_id, formatted_address, created_at FROM (
  SELECT delivery_partner_id, id AS address_id, formatted_address, created_at,
         row_number() OVER (PARTITION BY delivery_partner_id ORDER BY created_at DESC, id DESC) AS rn
  FROM addresses WHERE delivery_partner_id IS NOT NULL AND active) WHERE rn = 1
"""

PARTNER_DIRECTORY_SQL = """
WITH addr AS (
  SELECT delivery_partner_id, formatted_address FROM (
    SELECT delivery_partner_id, formatted_address,
           row_number() OVER (PARTITION BY delivery_partner_id ORDER BY id DESC) AS rn
    FROM addresses WHERE delivery_partner_id IS NOT NULL AND active) WHERE rn = 1)
SELECT c.id, c.name, c.phone, c.status, c.partner_id, a.formatted_address,
       CAST(row_number() OVER (ORDER BY c.id DESC) AS INTEGER) AS rank
FROM couriers c LEFT JOIN addr a ON a.delivery_partner_id = c.id
WHERE c.deleted IS NOT TRUE
"""

ORDERS_IN_PERIOD_SQL = """
SELECT id AS trynbuy_id, delivery_partner_id, delivery_time, created_at FROM trynbuys
WHERE delivery_time >= TIMESTAMP '2026-06-01 00:00:00' AND delivery_time < TIMESTAMP '2026-07-01 00:00:00'
"""

COURIER_EARNINGS_SUMMARY_SQL = """
WITH e AS (
  SELECT trynbuy_id, distance, waiting_time,
         CASE WHEN regexp_matches(deliverFees, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN CAST(trim(deliverFees) AS DOUBLE) END AS f1,
         CASE WHEN regexp_matches(waitingFees, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN CAST(trim(waitingFees) AS DOUBLE) END AS f2,
         CASE WHEN regexp_matches(tips, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN CAST(trim(tips) AS DOUBLE) END AS f3,
         CASE WHEN regexp_matches(surge, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN CAST(trim(surge) AS DOUBLE) END AS f4,
         (CASE WHEN deliverFees IS NOT NULL AND NOT regexp_matches(deliverFees, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN 1 ELSE 0 END
        + CASE WHEN waitingFees IS NOT NULL AND NOT regexp_matches(waitingFees, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN 1 ELSE 0 END
        + CASE WHEN tips IS NOT NULL AND NOT regexp_matches(tips, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN 1 ELSE 0 END
        + CASE WHEN surge IS NOT NULL AND NOT regexp_matches(surge, '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$') THEN 1 ELSE 0 END) AS bad
  FROM courier_earnings),
o AS (
  SELECT t.delivery_partner_id AS partner_id, e.* FROM trynbuys t LEFT JOIN e ON e.trynbuy_id = t.id
  WHERE t.delivery_partner_id IS NOT NULL
    AND t.delivery_time >= TIMESTAMP '2026-06-01 00:00:00' AND t.delivery_time < TIMESTAMP '2026-07-01 00:00:00'),
agg AS (
  SELECT partner_id, COUNT(*) AS deliveries,
         COALESCE(SUM(f1), 0) AS delivery_fees, COALESCE(SUM(f2), 0) AS waiting_fees,
         COALESCE(SUM(f3), 0) AS tips, COALESCE(SUM(f4), 0) AS surge,
         COALESCE(SUM(distance), 0) AS distance, COALESCE(SUM(waiting_time), 0) AS waiting_time,
         COALESCE(SUM(COALESCE(f1, 0) + COALESCE(f2, 0) + COALESCE(f3, 0) + COALESCE(f4, 0)), 0) AS total,
         CAST(COALESCE(SUM(bad), 0) AS BIGINT) AS bad_values
  FROM o GROUP BY partner_id)
SELECT c.id AS partner_id, CAST(COALESCE(a.deliveries, 0) AS BIGINT) AS deliveries,
       COALESCE(a.delivery_fees, 0) AS delivery_fees, COALESCE(a.waiting_fees, 0) AS waiting_fees,
       COALESCE(a.tips, 0) AS tips, COALESCE(a.surge, 0) AS surge, COALESCE(a.distance, 0) AS distance,
       COALESCE(a.waiting_time, 0) AS waiting_time, COALESCE(a.total, 0) AS total,
       CAST(COALESCE(a.bad_values, 0) AS BIGINT) AS bad_values
FROM couriers c LEFT JOIN agg a ON a.partner_id = c.id
"""

_LINES = """
SELECT l.id AS line_id, l.trynbuy_id, p.company_id, s.name AS shop_name, p.name AS product_name,
       l.variant_id, l.item_id, i.size, l.quantity, v.s_price, v.d_price{status}
FROM order_lines l
JOIN variants v ON v.id = l.variant_id
JOIN stock_items i ON i.id = l.item_id
JOIN products p ON p.id = v.product_id
JOIN shops s ON s.id = p.company_id
WHERE l.line_type = '{line_type}'
"""

ORDER_CART_LINES_SQL = _LINES.format(status=", COALESCE(l.status, 'PENDING') AS status", line_type="cart")
ORDER_RETURNED_LINES_SQL = _LINES.format(status="", line_type="returned")

ORDER_PICKUP_POINTS_SQL = """
WITH pairs AS (SELECT DISTINCT l.trynbuy_id, v.company_id FROM order_lines l JOIN variants v ON v.id = l.variant_id)
SELECT p.trynbuy_id, p.company_id, s.name AS shop_name, a.id AS address_id, a.lat, a.lng
FROM pairs p JOIN shops s ON s.id = p.company_id
LEFT JOIN addresses a ON a.company_id = p.company_id
"""

AUDIT_CONSTRAINTS_SQL = """
SELECT 'shoppers' AS "table", 'dup_phone' AS rule, id AS row_id, CAST(NULL AS VARCHAR) AS detail FROM shoppers
WHERE phone IN (SELECT phone FROM shoppers GROUP BY phone HAVING COUNT(*) > 1)
UNION ALL SELECT 'couriers', 'dup_phone', id, NULL FROM couriers
WHERE phone IN (SELECT phone FROM couriers GROUP BY phone HAVING COUNT(*) > 1)
UNION ALL SELECT 'courier_earnings', 'dup_order', id, NULL FROM courier_earnings
WHERE trynbuy_id IN (SELECT trynbuy_id FROM courier_earnings GROUP BY trynbuy_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'order_lines', 'no_parent', id, 'trynbuy_id' FROM order_lines
WHERE trynbuy_id IS NOT NULL AND trynbuy_id NOT IN (SELECT id FROM trynbuys)
UNION ALL SELECT 'order_lines', 'no_parent', id, 'variant_id' FROM order_lines
WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM variants)
UNION ALL SELECT 'order_lines', 'no_parent', id, 'item_id' FROM order_lines
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM stock_items)
UNION ALL SELECT 'trynbuys', 'no_parent', id, 'location_id' FROM trynbuys
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM addresses)
UNION ALL SELECT 'trynbuys', 'no_parent', id, 'client_id' FROM trynbuys
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM shoppers)
UNION ALL SELECT 'trynbuys', 'no_parent', id, 'delivery_partner_id' FROM trynbuys
WHERE delivery_partner_id IS NOT NULL AND delivery_partner_id NOT IN (SELECT id FROM couriers)
UNION ALL SELECT 'products', 'no_parent', id, 'company_id' FROM products
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM shops)
UNION ALL SELECT 'products', 'no_parent', id, 'category_id' FROM products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT 'categories', 'no_parent', id, 'company_id' FROM categories
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM shops)
UNION ALL SELECT 'variants', 'no_parent', id, 'product_id' FROM variants
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'stock_items', 'no_parent', id, 'variant_id' FROM stock_items
WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT id FROM variants)
UNION ALL SELECT 'courier_earnings', 'no_parent', id, 'trynbuy_id' FROM courier_earnings
WHERE trynbuy_id IS NOT NULL AND trynbuy_id NOT IN (SELECT id FROM trynbuys)
"""

CATALOG_BY_SIZE_SQL = """
WITH elig AS (
  SELECT v.id AS variant_id, p.company_id
  FROM variants v JOIN products p ON p.id = v.product_id JOIN shops s ON s.id = p.company_id
  WHERE v.status AND len(v.images) > 0
    AND EXISTS (SELECT 1 FROM stock_items i WHERE i.variant_id = v.id AND COALESCE(i.qty, 0) > 0)),
sizes AS (
  SELECT variant_id, list_sort(list_distinct(list(size))) AS all_sizes FROM stock_items GROUP BY variant_id)
SELECT DISTINCT e.company_id, i.size, e.variant_id, z.all_sizes
FROM elig e
JOIN stock_items i ON i.variant_id = e.variant_id AND COALESCE(i.qty, 0) > 0 AND i.size IS NOT NULL
JOIN sizes z ON z.variant_id = e.variant_id
"""

_ALL_LINES = """
SELECT l.id AS line_id, l.trynbuy_id, l.line_type, p.company_id
FROM order_lines l
JOIN variants v ON v.id = l.variant_id
JOIN stock_items i ON i.id = l.item_id
JOIN products p ON p.id = v.product_id
JOIN shops s ON s.id = p.company_id
"""

ORDER_LINES_BY_SHOP_SQL = f"""
WITH l AS ({_ALL_LINES})
SELECT trynbuy_id, company_id,
       COALESCE(list_sort(list(line_id) FILTER (WHERE line_type = 'cart')), []::BIGINT[]) AS cart_line_ids,
       COALESCE(list_sort(list(line_id) FILTER (WHERE line_type = 'returned')), []::BIGINT[]) AS returned_line_ids
FROM l GROUP BY trynbuy_id, company_id
"""

ORDER_HISTORY_SQL = f"""
WITH l AS ({_ALL_LINES}),
pick AS (SELECT DISTINCT ol.trynbuy_id, v.company_id FROM order_lines ol
         JOIN variants v ON v.id = ol.variant_id JOIN shops s ON s.id = v.company_id),
shops_of AS (SELECT trynbuy_id, list_sort(list(company_id)) AS shops FROM pick GROUP BY trynbuy_id),
ids AS (SELECT trynbuy_id,
               list_sort(list(line_id) FILTER (WHERE line_type = 'cart')) AS cart_line_ids,
               list_sort(list(line_id) FILTER (WHERE line_type = 'returned')) AS returned_line_ids
        FROM l GROUP BY trynbuy_id)
SELECT t.client_id, t.id AS trynbuy_id, t.created_at, t.order_status,
       CAST(row_number() OVER (PARTITION BY t.client_id ORDER BY t.created_at DESC, t.id) AS INTEGER) AS rank,
       COALESCE(so.shops, []::BIGINT[]) AS shops,
       COALESCE(ids.cart_line_ids, []::BIGINT[]) AS cart_line_ids,
       COALESCE(ids.returned_line_ids, []::BIGINT[]) AS returned_line_ids
FROM trynbuys t
LEFT JOIN shops_of so ON so.trynbuy_id = t.id
LEFT JOIN ids ON ids.trynbuy_id = t.id
WHERE t.client_id IS NOT NULL
"""

TRIED_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT trynbuy_id, variant_id FROM order_lines
              WHERE line_type = 'cart' AND variant_id IS NOT NULL AND trynbuy_id IS NOT NULL),
     sizes AS (SELECT variant_id, count(*) AS n FROM held GROUP BY variant_id),
     pairs AS (SELECT a.variant_id, b.variant_id AS other_id, count(*) AS orders
               FROM held a JOIN held b ON a.trynbuy_id = b.trynbuy_id AND a.variant_id <> b.variant_id
               GROUP BY ALL),
     scored AS (SELECT p.*, orders / (s.n + o.n - orders) AS score
                FROM pairs p JOIN sizes s ON s.variant_id = p.variant_id JOIN sizes o ON o.variant_id = p.other_id)
SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY score DESC, orders DESC, other_id) AS rank
FROM scored QUALIFY rank <= 10
"""

# Query name -> reference SQL, for the jobs that have one.
REFERENCE_SQL = {
    "client_profiles": CLIENT_PROFILES_SQL,
    "client_addresses": CLIENT_ADDRESSES_SQL,
    "order_headers": ORDER_HEADERS_SQL,
    "delivery_order_list": DELIVERY_ORDER_LIST_SQL,
    "orders_by_delivery_day": ORDERS_BY_DELIVERY_DAY_SQL,
    "partner_last_order": PARTNER_LAST_ORDER_SQL,
    "partner_latest_address": PARTNER_LATEST_ADDRESS_SQL,
    "partner_directory": PARTNER_DIRECTORY_SQL,
    "orders_in_period": ORDERS_IN_PERIOD_SQL,
    "courier_earnings_summary": COURIER_EARNINGS_SUMMARY_SQL,
    "order_cart_lines": ORDER_CART_LINES_SQL,
    "order_returned_lines": ORDER_RETURNED_LINES_SQL,
    "order_pickup_points": ORDER_PICKUP_POINTS_SQL,
    "audit_constraints": AUDIT_CONSTRAINTS_SQL,
    "order_lines_by_shop": ORDER_LINES_BY_SHOP_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "tried_together": TRIED_TOGETHER_SQL,
}
