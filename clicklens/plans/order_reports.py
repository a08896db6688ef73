"""Reports on orders and payments over a folder of tables (all dates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import ads, orders, visits
from clicklens.plans import inputs
from clicklens.plans.sql_common import ACTIONS_CTE, CLICKS_CTES


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that users ordered and have not paid for since."""
    return orders.unpaid_orders(inputs.actions(spark, base_dir).where("action_time IS NOT NULL"))


def products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the five others most often ordered together with it."""
    return orders.products_ordered_together(inputs.actions(spark, base_dir), inputs.products(spark, base_dir))


def ad_order_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders credited to the buyer's last accepted ad click of the day before."""
    actions = inputs.actions(spark, base_dir).where("action_time IS NOT NULL")
    return orders.ad_order_attribution(actions, ads.accepted_from_log(inputs.ad_log(spark, base_dir)))


def product_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: users who clicked it, then ordered it, then paid for it, and the median time that took."""
    return visits.product_purchase_funnel(inputs.actions(spark, base_dir).where("action_time IS NOT NULL"))


def paying_user_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every paying user, scored by how recently, how often and how much they paid."""
    return orders.paying_user_scores(inputs.actions(spark, base_dir))


# Reference SQL (DuckDB) for the reports above.

PRODUCT_PURCHASE_FUNNEL_SQL = f"""WITH {ACTIONS_CTE},
timed AS (SELECT * FROM actions WHERE action_time IS NOT NULL),
ordered AS (SELECT user_id, unnest(order_product_ids) AS product_id, action_time FROM timed),
paid AS (SELECT user_id, unnest(pay_product_ids) AS product_id, action_time FROM timed),
t1 AS (
  SELECT user_id, click_product_id AS product_id, min(action_time) AS t1 FROM timed
  WHERE click_product_id IS NOT NULL GROUP BY ALL
),
t2 AS (
  SELECT t1.*, (SELECT min(o.action_time) FROM ordered o
    WHERE o.user_id = t1.user_id AND o.product_id = t1.product_id AND o.action_time >= t1.t1) AS t2 FROM t1
),
t3 AS (
  SELECT t2.*, (SELECT min(p.action_time) FROM paid p
    WHERE p.user_id = t2.user_id AND p.product_id = t2.product_id AND p.action_time >= t2.t2) AS t3 FROM t2
)
SELECT product_id, count(t1)::BIGINT AS clicked_users, count(t2)::BIGINT AS ordered_users, count(t3)::BIGINT AS paid_users,
  median(date_diff('second', t1, t3))::DOUBLE AS median_seconds
FROM t3 GROUP BY product_id"""

PAYING_USER_SCORES_SQL = f"""WITH {ACTIONS_CTE},
payers AS (
  SELECT user_id, max(action_time) AS last_pay_time, count(*)::BIGINT AS pay_count,
    sum(len(pay_product_ids))::BIGINT AS product_count
  FROM actions WHERE action_time IS NOT NULL AND len(pay_product_ids) > 0 GROUP BY user_id
)
SELECT *,
  (1 + 5 * (rank() OVER (ORDER BY last_pay_time) - 1) // count(*) OVER ())::INTEGER AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY product_count) - 1) // count(*) OVER ())::INTEGER AS volume_score
FROM payers"""

UNPAID_ORDERS_SQL = f"""WITH {ACTIONS_CTE},
ordered AS (
  SELECT user_id, unnest(list_distinct(order_product_ids)) AS product_id, action_time
  FROM actions WHERE action_time IS NOT NULL AND order_product_ids IS NOT NULL
),
paid AS (
  SELECT user_id, unnest(pay_product_ids) AS product_id, action_time
  FROM actions WHERE action_time IS NOT NULL AND pay_product_ids IS NOT NULL
)
SELECT user_id, product_id, count(*)::BIGINT AS order_count,
  min(action_time) AS first_order_time, max(action_time) AS last_order_time
FROM ordered o
WHERE NOT EXISTS (
  SELECT 1 FROM paid p
  WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.action_time >= o.action_time
)
GROUP BY ALL"""

PRODUCTS_ORDERED_TOGETHER_SQL = f"""WITH {ACTIONS_CTE},
numbered AS (
  SELECT row_number() OVER () AS order_no, list_distinct(order_product_ids) AS ids
  FROM actions WHERE order_product_ids IS NOT NULL
),
held AS (
  SELECT order_no, product_id, product_name
  FROM (SELECT order_no, unnest(ids) AS product_id FROM numbered) JOIN product_info USING (product_id)
),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, b.product_name AS other_product_name, count(*) AS n
  FROM held a JOIN held b ON a.order_no = b.order_no AND a.product_id <> b.product_id GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, other_product_id) AS rn FROM pairs
)
SELECT product_id, rn::INTEGER AS rn, other_product_id, other_product_name, n::BIGINT AS together_count,
  n / (SELECT count(*) FROM held h WHERE h.product_id = ranked.product_id) AS share
FROM ranked WHERE rn <= 5"""

AD_ORDER_ATTRIBUTION_SQL = f"""WITH {ACTIONS_CTE}, {CLICKS_CTES},
site_orders AS (
  SELECT row_number() OVER () AS order_no, user_id, action_time
  FROM actions WHERE action_time IS NOT NULL AND order_category_ids IS NOT NULL
),
candidates AS (
  SELECT o.order_no, o.user_id, a.date, a.ad_id,
    row_number() OVER (PARTITION BY o.order_no ORDER BY a.event_time DESC, a.ad_id) AS rn
  FROM site_orders o JOIN accepted a ON a.user_id = o.user_id
    AND a.event_time <= o.action_time AND a.event_time >= o.action_time - INTERVAL 24 HOUR
),
credited AS (
  SELECT date, ad_id, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count
  FROM candidates WHERE rn = 1 GROUP BY ALL
),
totals AS (SELECT date, ad_id, count(*) AS click_count FROM accepted GROUP BY ALL)
SELECT date, ad_id, click_count::BIGINT AS click_count, coalesce(order_count, 0)::BIGINT AS order_count,
  coalesce(buyer_count, 0)::BIGINT AS buyer_count
FROM totals LEFT JOIN credited USING (date, ad_id)"""
