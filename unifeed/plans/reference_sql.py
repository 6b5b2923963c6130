"""Reference SQL (DuckDB dialect) stating what the report jobs return, used by the tests.

Each statement runs over the data folder's tables registered as views under their own names.
The report statements leave out ``_last_updated``, which is the wall-clock time of a run.
"""

from __future__ import annotations

_CAMPAIGN_FAMILY = """
SELECT DISTINCT table_name FROM feed_catalog
WHERE table_catalog = '{catalog}' AND table_schema = 'raw_feeds'
  AND lower(table_name) LIKE '%searchads%campaign' AND lower(table_name) <> 'searchadscampaign'
"""

_SHOPPING_FAMILY = """
SELECT DISTINCT table_name FROM feed_catalog
WHERE table_catalog = '{catalog}' AND table_schema = 'raw_feeds'
  AND lower(table_name) LIKE '%searchads%shopping_performance_view'
  AND lower(table_name) <> 'searchadsshoppingperformanceview'
"""


def _outer(col: str) -> str:
    return f"(CASE WHEN len(f.{col}) > 0 THEN f.{col} ELSE [NULL] END)"


# Every campaign_feed row flattened outer (cross product of its four arrays), no dedup.
_CAMPAIGN_FLAT_TEMPLATE = f"""
SELECT f.source_table,
       cu.e.currency_code AS currency_code,
       ca.e.id AS campaign_id,
       ca.e.name AS campaign_name,
       ca.e.advertising_channel_type AS campaign_advertising_channel_type,
       ca.e.advertising_channel_sub_type AS campaign_advertising_channel_sub_type,
       m.e.clicks AS clicks, m.e.conversions AS conversions, m.e.cost_micros AS cost_micros,
       m.e.conversions_value AS conversions_value, m.e.impressions AS impressions,
       s.e.date AS date,
       f._feed_user_id, f._feed_batch_runtime, f._feed_batch_id
FROM campaign_feed f
CROSS JOIN LATERAL (SELECT unnest({_outer('customer')}) AS e) cu
CROSS JOIN LATERAL (SELECT unnest({_outer('campaign')}) AS e) ca
CROSS JOIN LATERAL (SELECT unnest({_outer('metrics')}) AS e) m
CROSS JOIN LATERAL (SELECT unnest({_outer('segments')}) AS e) s
"""
CAMPAIGN_FLAT_SQL = _CAMPAIGN_FLAT_TEMPLATE

_SHOPPING_FLAT_TEMPLATE = f"""
SELECT f.source_table,
       cu.e.resource_name AS customer_resource_name,
       cu.e.currency_code AS currency_code,
       ca.e.resource_name AS campaign_resource_name,
       ca.e.name AS campaign_name,
       ca.e.id AS campaign_id,
       ca.e.advertising_channel_type AS campaign_advertising_channel_type,
       ca.e.advertising_channel_sub_type AS campaign_advertising_channel_sub_type,
       ag.e.resource_name AS ad_group_resource_name,
       ag.e.id AS ad_group_id,
       ag.e.name AS ad_group_name,
       m.e.clicks AS clicks, m.e.conversions AS conversions, m.e.cost_micros AS cost_micros,
       m.e.conversions_value AS conversions_value, m.e.impressions AS impressions,
       s.e.date AS date, s.e.product_item_id AS product_item_id,
       s.e.product_title AS product_title,
       v.e.resource_name AS shopping_performance_view_resource_name,
       f._feed_user_id, f._feed_batch_runtime, f._feed_batch_id
FROM shopping_feed f
CROSS JOIN LATERAL (SELECT unnest({_outer('customer')}) AS e) cu
CROSS JOIN LATERAL (SELECT unnest({_outer('campaign')}) AS e) ca
CROSS JOIN LATERAL (SELECT unnest({_outer('ad_group')}) AS e) ag
CROSS JOIN LATERAL (SELECT unnest({_outer('metrics')}) AS e) m
CROSS JOIN LATERAL (SELECT unnest({_outer('segments')}) AS e) s
CROSS JOIN LATERAL (SELECT unnest({_outer('shopping_performance_view')}) AS e) v
"""
SHOPPING_FLAT_SQL = _SHOPPING_FLAT_TEMPLATE

# Newest load per source table and raw key (all ties kept), defaults applied afterwards:
# the campaign report's rows before the rate join and tags.
CAMPAIGN_KEPT_SQL = f"""
SELECT * EXCLUDE (campaign_id, top_runtime), coalesce(campaign_id, 0) AS campaign_id FROM (
  SELECT *, max(_feed_batch_runtime) OVER (
           PARTITION BY source_table, date, campaign_id, campaign_name) AS top_runtime
  FROM ({CAMPAIGN_FLAT_SQL}) WHERE source_table IN ({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')})
) WHERE _feed_batch_runtime IS NOT DISTINCT FROM top_runtime
"""

SHOPPING_KEPT_SQL = f"""
SELECT * EXCLUDE (product_item_id, product_title, top_runtime),
       coalesce(product_item_id, '') AS product_item_id,
       coalesce(product_title, '') AS product_title FROM (
  SELECT *, max(_feed_batch_runtime) OVER (
           PARTITION BY source_table, customer_resource_name, date, ad_group_id, campaign_id,
                        product_item_id, product_title) AS top_runtime
  FROM ({SHOPPING_FLAT_SQL}) WHERE source_table IN ({_SHOPPING_FAMILY.format(catalog='adwarehouse')})
) WHERE _feed_batch_runtime IS NOT DISTINCT FROM top_runtime
"""

_CAMPAIGN_OUT = ["currency_code", "campaign_name", "campaign_id",
                 "campaign_advertising_channel_type", "campaign_advertising_channel_sub_type",
                 "clicks", "conversions", "cost_micros", "conversions_value", "impressions",
                 "date", "_feed_user_id", "_feed_batch_runtime", "_feed_batch_id"]

_SHOPPING_OUT = ["customer_resource_name", "currency_code", "campaign_resource_name",
                 "campaign_name", "campaign_id", "campaign_advertising_channel_type",
                 "campaign_advertising_channel_sub_type", "ad_group_resource_name",
                 "ad_group_id", "ad_group_name", "clicks", "conversions", "cost_micros",
                 "conversions_value", "impressions", "date", "product_item_id",
                 "product_title", "shopping_performance_view_resource_name", "_feed_user_id",
                 "_feed_batch_runtime", "_feed_batch_id"]


def _columns(out: list) -> str:
    return ", ".join(f"k.{c}" for c in out) + ", 'manual' AS _run_id"


def _with_rates(kept: str, out: list) -> str:
    return f"""
SELECT split_part(k.source_table, '_', 1) AS brand, split_part(k.source_table, '_', 2) AS store,
       coalesce(r.value, 1.0) AS exchange_currency_rate,
       coalesce(r.from_currency_code, k.currency_code) AS exchange_currency_code,
       {_columns(out)}
FROM ({kept}) k
LEFT JOIN currency_rates r ON k.date = r.date AND k.currency_code = r.to_currency_code
"""


def _no_rates(kept: str, out: list) -> str:
    return f"""
SELECT split_part(k.source_table, '_', 1) AS brand, split_part(k.source_table, '_', 2) AS store,
       1.0::DOUBLE AS exchange_currency_rate, NULL::VARCHAR AS exchange_currency_code,
       {_columns(out)}
FROM ({kept}) k
"""


# The unified campaign table of a full build, without _last_updated.
CAMPAIGN_REPORT_FULL_SQL = _with_rates(CAMPAIGN_KEPT_SQL, _CAMPAIGN_OUT)
# The same with currency conversion switched off.
CAMPAIGN_REPORT_NO_RATES_SQL = _no_rates(CAMPAIGN_KEPT_SQL, _CAMPAIGN_OUT)
# The unified shopping table of a full build, without _last_updated.
SHOPPING_REPORT_FULL_SQL = _with_rates(SHOPPING_KEPT_SQL, _SHOPPING_OUT)
SHOPPING_REPORT_NO_RATES_SQL = _no_rates(SHOPPING_KEPT_SQL, _SHOPPING_OUT)


def _json_elements(col: str) -> str:
    return (f"(CASE WHEN NOT json_valid(f.{col}) THEN [] "
            f"WHEN json_type(f.{col}::JSON) = 'ARRAY' THEN json_extract(f.{col}, '$[*]') "
            f"WHEN json_type(f.{col}::JSON) = 'OBJECT' THEN json_extract(f.{col}, '$.*') "
            f"ELSE [] END)")


def _jf(alias: str, path: str, type_: str) -> str:
    return f"TRY_CAST(json_extract_string({alias}.e, '$.{path}') AS {type_})"


# Every campaign_feed_json row flattened inner: no element in a cell drops the row.
CAMPAIGN_JSON_FLAT_SQL = f"""
SELECT f.source_table,
       {_jf('cu', 'currency_code', 'VARCHAR')} AS currency_code,
       {_jf('ca', 'id', 'VARCHAR')} AS campaign_id,
       {_jf('ca', 'name', 'VARCHAR')} AS campaign_name,
       {_jf('ca', 'advertising_channel_type', 'VARCHAR')} AS campaign_advertising_channel_type,
       {_jf('ca', 'advertising_channel_sub_type', 'VARCHAR')} AS campaign_advertising_channel_sub_type,
       {_jf('m', 'clicks', 'BIGINT')} AS clicks, {_jf('m', 'conversions', 'DOUBLE')} AS conversions,
       {_jf('m', 'cost_micros', 'DOUBLE')} AS cost_micros,
       {_jf('m', 'conversions_value', 'DOUBLE')} AS conversions_value,
       {_jf('m', 'impressions', 'BIGINT')} AS impressions,
       {_jf('s', 'date', 'DATE')} AS date,
       f.feed_user_id AS _feed_user_id, f.feed_batch_runtime AS _feed_batch_runtime,
       f.feed_batch_id AS _feed_batch_id
FROM campaign_feed_json f
CROSS JOIN LATERAL (SELECT unnest({_json_elements('customer')}) AS e) cu
CROSS JOIN LATERAL (SELECT unnest({_json_elements('campaign')}) AS e) ca
CROSS JOIN LATERAL (SELECT unnest({_json_elements('metrics')}) AS e) m
CROSS JOIN LATERAL (SELECT unnest({_json_elements('segments')}) AS e) s
"""

SHOPPING_JSON_FLAT_SQL = f"""
SELECT f.source_table,
       {_jf('cu', 'resource_name', 'VARCHAR')} AS customer_resource_name,
       {_jf('cu', 'currency_code', 'VARCHAR')} AS currency_code,
       {_jf('ca', 'resource_name', 'VARCHAR')} AS campaign_resource_name,
       {_jf('ca', 'name', 'VARCHAR')} AS campaign_name,
       {_jf('ca', 'id', 'VARCHAR')} AS campaign_id,
       {_jf('ca', 'advertising_channel_type', 'VARCHAR')} AS campaign_advertising_channel_type,
       {_jf('ca', 'advertising_channel_sub_type', 'VARCHAR')} AS campaign_advertising_channel_sub_type,
       {_jf('ag', 'resource_name', 'VARCHAR')} AS ad_group_resource_name,
       {_jf('ag', 'id', 'VARCHAR')} AS ad_group_id,
       {_jf('ag', 'name', 'VARCHAR')} AS ad_group_name,
       {_jf('m', 'clicks', 'BIGINT')} AS clicks, {_jf('m', 'conversions', 'DOUBLE')} AS conversions,
       {_jf('m', 'cost_micros', 'DOUBLE')} AS cost_micros,
       {_jf('m', 'conversions_value', 'DOUBLE')} AS conversions_value,
       {_jf('m', 'impressions', 'BIGINT')} AS impressions,
       {_jf('s', 'date', 'DATE')} AS date,
       {_jf('s', 'product_item_id', 'VARCHAR')} AS product_item_id,
       {_jf('s', 'product_title', 'VARCHAR')} AS product_title,
       {_jf('v', 'resource_name', 'VARCHAR')} AS shopping_performance_view_resource_name,
       f.feed_user_id AS _feed_user_id, f.feed_batch_runtime AS _feed_batch_runtime,
       f.feed_batch_id AS _feed_batch_id
FROM shopping_feed_json f
CROSS JOIN LATERAL (SELECT unnest({_json_elements('customer')}) AS e) cu
CROSS JOIN LATERAL (SELECT unnest({_json_elements('campaign')}) AS e) ca
CROSS JOIN LATERAL (SELECT unnest({_json_elements('ad_group')}) AS e) ag
CROSS JOIN LATERAL (SELECT unnest({_json_elements('metrics')}) AS e) m
CROSS JOIN LATERAL (SELECT unnest({_json_elements('segments')}) AS e) s
CROSS JOIN LATERAL (SELECT unnest({_json_elements('shopping_performance_view')}) AS e) v
"""

CAMPAIGN_JSON_KEPT_SQL = f"""
SELECT * EXCLUDE (campaign_id, currency_code, top_runtime),
       coalesce(campaign_id, '') AS campaign_id, coalesce(currency_code, '') AS currency_code FROM (
  SELECT *, max(_feed_batch_runtime) OVER (
           PARTITION BY source_table, date, campaign_id, campaign_name) AS top_runtime
  FROM ({CAMPAIGN_JSON_FLAT_SQL})
  WHERE source_table IN ({_CAMPAIGN_FAMILY.format(catalog='adwarehouse_json')})
) WHERE _feed_batch_runtime IS NOT DISTINCT FROM top_runtime
"""

SHOPPING_JSON_KEPT_SQL = f"""
SELECT * EXCLUDE (top_runtime) FROM (
  SELECT *, max(_feed_batch_runtime) OVER (
           PARTITION BY source_table, customer_resource_name, date, ad_group_id, campaign_id,
                        product_item_id, product_title) AS top_runtime
  FROM ({SHOPPING_JSON_FLAT_SQL})
  WHERE source_table IN ({_SHOPPING_FAMILY.format(catalog='adwarehouse_json')})
) WHERE _feed_batch_runtime IS NOT DISTINCT FROM top_runtime
"""

# The unified campaign and shopping tables built from the JSON-text feeds.
CAMPAIGN_REPORT_JSON_FULL_SQL = _with_rates(CAMPAIGN_JSON_KEPT_SQL, _CAMPAIGN_OUT)
SHOPPING_REPORT_JSON_FULL_SQL = _with_rates(SHOPPING_JSON_KEPT_SQL, _SHOPPING_OUT)


# ---------------------------------------------------------------------------------------------
# Audits and analytics. Family rows and report rows are written as nested statements so each
# constant stands alone.

_CAMPAIGN_ROWS = f"({CAMPAIGN_REPORT_NO_RATES_SQL})"
_SHOPPING_ROWS = f"({SHOPPING_REPORT_NO_RATES_SQL})"
_CAMPAIGN_FAMILY_FLAT = (f"(SELECT * FROM ({CAMPAIGN_FLAT_SQL}) WHERE source_table IN "
                         f"({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')}))")
_SHOPPING_FAMILY_FLAT = (f"(SELECT * FROM ({SHOPPING_FLAT_SQL}) WHERE source_table IN "
                         f"({_SHOPPING_FAMILY.format(catalog='adwarehouse')}))")

# Every raw campaign row flattened outer, no dedup or defaults.
FLATTEN_CAMPAIGN_FEED_SQL = f"""
SELECT source_table, currency_code, campaign_id, campaign_name,
       campaign_advertising_channel_type, campaign_advertising_channel_sub_type, clicks,
       conversions, cost_micros, conversions_value, impressions, date, _feed_user_id,
       _feed_batch_runtime, _feed_batch_id
FROM ({CAMPAIGN_FLAT_SQL})
"""

# Every raw shopping row flattened outer, no dedup or defaults.
FLATTEN_SHOPPING_FEED_SQL = f"""
SELECT source_table, customer_resource_name, currency_code, campaign_id, campaign_name,
       ad_group_id, ad_group_name, clicks, conversions, cost_micros, conversions_value,
       impressions, date, product_item_id, product_title, _feed_user_id, _feed_batch_runtime,
       _feed_batch_id
FROM ({SHOPPING_FLAT_SQL})
"""

# Every JSON campaign row parsed and flattened inner.
FLATTEN_CAMPAIGN_JSON_SQL = f"""
SELECT source_table, currency_code, campaign_id, campaign_name,
       campaign_advertising_channel_type, campaign_advertising_channel_sub_type, clicks,
       conversions, cost_micros, conversions_value, impressions, date, _feed_user_id,
       _feed_batch_runtime, _feed_batch_id
FROM ({CAMPAIGN_JSON_FLAT_SQL})
"""

# Daily totals per brand and store from the campaign table.
CAMPAIGN_DAILY_TOTALS_SQL = f"""
SELECT brand, store, date, count(DISTINCT campaign_id) AS campaigns,
       sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       sum(cost_micros)::BIGINT AS cost_micros, sum(conversions) AS conversions,
       sum(conversions_value) AS conversions_value
FROM {_CAMPAIGN_ROWS} GROUP BY ALL
"""

# Monthly spend per brand, store and account currency.
STORE_MONTHLY_SPEND_SQL = f"""
SELECT brand, store, currency_code, date_trunc('month', date)::DATE AS month,
       sum(cost_micros) / 1000000.0 AS spend, sum(clicks)::BIGINT AS clicks,
       sum(conversions) AS conversions, sum(conversions_value) AS conversions_value
FROM {_CAMPAIGN_ROWS} GROUP BY ALL
"""

# Ten costliest campaigns per brand and store, named from the rows of their latest date.
TOP_CAMPAIGNS_BY_COST_SQL = f"""
SELECT brand, store, rank::INTEGER AS rank, campaign_id, campaign_name, cost_micros, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, store ORDER BY cost_micros DESC, campaign_id) AS rank
  FROM (
    SELECT brand, store, campaign_id, sum(coalesce(cost_micros, 0))::BIGINT AS cost_micros,
           sum(coalesce(clicks, 0))::BIGINT AS clicks, any_value(latest_name) AS campaign_name
    FROM (SELECT *, first_value(campaign_name) OVER (
                      PARTITION BY brand, store, campaign_id
                      ORDER BY date DESC NULLS LAST, campaign_name IS NOT NULL DESC,
                               campaign_name DESC) AS latest_name
          FROM {_CAMPAIGN_ROWS} WHERE campaign_id <> 0)
    GROUP BY brand, store, campaign_id))
WHERE rank <= 10
"""

# Five products with the most clicks per brand, store and month.
TOP_PRODUCTS_BY_CLICKS_SQL = f"""
SELECT brand, store, month, rank::INTEGER AS rank, product_item_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY brand, store, month
                               ORDER BY clicks DESC, product_item_id) AS rank
  FROM (SELECT brand, store, date_trunc('month', date)::DATE AS month, product_item_id,
               sum(coalesce(clicks, 0))::BIGINT AS clicks
        FROM {_SHOPPING_ROWS} WHERE product_item_id <> '' AND date IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

# Share of monthly cost by channel type per brand and store.
CHANNEL_MIX_SQL = f"""
SELECT *, CASE WHEN sum(cost_micros) OVER w <> 0
               THEN cost_micros::DOUBLE / (sum(cost_micros) OVER w)::DOUBLE END AS cost_share
FROM (SELECT brand, store, date_trunc('month', date)::DATE AS month,
             campaign_advertising_channel_type, sum(coalesce(cost_micros, 0))::BIGINT AS cost_micros
      FROM {_CAMPAIGN_ROWS} GROUP BY ALL)
WINDOW w AS (PARTITION BY brand, store, month)
"""

# Daily cost per campaign with its running total.
CAMPAIGN_RUNNING_TOTALS_SQL = f"""
SELECT *, sum(day_cost_micros) OVER (PARTITION BY brand, store, campaign_id ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
          AS running_cost_micros
FROM (SELECT brand, store, campaign_id, date, sum(coalesce(cost_micros, 0))::BIGINT AS day_cost_micros
      FROM {_CAMPAIGN_ROWS} WHERE date IS NOT NULL GROUP BY ALL)
"""

# Weekly clicks per campaign and the change from the previous week.
CAMPAIGN_WEEK_OVER_WEEK_SQL = f"""
WITH weekly AS (
  SELECT brand, store, campaign_id, date_trunc('week', date)::DATE AS week_start,
         sum(coalesce(clicks, 0))::BIGINT AS clicks
  FROM {_CAMPAIGN_ROWS} WHERE date IS NOT NULL GROUP BY ALL)
SELECT w.*, p.clicks AS prev_clicks,
       CASE WHEN p.clicks <> 0 THEN (w.clicks - p.clicks)::DOUBLE / p.clicks::DOUBLE END AS change
FROM weekly w LEFT JOIN weekly p
  ON w.brand = p.brand AND w.store = p.store AND w.campaign_id = p.campaign_id
 AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

# Daily ad group totals with distinct products.
AD_GROUP_DAILY_TOTALS_SQL = f"""
SELECT brand, store, campaign_id, ad_group_id, date, count(DISTINCT product_item_id) AS products,
       sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       sum(cost_micros)::BIGINT AS cost_micros, sum(conversions) AS conversions,
       sum(conversions_value) AS conversions_value
FROM {_SHOPPING_ROWS} GROUP BY ALL
"""

# Campaign clicks and cost beside the sums of its product rows.
CAMPAIGN_SHOPPING_RECONCILIATION_SQL = f"""
WITH c AS (SELECT brand, store, campaign_id, date, coalesce(sum(clicks), 0)::BIGINT AS clicks,
                  coalesce(sum(cost_micros), 0)::BIGINT AS cost
           FROM {_CAMPAIGN_ROWS} WHERE campaign_id IS NOT NULL AND campaign_id <> 0
             AND date IS NOT NULL GROUP BY ALL),
     p AS (SELECT brand, store, campaign_id, date, coalesce(sum(clicks), 0)::BIGINT AS clicks,
                  coalesce(sum(cost_micros), 0)::BIGINT AS cost
           FROM {_SHOPPING_ROWS} WHERE campaign_id IS NOT NULL AND campaign_id <> 0
             AND date IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.brand, p.brand) AS brand, coalesce(c.store, p.store) AS store,
       coalesce(c.campaign_id, p.campaign_id) AS campaign_id, coalesce(c.date, p.date) AS date,
       c.clicks AS campaign_clicks, p.clicks AS product_clicks, c.cost AS campaign_cost_micros,
       p.cost AS product_cost_micros, c.clicks - p.clicks AS click_gap
FROM c FULL OUTER JOIN p ON c.brand = p.brand AND c.store = p.store
  AND c.campaign_id = p.campaign_id AND c.date = p.date
"""

# Country names of store tags and account currencies.
STORE_COUNTRIES_SQL = f"""
SELECT brand, store, currency_code,
       CASE store WHEN 'Amazon.co.mx' THEN 'Mexico' WHEN 'Amazon.ca' THEN 'Canada'
         WHEN 'Amazon.co.uk' THEN 'United Kingdom' WHEN 'Amazon.com' THEN 'United States'
         WHEN 'USD' THEN 'United States' WHEN 'CAD' THEN 'Canada' WHEN 'INR' THEN 'India'
         WHEN 'UK' THEN 'United Kingdom' WHEN 'US' THEN 'United States' ELSE store END AS store_name,
       CASE currency_code WHEN 'Amazon.co.mx' THEN 'Mexico' WHEN 'Amazon.ca' THEN 'Canada'
         WHEN 'Amazon.co.uk' THEN 'United Kingdom' WHEN 'Amazon.com' THEN 'United States'
         WHEN 'USD' THEN 'United States' WHEN 'CAD' THEN 'Canada' WHEN 'INR' THEN 'India'
         WHEN 'UK' THEN 'United Kingdom' WHEN 'US' THEN 'United States' ELSE currency_code END
         AS currency_country
FROM (SELECT DISTINCT brand, store, currency_code FROM {_CAMPAIGN_ROWS})
"""

# Shopping merge keys held more than once by the deduplicated batch.
SHOPPING_MERGE_KEY_CONFLICTS_SQL = f"""
SELECT customer_resource_name, date, ad_group_id, campaign_id, product_item_id, product_title,
       count(*) AS row_count, count(DISTINCT source_table) AS source_tables,
       count(DISTINCT _feed_batch_id) AS batches
FROM ({SHOPPING_KEPT_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

# Campaign merge keys held more than once by the deduplicated batch.
CAMPAIGN_MERGE_KEY_CONFLICTS_SQL = f"""
SELECT date, coalesce(campaign_id, 0) AS campaign_id, campaign_name, count(*) AS row_count,
       count(DISTINCT source_table) AS source_tables, count(DISTINCT _feed_batch_id) AS batches,
       count(*) FILTER (WHERE campaign_id IS NULL) AS raw_null_ids
FROM (SELECT * EXCLUDE (top_runtime) FROM (
        SELECT *, max(_feed_batch_runtime) OVER (
                 PARTITION BY source_table, date, campaign_id, campaign_name) AS top_runtime
        FROM {_CAMPAIGN_FAMILY_FLAT})
      WHERE _feed_batch_runtime IS NOT DISTINCT FROM top_runtime)
GROUP BY date, coalesce(campaign_id, 0), campaign_name HAVING count(*) > 1
"""

# Raw campaign rows without metrics, and the all-NULL metric rows that survive dedup.
METRICS_GAPS_SQL = f"""
WITH raw AS (
  SELECT source_table, count(*) AS raw_rows,
         count(*) FILTER (WHERE coalesce(len(metrics), 0) = 0) AS no_metrics_rows
  FROM campaign_feed WHERE source_table IN ({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')})
  GROUP BY ALL),
gaps AS (
  SELECT source_table, count(*) AS surviving_gaps FROM ({CAMPAIGN_KEPT_SQL})
  WHERE clicks IS NULL AND impressions IS NULL AND cost_micros IS NULL AND conversions IS NULL
    AND conversions_value IS NULL GROUP BY ALL)
SELECT raw.source_table, raw_rows, no_metrics_rows, coalesce(surviving_gaps, 0) AS surviving_gaps
FROM raw LEFT JOIN gaps USING (source_table)
"""

# Campaigns seen under several exact names, with each name's date range.
CAMPAIGN_RENAME_HISTORY_SQL = f"""
SELECT * EXCLUDE (names) FROM (
  SELECT *, count(*) OVER (PARTITION BY source_table, campaign_id) AS names FROM (
    SELECT source_table, campaign_id, campaign_name, min(date) AS first_date,
           max(date) AS last_date, count(*) AS rows
    FROM {_CAMPAIGN_FAMILY_FLAT}
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL GROUP BY ALL))
WHERE names >= 2
"""

# Products whose title varies, exact and after trimming white space and lower-casing.
PRODUCT_TITLE_VARIANTS_SQL = f"""
SELECT source_table, product_item_id, count(DISTINCT product_title) AS titles,
       count(DISTINCT lower(regexp_replace(product_title, '^\\s+|\\s+$', '', 'g'))) AS normalized_titles,
       count(*) AS rows
FROM {_SHOPPING_FAMILY_FLAT}
WHERE product_item_id IS NOT NULL AND product_title IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT product_title) >= 2
"""

# Campaign labels flattened outer from the native feed.
CAMPAIGN_LABELS_SQL = f"""
SELECT f.source_table, f._feed_batch_id, f.segments[1].date AS date, ca.e.id AS campaign_id,
       ca.e.name AS campaign_name, l.e.name AS label_name
FROM campaign_feed f
CROSS JOIN LATERAL (SELECT unnest({_outer('campaign')}) AS e) ca
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN len(ca.e.labels) > 0 THEN ca.e.labels ELSE [NULL] END) AS e) l
"""

# Rate days where one quoted currency has several rate rows.
RATE_AMBIGUITY_CHECK_SQL = """
SELECT date, to_currency_code, count(*) AS rate_rows, count(DISTINCT from_currency_code) AS from_codes,
       count(DISTINCT value) AS distinct_values
FROM currency_rates GROUP BY ALL HAVING count(*) > 1
"""

# Report days and currencies without any rate row.
MISSING_RATE_DAYS_SQL = f"""
SELECT report, currency_code, date, count(*) AS report_rows FROM (
  SELECT 'campaign' AS report, currency_code, date FROM {_CAMPAIGN_ROWS}
  UNION ALL SELECT 'shopping', currency_code, date FROM {_SHOPPING_ROWS}) r
WHERE currency_code IS NOT NULL AND date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM currency_rates c
                  WHERE c.date = r.date AND c.to_currency_code = r.currency_code)
GROUP BY ALL
"""

# Raw rows an incremental run from 2025-06-01 would read, per campaign table.
ROWS_SINCE_CUTOFF_SQL = f"""
SELECT source_table, count(*) AS raw_rows, min(_feed_batch_runtime) AS min_runtime,
       max(_feed_batch_runtime) AS max_runtime
FROM campaign_feed
WHERE source_table IN ({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')})
  AND _feed_batch_runtime >= 1748736000000
GROUP BY ALL
"""

_LOADS = """
  SELECT 'campaign_feed' AS feed, source_table, _feed_batch_id AS batch_id,
         _feed_user_id AS user_id, _feed_batch_runtime AS batch_runtime FROM campaign_feed
  UNION ALL SELECT 'shopping_feed', source_table, _feed_batch_id, _feed_user_id,
         _feed_batch_runtime FROM shopping_feed
  UNION ALL SELECT 'campaign_feed_json', source_table, feed_batch_id, feed_user_id,
         feed_batch_runtime FROM campaign_feed_json
  UNION ALL SELECT 'shopping_feed_json', source_table, feed_batch_id, feed_user_id,
         feed_batch_runtime FROM shopping_feed_json
"""

# Every load batch of the four feeds.
FEED_LOAD_BATCHES_SQL = f"""
SELECT feed, source_table, batch_id, user_id, batch_runtime,
       make_timestamp(batch_runtime * 1000) AS batch_time, count(*) AS rows
FROM ({_LOADS}) GROUP BY ALL
"""

# Each campaign batch and the time one calendar month after its load.
BATCH_RETENTION_DATES_SQL = """
SELECT DISTINCT source_table, _feed_batch_id, _feed_batch_runtime,
       make_timestamp(_feed_batch_runtime * 1000) AS batch_time,
       make_timestamp(_feed_batch_runtime * 1000) + INTERVAL 1 MONTH AS expires_at
FROM campaign_feed WHERE _feed_batch_runtime IS NOT NULL
"""

# Each native batch's load time moved by its table's hour offset.
LOCAL_BATCH_TIMES_SQL = """
SELECT b.*, make_timestamp(_feed_batch_runtime * 1000) AS batch_time, t.offset_hours,
       make_timestamp((_feed_batch_runtime + coalesce(round(t.offset_hours * 3600000)::BIGINT, 0)) * 1000)
         AS local_time
FROM (SELECT DISTINCT source_table, _feed_batch_id, _feed_batch_runtime FROM (
        SELECT source_table, _feed_batch_id, _feed_batch_runtime FROM campaign_feed
        UNION ALL SELECT source_table, _feed_batch_id, _feed_batch_runtime FROM shopping_feed)
      WHERE _feed_batch_runtime IS NOT NULL) b
LEFT JOIN feed_timezones t
  ON lower(t.table_name) = lower('adwarehouse.raw_feeds.' || b.source_table)
"""

# Per raw table: raw rows, batches, last load, last report date and their gap in days.
FEED_FRESHNESS_SQL = f"""
SELECT feed, source_table, raw_rows, batches, last_runtime, last_report_date,
       (make_timestamp(last_runtime * 1000)::DATE - last_report_date)::INTEGER AS lag_days
FROM (
  SELECT 'campaign_feed' AS feed, source_table, count(*) AS raw_rows,
         count(DISTINCT _feed_batch_id) AS batches, max(_feed_batch_runtime) AS last_runtime,
         max(list_max(list_transform(segments, lambda s: s.date))) AS last_report_date
  FROM campaign_feed GROUP BY ALL
  UNION ALL
  SELECT 'shopping_feed', source_table, count(*), count(DISTINCT _feed_batch_id),
         max(_feed_batch_runtime), max(list_max(list_transform(segments, lambda s: s.date)))
  FROM shopping_feed GROUP BY ALL
  UNION ALL
  SELECT 'campaign_feed_json', source_table, count(*), count(DISTINCT feed_batch_id),
         max(feed_batch_runtime),
         max(list_max(list_transform({_json_elements('segments')},
                                     lambda e: TRY_CAST(json_extract_string(e, '$.date') AS DATE))))
  FROM campaign_feed_json f GROUP BY ALL
  UNION ALL
  SELECT 'shopping_feed_json', source_table, count(*), count(DISTINCT feed_batch_id),
         max(feed_batch_runtime),
         max(list_max(list_transform({_json_elements('segments')},
                                     lambda e: TRY_CAST(json_extract_string(e, '$.date') AS DATE))))
  FROM shopping_feed_json f GROUP BY ALL)
"""

# Exact repeated raw rows per raw table of each feed.
DUPLICATE_LOAD_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, r.source_table, r.n AS raw_rows, d.n AS distinct_rows,
       r.n - d.n AS repeated_rows
FROM (SELECT source_table, count(*) AS n FROM {feed} GROUP BY ALL) r
JOIN (SELECT source_table, count(*) AS n FROM (SELECT DISTINCT * FROM {feed}) GROUP BY ALL) d
  USING (source_table)"""
    for feed in ("campaign_feed", "shopping_feed", "campaign_feed_json", "shopping_feed_json"))

# Account currencies seen per native raw table.
STORE_CURRENCY_CONSISTENCY_SQL = """
SELECT feed, source_table, codes, null_codes, len(codes) = 1 AS consistent FROM (
  SELECT feed, source_table,
         coalesce(list_sort(list_distinct(list(code))), []) AS codes,
         count(*) FILTER (WHERE code IS NULL AND named) AS null_codes
  FROM (SELECT feed, source_table, len(customer) > 0 AS named,
               unnest(CASE WHEN len(customer) > 0 THEN customer ELSE [NULL] END).currency_code AS code
        FROM (SELECT 'campaign_feed' AS feed, source_table,
                     [{'currency_code': c.currency_code} FOR c IN customer] AS customer FROM campaign_feed
              UNION ALL SELECT 'shopping_feed', source_table,
                     [{'currency_code': c.currency_code} FOR c IN customer] FROM shopping_feed))
  GROUP BY ALL)
"""

_NATIVE_FLAT_DATED = f"""
  SELECT 'campaign_feed' AS feed, source_table, date, _feed_batch_runtime FROM ({CAMPAIGN_FLAT_SQL})
  UNION ALL SELECT 'shopping_feed', source_table, date, _feed_batch_runtime FROM ({SHOPPING_FLAT_SQL})
"""

# Share of rows loaded more than 30 days after their report date.
LATE_ARRIVAL_SHARE_SQL = f"""
SELECT feed, source_table, count(*) AS rows, count(*) FILTER (WHERE lag > 30) AS late_rows,
       (count(*) FILTER (WHERE lag > 30))::DOUBLE / count(*)::DOUBLE AS late_share,
       max(lag)::INTEGER AS max_lag_days
FROM (SELECT *, make_timestamp(_feed_batch_runtime * 1000)::DATE - date AS lag
      FROM ({_NATIVE_FLAT_DATED})
      WHERE _feed_batch_runtime IS NOT NULL AND date IS NOT NULL)
GROUP BY ALL
"""

# Report rows whose metrics moved between their first and last load.
RESTATEMENT_DRIFT_SQL = f"""
SELECT source_table, date, campaign_id, campaign_name, count(*) AS versions,
       min(rt) AS first_runtime, max(rt) AS last_runtime,
       arg_min_null(clicks, rt) AS first_clicks, arg_max_null(clicks, rt) AS last_clicks,
       arg_min_null(conversions, rt) AS first_conversions,
       arg_max_null(conversions, rt) AS last_conversions
FROM (SELECT source_table, date, campaign_id, campaign_name, _feed_batch_runtime AS rt,
             sum(clicks)::BIGINT AS clicks, sum(conversions) AS conversions
      FROM {_CAMPAIGN_FAMILY_FLAT} WHERE _feed_batch_runtime IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 2
"""

_FEED_OF = {"campaign_feed": ("campaign", "adwarehouse"), "shopping_feed": ("shopping", "adwarehouse"),
            "campaign_feed_json": ("campaign", "adwarehouse_json"),
            "shopping_feed_json": ("shopping", "adwarehouse_json")}


def _gaps(feed: str) -> str:
    report, catalog = _FEED_OF[feed]
    family = (_CAMPAIGN_FAMILY if report == "campaign" else _SHOPPING_FAMILY).format(catalog=catalog)
    return f"""
  SELECT 'empty_table' AS issue, '{feed}' AS feed, table_name, 0::BIGINT AS rows
  FROM ({family}) WHERE table_name NOT IN (SELECT source_table FROM {feed})
  UNION ALL
  SELECT 'unlisted_source', '{feed}', source_table, count(*)
  FROM {feed} WHERE source_table NOT IN (
    SELECT table_name FROM feed_catalog
    WHERE table_catalog = '{catalog}' AND table_schema = 'raw_feeds')
  GROUP BY source_table"""


# Family tables without feed rows, and feed rows from tables the catalog does not list.
CATALOG_FEED_GAPS_SQL = "\nUNION ALL\n".join(_gaps(f) for f in _FEED_OF)

# The raw tables each report reads, per encoding.
DISCOVER_FEED_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{report}' AS report, '{enc}' AS encoding, table_catalog, table_schema, table_name,
       lower(table_name) AS table_name_lower, split_part(table_name, '_', 1) AS brand,
       split_part(table_name, '_', 2) AS store
FROM (SELECT DISTINCT table_catalog, table_schema, table_name FROM feed_catalog)
WHERE table_name IN ({family.format(catalog=catalog)}) AND table_catalog = '{catalog}'"""
    for report, family in (("campaign", _CAMPAIGN_FAMILY), ("shopping", _SHOPPING_FAMILY))
    for enc, catalog in (("native", "adwarehouse"), ("json", "adwarehouse_json")))

# Newest load time of the 2025-07-01 snapshot target, and of an empty one, with cutoffs.
TARGET_HIGH_WATER_MARK_SQL = f"""
SELECT 'loaded' AS target, max(_feed_batch_runtime) AS max_runtime,
       coalesce(max(_feed_batch_runtime) - 2592000000, 0) AS cutoff
FROM campaign_feed WHERE source_table IN ({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')})
  AND _feed_batch_runtime < 1751328000000
UNION ALL SELECT 'empty', NULL::BIGINT, 0::BIGINT
"""


# ---------------------------------------------------------------------------------------------
# Incremental refresh: a target built from loads before a snapshot time, then one run over the
# whole feed with the 30-day look-back and a NULL-safe key upsert.

def _campaign_kept_where(where: str) -> str:
    flat = f"{_CAMPAIGN_FLAT_TEMPLATE} WHERE {where}"
    return CAMPAIGN_KEPT_SQL.replace(CAMPAIGN_FLAT_SQL, flat)


def _shopping_kept_where(where: str) -> str:
    flat = f"{_SHOPPING_FLAT_TEMPLATE} WHERE {where}"
    return SHOPPING_KEPT_SQL.replace(SHOPPING_FLAT_SQL, flat)


def _incremental(kept_where, out: list, merge_key: list, snapshot_ms: int,
                 lookback_ms: int = 2592000000, null_safe: bool = True) -> str:
    first = _with_rates(kept_where(f"f._feed_batch_runtime < {snapshot_ms}"), out)
    cutoff = f"(SELECT coalesce(max(_feed_batch_runtime) - {lookback_ms}, 0) FROM first_run)"
    new = _with_rates(kept_where(f"f._feed_batch_runtime >= {cutoff}"), out)
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    match = " AND ".join(f"n.{k} {op} t.{k}" for k in merge_key)
    return f"""
WITH first_run AS ({first}),
     new_rows AS ({new})
SELECT * FROM first_run t WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE {match})
UNION ALL SELECT * FROM new_rows
"""


# The campaign table after a 2025-07-01 snapshot load and one incremental run.
CAMPAIGN_REPORT_INCREMENTAL_SQL = _incremental(
    _campaign_kept_where, _CAMPAIGN_OUT, ["date", "campaign_id", "campaign_name"], 1751328000000)
# The shopping table after a 2025-07-01 snapshot load and one incremental run.
SHOPPING_REPORT_INCREMENTAL_SQL = _incremental(
    _shopping_kept_where, _SHOPPING_OUT,
    ["customer_resource_name", "date", "ad_group_id", "campaign_id", "product_item_id",
     "product_title"], 1751328000000)


# ---------------------------------------------------------------------------------------------
# One row per key by a total order: newest runtime, then batch id, then source table, then the
# output columns in output order, NULL lowest throughout.

def _order_desc(columns: list) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


_CAMPAIGN_ORDER = ["_feed_batch_runtime", "_feed_batch_id", "source_table", *_CAMPAIGN_OUT]
_SHOPPING_ORDER = ["_feed_batch_runtime", "_feed_batch_id", "source_table", *_SHOPPING_OUT]


def keep_one_rows(flat: str, partition: list, order: list) -> str:
    """Rows of ``flat`` keeping the greatest per ``partition`` under ``order``."""
    return f"""
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(partition)} ORDER BY {_order_desc(order)}) AS pick
  FROM ({flat})) WHERE pick = 1
"""


# Campaign build keeping exactly one row per source table and raw key.
CAMPAIGN_REPORT_KEEP_ONE_SQL = _with_rates(
    f"""SELECT * EXCLUDE (campaign_id), coalesce(campaign_id, 0) AS campaign_id FROM ({keep_one_rows(
        _CAMPAIGN_FAMILY_FLAT, ["source_table", "date", "campaign_id", "campaign_name"],
        _CAMPAIGN_ORDER)})""", _CAMPAIGN_OUT)

# Shopping build keeping exactly one row per source table and raw product key.
SHOPPING_REPORT_KEEP_ONE_SQL = _with_rates(
    f"""SELECT * EXCLUDE (product_item_id, product_title),
       coalesce(product_item_id, '') AS product_item_id,
       coalesce(product_title, '') AS product_title FROM ({keep_one_rows(
        _SHOPPING_FAMILY_FLAT, ["source_table", "customer_resource_name", "date", "ad_group_id",
                                "campaign_id", "product_item_id", "product_title"],
        _SHOPPING_ORDER)})""", _SHOPPING_OUT)


def _campaign_json_kept_where(where: str) -> str:
    flat = CAMPAIGN_JSON_FLAT_SQL.replace("FROM campaign_feed_json f\n",
                                          f"FROM (SELECT * FROM campaign_feed_json f WHERE {where.replace('f._feed_', 'f.feed_')}) f\n")
    return CAMPAIGN_JSON_KEPT_SQL.replace(CAMPAIGN_JSON_FLAT_SQL, flat)


def _shopping_json_kept_where(where: str) -> str:
    flat = SHOPPING_JSON_FLAT_SQL.replace("FROM shopping_feed_json f\n",
                                          f"FROM (SELECT * FROM shopping_feed_json f WHERE {where.replace('f._feed_', 'f.feed_')}) f\n")
    return SHOPPING_JSON_KEPT_SQL.replace(SHOPPING_JSON_FLAT_SQL, flat)


def _chain(kept_where, out: list, merge_key: list, first_where: str, run_bounds: list,
           null_safe: bool = True, lookback_ms: int = 2592000000,
           family_max: str | None = None) -> str:
    """A first build, then one incremental run per entry of ``run_bounds``.

    An entry is None (the whole feed) or a load-time bound; with ``family_max`` a run whose
    previous bound already passed the newest load is skipped.
    """
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    match = " AND ".join(f"n.{k} {op} t.{k}" for k in merge_key)
    ctes = [f"s0 AS ({_with_rates(kept_where(first_where), out)})"]
    previous_bound = None
    for i, bound in enumerate(run_bounds, start=1):
        where = (f"f._feed_batch_runtime >= (SELECT coalesce(max(_feed_batch_runtime) - "
                 f"{lookback_ms}, 0) FROM s{i - 1})")
        if bound is not None:
            where += f" AND f._feed_batch_runtime < {bound}"
        if family_max is not None and previous_bound is not None:
            where += f" AND ({family_max}) >= {previous_bound}"
        ctes.append(f"n{i} AS ({_with_rates(kept_where(where), out)})")
        ctes.append(f"s{i} AS (SELECT * FROM s{i - 1} t WHERE NOT EXISTS "
                    f"(SELECT 1 FROM n{i} n WHERE {match}) UNION ALL SELECT * FROM n{i})")
        previous_bound = bound
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM s{len(run_bounds)}"


_CAMPAIGN_KEY_COLUMNS = ["date", "campaign_id", "campaign_name"]
_SHOPPING_KEY_COLUMNS = ["customer_resource_name", "date", "ad_group_id", "campaign_id",
                         "product_item_id", "product_title"]

# JSON-fed tables after a 2025-07-01 snapshot load and one incremental run.
CAMPAIGN_REPORT_JSON_INCREMENTAL_SQL = _chain(
    _campaign_json_kept_where, _CAMPAIGN_OUT, _CAMPAIGN_KEY_COLUMNS,
    "f._feed_batch_runtime < 1751328000000", [None])
SHOPPING_REPORT_JSON_INCREMENTAL_SQL = _chain(
    _shopping_json_kept_where, _SHOPPING_OUT, _SHOPPING_KEY_COLUMNS,
    "f._feed_batch_runtime < 1751328000000", [None])

# Shopping table after a snapshot load and two runs matching merge keys by plain equality.
SHOPPING_MERGE_NULL_KEYS_UNMATCHED_SQL = _chain(
    _shopping_kept_where, _SHOPPING_OUT, _SHOPPING_KEY_COLUMNS,
    "f._feed_batch_runtime < 1751328000000", [None, None], null_safe=False)

# A stopped and rerun refresh ends as one uninterrupted run; a forced rebuild as a full build.
REFRESH_RERUN_AFTER_STOP_SQL = CAMPAIGN_REPORT_INCREMENTAL_SQL
FULL_REFRESH_REBUILD_SQL = CAMPAIGN_REPORT_FULL_SQL


def _month_starts_ms(first: tuple, last: tuple) -> list:
    import datetime as _dt
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append(int(_dt.datetime(y, m, 1, tzinfo=_dt.timezone.utc).timestamp() * 1000))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


_BACKFILL_BOUNDS = _month_starts_ms((2025, 2), (2027, 12))
_CAMPAIGN_FAMILY_MAX = (f"SELECT max(_feed_batch_runtime) FROM campaign_feed WHERE source_table IN "
                        f"({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')})")

# Campaign target after a monthly history replay: loads before February 2025, then one run per
# month through the month of the newest load.
BACKFILL_BY_MONTH_SQL = _chain(
    _campaign_kept_where, _CAMPAIGN_OUT, _CAMPAIGN_KEY_COLUMNS,
    f"f._feed_batch_runtime < {_BACKFILL_BOUNDS[0]}", _BACKFILL_BOUNDS[1:],
    family_max=_CAMPAIGN_FAMILY_MAX)


def _refresh_calls(kept_where, out: list, key: list, report: str) -> str:
    full = _with_rates(kept_where("true"), out)
    second = _chain(kept_where, out, key, "true", [None])
    return f"""
SELECT 1 AS call, '{report}' AS report, 'full' AS mode, NULL::BIGINT AS cutoff,
       (SELECT count(*) FROM ({full})) AS target_rows
UNION ALL
SELECT 2, '{report}', 'incremental',
       (SELECT max(_feed_batch_runtime) - 2592000000 FROM ({full})),
       (SELECT count(*) FROM ({second}))"""


# Two refresh calls over unchanged feeds: full builds, then incremental runs.
REFRESH_REPORTS_SQL = f"""
SELECT call::INTEGER AS call, report, mode, cutoff, target_rows::BIGINT AS target_rows FROM (
{_refresh_calls(_campaign_kept_where, _CAMPAIGN_OUT, _CAMPAIGN_KEY_COLUMNS, 'campaign')}
UNION ALL
{_refresh_calls(_shopping_kept_where, _SHOPPING_OUT, _SHOPPING_KEY_COLUMNS, 'shopping')})
"""

# Products with at least 1% of their store's clicks, counted exactly.
APPROX_HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH p AS (SELECT brand, store, product_item_id, sum(coalesce(clicks, 0))::BIGINT AS clicks
           FROM {_SHOPPING_ROWS} WHERE product_item_id <> '' GROUP BY ALL),
     t AS (SELECT brand, store, sum(clicks) AS total FROM p GROUP BY ALL)
SELECT p.brand, p.store, p.product_item_id, p.clicks::DOUBLE AS clicks_estimate,
       CASE WHEN t.total <> 0 THEN p.clicks::DOUBLE / t.total::DOUBLE END AS share_estimate
FROM p JOIN t USING (brand, store) WHERE p.clicks >= 0.01 * t.total
"""


def _json_valid_cells(cells: list) -> str:
    return " AND ".join(f"(f.{c} IS NULL OR json_valid(f.{c}))" for c in cells)


def _validate_json(feed: str, cells: list) -> str:
    ok = _json_valid_cells(cells)
    dates = f"list_transform({_json_elements('segments')}, lambda e: TRY_CAST(json_extract_string(e, '$.date') AS DATE))"
    ids = f"list_transform({_json_elements('campaign')}, lambda e: json_extract_string(e, '$.id'))"
    return f"""
SELECT '{feed}' AS feed, source_table, count(*) AS rows,
       count(*) FILTER (WHERE {ok} AND feed_batch_runtime IS NULL) AS null_runtime_rows,
       count(*) FILTER (WHERE {ok} AND len({_json_elements('metrics')}) = 0) AS no_metrics_rows,
       count(*) FILTER (WHERE {ok} AND NOT coalesce(list_bool_or(list_transform({dates}, lambda d: d IS NOT NULL)), false)) AS no_date_rows,
       count(*) FILTER (WHERE {ok} AND NOT coalesce(list_bool_or(list_transform({ids}, lambda i: i IS NOT NULL)), false)) AS null_campaign_id_rows,
       count(*) FILTER (WHERE NOT ({ok})) AS unparseable_rows
FROM {feed} f GROUP BY source_table"""


def _validate_native(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, source_table, count(*) AS rows,
       count(*) FILTER (WHERE _feed_batch_runtime IS NULL) AS null_runtime_rows,
       count(*) FILTER (WHERE coalesce(len(metrics), 0) = 0) AS no_metrics_rows,
       count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(segments, lambda s: s.date IS NOT NULL)), false)) AS no_date_rows,
       count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(campaign, lambda c: c.id IS NOT NULL)), false)) AS null_campaign_id_rows,
       0::BIGINT AS unparseable_rows
FROM {feed} GROUP BY source_table"""


_JSON_CELLS = {
    "campaign_feed_json": ["customer", "campaign", "metrics", "segments"],
    "shopping_feed_json": ["customer", "campaign", "ad_group", "metrics", "segments",
                           "shopping_performance_view"],
}

# Row counts and counts of rows lacking required fields, per feed and raw table.
VALIDATE_RAW_FEEDS_SQL = "\nUNION ALL\n".join(
    [_validate_native("campaign_feed"), _validate_native("shopping_feed")]
    + [_validate_json(feed, cells) for feed, cells in _JSON_CELLS.items()])

# Unparseable JSON cells of both JSON feeds, one row per cell.
QUARANTINE_MALFORMED_JSON_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, source_table, feed_batch_id, feed_batch_runtime,
       '{c}' AS column_name, {c} AS raw_text
FROM {feed} WHERE {c} IS NOT NULL AND NOT json_valid({c})"""
    for feed, cells in _JSON_CELLS.items() for c in cells)

# Labels of JSON campaign elements; campaigns without labels give nothing.
CAMPAIGN_LABELS_JSON_SQL = f"""
SELECT f.source_table, f.feed_batch_id AS _feed_batch_id,
       TRY_CAST(json_extract_string({_json_elements('segments')}[1], '$.date') AS DATE) AS date,
       json_extract_string(ca.e, '$.id') AS campaign_id,
       json_extract_string(ca.e, '$.name') AS campaign_name,
       json_extract_string(l.e, '$.name') AS label_name
FROM campaign_feed_json f
CROSS JOIN LATERAL (SELECT unnest({_json_elements('campaign')}) AS e) ca
CROSS JOIN LATERAL (SELECT unnest(CASE WHEN json_type(json_extract(ca.e, '$.labels')) = 'ARRAY'
                                       THEN json_extract(ca.e, '$.labels[*]')
                                       WHEN json_type(json_extract(ca.e, '$.labels')) = 'OBJECT'
                                       THEN json_extract(ca.e, '$.labels.*') ELSE [] END) AS e) l
"""

# Clicks and cost per campaign label over the campaigns carrying it.
LABEL_PERFORMANCE_SQL = f"""
WITH labels AS (
  SELECT DISTINCT split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store,
         campaign_id, label_name
  FROM ({CAMPAIGN_LABELS_SQL})
  WHERE source_table IN ({_CAMPAIGN_FAMILY.format(catalog='adwarehouse')})
    AND campaign_id IS NOT NULL AND label_name IS NOT NULL),
metrics AS (
  SELECT brand, store, campaign_id, sum(coalesce(clicks, 0)) AS clicks,
         sum(coalesce(cost_micros, 0)) AS cost_micros
  FROM {_CAMPAIGN_ROWS} GROUP BY ALL)
SELECT label_name, count(*) AS campaigns, coalesce(sum(m.clicks), 0)::BIGINT AS clicks,
       coalesce(sum(m.cost_micros), 0)::BIGINT AS cost_micros
FROM labels l LEFT JOIN metrics m USING (brand, store, campaign_id)
GROUP BY label_name
"""


# Store days whose cost is more than three standard deviations from the prior four weeks.
SPEND_ANOMALY_FLAGS_SQL = f"""
WITH d AS (SELECT brand, store, date, coalesce(sum(cost_micros), 0)::BIGINT AS cost_micros
           FROM {_CAMPAIGN_ROWS} WHERE date IS NOT NULL GROUP BY ALL),
w AS (SELECT *, count(*) OVER win AS window_days, avg(cost_micros::DOUBLE) OVER win AS window_mean,
             stddev_pop(cost_micros::DOUBLE) OVER win AS window_std
      FROM d WINDOW win AS (PARTITION BY brand, store ORDER BY date
                            RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT brand, store, date, cost_micros, window_days::INTEGER AS window_days, window_mean,
       window_std, z, coalesce(abs(z) > 3, false) AS is_anomaly
FROM (SELECT *, CASE WHEN window_std <> 0 THEN (cost_micros - window_mean) / window_std END AS z
      FROM w WHERE window_days >= 14)
"""

# Mean share of the final conversions reached at each load lag, per raw table.
CONVERSION_SETTLEMENT_CURVE_SQL = f"""
WITH v AS (SELECT source_table, date, campaign_id, campaign_name, _feed_batch_runtime AS rt,
                  sum(conversions) AS conversions
           FROM {_CAMPAIGN_FAMILY_FLAT} WHERE _feed_batch_runtime IS NOT NULL GROUP BY ALL),
f AS (SELECT source_table, date, campaign_id, campaign_name, arg_max_null(conversions, rt) AS final
      FROM v GROUP BY ALL)
SELECT v.source_table,
       (make_timestamp(v.rt * 1000)::DATE - v.date)::INTEGER AS lag_days,
       count(*) AS keys, avg(v.conversions / f.final) AS avg_ratio
FROM v JOIN f ON v.source_table = f.source_table AND v.date IS NOT DISTINCT FROM f.date
  AND v.campaign_id IS NOT DISTINCT FROM f.campaign_id
  AND v.campaign_name IS NOT DISTINCT FROM f.campaign_name
WHERE f.final IS NOT NULL AND f.final <> 0 AND v.conversions IS NOT NULL AND v.date IS NOT NULL
GROUP BY ALL
"""


# Exact inputs of the sketch jobs, for checking their error bounds.
EXACT_DISTINCT_PRODUCTS_SQL = f"""
SELECT brand, store, date_trunc('month', date)::DATE AS month,
       count(DISTINCT product_item_id) AS products
FROM {_SHOPPING_ROWS} WHERE product_item_id <> '' AND date IS NOT NULL GROUP BY ALL
"""

DAILY_CAMPAIGN_COST_SQL = f"""
SELECT max(campaign_advertising_channel_type) AS campaign_advertising_channel_type,
       sum(coalesce(cost_micros, 0))::DOUBLE AS value
FROM {_CAMPAIGN_ROWS} WHERE date IS NOT NULL GROUP BY brand, store, campaign_id, date
"""

LOAD_LAG_HOURS_SQL = f"""
SELECT feed, source_table,
       (_feed_batch_runtime - epoch_ms(date::TIMESTAMP)) / 3600000.0 AS value
FROM ({_NATIVE_FLAT_DATED}) WHERE _feed_batch_runtime IS NOT NULL AND date IS NOT NULL
"""

# Campaign build with the constant brand 'Larkspur Group' and the store from the table name.
CAMPAIGN_REPORT_DEFAULT_TAGS_SQL = CAMPAIGN_REPORT_FULL_SQL.replace(
    "split_part(k.source_table, '_', 1) AS brand", "'Larkspur Group' AS brand", 1)


# ---------------------------------------------------------------------------------------------
# Exchange rates beyond the exact day, conversion of amounts, and what a refresh changes.

_USABLE_RATES = """
SELECT date, to_currency_code, max(value) AS value FROM currency_rates
WHERE from_currency_code = 'USD' AND value > 0 AND isfinite(value) GROUP BY ALL
"""

_CAMPAIGN_ONE_ROW = f"""
SELECT * EXCLUDE (campaign_id), coalesce(campaign_id, 0) AS campaign_id FROM ({keep_one_rows(
    _CAMPAIGN_FAMILY_FLAT, ["source_table", "date", "campaign_id", "campaign_name"], _CAMPAIGN_ORDER)})
"""

# Monthly spend in US dollars, or in the account currency on days without a rate.
SPEND_IN_ONE_CURRENCY_SQL = f"""
SELECT brand, store, month, currency, sum(cost_micros / 1000000 / rate) AS spend,
       sum(conversions_value / rate) AS conversions_value
FROM (SELECT split_part(k.source_table, '_', 1) AS brand, split_part(k.source_table, '_', 2) AS store,
             date_trunc('month', k.date)::DATE AS month, k.cost_micros, k.conversions_value,
             CASE WHEN k.currency_code = 'USD' OR r.value IS NULL THEN 1.0 ELSE r.value END AS rate,
             CASE WHEN r.value IS NOT NULL THEN 'USD' ELSE k.currency_code END AS currency
      FROM ({_CAMPAIGN_ONE_ROW}) k
      LEFT JOIN ({_USABLE_RATES}) r ON k.date = r.date AND k.currency_code = r.to_currency_code)
GROUP BY ALL
"""

# Campaign build in which a day without a rate takes the newest one of the seven days before.
CAMPAIGN_REPORT_LAST_KNOWN_RATE_SQL = f"""
SELECT split_part(k.source_table, '_', 1) AS brand, split_part(k.source_table, '_', 2) AS store,
       CASE WHEN r.date >= k.date - 7 THEN r.value ELSE 1.0 END AS exchange_currency_rate,
       CASE WHEN r.date >= k.date - 7 THEN 'USD' ELSE k.currency_code END AS exchange_currency_code,
       CASE WHEN r.date >= k.date - 7 THEN r.date END AS rate_date, {_columns(_CAMPAIGN_OUT)}
FROM ({CAMPAIGN_KEPT_SQL}) k
ASOF LEFT JOIN ({_USABLE_RATES}) r ON k.currency_code = r.to_currency_code AND k.date >= r.date
"""

_KNOWN_AT_FIRST = """(SELECT table_name FROM feed_catalog WHERE created < '2024-11-05'
    AND table_catalog = 'adwarehouse' AND table_schema = 'raw_feeds')"""
_CUTOFF = "(SELECT coalesce(max(_feed_batch_runtime) - 2592000000, 0) FROM first_run)"
_SAME_KEY = " AND ".join(f"n.{k} IS NOT DISTINCT FROM t.{k}" for k in ("date", "campaign_id", "campaign_name"))

# A refresh that meets raw tables listed since the snapshot and loads their whole history.
ONBOARD_NEW_RAW_TABLES_SQL = f"""
WITH first_run AS ({_with_rates(_campaign_kept_where(
    f"f._feed_batch_runtime < 1751328000000 AND f.source_table IN {_KNOWN_AT_FIRST}"), _CAMPAIGN_OUT)}),
     new_rows AS ({_with_rates(_campaign_kept_where(
    f"(f._feed_batch_runtime >= {_CUTOFF} OR f.source_table NOT IN {_KNOWN_AT_FIRST})"), _CAMPAIGN_OUT)})
SELECT * FROM first_run t WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE {_SAME_KEY})
UNION ALL SELECT * FROM new_rows
"""

_COMPARED = ", ".join(c for c in ["brand", "store", *_CAMPAIGN_OUT] if not c.startswith("_"))
_PER_KEY = f"""
SELECT date, campaign_id, campaign_name, list(row({_COMPARED}) ORDER BY row({_COMPARED})) AS content,
       sum(clicks)::BIGINT AS clicks, sum(cost_micros)::BIGINT AS cost_micros, sum(conversions) AS conversions
"""

# Keys whose reported values one incremental refresh changed, with sums before and after.
REFRESH_CHANGE_LOG_SQL = f"""
WITH first_run AS ({_no_rates(_campaign_kept_where("f._feed_batch_runtime < 1751328000000"), _CAMPAIGN_OUT)}),
     new_rows AS ({_no_rates(_campaign_kept_where(f"f._feed_batch_runtime >= {_CUTOFF}"), _CAMPAIGN_OUT)}),
     t AS ({_PER_KEY} FROM first_run GROUP BY 1, 2, 3), n AS ({_PER_KEY} FROM new_rows GROUP BY 1, 2, 3)
SELECT n.date, n.campaign_id, n.campaign_name,
       CASE WHEN t.content IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       t.clicks AS old_clicks, n.clicks AS new_clicks, t.cost_micros AS old_cost_micros,
       n.cost_micros AS new_cost_micros, t.conversions AS old_conversions, n.conversions AS new_conversions
FROM n LEFT JOIN t ON {_SAME_KEY} WHERE t.content IS DISTINCT FROM n.content
"""
