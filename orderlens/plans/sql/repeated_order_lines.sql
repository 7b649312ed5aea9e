-- repeated order lines: reference SQL (DuckDB) over the landed tables.
WITH u AS (SELECT DISTINCT * FROM order_export),
grouped AS (
  SELECT file_id, source_row, order_number,
    min(source_row) OVER (PARTITION BY file_id, order_number, created_at, menu_date, customer_id, customer, customer_email, customer_mobile, corporate_id, company, vendor, outlet, channel, order_type, status, paid_status, delivery_type, items, promo, delivery_status, late_reason, late_remarks, refund_type, total_revenue, gross_revenue, gmv, margin, smart_logistics_margin, refund_amount, delivery_fee, markup_delivery_fee, total_fm_charges, service_charges, extra_fee, vendor_delivery_fee, smartlogistics_cost, act_smartlogistics_cost, payment_gateway_fee, customer_care_fee, penalty_amount, discount, tips, commission_pct, feedback_suggestion) AS first_source_row,
    count(*) OVER (PARTITION BY file_id, order_number, created_at, menu_date, customer_id, customer, customer_email, customer_mobile, corporate_id, company, vendor, outlet, channel, order_type, status, paid_status, delivery_type, items, promo, delivery_status, late_reason, late_remarks, refund_type, total_revenue, gross_revenue, gmv, margin, smart_logistics_margin, refund_amount, delivery_fee, markup_delivery_fee, total_fm_charges, service_charges, extra_fee, vendor_delivery_fee, smartlogistics_cost, act_smartlogistics_cost, payment_gateway_fee, customer_care_fee, penalty_amount, discount, tips, commission_pct, feedback_suggestion) AS n
  FROM u
)
SELECT file_id, source_row, first_source_row, order_number FROM grouped WHERE n >= 2 AND source_row <> first_source_row
