-- Post-load summary of the sales lines.
select count(*) as row_count, count(distinct sales_id) as distinct_sales_ids,
       count(distinct transaction_id) as distinct_transactions, min(date_id) as min_date_id, max(date_id) as max_date_id,
       cast(sum(quantity_sold) as bigint) as total_units, cast(sum(net_sales_revenue) as decimal(22,2)) as total_net_revenue,
       count(*) - count(store_id) as null_store_ids, count(*) - count(product_id) as null_product_ids,
       count(*) - count(channel) as null_channels
from fact_sales
