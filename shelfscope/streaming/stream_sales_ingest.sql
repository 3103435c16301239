-- The current version of every sales line.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
)
select sales_id, transaction_id, date_id, store_id, product_id, promotion_id, channel, quantity_sold, unit_price, discount_pct, final_sale_price, gross_revenue, net_sales_revenue, unit_cost, gross_margin, created_at from cur
