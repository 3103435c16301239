-- Current sales lines whose amounts break the pricing rules.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
x as (select sales_id, final_sale_price, gross_revenue, net_sales_revenue, gross_margin, quantity_sold, unit_cost, unit_price,
             round(unit_price * (1 - discount_pct), 2) as ef from cur),
y as (select sales_id, final_sale_price = ef as final_ok, gross_revenue = quantity_sold * unit_price as gross_ok,
             net_sales_revenue = quantity_sold * ef as net_ok,
             gross_margin = quantity_sold * ef - quantity_sold * unit_cost as margin_ok from x)
select * from y where not coalesce(final_ok, true) or not coalesce(gross_ok, true)
   or not coalesce(net_ok, true) or not coalesce(margin_ok, true)
