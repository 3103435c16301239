-- Current sales lines with fiscal period, store, product and promotion attributes.
with fcal as (select * from fiscal_calendar),
cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
)
select s.sales_id, s.transaction_id, s.date_id, f.fiscal_year, f.fiscal_quarter, f.fiscal_week,
       s.store_id, st.store_name, st.region, st.store_format, st.risk_profile as store_risk_profile,
       s.product_id, p.category, s.promotion_id, pr.promotion_type, s.channel, s.quantity_sold,
       s.gross_revenue, s.net_sales_revenue, s.gross_margin,
       cast(s.quantity_sold * (s.unit_price - s.final_sale_price) as decimal(22,2)) as markdown_loss,
       case when s.net_sales_revenue = 0 then null
            else cast(s.gross_margin as double) / cast(s.net_sales_revenue as double) end as gross_margin_rate
from cur s
left join fcal f on s.date_id = f.date_id
left join dim_store st on s.store_id = st.store_id
left join dim_product p on s.product_id = p.product_id
left join dim_promotion pr on s.promotion_id = pr.promotion_id
