-- Distinct returns with the original sale, the return's fiscal period, store and product.
with fcal as (select * from fiscal_calendar),
cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
r as (select distinct * from fact_return)
select r.return_id, r.sales_id, r.date_id, f.fiscal_year, f.fiscal_quarter, r.store_id, st.region,
       r.product_id, p.category, r.channel, r.return_reason, r.return_condition,
       coalesce(r.return_condition in ('Damaged', 'Unsellable'), false) as return_loss_flag,
       r.returned_units, r.refund_amount, s.quantity_sold as original_quantity_sold,
       s.net_sales_revenue as original_net_sales_revenue,
       case when s.net_sales_revenue = 0 then null
            else cast(r.refund_amount as double) / cast(s.net_sales_revenue as double) end as refund_to_sale_ratio
from r
left join cur s on r.sales_id = s.sales_id
left join fcal f on r.date_id = f.date_id
left join dim_store st on r.store_id = st.store_id
left join dim_product p on r.product_id = p.product_id
