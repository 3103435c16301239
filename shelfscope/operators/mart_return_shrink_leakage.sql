-- Per fiscal year, quarter and category: return and shrink leakage against sales.
with fcal as (select * from fiscal_calendar),
cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
), se as (
    select s.*, f.fiscal_year, f.fiscal_quarter, st.store_name, st.region, st.store_format, p.category,
           cast(s.quantity_sold * (s.unit_price - s.final_sale_price) as decimal(22,2)) as markdown_loss
    from cur s
    left join fcal f on s.date_id = f.date_id
    left join dim_store st on s.store_id = st.store_id
    left join dim_product p on s.product_id = p.product_id
),
re as (
    select r.*, f.fiscal_year, f.fiscal_quarter, p.category,
           coalesce(r.return_condition in ('Damaged', 'Unsellable'), false) as return_loss_flag
    from (select distinct * from fact_return) r
    left join fcal f on r.date_id = f.date_id
    left join dim_product p on r.product_id = p.product_id
),
she as (
    select e.*, f.fiscal_year, f.fiscal_quarter, p.category,
           coalesce(e.shrink_reason in ('Theft', 'Organized Retail Crime'), false) as theft_related_flag
    from fact_shrink_event e
    left join fcal f on e.date_id = f.date_id
    left join dim_product p on e.product_id = p.product_id
),
s as (select fiscal_year, fiscal_quarter, category, sum(quantity_sold) as units_sold,
             sum(net_sales_revenue) as net_sales_revenue, sum(gross_margin) as gross_margin
      from se group by all),
r as (select fiscal_year, fiscal_quarter, category, count(*) as return_lines,
             sum(returned_units) as returned_units, sum(refund_amount) as refund_amount,
             sum(case when return_loss_flag then refund_amount else 0 end) as damaged_unsellable_refund_amount
      from re group by all),
sh as (select fiscal_year, fiscal_quarter, category, count(*) as shrink_events,
              sum(shrink_units) as shrink_units, sum(estimated_shrink_value) as shrink_value,
              sum(case when theft_related_flag then estimated_shrink_value else 0 end) as theft_related_shrink_value,
              count(*) filter (where investigation_flag) as investigation_events
       from she group by all)
select s.fiscal_year, s.fiscal_quarter, s.category, cast(s.units_sold as bigint) as units_sold,
       cast(s.net_sales_revenue as decimal(22,2)) as net_sales_revenue,
       cast(s.gross_margin as decimal(22,2)) as gross_margin,
       cast(coalesce(r.return_lines, 0) as bigint) as return_lines,
       cast(coalesce(r.returned_units, 0) as bigint) as returned_units,
       cast(coalesce(r.refund_amount, 0) as decimal(22,2)) as refund_amount,
       cast(coalesce(r.damaged_unsellable_refund_amount, 0) as decimal(22,2)) as damaged_unsellable_refund_amount,
       case when s.units_sold = 0 then null
            else cast(coalesce(r.returned_units, 0) as double) / s.units_sold end as unit_return_rate,
       cast(s.net_sales_revenue - coalesce(r.refund_amount, 0) as decimal(23,2)) as return_adjusted_revenue,
       cast(coalesce(sh.shrink_events, 0) as bigint) as shrink_events,
       cast(coalesce(sh.shrink_units, 0) as bigint) as shrink_units,
       cast(coalesce(sh.shrink_value, 0) as decimal(22,2)) as shrink_value,
       cast(coalesce(sh.theft_related_shrink_value, 0) as decimal(22,2)) as theft_related_shrink_value,
       cast(coalesce(sh.investigation_events, 0) as bigint) as investigation_events,
       cast(s.gross_margin - coalesce(sh.shrink_value, 0) as decimal(23,2)) as shrink_adjusted_margin,
       cast(coalesce(r.refund_amount, 0) + coalesce(sh.shrink_value, 0) as decimal(23,2)) as return_shrink_leakage_value
from s
left join r on s.fiscal_year = r.fiscal_year and s.fiscal_quarter = r.fiscal_quarter and s.category = r.category
left join sh on s.fiscal_year = sh.fiscal_year and s.fiscal_quarter = sh.fiscal_quarter and s.category = sh.category
