-- Returns with no sale, more units than sold, or a non-positive refund.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
r as (select distinct * from fact_return),
j as (select r.return_id, r.returned_units, r.refund_amount, s.sales_id as sid, s.quantity_sold
      from r left join cur s on r.sales_id = s.sales_id)
select return_id, 'no_matching_sale' as "check" from j where sid is null
union all select return_id, 'returned_more_than_sold' from j where returned_units > quantity_sold
union all select return_id, 'non_positive_refund' from j where refund_amount <= 0
