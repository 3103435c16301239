-- Returns valued at the original sale's final price.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
r as (select distinct * from fact_return where date_id is null or date_id <= 20260131)
select r.return_id, cast(round(r.returned_units * s.final_sale_price, 2) as decimal(22,2)) as expected_refund,
       r.refund_amount, cast(r.refund_amount - round(r.returned_units * s.final_sale_price, 2) as decimal(23,2)) as refund_difference
from r left join cur s on r.sales_id = s.sales_id
