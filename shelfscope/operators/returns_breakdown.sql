-- Return lines, units and refunds by channel, reason and category.
select * from (
with r as (select distinct * from fact_return),
rp as (select r.*, p.category from r left join dim_product p on r.product_id = p.product_id)
select 'channel' as breakdown, channel as value, count(*) as return_lines,
       cast(sum(returned_units) as bigint) as returned_units, cast(sum(refund_amount) as decimal(22,2)) as refund_amount
from rp group by channel
union all
select 'return_reason', return_reason, count(*), cast(sum(returned_units) as bigint), cast(sum(refund_amount) as decimal(22,2))
from rp group by return_reason
union all
select 'category', category, count(*), cast(sum(returned_units) as bigint), cast(sum(refund_amount) as decimal(22,2))
from rp group by category
) b
order by case breakdown when 'channel' then 0 when 'return_reason' then 1 when 'category' then 2 end, refund_amount desc nulls last, value asc nulls first
