-- Promotions with duration and discount band.
select promotion_id, cast(date_diff('day', start_date, end_date) + 1 as integer) as promotion_duration_days,
       case when discount_pct >= 0.30 then 'Deep Discount' when discount_pct >= 0.15 then 'Moderate Discount'
            when discount_pct > 0 then 'Light Discount' else 'No Discount' end as discount_band
from dim_promotion
