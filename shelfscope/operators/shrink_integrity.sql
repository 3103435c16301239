-- Stock-loss events with unknown keys, no sales activity or bad measures.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
act as (select distinct date_id, store_id, product_id from cur)
select shrink_event_id, 'no_matching_product' as "check" from fact_shrink_event e
  where product_id is null or product_id not in (select product_id from dim_product)
union all select shrink_event_id, 'no_matching_store' from fact_shrink_event
  where store_id is null or store_id not in (select store_id from dim_store)
union all select shrink_event_id, 'no_matching_date' from fact_shrink_event
  where date_id is null or date_id not in (select date_id from dim_calendar)
union all select e.shrink_event_id, 'no_sales_activity' from fact_shrink_event e
  where not exists (select 1 from act a where a.date_id = e.date_id and a.store_id = e.store_id and a.product_id = e.product_id)
union all select shrink_event_id, 'non_positive_units' from fact_shrink_event where shrink_units <= 0
union all select shrink_event_id, 'non_positive_value' from fact_shrink_event where estimated_shrink_value <= 0
