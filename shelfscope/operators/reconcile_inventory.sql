-- Inventory ledger totals against the movement facts.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
f as (select (select coalesce(sum(quantity_sold), 0) from cur) as sold,
             (select coalesce(sum(returned_units), 0) from (select distinct * from fact_return)) as returned,
             (select coalesce(sum(shrink_units), 0) from fact_shrink_event) as shrink,
             (select coalesce(sum(delivered_units), 0) from fact_shipment where delivered_date <= date '2026-01-31') as received),
i as (select coalesce(sum(sold_units), 0) as sold, coalesce(sum(returned_units), 0) as returned,
             coalesce(sum(shrink_units), 0) as shrink, coalesce(sum(received_units), 0) as received
      from fact_inventory_snapshot)
select 'sold' as measure, cast(f.sold as bigint) as fact_total, cast(i.sold as bigint) as inventory_total, cast(i.sold - f.sold as bigint) as difference from f, i
union all select 'returned', f.returned, i.returned, i.returned - f.returned from f, i
union all select 'shrink', f.shrink, i.shrink, i.shrink - f.shrink from f, i
union all select 'received', f.received, i.received, i.received - f.received from f, i
