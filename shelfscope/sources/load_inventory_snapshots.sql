-- Post-load summary of the weekly snapshots.
select count(*) as row_count, count(distinct inventory_snapshot_id) as distinct_snapshot_ids,
       min(date_id) as min_date_id, max(date_id) as max_date_id,
       cast(sum(beginning_inventory_units) as bigint) as total_beginning, cast(sum(received_units) as bigint) as total_received,
       cast(sum(sold_units) as bigint) as total_sold, cast(sum(returned_units) as bigint) as total_returned,
       cast(sum(shrink_units) as bigint) as total_shrink, cast(sum(ending_inventory_units) as bigint) as total_ending,
       cast(sum(inventory_value) as decimal(22,2)) as total_value,
       cast(count(*) filter (where stockout_flag) as double) / count(*) as stockout_rate,
       cast(count(*) filter (where overstock_flag) as double) / count(*) as overstock_rate
from fact_inventory_snapshot
