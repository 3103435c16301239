-- Snapshots with unknown keys or negative measures.
select inventory_snapshot_id, 'no_matching_store' as "check" from fact_inventory_snapshot
  where store_id is null or store_id not in (select store_id from dim_store)
union all select inventory_snapshot_id, 'no_matching_product' from fact_inventory_snapshot
  where product_id is null or product_id not in (select product_id from dim_product)
union all select inventory_snapshot_id, 'no_matching_date' from fact_inventory_snapshot
  where date_id is null or date_id not in (select date_id from dim_calendar)
union all select inventory_snapshot_id, 'negative_beginning_inventory_units' from fact_inventory_snapshot where beginning_inventory_units < 0
union all select inventory_snapshot_id, 'negative_ending_inventory_units' from fact_inventory_snapshot where ending_inventory_units < 0
union all select inventory_snapshot_id, 'negative_received_units' from fact_inventory_snapshot where received_units < 0
union all select inventory_snapshot_id, 'negative_sold_units' from fact_inventory_snapshot where sold_units < 0
union all select inventory_snapshot_id, 'negative_returned_units' from fact_inventory_snapshot where returned_units < 0
union all select inventory_snapshot_id, 'negative_shrink_units' from fact_inventory_snapshot where shrink_units < 0
union all select inventory_snapshot_id, 'negative_inventory_value' from fact_inventory_snapshot where inventory_value < 0
