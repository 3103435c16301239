-- Weekly snapshots with available units, sell-through and hard-stockout flag.
select inventory_snapshot_id,
       beginning_inventory_units + received_units + returned_units as available_inventory_units,
       case when beginning_inventory_units = 0 then null
            else cast(sold_units as double) / beginning_inventory_units end as sell_through_rate,
       coalesce(sold_units > 0 and ending_inventory_units = 0, false) as hard_stockout_flag
from fact_inventory_snapshot
