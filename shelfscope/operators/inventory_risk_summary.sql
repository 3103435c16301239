-- Snapshot-weighted stockout and overstock rates per year and category.
with m as (select * from mart_inventory_health)
select fiscal_year, category, cast(sum(snapshot_count) as bigint) as snapshot_count,
       cast(sum(stockout_snapshots) as bigint) as stockout_snapshots,
       round(case when sum(snapshot_count) = 0 then null
                  else cast(sum(stockout_snapshots) as double) / sum(snapshot_count) end, 4) as stockout_rate,
       cast(sum(overstock_snapshots) as bigint) as overstock_snapshots,
       round(case when sum(snapshot_count) = 0 then null
                  else cast(sum(overstock_snapshots) as double) / sum(snapshot_count) end, 4) as overstock_rate,
       cast(sum(sold_units) as bigint) as sold_units,
       cast(sum(ending_inventory_units) as bigint) as ending_inventory_units
from m group by all
order by fiscal_year asc nulls last, overstock_rate desc nulls last, category asc nulls first
