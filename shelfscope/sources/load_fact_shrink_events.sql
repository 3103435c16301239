-- Post-load summary of the stock-loss events.
select count(*) as row_count, count(distinct shrink_event_id) as distinct_event_ids,
       min(date_id) as min_date_id, max(date_id) as max_date_id, cast(sum(shrink_units) as bigint) as total_units,
       cast(sum(estimated_shrink_value) as decimal(22,2)) as total_value,
       count(*) filter (where investigation_flag) as investigated,
       case when count(*) = 0 then null else cast(count(*) filter (where investigation_flag) as double) / count(*) end as investigation_rate
from fact_shrink_event
