-- Stock on hand by day of arrival, last in counted first.
with days as (
  select s.store_id, s.product_id, c.calendar_date as day, s.ending_inventory_units as ending,
         greatest(0, coalesce(s.received_units, 0) + coalesce(s.returned_units, 0)) as came
  from fact_inventory_snapshot s join dim_calendar c using (date_id)
  where s.store_id is not null and s.product_id is not null
  qualify row_number() over (partition by s.store_id, s.product_id, date_id order by s.inventory_snapshot_id desc) = 1),
stock as (
  select store_id, product_id, max(day) as latest, arg_max_null(ending, day) as stock, sum(came) as total
  from days group by all),
arrivals as (
  select d.*, coalesce((select sum(l.came) from days l where l.store_id = d.store_id and l.product_id = d.product_id and l.day > d.day), 0) as later
  from days d),
parts as (
  select store_id, product_id, day as arrived, least(came, stock - later) as units_left, latest
  from arrivals join stock using (store_id, product_id) where stock > 0 and least(came, stock - later) > 0
  union all
  select store_id, product_id, null, stock - total, latest from stock where stock > total and stock > 0)
select store_id, product_id, arrived, units_left, date_diff('day', arrived, latest) as age_days, units_left * unit_cost as value_left
from parts left join dim_product using (product_id)
