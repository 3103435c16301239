-- Shipments with order, unit, date or delay-flag problems.
with o as (select purchase_order_id, bool_or(order_status is not null and order_status <> 'Delivered') as undelivered,
                  max(order_date) as latest_order
           from fact_purchase_order group by purchase_order_id),
j as (select s.*, o.purchase_order_id as po, o.undelivered, o.latest_order
      from fact_shipment s left join o on s.purchase_order_id = o.purchase_order_id)
select shipment_id, 'no_matching_order' as "check" from j where po is null
union all select shipment_id, 'order_not_delivered' from j where undelivered
union all select shipment_id, 'non_positive_shipped' from j where shipped_units <= 0
union all select shipment_id, 'non_positive_delivered' from j where delivered_units <= 0
union all select shipment_id, 'delivered_exceeds_shipped' from j where delivered_units > shipped_units
union all select shipment_id, 'shipped_before_order' from j where shipped_date < latest_order
union all select shipment_id, 'delivered_before_shipped' from j where delivered_date < shipped_date
union all select shipment_id, 'negative_delay' from j where delay_days < 0
union all select shipment_id, 'flag_without_days' from j where delayed_flag and delay_days <= 0
union all select shipment_id, 'days_without_flag' from j where not delayed_flag and delay_days > 0
