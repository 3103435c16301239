-- Order lines with unknown keys, bad units or cost, or dates out of order.
select po_line_id, 'no_matching_supplier' as "check" from fact_purchase_order
  where supplier_id is null or supplier_id not in (select supplier_id from dim_supplier)
union all select po_line_id, 'no_matching_product' from fact_purchase_order
  where product_id is null or product_id not in (select product_id from dim_product)
union all select po_line_id, 'no_matching_store' from fact_purchase_order
  where store_id is null or store_id not in (select store_id from dim_store)
union all select po_line_id, 'non_positive_units' from fact_purchase_order where ordered_units <= 0
union all select po_line_id, 'non_positive_cost' from fact_purchase_order where unit_cost <= 0
union all select po_line_id, 'expected_before_order' from fact_purchase_order where expected_delivery_date < order_date
