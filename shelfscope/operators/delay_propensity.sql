-- Rule-based probability that each order line ships late.
select po.po_line_id,
       least(greatest(
         case su.delay_risk_level when 'High' then 0.28 when 'Medium' then 0.16 else 0.07 end
         + case when su.supplier_region = 'Asia-Pacific' then 0.07 else 0 end
         + case when p.category in ('Hardlines', 'Apparel & Accessories', 'Home Furnishings & Decor') then 0.03 else 0 end
         + case when month(po.order_date) in (11, 12) then 0.06 else 0 end
         + case when su.reliability_score >= 92 then -0.04 when su.reliability_score < 78 then 0.05 else 0 end,
         0.02), 0.45)::double as delay_probability
from fact_purchase_order po
left join dim_supplier su on po.supplier_id = su.supplier_id
left join dim_product p on po.product_id = p.product_id
