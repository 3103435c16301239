-- Suppliers with a reliability band.
select supplier_id, supplier_region, reliability_score, delay_risk_level,
       case when reliability_score >= 90 then 'Reliable' when reliability_score >= 80 then 'Moderate'
            else 'Unstable' end as supplier_reliability_band
from dim_supplier
