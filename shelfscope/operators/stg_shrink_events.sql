-- Stock-loss events with the theft-related flag.
select shrink_event_id, shrink_reason, shrink_units, estimated_shrink_value,
       coalesce(shrink_reason in ('Theft', 'Organized Retail Crime'), false) as theft_related_flag
from fact_shrink_event
