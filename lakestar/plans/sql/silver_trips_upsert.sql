FROM {{corrected_trips}}
