"""Business reports over silver trips and locations.

Trips are aggregated by location ID before joining to zones, so high-volume locations never cause join skew. Window
functions run over aggregates whose size depends only on the zones and the date range.
"""
