-- The raw transactions once files and topic are loaded, each with the rank of the way it came.
SELECT *, 0 AS arrival FROM {{deliveries}}
UNION ALL BY NAME SELECT *, 1 AS arrival FROM {{streamed_transactions}}
UNION ALL BY NAME SELECT *, 2 AS arrival FROM {{load_transaction_slots}}
