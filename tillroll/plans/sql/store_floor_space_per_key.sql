-- The greatest floor space of each store key.
SELECT k AS store_sk, area AS floor_space FROM (SELECT s_store_sk AS k, max(s_floor_space) AS area FROM store WHERE s_store_sk IS NOT NULL AND s_floor_space IS NOT NULL GROUP BY 1) f
