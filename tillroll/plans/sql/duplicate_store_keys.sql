-- Store keys in two or more rows, with how their floor spaces disagree.
SELECT s_store_sk AS store_sk, count(*) AS rows, count(DISTINCT s_floor_space) AS floor_spaces, min(s_floor_space) AS min_floor_space,
       max(s_floor_space) AS max_floor_space, count(*) - count(s_floor_space) AS null_floor_rows
FROM store WHERE s_store_sk IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
