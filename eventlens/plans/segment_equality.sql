-- Every pair of segments compared for equality, with the sizes of both differences.
WITH c AS (SELECT change_id, set_key, member_id, lower(action) AS act FROM cohort_changes),
cl AS (SELECT set_key, max(change_id) AS cid FROM c WHERE act = 'clear' GROUP BY 1),
e AS (SELECT c.* FROM c LEFT JOIN cl USING (set_key)
      WHERE act IN ('add', 'remove') AND member_id IS NOT NULL AND member_id >= 0 AND (cl.cid IS NULL OR c.change_id > cl.cid)),
l AS (SELECT set_key, member_id, arg_max(act, change_id) AS last FROM e GROUP BY 1, 2),
f AS (SELECT set_key, member_id FROM l WHERE last = 'add'), k AS (SELECT DISTINCT set_key FROM cohort_changes),
p AS (SELECT x.set_key AS set_a, y.set_key AS set_b FROM k x JOIN k y ON x.set_key < y.set_key),
s AS (SELECT p.set_a, p.set_b,
        (SELECT count(*) FROM f WHERE f.set_key = p.set_a AND member_id NOT IN (SELECT member_id FROM f g WHERE g.set_key = p.set_b)) AS only_a,
        (SELECT count(*) FROM f WHERE f.set_key = p.set_b AND member_id NOT IN (SELECT member_id FROM f g WHERE g.set_key = p.set_a)) AS only_b
      FROM p)
SELECT set_a, set_b, only_a = 0 AND only_b = 0 AS equal, only_a, only_b FROM s
