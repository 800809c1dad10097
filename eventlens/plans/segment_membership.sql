-- Whether each change row's member is in its segment's final state.
WITH c AS (SELECT change_id, set_key, member_id, lower(action) AS act FROM cohort_changes),
cl AS (SELECT set_key, max(change_id) AS cid FROM c WHERE act = 'clear' GROUP BY 1),
e AS (SELECT c.* FROM c LEFT JOIN cl USING (set_key)
      WHERE act IN ('add', 'remove') AND member_id IS NOT NULL AND member_id >= 0 AND (cl.cid IS NULL OR c.change_id > cl.cid)),
l AS (SELECT set_key, member_id, arg_max(act, change_id) AS last FROM e GROUP BY 1, 2),
f AS (SELECT set_key, member_id FROM l WHERE last = 'add')
SELECT p.change_id, p.set_key, p.member_id,
       EXISTS (SELECT 1 FROM f WHERE f.set_key = p.set_key AND f.member_id = p.member_id) AS present
FROM cohort_changes p WHERE p.member_id IS NOT NULL
