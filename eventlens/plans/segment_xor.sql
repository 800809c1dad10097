-- Members in exactly one of the two campaign segments.
WITH c AS (SELECT change_id, set_key, member_id, lower(action) AS act FROM cohort_changes),
cl AS (SELECT set_key, max(change_id) AS cid FROM c WHERE act = 'clear' GROUP BY 1),
e AS (SELECT c.* FROM c LEFT JOIN cl USING (set_key)
      WHERE act IN ('add', 'remove') AND member_id IS NOT NULL AND member_id >= 0 AND (cl.cid IS NULL OR c.change_id > cl.cid)),
l AS (SELECT set_key, member_id, arg_max(act, change_id) AS last FROM e GROUP BY 1, 2),
f AS (SELECT set_key, member_id FROM l WHERE last = 'add'), a AS (SELECT member_id FROM f WHERE set_key = 'segment:campaign_a'),
b AS (SELECT member_id FROM f WHERE set_key = 'segment:campaign_b')
SELECT member_id, 'a' AS side FROM (SELECT member_id FROM a EXCEPT SELECT member_id FROM b)
UNION ALL
SELECT member_id, 'b' AS side FROM (SELECT member_id FROM b EXCEPT SELECT member_id FROM a)
