-- Files registered more than once, grouping process names case-blind.
SELECT process_no, up AS process, cutoff_date, entity_type, entity_code, submission_id,
       count(*) AS registrations, count(DISTINCT batch_id) AS batch_ids,
       min(batch_id) AS min_batch_id, max(batch_id) AS max_batch_id,
       count(DISTINCT process) AS spellings
FROM (SELECT *, upper(process) AS up FROM batch_registry) r
GROUP BY process_no, up, cutoff_date, entity_type, entity_code, submission_id
HAVING count(*) > 1
