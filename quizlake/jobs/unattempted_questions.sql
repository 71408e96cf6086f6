-- Catalog questions whose exact id no attempt names.
SELECT question_id, bundle_id, part, tags FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.question_id = q.question_id)
