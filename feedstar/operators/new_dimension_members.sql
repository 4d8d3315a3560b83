-- Members each dimension would gain, with their rank among its new keys.
SELECT 'date' AS dimension, strftime(date, '%Y-%m-%d') AS member, rank FROM {_new_dates}
UNION ALL SELECT 'author', owner_id, rank FROM {_new_authors}
UNION ALL SELECT 'status', status, rank FROM {_new_statuss}
UNION ALL SELECT 'type', type, rank FROM {_new_types}
